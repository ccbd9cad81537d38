"""Preparing a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, source_dir)`` and works on what the stage
before it kept.  All but the last return the columns of ``documents``.
``run`` writes every stage's result as Parquet in the checkpoint folder and
reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.llm.minhash import keep_one_per_group
from cellarlake.llm.mixing import repeat_documents
from cellarlake.llm.packing import pack_documents
from cellarlake.llm.quality import score_documents, train_quality_model
from cellarlake.llm.queries import LEAST_QUALITY, tokenizer_file
from cellarlake.llm.secrets import redact_secrets
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels in ``source_dir``, does not reject."""
    model = train_quality_model(docs, read_table(spark, source_dir, "labels"))
    return score_documents(docs, model, score="_score").where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one of smallest id."""
    return keep_one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and ``n_chars`` counted anew."""
    n_chars = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as often as a mix of their sources to target weights uses them."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
