"""Named corpus queries over a folder of Parquet tables: ``(spark, source_dir) -> DataFrame``.

They read ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``
(``doc_id, quality``), ``pages`` (``page_id, url, html``) and ``embeddings``
(``vec_id, embedding``).  Tokenizer files lie in the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.llm import spot_signatures as spots
from cellarlake.llm.html_blocks import extract_text
from cellarlake.llm.minhash import near_duplicate_groups
from cellarlake.llm.mixing import mix_sources
from cellarlake.llm.packing import pack_documents
from cellarlake.llm.quality import score_documents, train_quality_model
from cellarlake.llm.secrets import KINDS, scan_secrets
from cellarlake.llm.token_alignment import align_tokens
from cellarlake.llm.token_totals import TokenTotals
from cellarlake.llm.url_rules import judge_urls
from cellarlake.llm.vectors import link_vectors
from cellarlake.llm.warc import archive_round_trip
from cellarlake.llm.whitening import whiten_vectors
from cellarlake.session import scratch_path
from cellarlake.sources.lines import read_table

#: Documents scored from here on are kept.
LEAST_QUALITY = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model learns."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings: number of links, component and whether the vector stays."""
    return link_vectors(read_table(spark, source_dir, "embeddings"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern findings, and all findings."""
    found = scan_secrets(read_table(spark, source_dir, "documents"))
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    of_kind = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint").alias(f"n_{kind}")
    by_pattern = F.filter("findings", lambda f: f.kind != "entropy")
    return found.select("doc_id", *map(of_kind, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest id."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).drop("url")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece with its place."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the held-out labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next document begins.

    The last half of the characters is replaced by as many from the start of
    the document of next smaller id (the largest follows the smallest).  The
    likenesses show how far the fingerprint tells an edit from another text.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = docs.withColumn("signatures", spots.spot_signatures(F.col("text")))
    chars = F.char_length("text")
    replaced = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - replaced), F.substring("next_text", F.lit(1), replaced))
    paired = (
        spots.with_next_document(signed, ["text", "signatures"])
        .select("doc_id", chars.cast("bigint").alias("n_chars"), "signatures", "next_signatures", edited.alias("edited"))
        .withColumn("edited_signatures", spots.spot_signatures(F.col("edited")))
    )
    return paired.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        spots.fingerprint(F.col("signatures")).alias("fingerprint"),
        spots.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spots.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spots.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after loading all documents as the first batch."""
    totals = TokenTotals(spark, scratch_path(spark, "token_totals"), {"word_bpe_49k": tokenizer_file()})
    totals.commit(1, read_table(spark, source_dir, "documents"))
    return totals.totals()


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives, repeated ones as revisits, and what the archives say when read back."""
    return archive_round_trip(read_table(spark, source_dir, "pages"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along the four leading components of their covariance, with unit variance."""
    return whiten_vectors(read_table(spark, source_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual the linked tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, source_dir, "documents"), *files)
