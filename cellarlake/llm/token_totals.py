"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes arrive in numbered batches of documents that were inserted, revised or
deleted.  A batch is turned into signed entries: what a changed document
contributed before is taken back, what it contributes now is added.  Totals
are sums of entries, so a batch costs in proportion to its changes and never
recounts the corpus.

A batch takes effect through one record that names its files, written last.
A batch that was stopped leaves no record and is simply committed again; a
batch that has one is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.llm.tokens import word_tokenizer
from cellarlake.llm.words import slices

GROUP = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizers: dict[str, str], text_column: str = "text") -> DataFrame:
    """``docs`` without its text, one row per document and tokenizer, with ``tokenizer`` and ``tokens``.

    ``tokenizers`` maps version names to tokenizer files.  NULL and empty
    texts have no tokens.
    """
    at = docs.columns.index(text_column)
    schema = T.StructType([f for f in docs.schema if f.name != text_column]
                          + [T.StructField("tokenizer", T.StringType()), T.StructField("tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column(at), 4 << 20, 4096):
                rows = batch.slice(first, stop - first)
                others = [c for i, c in enumerate(rows.columns) if i != at]
                for version, path in tokenizers.items():
                    tokens = pa.array(word_tokenizer(path).counts(rows.column(at)), pa.int64())
                    names = pa.array([version] * len(tokens), pa.string())
                    yield pa.RecordBatch.from_arrays([*others, names, tokens], names=schema.names)

    return docs.mapInArrow(count, schema)


class TokenTotals:
    """The totals kept in ``folder``, a folder of shared storage.

    ``changes`` given to :meth:`commit` have the columns ``doc_id, text, lang,
    source`` and, optionally, ``deleted``; others are ignored.  A document that
    is known already is revised, one deleted without being known has no
    effect, and rows without an id are left out.  Where a batch repeats an id,
    its rows must be equal and count once.  NULL sources and languages are
    groups of their own.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizers: dict[str, str]):
        self._spark, self._folder, self._tokenizers = spark, folder.rstrip("/"), tokenizers

    def _records(self) -> dict[int, str]:
        """Committed batches and the name of the attempt that counts: the first by name, should two have raced."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/committed")
        if not path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return {}
        rows = self._spark.read.schema("batch bigint, attempt string").parquet(f"{self._folder}/committed")
        return {r["batch"]: r["attempt"] for r in rows.groupBy("batch").agg(F.min("attempt").alias("attempt")).collect()}

    def _read(self, kind: str) -> DataFrame | None:
        paths = [f"{self._folder}/{kind}/{attempt}" for attempt in self._records().values()]
        return self._spark.read.parquet(*paths) if paths else None

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Apply a batch once; False if it had been applied before."""
        if batch in self._records():
            return False
        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        changed = changes.where("doc_id IS NOT NULL").select("doc_id", "text", "lang", "source", deleted.alias("deleted"))
        counted = count_tokens(changed.where(~F.col("deleted")).drop("deleted"), self._tokenizers)
        entries = (
            counted.groupBy("doc_id", *GROUP).agg(F.max("tokens").alias("tokens")).withColumn("documents", F.lit(1))
        )
        before = self._read("entries")
        if before is not None:
            standing = (
                before.join(changed.select("doc_id").distinct(), "doc_id", "left_semi")
                .groupBy("doc_id", *GROUP).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
                .where("documents != 0")
            )
            taken_back = standing.withColumns({"tokens": -F.col("tokens"), "documents": -F.col("documents")})
            entries = entries.unionByName(taken_back)
        attempt = f"{batch}-{uuid.uuid4().hex}"
        entries.select("doc_id", *GROUP, F.col("tokens").cast("bigint"), F.col("documents").cast("bigint")).write.parquet(
            f"{self._folder}/entries/{attempt}"
        )
        written = self._spark.read.parquet(f"{self._folder}/entries/{attempt}")
        written.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(
            f"{self._folder}/deltas/{attempt}"
        )
        record = self._spark.createDataFrame([(batch, attempt)], "batch bigint, attempt string")
        record.coalesce(1).write.mode("append").parquet(f"{self._folder}/committed")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` after all committed batches; groups without documents go."""
        deltas = self._read("deltas")
        if deltas is None:
            schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
            return self._spark.createDataFrame([], schema)
        return (
            deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0")
        )
