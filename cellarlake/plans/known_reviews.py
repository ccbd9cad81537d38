"""Which reviews of a delivered file earlier files have brought already.

Every distinct review that was ever loaded is kept by the digest of its
content, in a table partitioned by that digest.  A load looks up its own digests
and appends those that are new, with the file that brought them first.  A file
counts as loaded once its account is written; if a load stops before that, the
next one finds its digests under the file's own number and counts them as new again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.plans.exploration import NUMERIC_FIELDS, coerced_rows
from cellarlake.schemas import CONTENT_FIELDS
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.catalog import insert_select, reset_database
from cellarlake.sources.lines import unique_lines

SLICES = 64
ACCOUNT = "file_id bigint, line_count bigint, new_reviews bigint, known_reviews bigint, repeated_lines bigint"


def review_digest():
    """SHA-256 of a coerced review; missing equals missing, and 20 equals 20.0."""
    fields = [(F.col(c) + 0.0 if c in NUMERIC_FIELDS else F.col(c)).alias(c) for c in CONTENT_FIELDS]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def account_for_reviews(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Load the files of ``lines`` that ``database`` does not know, and return the accounts of all files.

    Files are taken in the order of their earliest receipt.  Per file:
    ``line_count``, reviews it brought first, reviews that earlier files had,
    and lines that repeat another of the same file.
    """
    accounts, index = f"{database}.file_accounts", f"{database}.known_reviews"
    if not spark.catalog.tableExists(accounts):
        reset_database(spark, database)
        spark.createDataFrame([], "digest binary, first_file bigint, slice int").write.partitionBy("slice").saveAsTable(index)
        spark.createDataFrame([], ACCOUNT).write.saveAsTable(accounts)
    fresh = lines.join(spark.table(accounts).select("file_id"), "file_id", "left_anti")
    keyed = coerced_rows(unique_lines(fresh), "file_id", "received_at").select("file_id", "received_at", review_digest().alias("digest"))
    held = reliable_checkpoint(keyed.groupBy("file_id", "digest").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("received_at")), "file_reviews")
    if held.isEmpty():
        return spark.table(accounts)
    order = held.groupBy("file_id").agg(F.min("received_at").alias("arrived"))
    place = F.pmod(F.hash("digest"), F.lit(SLICES)).alias("slice")
    reviews = held.join(order, "file_id").groupBy("digest").agg(F.min(F.struct("arrived", "file_id"))["file_id"].alias("own_first")).select("*", place)
    firsts = reviews.join(spark.table(index), ["slice", "digest"], "left")
    firsts = reliable_checkpoint(firsts.select("digest", "slice", "own_first", "first_file"), "first_files")
    counted = held.join(firsts, "digest").withColumn("is_new", F.coalesce("first_file", "own_first") == F.col("file_id")).groupBy("file_id").agg(
        F.sum("lines").alias("line_count"), F.count_if("is_new").alias("new_reviews"), F.count_if(~F.col("is_new")).alias("known_reviews"),
        (F.sum("lines") - F.count(F.lit(1))).alias("repeated_lines"))
    counted = reliable_checkpoint(counted, "file_accounts")
    insert_select(firsts.where("first_file IS NULL").select("digest", F.col("own_first").alias("first_file"), "slice"), index)
    insert_select(counted, accounts)
    return spark.table(accounts)
