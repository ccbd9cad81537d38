"""Continuous fact loading against growing dimensions.

Each micro-batch of arriving lines (a ``foreachBatch`` step):

1. adds its unseen spellings to each dimension's spelling table: a spelling
   that compares equal (ignoring case and accents, within the same parent)
   to a known member joins that member, otherwise it founds a new member
   keyed by a SHA-256 digest of its founding spelling and parent key, which
   is unique per member and the same when a batch is replayed;
2. appends one fact row per line with the member ids it resolves to.

Names are not frozen into the facts.  The final view names each member by
its smallest spelling seen so far and expands a taster name to all of its
handles, so lines that arrived before a new spelling or a second handle
are stated as a full load over all lines would state them.

Every write goes to the batch's own folder (``_batch=<id>``) and reads
only folders of earlier batches, so a replayed batch recomputes and
overwrites exactly what it wrote before, and a restart adds nothing twice.
"""

from __future__ import annotations


from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellarlake.functions.parsing import guarded_decimal, guarded_int
from cellarlake.functions.text import comparison_key
from cellarlake.plans.warehouse import SPELLINGS, with_spellings
from cellarlake.sources.lines import id_is_valid
from cellarlake.streaming.common import start_query, unique_arrivals


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's spelling table: key columns (collated or exact) and the member column."""

    name: str
    keys: tuple[tuple[str, bool], ...]
    member: str


COUNTRY = DimensionSpec("countries", (("country_s", True),), "country_m")
PROVINCE = DimensionSpec("provinces", (("province_s", True), ("country_m", False)), "province_m")
REGION = DimensionSpec("regions", (("region_s", True), ("province_m", False)), "region_m")
VARIETY = DimensionSpec("varieties", (("variety_s", True),), "variety_m")
WINERY = DimensionSpec("wineries", (("winery_s", True),), "winery_m")
TASTER_NAME = DimensionSpec("taster_names", (("taster_s", True),), "name_m")
TASTER_PAIR = DimensionSpec("taster_pairs", (("taster_s", True), ("handle_s", True)), "pair_m")
DIMENSIONS = (COUNTRY, PROVINCE, REGION, VARIETY, WINERY, TASTER_NAME, TASTER_PAIR)

FACT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("region_m", T.StringType()),
    T.StructField("variety_m", T.StringType()),
    T.StructField("name_m", T.StringType()),
    T.StructField("winery_m", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
])


def _spelling_schema(spec: DimensionSpec) -> T.StructType:
    fields = [
        T.StructField(col, T.StringType()) for col, _ in spec.keys
    ]
    return T.StructType(fields + [T.StructField(spec.member, T.StringType())])


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
    """Rows of a per-batch folder written by batches before ``batch_id`` (all when None)."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    if not _path_exists(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    return rows if batch_id is None else rows.where(F.col("_batch") < batch_id)


class FactStream:
    """Paths and the per-batch step of one continuous fact load rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def dim_path(self, spec: DimensionSpec) -> str:
        return f"{self.root}/dimensions/{spec.name}"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/facts"

    def spellings(self, spec: DimensionSpec, batch_id: int | None = None) -> DataFrame:
        rows = _read_before(self.spark, self.dim_path(spec), _spelling_schema(spec), batch_id)
        return rows.drop("_batch")

    def _grow(self, spec: DimensionSpec, values: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's unseen spellings to the dimension; return all its spellings."""
        key_cols = [c for c, _ in spec.keys]
        group_cols = [f"_g{i}" for i in range(len(spec.keys))]

        def with_group(df: DataFrame) -> list:
            return [
                (comparison_key(F.col(c)) if collated else F.col(c)).alias(g)
                for (c, collated), g in zip(spec.keys, group_cols)
            ]

        existing = self.spellings(spec, batch_id)
        incoming = values.select(*key_cols).distinct()
        unseen = incoming.join(existing.select(*key_cols), key_cols, "left_anti")
        known = existing.select(*with_group(existing), F.col(spec.member).alias("_known")).dropDuplicates(group_cols)
        matched = unseen.select(*key_cols, *with_group(unseen)).join(known, group_cols, "left")
        joined = matched.where(F.col("_known").isNotNull()).select(*key_cols, F.col("_known").alias(spec.member))
        group = Window.partitionBy(*group_cols)
        firsts = [f"_first_{c}" for c in key_cols]
        fresh = matched.where(F.col("_known").isNull()).select(
            *key_cols, *[F.min(c).over(group).alias(f) for c, f in zip(key_cols, firsts)]
        )
        founder = F.sha2(F.to_json(F.struct(F.lit(spec.name).alias("d"), *[F.col(f) for f in firsts])), 256)
        created = fresh.select(*key_cols, founder.alias(spec.member))
        target = f"{self.dim_path(spec)}/_batch={batch_id}"
        joined.unionByName(created).write.mode("overwrite").parquet(target)
        added = self.spark.read.parquet(target).select(*key_cols, spec.member)
        return existing.unionByName(added)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch step: grow the dimensions, then append the batch's fact rows."""
        lines = with_spellings(batch.where(id_is_valid()), *SPELLINGS.keys()).persist()
        try:
            lines.count()  # Cached once, or the jobs below would wait for each other's tasks.
            named = lines.where(F.col("taster_s") != "")
            # Dimensions without a parent grow independently, so their jobs run
            # side by side; provinces and regions wait for their parents.
            with ThreadPoolExecutor(max_workers=5) as pool:
                country_f = pool.submit(self._grow, COUNTRY, lines.where(F.col("country_s") != ""), batch_id)
                variety_f = pool.submit(self._grow, VARIETY, lines.where(F.col("variety_s") != ""), batch_id)
                winery_f = pool.submit(self._grow, WINERY, lines.where(F.col("winery_s") != ""), batch_id)
                names_f = pool.submit(self._grow, TASTER_NAME, named, batch_id)
                pairs_f = pool.submit(self._grow, TASTER_PAIR, named, batch_id)
                countries, varieties, wineries, names = (
                    country_f.result(), variety_f.result(), winery_f.result(), names_f.result()
                )
                pairs_f.result()
            with_country = lines.join(countries, "country_s", "left")
            provinces = self._grow(
                PROVINCE, with_country.where((F.col("province_s") != "") & F.col("country_m").isNotNull()), batch_id
            )
            with_province = with_country.join(provinces, ["province_s", "country_m"], "left")
            regions = self._grow(
                REGION, with_province.where((F.col("region_s") != "") & F.col("province_m").isNotNull()), batch_id
            )
            facts = (
                with_province.join(regions, ["region_s", "province_m"], "left")
                .join(varieties, "variety_s", "left")
                .join(wineries, "winery_s", "left")
                .join(names, "taster_s", "left")
                .select(
                    "file_id", "line_no", "region_m", "variety_m", "name_m", "winery_m",
                    guarded_int(F.col("points")).alias("points"),
                    guarded_decimal(F.col("price")).alias("price"),
                )
            )
            facts.write.mode("overwrite").parquet(f"{self.fact_path}/_batch={batch_id}")
        finally:
            lines.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the continuous load over a stream of arriving lines."""
        writer = unique_arrivals(lines).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return start_query(self.spark, writer, available_now)

    def named_facts(self) -> DataFrame:
        """Fact rows stated by names: one row per line and handle of its taster name."""
        spark = self.spark
        facts = _read_before(spark, self.fact_path, FACT_SCHEMA, None).drop("_batch")

        def names(spec: DimensionSpec, alias: str, carry: tuple[str, ...] = ()) -> DataFrame:
            first = spec.keys[0][0]
            return self.spellings(spec).groupBy(spec.member, *carry).agg(F.min(first).alias(alias))

        countries = names(COUNTRY, "country")
        provinces = names(PROVINCE, "province", ("country_m",))
        regions = names(REGION, "region", ("province_m",))
        geo = regions.join(provinces, "province_m", "left").join(countries, "country_m", "left").select(
            "region_m", "region", "province", "country"
        )
        pairs = self.spellings(TASTER_PAIR).join(self.spellings(TASTER_NAME), "taster_s")
        equal_handles = Window.partitionBy(comparison_key(F.col("handle_s")))
        tasters = pairs.select(
            "pair_m", "name_m", F.min("taster_s").over(Window.partitionBy("name_m")).alias("taster"),
            F.min("handle_s").over(equal_handles).alias("taster_handle"),
        ).distinct()
        return (
            facts.join(geo, "region_m", "left")
            .join(names(VARIETY, "variety"), "variety_m", "left")
            .join(names(WINERY, "winery"), "winery_m", "left")
            .join(tasters, "name_m", "left")
            .select(
                "file_id", "line_no", "country", "province", "region", "variety", "taster", "taster_handle",
                "winery", "points", "price",
            )
        )


