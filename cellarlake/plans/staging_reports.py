"""Profiles of the staged lines: spellings, id quality, parse results and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.functions.parsing import MISSING_TOKENS, coerce_numeric, guarded_decimal, guarded_int
from cellarlake.functions.text import comparison_key, trim_text, upper_key
from cellarlake.operators.graph import propagate_min_labels
from cellarlake.operators.relational import canonical_spellings
from cellarlake.operators.sketches import heavy_hitters
from cellarlake.schemas import CONTENT_FIELDS, SOURCE_FIELDS
from cellarlake.sources.lines import id_is_valid, invalid_id_lines, staging_lines, unique_lines

# Columns whose spellings the warehouse merges, with the key it compares.
COLLATED_COLUMNS = (
    ("country", lambda: upper_key("country")),
    ("province", lambda: trim_text("province")),
    ("region_1", lambda: trim_text("region_1")),
    ("variety", lambda: trim_text("variety")),
    ("taster_name", lambda: trim_text("taster_name")),
    ("winery", lambda: trim_text("winery")),
)


def collation_collisions(lines: DataFrame) -> DataFrame:
    """Spellings the warehouse merges, one row per variant, with the surviving spelling.

    All six columns are unpivoted into (column, spelling) pairs and counted in
    one aggregation; only the distinct spellings reach the collated window.
    """
    staged = staging_lines(lines, "country", "province", "region_1", "variety", "taster_name", "winery")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), expr().alias("variant")) for name, expr in COLLATED_COLUMNS])
    )
    counts = (
        staged.select(pairs.alias("_p"))
        .select("_p.*")
        .where(F.col("variant") != "")
        .groupBy("column_name", "variant")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    group = Window.partitionBy("column_name", comparison_key(F.col("variant")))
    return (
        counts.select("*", F.min("variant").over(group).alias("kept"), F.count(F.lit(1)).over(group).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("column_name", "kept", "variant", "line_count")
    )


def approx_distinct_wineries_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country key: exact line count and a HyperLogLog estimate of distinct wineries.

    The estimate hashes the winery under the case- and accent-insensitive
    collation, so spellings that compare equal count once.
    """
    staged = staging_lines(lines, "country", "winery").select(upper_key("country").alias("_c"), trim_text("winery").alias("_w"))
    staged = staged.where(F.col("_c") != "")
    winery = F.when(F.col("_w") != "", comparison_key(F.col("_w")))
    return staged.groupBy(comparison_key(F.col("_c")).alias("_g")).agg(
        F.min("_c").alias("country"),
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct(winery, rsd).alias("wineries"),
    ).drop("_g")


def approx_heavy_wineries(
    lines: DataFrame, share: float = 0.01, tolerance: float = 0.001, counters: int = 10000
) -> DataFrame:
    """Wineries holding at least ``share`` of the N staged lines, in one bounded-memory pass.

    A frequent-items summary with ``counters`` slots per partition
    underestimates a spelling's count by at most ``N / (counters + 1)``; a
    winery is reported when its estimate reaches ``(share - tolerance / 2) * N``,
    so every winery at ``share`` is found and none below ``share - tolerance``.
    """
    staged = staging_lines(lines, "winery").select(trim_text("winery").alias("winery"))
    keyed = staged.where(F.col("winery") != "")
    estimates = heavy_hitters(keyed, "winery", counters)
    n = staged.agg(F.count(F.lit(1)).alias("n")).scalar()
    threshold = n * F.lit(share - tolerance / 2.0)
    return estimates.where(F.col("line_count") >= threshold).select("winery", "line_count")


def null_profile(lines: DataFrame) -> DataFrame:
    """Per source column: NULL cells, missing cells (exploration sense), blank cells, lines."""
    once = unique_lines(lines, *SOURCE_FIELDS)
    checks = []
    for c in SOURCE_FIELDS:
        col = F.col(c)
        checks.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(col.isNull()).alias("null_cells"),
                F.count_if(col.isNull() | col.isin(*MISSING_TOKENS)).alias("missing_cells"),
                F.count_if(col.isNull() | (F.trim(col) == "")).alias("blank_cells"),
                F.count(F.lit(1)).alias("total_cells"),
            )
        )
    return once.agg(F.array(*checks).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def price_parse_profile(lines: DataFrame) -> DataFrame:
    """Every distinct raw price text with its frequency and both parsers' readings."""
    counts = unique_lines(lines, "price").groupBy(F.col("price").alias("raw_price")).agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "raw_price",
        "line_count",
        guarded_decimal(F.col("raw_price")).alias("warehouse_price"),
        coerce_numeric(F.col("raw_price")).alias("exploration_price"),
    )


def points_parse_profile(lines: DataFrame) -> DataFrame:
    """Every distinct raw points text with its frequency and both parsers' readings."""
    counts = unique_lines(lines, "points").groupBy(F.col("points").alias("raw_points")).agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "raw_points",
        "line_count",
        guarded_int(F.col("raw_points")).alias("warehouse_points"),
        coerce_numeric(F.col("raw_points")).alias("exploration_points"),
    )


def invalid_id_quarantine(lines: DataFrame) -> DataFrame:
    """Lines the warehouse load deletes because the id is empty or not only digits."""
    return invalid_id_lines(lines)


def latest_per_id(lines: DataFrame) -> DataFrame:
    """The current version of each valid source id: its latest received line.

    Ties on ``received_at`` go to the larger ``file_id``, then ``line_no``.
    Applying lines in any batches, in any order or twice gives the same
    table.  The winners are found on narrow columns, combined map-side, and
    are the hashed side of the join that fetches their texts.
    """
    valid = lines.where(id_is_valid())
    version = ("received_at", "file_id", "line_no")
    winners = valid.groupBy("id").agg(F.max(F.struct(*version)).alias("_w")).select("id", "_w.*")
    latest = valid.join(winners.hint("shuffle_hash"), ["id", *version], "left_semi")
    return latest.select(*SOURCE_FIELDS, "file_id", "line_no", "received_at").distinct()


def source_id_conflicts(lines: DataFrame) -> DataFrame:
    """Valid ids delivered with two or more distinct contents."""
    once = unique_lines(lines, *SOURCE_FIELDS, "received_at").where(id_is_valid())
    versions = once.groupBy("id", *CONTENT_FIELDS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_id.where(F.col("version_count") >= 2)


def taster_identity_components(lines: DataFrame) -> DataFrame:
    """Taster names and handles that share lines, grouped into identities.

    Names and handles are nodes (trimmed, compared ignoring case and
    accents, shown by their smallest spelling); a line joins its name and
    handle.  Each name's identity is the smallest name of its component.
    """
    staged = staging_lines(lines, "taster_name", "taster_twitter_handle").select(
        trim_text("taster_name").alias("name_s"), trim_text("taster_twitter_handle").alias("handle_s"))
    names = canonical_spellings(staged.where(F.col("name_s") != "").select("name_s"), "name_s", kept="name")
    handles = canonical_spellings(staged.where(F.col("handle_s") != "").select("handle_s"), "handle_s", kept="handle")
    pairs = (
        staged.where((F.col("name_s") != "") & (F.col("handle_s") != ""))
        .select("name_s", "handle_s")
        .distinct()
        .join(names, "name_s")
        .join(handles, "handle_s")
        .select("name", "handle")
        .distinct()
    )
    edges = pairs.select(F.concat(F.lit("n:"), "name").alias("src"), F.concat(F.lit("h:"), "handle").alias("dst"))
    name_nodes = names.select(F.concat(F.lit("n:"), "name").alias("node"), F.col("name").alias("label")).distinct()
    handle_nodes = handles.select(F.concat(F.lit("h:"), "handle").alias("node"), F.lit(None).cast("string").alias("label")).distinct()
    components = propagate_min_labels(edges, name_nodes.unionByName(handle_nodes))
    name_ids = components.where(F.col("node").startswith("n:")).select(
        F.expr("substring(node, 3)").alias("name"), F.col("label").alias("identity")
    )
    handle_counts = (
        pairs.join(name_ids, "name")
        .groupBy("identity")
        .agg(F.count_distinct("handle").alias("handle_count"))
    )
    line_counts = (
        staging_lines(lines, "taster_name")
        .select(trim_text("taster_name").alias("name_s"))
        .where(F.col("name_s") != "")
        .groupBy("name_s")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(names, "name_s")
        .groupBy("name")
        .agg(F.sum("_n").cast("bigint").alias("line_count"))
    )
    return (
        name_ids.join(handle_counts, "identity", "left")
        .join(line_counts, "name", "left")
        .select(
            F.col("name").alias("taster"),
            "identity",
            F.coalesce(F.col("handle_count"), F.lit(0)).cast("bigint").alias("handle_count"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        )
    )


def taster_handle_changes(lines: DataFrame) -> DataFrame:
    """Taster names seen with two or more handles, with when each handle was first and last received.

    Names and handles are trimmed and compared ignoring case and accents,
    shown by their smallest spelling; lines without a handle are left out.
    """
    staged = staging_lines(lines, "taster_name", "taster_twitter_handle", "received_at").select(
        trim_text("taster_name").alias("name_s"), trim_text("taster_twitter_handle").alias("handle_s"), "received_at"
    ).where((F.col("name_s") != "") & (F.col("handle_s") != ""))
    pairs = staged.groupBy(comparison_key(F.col("name_s")).alias("_n"), comparison_key(F.col("handle_s")).alias("_h")).agg(
        F.min("name_s").alias("_name"),
        F.min("handle_s").alias("handle"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("line_count"),
    )
    per_name = Window.partitionBy("_n")
    return (
        pairs.select(
            "*",
            F.min("_name").over(per_name).alias("taster"),
            F.count(F.lit(1)).over(per_name).alias("_handles"),
        )
        .where(F.col("_handles") >= 2)
        .select("taster", "handle", "first_seen", "last_seen", "line_count")
    )
