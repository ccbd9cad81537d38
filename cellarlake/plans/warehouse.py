"""The snowflake warehouse: six dimensions and a review fact table.

::

    countries <- provinces <- regions <- reviews -> varieties
                                           |  \\---> tasters
                                           \\------> wineries

Names compare trimmed and ignoring case and accents; among equal spellings
the smallest in code-point order is the stored name.  Dimension ids are
1..n in the order of (name, parent id).

Plan shape: every dimension is derived from *distinct spellings* of the
staging lines (a map-side-combined distinct over one to three columns), never
from the lines themselves, so the collated grouping and the key assignment
only see small inputs.  The fact table then resolves each line with four
equi-joins on exact spellings (geography, variety, taster, winery); Spark
broadcasts a lookup when its measured size is under the broadcast threshold
and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.parsing import guarded_decimal, guarded_int
from cellarlake.functions.text import comparison_key, trim_text, upper_key
from cellarlake.operators.keys import assign_surrogate_keys, number_rows
from cellarlake.operators.relational import canonical_spellings
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import staging_lines

SPELLINGS = {
    "country_s": lambda: upper_key("country"),
    "province_s": lambda: trim_text("province"),
    "region_s": lambda: trim_text("region_1"),
    "variety_s": lambda: trim_text("variety"),
    "taster_s": lambda: trim_text("taster_name"),
    "handle_s": lambda: trim_text("taster_twitter_handle"),
    "winery_s": lambda: trim_text("winery"),
}


def with_spellings(lines: DataFrame, *names: str) -> DataFrame:
    """Add the trimmed lookup spellings of the named fields (NULL reads as '')."""
    return lines.select("*", *[SPELLINGS[n]().alias(n) for n in names])


@dataclass
class Lookups:
    """Exact-spelling lookups from staging text to dimension ids."""

    geography: DataFrame  # country_s, province_s, region_s -> region_id
    variety: DataFrame  # variety_s -> variety_id
    taster: DataFrame  # taster_s -> taster_id (one row per handle)
    winery: DataFrame  # winery_s -> winery_id
    country: DataFrame  # country_s -> country_id


@dataclass
class Warehouse:
    """Dimension tables, lookups and the fact rows of one load."""

    countries: DataFrame
    provinces: DataFrame
    regions: DataFrame
    varieties: DataFrame
    tasters: DataFrame
    wineries: DataFrame
    facts: DataFrame  # fact rows with their line key, without review_id
    lookups: Lookups
    _reviews: DataFrame | None = field(default=None, repr=False)

    @property
    def reviews(self) -> DataFrame:
        """The fact table with review ids 1..n, materialised on first use.

        Reports read this table rather than re-resolving the lines, the way
        reports read a loaded warehouse.  It keeps ``file_id`` and
        ``line_no`` for tracing.
        """
        if self._reviews is None:
            self._reviews = assign_review_ids(self.facts)
        return self._reviews

    def tables(self) -> dict[str, DataFrame]:
        return {
            "countries": self.countries,
            "provinces": self.provinces,
            "regions": self.regions,
            "varieties": self.varieties,
            "tasters": self.tasters,
            "wineries": self.wineries,
            "reviews": self.reviews.drop("file_id", "line_no"),
        }


def _dimension(kept: DataFrame, key: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct kept names (with parent ids) numbered by (name, parent)."""
    members = kept.distinct()
    return assign_surrogate_keys(members, key, ["name", *scope])


def build_geography(staging: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """Countries, provinces and regions, plus the country and geography lookups.

    Provinces exist only under a resolved country and regions only under a
    resolved province; a blank name adds nothing.
    """
    triples = reliable_checkpoint(
        with_spellings(staging, "country_s", "province_s", "region_s")
        .select("country_s", "province_s", "region_s")
        .distinct()
    )
    cm = canonical_spellings(triples.where(F.col("country_s") != ""), "country_s")
    countries = _dimension(cm.select(F.col("kept").alias("name")), "country_id")
    country_lookup = cm.join(countries, cm.kept == countries.name).select("country_s", "country_id")

    g2 = triples.join(country_lookup, "country_s")
    pm = canonical_spellings(g2.where(F.col("province_s") != ""), "province_s", ("country_id",))
    provinces = _dimension(pm.select(F.col("kept").alias("name"), "country_id"), "province_id", ("country_id",))
    province_lookup = pm.join(
        provinces.withColumnRenamed("country_id", "_cid"),
        (pm.kept == F.col("name")) & (pm.country_id == F.col("_cid")),
    ).select("province_s", "country_id", "province_id")

    g3 = g2.join(province_lookup, ["province_s", "country_id"])
    rm = canonical_spellings(g3.where(F.col("region_s") != ""), "region_s", ("province_id",))
    regions = _dimension(rm.select(F.col("kept").alias("name"), "province_id"), "region_id", ("province_id",))
    region_lookup = rm.join(
        regions.withColumnRenamed("province_id", "_pid"),
        (rm.kept == F.col("name")) & (rm.province_id == F.col("_pid")),
    ).select("region_s", "province_id", "region_id")

    geography = g3.join(region_lookup, ["region_s", "province_id"]).select(
        "country_s", "province_s", "region_s", "region_id"
    )
    return countries, provinces, regions, country_lookup, geography


def build_named_dimension(staging: DataFrame, spelling: str, key: str) -> tuple[DataFrame, DataFrame]:
    """A dimension of distinct names (varieties, wineries) and its lookup."""
    values = with_spellings(staging, spelling).select(spelling).where(F.col(spelling) != "")
    cm = canonical_spellings(values, spelling)
    dim = _dimension(cm.select(F.col("kept").alias("name")), key)
    lookup = cm.join(dim, cm.kept == dim.name).select(spelling, key)
    return dim, lookup


def build_tasters(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (name, handle) pairs and the name lookup.

    A name is stored in its smallest equal spelling whichever handle it comes
    with, and a handle in its own.
    The lookup matches on the name alone, so a name with k handles resolves
    to k taster ids: the fact table repeats such a line k times.
    """
    pairs = (
        with_spellings(staging, "taster_s", "handle_s")
        .select("taster_s", "handle_s")
        .where(F.col("taster_s") != "")
        .distinct()
    )
    names = canonical_spellings(pairs.select("taster_s"), "taster_s", kept="name_group")
    handles = canonical_spellings(pairs.select("handle_s"), "handle_s", kept="twitter_handle")
    grouped = pairs.join(names, "taster_s").join(handles, "handle_s").select("name_group", "twitter_handle").distinct()
    tasters = assign_surrogate_keys(
        grouped.select(F.col("name_group").alias("name"), "twitter_handle"), "taster_id", ["name", "twitter_handle"]
    )
    lookup = names.join(tasters, names["name_group"] == tasters["name"]).select("taster_s", "taster_id")
    return tasters, lookup


def fact_rows(staging: DataFrame, lookups: Lookups) -> DataFrame:
    """One row per staging line and matching taster id, with typed numbers.

    Keeps ``file_id`` and ``line_no`` so callers can trace a row to its line.
    """
    lines = with_spellings(staging, *SPELLINGS.keys())
    joined = (
        lines.join(lookups.geography, ["country_s", "province_s", "region_s"], "left")
        .join(lookups.variety, "variety_s", "left")
        .join(lookups.taster, "taster_s", "left")
        .join(lookups.winery, "winery_s", "left")
    )
    return joined.select(
        "file_id",
        "line_no",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        guarded_int(F.col("points")).alias("points"),
        guarded_decimal(F.col("price")).alias("price"),
        F.coalesce(F.col("designation"), F.lit("")).alias("designation"),
        "region_id",
        "variety_id",
        "taster_id",
        "winery_id",
    )


def assign_review_ids(facts: DataFrame) -> DataFrame:
    """Materialise the fact rows with distinct review ids 1..n.

    Which row gets which id is left open, so the rows keep the partitioning
    the resolution joins gave them and no global sort is needed.
    """
    return number_rows(facts, "review_id")


def build_warehouse(lines: DataFrame) -> Warehouse:
    """Stage ``review_lines`` and build every table of the warehouse.

    Dimensions are materialised (their keys are assigned here); the fact rows
    stay a lazy plan over the staging lines and the lookups.
    """
    distinct_source = staging_lines(lines, deduplicate=False)
    # The four dimension groups are independent, so their jobs are submitted
    # from separate threads and share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=4) as pool:
        geo = pool.submit(build_geography, distinct_source)
        variety = pool.submit(build_named_dimension, distinct_source, "variety_s", "variety_id")
        winery = pool.submit(build_named_dimension, distinct_source, "winery_s", "winery_id")
        taster = pool.submit(build_tasters, distinct_source)
        countries, provinces, regions, country_lookup, geography = geo.result()
        varieties, variety_lookup = variety.result()
        wineries, winery_lookup = winery.result()
        tasters, taster_lookup = taster.result()
    # Lookups are small and derived deterministically from materialised
    # dimensions, so caching them is safe: a lost block is recomputed.
    lookups = Lookups(
        geography=geography.persist(),
        variety=variety_lookup.persist(),
        taster=taster_lookup.persist(),
        winery=winery_lookup.persist(),
        country=country_lookup.persist(),
    )
    facts = fact_rows(staging_lines(lines), lookups)
    return Warehouse(countries, provinces, regions, varieties, tasters, wineries, facts, lookups)
