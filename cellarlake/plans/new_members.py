"""Names that arriving lines would add to a warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.text import comparison_key, trim_text
from cellarlake.operators.relational import canonical_spellings
from cellarlake.plans.warehouse import SPELLINGS, with_spellings
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import staging_lines

_COLUMNS = ("name", "province", "country", "twitter_handle")
#: Per dimension: the spelling that gives each output column.
MEMBERS = {
    "countries": {"name": "country_s"},
    "provinces": {"name": "province_s", "country": "country_s"},
    "regions": {"name": "region_s", "province": "province_s", "country": "country_s"},
    "varieties": {"name": "variety_s"},
    "tasters": {"name": "taster_s", "twitter_handle": "handle_s"},
    "wineries": {"name": "winery_s"},
}


def existing_members(dimensions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with their parents' names in place of ids."""
    countries = dimensions["countries"].select("country_id", F.col("name").alias("country"))
    provinces = dimensions["provinces"].join(countries, "country_id")
    parents = provinces.select("province_id", F.col("name").alias("province"), "country")
    return dimensions | {"provinces": provinces, "regions": dimensions["regions"].join(parents, "province_id")}


def new_dimension_members(lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Members of the staged lines that no row of ``dimensions`` equals, with the number of lines that name them.

    Texts compare trimmed, ignoring case and accents, and are shown in their
    column's smallest equal spelling.  Parents compare by name.  A member
    needs all its texts but the handle.
    """
    fields = ("country", "province", "region_1", "variety", "taster_name", "taster_twitter_handle", "winery")
    staged = with_spellings(staging_lines(lines, *fields), *SPELLINGS)
    counted = reliable_checkpoint(staged.groupBy(*SPELLINGS).agg(F.count(F.lit(1)).alias("lines")), "spelling_counts")
    existing = existing_members(dimensions)
    found = []
    for table, parts in MEMBERS.items():
        members = counted.groupBy(*parts.values()).agg(F.sum("lines").alias("lines"))
        for column, spelling in parts.items():
            shown = canonical_spellings(counted, spelling, kept=column)
            members = members.join(shown, spelling)
            if column != "twitter_handle":
                members = members.where(F.col(column) != "")
        members = members.groupBy(*parts).agg(F.sum("lines").alias("line_count"))
        known = existing[table].select(*(trim_text(c).alias(f"_{c}") for c in parts))
        equal = reduce(lambda a, b: a & b, (comparison_key(c) == comparison_key(f"_{c}") for c in parts))
        columns = [F.col(c) if c in parts else F.lit(None).cast("string").alias(c) for c in _COLUMNS]
        found.append(members.join(known, equal, "left_anti").select(F.lit(table).alias("table_name"), *columns, "line_count"))
    return reduce(DataFrame.unionByName, found)
