"""Schemas of the source lines, the warehouse tables and the cleaned frame."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a delivered review file, in file order.
SOURCE_FIELDS = (
    "id", "country", "description", "designation", "points", "price", "province",
    "region_1", "region_2", "taster_name", "taster_twitter_handle", "title",
    "variety", "winery",
)

# The 13 fields that make up a review's content (every field but the id).
CONTENT_FIELDS = SOURCE_FIELDS[1:]

# Text fields of the cleaned frame (every content field but the two numbers).
TEXT_FIELDS = tuple(c for c in CONTENT_FIELDS if c not in ("points", "price"))

# Label the exploration cleaning gives to missing text.
MISSING_LABEL = "N/A - Desconocido"

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_FIELDS])

LINE_KEY = ("file_id", "line_no")

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])
PROVINCES_SCHEMA = T.StructType([
    T.StructField("province_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("country_id", T.LongType(), True),
])
REGIONS_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("province_id", T.LongType(), True),
])
VARIETIES_SCHEMA = T.StructType([
    T.StructField("variety_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])
TASTERS_SCHEMA = T.StructType([
    T.StructField("taster_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("twitter_handle", T.StringType(), True),
])
WINERIES_SCHEMA = T.StructType([
    T.StructField("winery_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])
REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("points", T.IntegerType(), True),
    T.StructField("price", T.DecimalType(10, 2), True),
    T.StructField("designation", T.StringType(), True),
    T.StructField("region_id", T.LongType(), True),
    T.StructField("variety_id", T.LongType(), True),
    T.StructField("taster_id", T.LongType(), True),
    T.StructField("winery_id", T.LongType(), True),
])

WAREHOUSE_SCHEMAS = {
    "countries": COUNTRIES_SCHEMA,
    "provinces": PROVINCES_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "varieties": VARIETIES_SCHEMA,
    "tasters": TASTERS_SCHEMA,
    "wineries": WINERIES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
}

# Tables in load order: parents before children, the fact table last.
WAREHOUSE_TABLES = ("countries", "provinces", "regions", "varieties", "tasters", "wineries", "reviews")

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("points", "price") else T.StringType(), True)
        for c in CONTENT_FIELDS
    ]
)
