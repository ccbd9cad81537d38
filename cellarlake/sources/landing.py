"""Delivered files held as records: one CSV record per row.

``landing_records`` keeps each record's bytes (terminator included) with
its file and record number; record 0 is the header.  Because the records
are already delimited, every record is decoded and split independently, so
the work spreads over all tasks however large a single file is.

The dialect: ';' separates fields, a field may be enclosed in '"' with '""'
standing for one quote, and enclosed fields may hold ';' and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.encoding import cp1252_text, latin1_text
from cellarlake.functions.parsing import MISSING_TOKENS
from cellarlake.schemas import SOURCE_FIELDS

# One field per match: the leading separator, then an enclosed field that
# ends at a separator or the end of the record, or else a run of non-separators.
# Possessive quantifiers keep the matcher iterative on very long fields.
_FIELD = r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*+)'
_TERMINATOR = r"\r?\n\z"

SHORT_FIELDS = ("id", "points", "price")
SHORT_LIMIT = 50
TEXT_LIMIT = 255


def split_fields(text: Column) -> Column:
    """The raw fields of one record (terminator removed), enclosing quotes kept."""
    body = F.regexp_replace(text, _TERMINATOR, "")
    return F.regexp_extract_all(F.concat(F.lit(";"), body), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(enclosed, inner).otherwise(field)


def _is_enclosed(field: Column) -> Column:
    return field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)


def positional_records(landing_records: DataFrame) -> DataFrame:
    """Data records decoded as Windows-1252 and split into fields.

    Returns ``file_id, record_no, fields`` (an array of values, where an
    unenclosed ``\\N`` is NULL and an empty field is '') and ``field_count``.
    """
    records = landing_records.dropDuplicates(["file_id", "record_no"]).where(F.col("record_no") > 0)
    raw_fields = split_fields(cp1252_text(F.col("raw")))
    values = F.transform(
        raw_fields,
        lambda f: F.when(~_is_enclosed(f) & (f == F.lit("\\N")), F.lit(None).cast("string")).otherwise(unquote(f)),
    )
    return records.select("file_id", "record_no", "raw", values.alias("fields")).select(
        "*", F.size("fields").cast("int").alias("field_count")
    )


def _too_long(fields: Column) -> Column:
    checks = []
    for i, name in enumerate(SOURCE_FIELDS):
        if name == "description":
            continue
        limit = SHORT_LIMIT if name in SHORT_FIELDS else TEXT_LIMIT
        checks.append(F.coalesce(F.length(F.try_element_at(fields, F.lit(i + 1))) > limit, F.lit(False)))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def reject_reason(fields: Column, field_count: Column) -> Column:
    """'field_count' for other than 14 fields, 'too_long' for an over-long value, else NULL."""
    return (
        F.when(field_count != len(SOURCE_FIELDS), F.lit("field_count"))
        .when(_too_long(fields), F.lit("too_long"))
    )


def staged_records(landing_records: DataFrame) -> DataFrame:
    """Accepted records by position: file_id, record_no and the 14 text fields."""
    parsed = positional_records(landing_records)
    accepted = parsed.where(reject_reason(F.col("fields"), F.col("field_count")).isNull())
    return accepted.select(
        "file_id",
        "record_no",
        *[F.col("fields")[i].alias(name) for i, name in enumerate(SOURCE_FIELDS)],
    )


def rejected_records(landing_records: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Records the positional load rejects, with field count and reason (and bytes on request)."""
    parsed = positional_records(landing_records)
    reason = reject_reason(F.col("fields"), F.col("field_count"))
    cols = ["file_id", "record_no", "field_count", reason.alias("reason")]
    if keep_raw:
        cols.append("raw")
    return parsed.select(*cols).where(F.col("reason").isNotNull())


def header_bound_records(landing_records: DataFrame, names=SOURCE_FIELDS, tokens=MISSING_TOKENS) -> DataFrame:
    """Records decoded as ISO-8859-1 and bound to their file's header names.

    Missing-value tokens and empty fields become NULL (``\\N`` stays text); a
    record shorter than its header is padded with NULL, and one longer is
    left out (see ``overlong_header_records``).  A blank record is a record of
    missing fields.  Header names match whatever their case.
    The header table has one row per file and is joined by file id.
    """
    records = landing_records.dropDuplicates(["file_id", "record_no"])
    split = records.select(
        "file_id",
        "record_no",
        F.transform(split_fields(latin1_text(F.col("raw"))), unquote).alias("fields"),
    )
    header = F.transform("fields", lambda name: F.lower(F.trim(name))).alias("_header")
    headers = split.where(F.col("record_no") == 0).select("file_id", header)
    data = split.where(F.col("record_no") > 0)
    bound = data.join(headers, "file_id")
    kept = bound.where(F.size("fields") <= F.size("_header"))
    cols = []
    for name in names:
        pos = F.array_position(F.col("_header"), F.lit(name.lower())).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        cols.append(F.when(~value.isin(*tokens), value).alias(name))
    return kept.select("file_id", "record_no", *cols)


def overlong_header_records(landing_records: DataFrame) -> DataFrame:
    """Records with more fields than their file's header, which the header-bound read rejects."""
    records = landing_records.dropDuplicates(["file_id", "record_no"])
    split = records.select("file_id", "record_no", F.size(split_fields(latin1_text(F.col("raw")))).alias("field_count"))
    headers = split.where(F.col("record_no") == 0).select("file_id", F.col("field_count").alias("_header_count"))
    return (
        split.where(F.col("record_no") > 0)
        .join(headers, "file_id")
        .where(F.col("field_count") > F.col("_header_count"))
        .select("file_id", "record_no", F.col("field_count").cast("int").alias("field_count"))
    )
