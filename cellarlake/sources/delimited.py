"""Delivered review files on storage, and the column types of what they hold.

``read_delivered_files`` cuts files into the records that the landing service
logs, so the positional load and the header-bound read of
:mod:`cellarlake.sources.landing` apply to both with the same rules.
``infer_column_types`` picks bigint, double or string for each column.

A line break inside an enclosed field does not end a record, and whether a
quote encloses depends on where it closes, perhaps many lines further on.
Many tasks read one file all the same: each states for its block what follows
from every possible state at the edges, one row per block settles which state
holds, and only then are lines joined into records.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint
from cellarlake.sources.pieces import PLACE, read_pieces

_CONTENT = r'(?:[^"]++|"")*+'
_CLOSED = r'"(?=;|\r?\z)'
#: A field before a separator; one that starts with a quote and stays open to the end of the line is none.
_FIELD = rf'(?>"{_CONTENT}{_CLOSED}|(?!"{_CONTENT}\z)[^;]*+)'
_OPENS = rf'\A(?:{_FIELD};)*+"{_CONTENT}\z'
_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_NUMBER = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_LINE = (*PLACE, "part")


def _file_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines with their line breaks, and what each does to an enclosed field.

    ``opens``: a field is still open at the end of the line if the line starts a record.  ``closes``: what a
    field open before the line comes to, 1 if it closes, 0 if it stays open and -1 if its quote encloses nothing
    because more text follows the closing one.  ``reopens``: it closes, and another field opens.
    """
    pieces = reliable_checkpoint(read_pieces(spark, paths, "\n"), "file_lines")
    sizes = pieces.groupBy("source_file").agg(
        (F.max("file_size") - F.sum(F.octet_length("piece") + 1)).alias("_rest"), F.min(F.struct(*PLACE[1:])).alias("_first"),
        F.max(F.struct(*PLACE[1:])).alias("_last"),
    )  # the rest is -1 without a final line break, and 3 more with a byte order mark
    here = F.struct(*PLACE[1:])
    mark = F.when((here == F.col("_first")) & (F.col("_rest") > 0), "\xef\xbb\xbf")
    text = F.concat(F.coalesce(mark, F.lit("")), F.decode(F.col("piece").cast("binary"), "ISO-8859-1"))
    ending = F.when((here == F.col("_last")) & F.col("_rest").isin(-1, 2), "").otherwise("\n")
    parts = pieces.join(sizes, "source_file").select(*PLACE, ending.alias("ending"), F.split(text, r"\r(?!\z)").alias("parts"))
    lines = parts.select(*PLACE, F.posexplode("parts").alias("part", "line"), F.size("parts").alias("n"), "ending")
    inside = F.regexp_replace("line", rf'\A{_CONTENT}"', "")
    closes = F.when(F.col("line").rlike(rf"\A{_CONTENT}\z"), 0).when(F.col("line").rlike(rf"\A{_CONTENT}{_CLOSED}"), 1)
    return lines.select(
        *_LINE, F.concat("line", F.when(F.col("part") < F.col("n") - 1, "\r").otherwise(F.col("ending"))).alias("line"),
        F.col("line").rlike(_OPENS).alias("opens"), closes.otherwise(-1).alias("closes"), inside.rlike(rf"\A;{_OPENS[2:]}").alias("reopens"),
    )


def _states(lines: pd.DataFrame, closes_later: bool, inside: bool) -> tuple[np.ndarray, bool, bool]:
    """Whether each line of a block continues an open field, whether the block's end does, and if a field open before it closes.

    ``closes_later`` says whether a field open at the end of the block closes further on, ``inside`` whether one is
    open at its start.
    """
    opens, closes, reopens = (lines[c].to_numpy() for c in ("opens", "closes", "reopens"))
    row = np.arange(len(lines))
    settled = np.minimum.accumulate(np.where(closes != 0, row, len(row))[::-1])[::-1]
    closing = np.append(np.append(closes, 1 if closes_later else -1)[settled] > 0, closes_later)
    if_outside, if_inside = opens & closing[1:], (closes == 0) | ((closes == 1) & reopens & closing[1:])
    turns = np.cumsum(if_outside & ~if_inside) % 2 == 1
    known = np.maximum.accumulate(np.where(if_outside == if_inside, row, -1))
    after = np.where(known >= 0, if_outside[known] ^ turns[known], inside) ^ turns
    return np.append(inside, after[:-1]), bool(after[-1]), bool(closing[0])


_CASES = list(product((False, True), (False, True)))


def _block_outcomes(lines: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: for each case of ``_CASES``, records begun, state at the end, and whether an open field closes."""
    lines = lines.sort_values(["seq", "part"])
    outcomes = [_states(lines, *case) for case in _CASES]
    return pd.DataFrame({
        "source_file": lines["source_file"].iloc[:1], "block": lines["block"].iloc[:1],
        "begun": [[int((~o[0]).sum()) for o in outcomes]], "ends_inside": [[o[1] for o in outcomes]], "closing": [[o[2] for o in outcomes]],
    })


def _settled_blocks(blocks: list) -> list[tuple]:
    """Which case holds for every block, and how many records begin before it."""
    settled = []
    for _, in_file in groupby(sorted(blocks, key=lambda b: (b.source_file, b.block)), key=lambda b: b.source_file):
        in_file = list(in_file)
        later = [False]
        for b in reversed(in_file):
            later.append(b.closing[_CASES.index((later[-1], False))])
        inside, begun = False, 0
        for b, closes_later in zip(in_file, reversed(later[:-1])):
            settled.append((b.source_file, b.block, closes_later, inside, begun))
            case = _CASES.index((closes_later, inside))
            inside, begun = b.ends_inside[case], begun + b.begun[case]
    return settled


def _numbered_lines(lines: pd.DataFrame) -> pd.DataFrame:
    """The record of every line of a block, and whether the line is all of it."""
    lines = lines.sort_values(["seq", "part"])
    first = lines.iloc[0]
    inside, ends_inside, _ = _states(lines, bool(first["closes_later"]), bool(first["inside"]))
    out = lines[list(_LINE)].copy()
    out["record_no"] = first["begun"] + np.cumsum(~inside) - 1
    out["whole"] = ~inside & ~np.append(inside[1:], ends_inside)
    return out


def read_delivered_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Files on storage as records ``source_file, file_id, record_no, raw``, to be parsed like logged ones.

    ``file_id`` is the number of the file's ``file_id=`` folder, or that which
    ends its name, or else a hash of its path.  Record 0 is the header, and ``raw`` holds a record's bytes with its
    terminator.  A quote that never closes, or that closes in the middle of a
    field, is an ordinary character.  A task holds one block of a file at most;
    the driver sees one row per block.
    """
    lines = reliable_checkpoint(_file_lines(spark, paths), "file_lines")
    marks = lines.drop("line")
    outcomes = "source_file string, block bigint, begun array<bigint>, ends_inside array<boolean>, closing array<boolean>"
    blocks = _settled_blocks(marks.groupBy("source_file", "block").applyInPandas(_block_outcomes, outcomes).collect())
    settled = spark.createDataFrame(blocks, "source_file string, block bigint, closes_later boolean, inside boolean, begun bigint")
    numbered = marks.join(settled, ["source_file", "block"]).groupBy("source_file", "block").applyInPandas(
        _numbered_lines, "source_file string, block bigint, seq bigint, part int, record_no bigint, whole boolean")
    placed = lines.select(*_LINE, "line").join(reliable_checkpoint(numbered, "numbered_lines"), list(_LINE))
    in_order = F.array_sort(F.collect_list(F.struct(*_LINE[1:], "line")))
    joined = placed.where(~F.col("whole")).groupBy("source_file", "record_no").agg(F.array_join(in_order["line"], "").alias("line"))
    records = placed.where("whole").select("source_file", "record_no", "line").unionByName(joined)
    number = F.coalesce(*(F.regexp_extract("source_file", p, 1).try_cast("bigint") for p in (r"/file_id=([0-9]+)/", r"([0-9]+)\.[^./]*\z")))
    return records.select("source_file", F.coalesce(number, F.xxhash64("source_file")).alias("file_id"), "record_no",
                          F.encode("line", "ISO-8859-1").alias("raw"))


def infer_column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: 'bigint' if every value is an integer, 'double' if a number, else 'string'.

    One aggregate over all rows counts the values that fail each test.
    """
    columns = list(columns or df.columns)
    checks = []
    for c in columns:
        col = F.col(c)
        present = col.isNotNull()
        not_int = F.count_if(present & ~col.rlike(_INTEGER))
        not_num = F.count_if(present & ~col.rlike(_NUMBER))
        checks.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(not_int == 0, F.lit("bigint")).when(not_num == 0, F.lit("double")).otherwise(F.lit("string")).alias("inferred_type"),
            )
        )
    return df.agg(F.array(*checks).alias("_t")).select(F.explode("_t").alias("_t")).select("_t.*")


def apply_column_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types, NULL where a value does not convert."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
