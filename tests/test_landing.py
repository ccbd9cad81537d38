"""Delivered-file readers against Python's csv module and made-up dialect cases."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile

import duckdb
import numpy as np
import pytest

from cellarlake.schemas import SOURCE_FIELDS
from cellarlake.session import reliable_checkpoint
from cellarlake.sources import delimited
from cellarlake.sources.delimited import infer_column_types, read_delivered_files
from cellarlake.sources.landing import header_bound_records, rejected_records, staged_records
from cellarlake.sources.pieces import read_pieces

from .fixtures import write_delivered_files

TOKENS = {'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA',
          '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'}


def _cp1252(raw: bytes) -> str:
    out = []
    for b in raw:
        try:
            out.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(b))
    return "".join(out)


def _split(text: str) -> list[str]:
    body = text[:-2] if text.endswith("\r\n") else text
    return next(csv.reader(io.StringIO(body, newline=""), delimiter=";", quotechar='"', strict=False), [""])


def _expected(records):
    accepted, rejected, bound = set(), set(), set()
    headers = {}
    for file_id, record_no, raw in sorted(records):
        latin = _split(raw.decode("latin-1"))
        if record_no == 0:
            headers[file_id] = latin
            continue
        fields = _split(_cp1252(raw))
        if len(fields) != 14:
            rejected.add((file_id, record_no, len(fields), "field_count"))
        elif any(len(v) > (50 if n in ("id", "points", "price") else 255) for n, v in zip(SOURCE_FIELDS, fields) if n != "description"):
            rejected.add((file_id, record_no, 14, "too_long"))
        else:
            accepted.add((file_id, record_no, *[None if v == "\\N" else v for v in fields]))
        header = headers[file_id]
        if len(latin) <= len(header):
            padded = latin + [None] * (14 - len(latin))  # every header lists the fields in the same order
            bound.add((file_id, record_no, *[None if v in TOKENS else v for v in padded]))
    return accepted, rejected, bound


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_readers_match_python_csv(spark, data_root, folder):
    path = f"{data_root}/{folder}/landing_records.parquet"
    rows = duckdb.connect().execute(f"SELECT DISTINCT file_id, record_no, raw FROM '{path}'").fetchall()
    accepted, rejected, bound = _expected([(f, r, bytes(raw)) for f, r, raw in rows])
    records = spark.read.parquet(path)
    assert {tuple(r) for r in staged_records(records).collect()} == accepted
    assert {tuple(r) for r in rejected_records(records).collect()} == rejected
    assert {tuple(r) for r in header_bound_records(records).collect()} == bound


# Made up for the test: records covering the dialect's corner cases.
HEADER = ";".join(["ID", *SOURCE_FIELDS[1:]]).encode() + b"\r\n"
DIALECT = [
    b'1;Espa\xf1a;"a;b ""q""";x;90;20;P;R;;T;@t;Title \x92s;V;W\r\n',
    b'2;US;"line one\r\nline two";;91;\\N;P;R;;;;T2;V;W\r\n',
    b"3;US;short;;90;20;P;R;;T;@t;T3;V\r\n",
    b"4;US;long;;90;20;P;R;;T;@t;T4;V;W;extra\r\n",
    b"5;US;ok;;90;20;P;R;;T;@t;" + b"t" * 256 + b";V;W\r\n",
    b"6;US;NA;None;N/A;;P;R;;T;@t;T6;V;W\r\n",
    b"\r\n",
]


def test_dialect_cases(spark):
    rows = [(7, 0, HEADER)] + [(7, i + 1, raw) for i, raw in enumerate(DIALECT)]
    records = spark.createDataFrame(rows, "file_id bigint, record_no bigint, raw binary")
    staged = {r.record_no: r for r in staged_records(records).collect()}
    assert staged[1].country == "España" and staged[1].description == 'a;b "q"' and staged[1].title == "Title ’s"
    assert staged[2].description == "line one\r\nline two" and staged[2].price is None and staged[2].designation == ""
    assert staged[6].description == "NA"
    assert set(staged) == {1, 2, 6}
    rejects = {r.record_no: (r.field_count, r.reason) for r in rejected_records(records).collect()}
    assert rejects == {3: (13, "field_count"), 4: (15, "field_count"), 5: (14, "too_long"), 7: (1, "field_count")}
    bound = {r.record_no: r for r in header_bound_records(records).collect()}
    assert [bound[i].id for i in sorted(bound)] == ["1", "2", "3", "5", "6", None]
    assert bound[1].title == "Title \x92s"
    assert bound[2].price == "\\N"
    assert bound[3].winery is None and bound[3].variety == "V"
    assert 4 not in bound and len(bound[5].title) == 256
    assert (bound[6].description, bound[6].designation, bound[6].points, bound[6].price) == (None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_give_the_logged_records(spark, data_root, folder):
    path = f"{data_root}/{folder}/landing_records.parquet"
    rows = duckdb.connect().execute(f"SELECT DISTINCT file_id, record_no, raw FROM '{path}' ORDER BY ALL").fetchall()
    read = read_delivered_files(spark, write_delivered_files(f"{data_root}/{folder}"))
    assert sorted((r.file_id, r.record_no, bytes(r.raw)) for r in read.collect()) == [(f, n, bytes(raw)) for f, n, raw in rows]


def test_files_of_dialect_cases(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cellarlake-files-"), "wr_20260101_7.csv")
    last = b'8;US;5" of snow;;90;20;P;R;;T;@t;T8;V;W'
    with open(path, "wb") as fh:
        fh.write(HEADER + b"".join(DIALECT) + last)
    records = read_delivered_files(spark, path)
    assert [bytes(r.raw) for r in records.orderBy("record_no").collect()] == [HEADER, *DIALECT, last]
    staged = {r.record_no: r for r in staged_records(records).collect()}
    assert set(staged) == {1, 2, 6, 8} and staged[8].description == '5" of snow' and staged[1].country == "España"
    rejects = {r.record_no: (r.field_count, r.reason) for r in rejected_records(records).collect()}
    assert rejects == {3: (13, "field_count"), 4: (15, "field_count"), 5: (14, "too_long"), 7: (1, "field_count")}
    bound = header_bound_records(records).drop("file_id", "record_no")
    types = {r.column_name: r.inferred_type for r in infer_column_types(bound).collect()}
    assert types["id"] == "bigint" and types["points"] == "bigint" and types["country"] == "string"


def test_missing_file_names_the_path(spark):
    with pytest.raises(FileNotFoundError, match="wr_missing.csv"):
        read_delivered_files(spark, "/nonexistent/folder/wr_missing.csv")


_FIELD = r'(?:"(?:[^"]|"")*+"(?=[;\r\n]|\Z)|[^;\r\n]*+)'
WHOLE_RECORD = re.compile(rf"{_FIELD}(?:;{_FIELD})*+(?:\r?\n|\r|\Z)")


def test_files_cut_anywhere_give_the_same_records(spark, monkeypatch):
    # Made up for the test: random strings of the characters that matter to the dialect.
    random = np.random.default_rng(5)
    symbols = ['"', '"', ";", "\n", "\r\n", "\r", "a", "bc", '""', ';"', '";', '"\n', "\xe9"]
    target = tempfile.mkdtemp(prefix="cellarlake-files-")
    expected = {}
    for i in range(40):
        text = "".join(random.choice(symbols[i % 3 :], random.integers(0, 400)))
        data = (b"\xef\xbb\xbf" if i % 10 == 0 else b"") + text.encode("latin-1")
        with open(os.path.join(target, f"f_{i}.csv"), "wb") as fh:
            fh.write(data)
        found = [r for r in WHOLE_RECORD.findall(data.decode("latin-1")) if r]
        expected |= {(i, n): r.encode("latin-1") for n, r in enumerate(found)}

    def in_small_blocks(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", 53)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        try:
            return reliable_checkpoint(read_pieces(*args))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")

    for read in (in_small_blocks, read_pieces):
        monkeypatch.setattr(delimited, "read_pieces", read)
        rows = delimited.read_delivered_files(spark, f"{target}/*.csv").collect()
        assert len(rows) == len(expected) and {(r.file_id, r.record_no): bytes(r.raw) for r in rows} == expected
