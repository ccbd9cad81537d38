"""Web archives against a sequential reader and the pages they were written from."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tempfile

import pytest

from cellarlake.llm import warc
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.pieces import read_pieces


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Made up for the test: pages that hold version lines, whole records and record ends.
EMBEDDED = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HTML = ["<p>a</p>", "<p>a</p>", None, "", "WARC/1.1\r\n", f"x{EMBEDDED}{EMBEDDED}", f"{EMBEDDED}", "é" * 300, "WARC/1.", "<p>a</p>",
        f"{EMBEDDED}WARC/1.0\r\nContent-Length: 40\r\n\r\n", "tail\r\n\r\nWARC/1.1", f"x{EMBEDDED}{EMBEDDED}"]


@pytest.fixture()
def small_blocks(spark, monkeypatch):
    def read(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", 301)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        try:
            return reliable_checkpoint(read_pieces(*args))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")

    monkeypatch.setattr(warc, "read_pieces", read)


def test_pages_survive_the_round_trip(spark, small_blocks):
    pages = spark.createDataFrame(
        [(i * 10, f"http://a.example/{i} x" if i else None, h, "other") for i, h in enumerate(HTML)],
        "page_id bigint, url string, html string, payload string").coalesce(1)
    rows = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(rows) == len(HTML)
    first: dict[str, int] = {}
    for i, html in enumerate(HTML):
        payload, row = (html or "").encode(), rows[i * 10]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), _digest(payload))
        response = first.setdefault(html or "", i * 10)
        assert (row.record_type, row.refers_to) == (("response", None) if response == i * 10 else ("revisit", response))


def test_small_equal_pages_are_all_responses(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cellarlake-archives-"), "a")
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (3, None, "abc"), (None, "", "abc")],
                                  "page_id int, url string, html string")
    warc.write_archives(pages, folder, least_bytes=3)
    rows = warc.read_archives(spark, f"{folder}/part-*", payloads=True).collect()
    assert sorted((r.record_id or "", r.record_type, bytes(r.payload)) for r in rows) == [
        ("", "revisit", b""), ("<urn:page:1>", "response", b"ab"), ("<urn:page:2>", "response", b"ab"),
        ("<urn:page:3>", "response", b"abc"), ("<urn:page:3>", "response", b"abc")]


def test_files_follow_the_format(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cellarlake-archives-"), "a")
    pages = spark.createDataFrame(list(enumerate(HTML)), "page_id int, html string").selectExpr("*", "'u' AS url").coalesce(1)
    warc.write_archives(pages, folder)
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    data, ids, offsets = open(os.path.join(folder, name), "rb").read(), [], []
    at = 0
    while at < len(data):
        head = data[at : data.index(b"\r\n\r\n", at)]
        assert head.startswith(b"WARC/1.1\r\n")
        offsets.append(at)
        ids.append(int(re.search(rb"WARC-Record-ID: <urn:page:(\d+)>", head)[1]))
        at += len(head) + 4 + int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert data[at : at + 4] == b"\r\n\r\n"
        at += 4
    assert ids == list(range(len(HTML)))
    assert sorted(r.at for r in warc.read_archives(spark, f"{folder}/part-*").collect()) == offsets


def test_no_pages_and_no_archives(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="cellarlake-archives-"), "a.warc")
    with open(path, "w") as fh:
        fh.write("no archive WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    assert warc.read_archives(spark, path).count() == 0
