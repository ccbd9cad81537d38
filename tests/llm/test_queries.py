"""The named corpus queries and the pipeline's stages against plain Python on small tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from cellarlake.llm import queries
from cellarlake.llm.mixing import fill_targets

AKIA = "AKIA" + "QWERTYUIOP123456"
WORDS = "the wine was made in a small valley and we have tasted it with some friends this year".split()
# Made up for the test: credentials, copies, and documents with missing parts.
TEXTS = [
    f'password = "abcdEFGH1234" and {AKIA} é {"0a" * 20} end', f"API_KEY:short token=longenough99 {AKIA}X", None, "", "plain text",
    " ".join(WORDS * 5), " ".join(WORDS * 5), " ".join(WORDS * 5 + ["extra"]), "x " * 700, "ab" * 40,
]
SOURCES = ["a", "b", None, "a", "c", "a", "b", "b", "c", "a"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(TEXTS, SOURCES))]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i not in (8, 9)), 0) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _findings(text: str) -> list[tuple[int, int, str]]:
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, end, ("assign", "access", "hex")[kind]) for start, kind, end in sorted(found)]


def test_secrets_are_those_of_the_patterns(spark, folder):
    for row in queries.document_secrets(spark, folder).collect():
        found = _findings(TEXTS[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[2] == k for f in found) for k in ("assign", "access", "hex"))
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_sources_meet_their_targets(spark, folder):
    rows = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    order = ["a", "b", "c", None]
    totals = [sum(n for n, s in zip(sizes, SOURCES) if s == name) for name in order]
    targets = dict(zip(order, fill_targets(totals, [5, 2, 1, 5], sum(sizes), 3)))
    assert len(rows) == len(TEXTS)
    for i, r in rows.items():
        assert (r.size, r.source_size) == (sizes[i], totals[order.index(SOURCES[i])])
        assert r.target == pytest.approx(targets[SOURCES[i]]) and 0 <= r.taken <= 3 * r.size


def test_fingerprints_follow_edits(spark, folder):
    rows = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        following = TEXTS[i - 1 if i else len(TEXTS) - 1] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1


def test_quality_holds_a_fifth_out(spark, folder):
    rows = queries.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_stages_act_on_what_they_get(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: sorted(r.doc_id for r in frame.collect())
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == [0, 1, 2, 4, 5, 8, 9]
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, docs, folder).collect()}
    assert len(hidden) == len(TEXTS) and AKIA not in hidden[0].text and hidden[0].n_chars == len(hidden[0].text) and hidden[5].text == TEXTS[5]
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns and set(ids(kept)) >= {0, 1, 4, 5, 6, 7}
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(range(len(TEXTS)))
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns) and packed.count() > 0
