"""Near-duplicate documents, vectors and fingerprints against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlake.llm import minhash
from cellarlake.llm import spot_signatures as spots
from cellarlake.llm.minhash import keep_one_per_group, near_duplicate_groups, probability_jaccard
from cellarlake.llm.vectors import link_vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(words)]


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    found: dict[int, str | None] = {}
    for group in range(12):
        base = _text(group, 150)
        for copy in range(1 + group % 5):
            changed = list(base)
            for at in random.Random(100 * group + copy).sample(range(150), copy):
                changed[at] = f"new{copy}"
            found[10 * group + copy] = " ".join(changed)
    repeated = " ".join(_text(50, 400))
    return found | {200: None, 201: "", 202: "one two", 203: "One, two!", 204: "!!", 205: repeated, 206: repeated}


@pytest.mark.parametrize("large_band", [2, 12])
def test_groups_are_those_of_all_pairs(spark, texts, monkeypatch, large_band):
    monkeypatch.setattr(minhash, "LARGE_BAND", large_band)
    monkeypatch.setattr(minhash, "BLOCK", 3)
    expected = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                x, y = _shingles(texts[a] or ""), _shingles(texts[b] or "")
                alike = len(x & y) >= 0.8 * len(x | y) if x and y else (texts[a] or "") == (texts[b] or "")
                if alike and expected[b] < expected[a]:
                    expected[a], changed = expected[b], True
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert got == expected
    if large_band == 2:
        assert {r.doc_id for r in keep_one_per_group(docs).collect()} == {i for i, first in expected.items() if i == first}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(_text(1, 60))
    rows = [(1, text, 0), (2, text, 0), (2, text, 0), (None, text, 0), (3, "else", 0), (3, "else", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, group_id int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    different = spark.createDataFrame([(5, text, 0), (5, "something else", 0), (4, text, 0)], docs.schema)
    assert sorted((r.doc_id, r.text) for r in keep_one_per_group(different).collect()) == [(4, text), (5, "something else")]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_probability_jaccard_ignores_scale():
    a = np.array([1.0, 2.0, 0.0])
    assert probability_jaccard(a, 3 * a) == pytest.approx(1)
    assert probability_jaccard(np.array([1.0, 1, 0]), np.array([0.0, 1, 1])) == pytest.approx(1 / 3)


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 16))
    near = base[:60] + draw.normal(size=(60, 16)) * 0.25
    vectors = np.concatenate([base, near, base[:5], 2 * base[:5]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = linked.copy()
    for _ in range(10):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    result = link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result}
    expected = {i: (int(linked[i].sum()) - 1, int(reach[i].argmax()), int(reach[i].argmax()) == i) for i in range(len(rows))}
    missing = [i for i in expected if got[i] != expected[i]]
    assert len(missing) <= 0.02 * len(rows)
    assert all(got[i] == (0, i, True) for i, _ in odd)
    short = [(i, v) for i, v in enumerate([[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]], 1000)]
    mixed = link_vectors(spark.createDataFrame(rows[:20] + short, "vec_id bigint, embedding array<float>")).where("vec_id >= 1000")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in mixed.collect()) == [(1000, 1, 1000), (1001, 1, 1000), (1002, 0, 1002)]
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_chains_follow_anchors(spark):
    rows = spark.createDataFrame(
        [("The cat and a dog ran home", "cat DOG ran home!"), ("", None), ("the of", "")], "a string, b string"
    ).select(F.size(spots.spot_signatures(F.col("a"))).alias("n"),
             spots.likeness(spots.spot_signatures(F.col("a")), spots.spot_signatures(F.col("b"))).alias("like")).collect()
    assert [r.n for r in rows] == [2, 0, 0]
    assert [r.like for r in rows] == [0.5, 1.0, 1.0]


def test_chains_cover_texts_without_anchors(spark):
    words, others = _text(7, 100), _text(8, 100)
    changed = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(100)]
    rows = [(" ".join(words), text) for text in [" ".join(words[:3] + others[3:]), *changed]]
    like = spots.likeness(*(spots.spot_signatures(F.col(c)) for c in "ab"))
    got = [r.like for r in spark.createDataFrame(rows, "a string, b string").select(like.alias("like")).collect()]
    assert got[0] < 0.1
    assert all(0.9 < x < 1 for x in got[1:])


def test_similar_signature_sets_match_brute_force(spark):
    draw = random.Random(5)
    common = draw.sample(range(10_000), 60)
    sets = {i: sorted(set(common[: draw.randint(40, 60)]) | set(draw.sample(range(10_000), draw.randint(0, 8)))) for i in range(60)}
    sets[60] = []
    signed = spark.createDataFrame(list(sets.items()), "id int, signatures array<int>")
    got = {(r.id_a, r.id_b) for r in spots.similar_documents(signed).collect()}
    firsts = [i for i in range(60) if sets[i] not in [sets[j] for j in range(i)]]
    expected = {(a, b) for a in firsts for b in firsts
                if a < b and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert got == expected


def test_next_document_crosses_windows(spark, monkeypatch):
    monkeypatch.setattr(spots, "WINDOW_ROWS", 7)
    ids = random.Random(1).sample(range(1000), 50)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    got = {r.doc_id: r.next_text for r in spots.with_next_document(docs, ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert got == {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}
