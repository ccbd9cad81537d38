"""Tokens, packing, totals and mixing against direct computation."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarlake.llm.mixing import fill_targets, mix_sources, repeat_documents
from cellarlake.llm.packing import pack_documents, plan_sequences
from cellarlake.llm.token_totals import TokenTotals
from cellarlake.llm.tokens import WordTokenizer

TEXTS = ["The cat's  sat\n\nÉtÉ ΣΑΣ", None, "", " ", "don't 12 ab12 'tis (émile) x×y “quoted”, é, 'S ½ a b rock'n'roll İx",
         "word " * 90, "pure###text&&& 3.14 " * 7]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(path: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_equal_those_of_whole_texts(vocabulary):
    tokenizer = WordTokenizer(vocabulary)
    ids, starts = tokenizer.encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == _ids(vocabulary)
    assert tokenizer.counts(pa.array(TEXTS)).tolist() == [len(x) for x in _ids(vocabulary)]


def test_random_texts_keep_their_ids(vocabulary):
    draw = np.random.default_rng(4)
    parts = ["İ", "i̇", "I", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "|>", "!", " ", "a", "é", "ß", "9", "'s", "\n", "漢", "<", "."]
    texts = ["".join(draw.choice(parts, draw.integers(1, 12))) for _ in range(5000)]
    ids, starts = WordTokenizer(vocabulary).encode(pa.array(texts))
    whole = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [(t, ids[a:b].tolist()) for t, a, b in zip(texts, starts, starts[1:])] == [(t, w.ids) for t, w in zip(texts, whole)]


def test_plan_places_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 30, 257)
    counts[0] = 0
    places = plan_sequences(counts, 256)
    filled: dict[int, list[tuple[int, int]]] = {}
    for i, (length, first, sequence, offset) in enumerate(places):
        following = places[i + 1] if i + 1 < len(places) and places[i + 1][0] == length else (0, counts[length])
        for k in range(following[1] - first):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert sum(map(len, filled.values())) == counts.sum()
    for pieces in filled.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(filled) <= 1.03 * (counts * np.arange(257)).sum() / 256
    assert len(plan_sequences(np.zeros(257, int), 256)) == 0


def test_packed_pieces_restore_the_documents(spark, vocabulary):
    docs = spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    rows = pack_documents(docs, vocabulary, capacity=32, keep_ids=True).collect()
    whole: dict[int | None, list[int]] = {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.length == len(row.ids) and zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32
        assert len(whole.setdefault(row.doc_id, [])) == row.start
        whole[row.doc_id] += row.ids
    assert whole == {i if i != 3 else None: ids + [0] for i, ids in enumerate(_ids(vocabulary))}
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_totals_follow_inserts_revisions_and_deletes(spark, vocabulary, tmp_path):
    schema = "doc_id int, text string, lang string, source string, deleted boolean"
    totals = TokenTotals(spark, str(tmp_path / "totals"), {"v1": vocabulary})
    state = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in totals.totals().collect()}
    assert state() == {}
    first = spark.createDataFrame([(1, "a b", "en", "s", None), (2, "c", None, None, False), (2, "c", None, None, False)], schema)
    assert totals.commit(1, first) and not totals.commit(1, first)
    assert state() == {("s", "en"): (1, 2), (None, None): (1, 1)}
    assert totals.commit(2, spark.createDataFrame([(1, "a b c", "de", "s", False), (2, None, None, None, True), (9, "x", "en", "s", True)], schema))
    assert state() == {("s", "de"): (1, 3)}


def test_targets_are_capped_and_reshared():
    assert fill_targets([100, 100, 1000], [5, 2, 1], 1200, 3) == [300, 300, 600]
    assert fill_targets([10, 0], [1, 1], 10, 3) == [10, 0]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3]) for i in range(900)] + [(None, None, "a"), (5000, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = mix_sources(docs).withColumn("taken", F.col("size") * F.col("passes"))
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("passes").alias("p")).collect():
        assert abs(r.taken - r.target) <= 8 and r.p <= 3
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(5)).withColumn("taken", F.col("size") * F.col("passes")).collect(), key=str)
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    uses = {r.doc_id: r.passes for r in mixed.collect() if r.passes}
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == uses
    assert repeat_documents(docs.limit(0)).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
