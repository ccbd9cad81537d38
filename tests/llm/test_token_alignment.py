"""Aligned tokens against both tokenizers on whole texts and a comparison of all intervals."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellarlake.llm import token_alignment
from cellarlake.llm.token_alignment import align_tokens, overlaps


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(byte, piece, text):
    """Both tokenizers' (id, start, end) for a whole text, or nothing where bytes are lost."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ids = [byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)]
    parts = [[bytes(names[c] for c in byte.id_to_token(i)) for i in ids[0]],
             [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], []
    return [[(i, e - len(b), e) for i, b, e in zip(own, p, np.cumsum([len(b) for b in p]).tolist())] for own, p in zip(ids, parts)]


def _expected(files, texts):
    byte, piece = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte.encode_special_tokens = True
    tokens = [_tokens(byte, piece, t or "") for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in tokens]
    total, best = Counter(p for own in links for p in own), defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    rows = []
    for (a, b), own in zip(tokens, links):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        side = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
        groups = ";".join(f"{side(a, lo, hi)}|{side(b, lo, hi)}" for lo, hi in zip([0, *ends], ends))
        rows.append((len(a), len(b), len(ends), len(own), sum(total[p] == best[p[1]] for p in own), sum(total[p] for p in own),
                     hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    return rows


TEXTS = ["The cat sat.", "", None, " ", "  two  spaces ", "tab\t and\n\n newline \n ", "naïve café déjà vu", "日本語 の テキスト、 です。", "a▁b", "🙂 👩‍👩‍👧 end",
         "<|endoftext|> <s> </s> <0x41>", "it's the cat's  'quoted' “text” ", "x" * 300, "a  b  c\u0085 d", "The cat sat.", "\x00 \x7f ½", "　",
         "Ελληνικά και русский текст ", "é ﬁ"]


def test_whole_texts_align(spark, files):
    random = np.random.default_rng(3)
    symbols = [" ", " ", "  ", "\n", "\t", "a", "the", "é", "ß", "’", " ", "12", "'s", ".", "漢", "🙂", " ", "Ж", "-"]
    texts = TEXTS + ["".join(random.choice(symbols, random.integers(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, units string")
    rows = align_tokens(docs.repartition(3), *files).collect()
    found = {r.doc_id or 0: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts) and [found[i] for i in range(len(texts))] == _expected(files, texts)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_overlaps_of_random_intervals():
    random = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.append(np.sort(random.choice(np.arange(1, 40), random.integers(0, 12), replace=False)), 40) for _ in "ab")
        starts = [np.append(0, x[:-1]) for x in (a, b)]
        group, row_a, row_b = overlaps(starts[0], a, starts[1], b)
        assert set(zip(row_a, row_b)) == {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
        assert len(set(group)) == len(set(a) & set(b)) and (group[row_a] == group[len(a) + row_b]).all()


def test_chunks_do_not_change_results(files):
    pair = token_alignment.TokenizerPair(*files)
    whole, parts = token_alignment._Chunk(pair), token_alignment._Chunk(pair)
    first = whole.add(pa.array(TEXTS))
    second = [parts.add(pa.array([t], pa.string())) for t in TEXTS]
    assert first["groups_sha256"].to_pylist() == [s["groups_sha256"][0].as_py() for s in second]
    assert whole.linked_pairs()["times"] == parts.linked_pairs()["times"]
