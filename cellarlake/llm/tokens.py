"""Token ids of whole texts from a word-level BPE file, encoding each distinct word once.

The tokenizer ignores case and never merges across white space, digits or the
border of a word and its punctuation, so a text's ids are those of its pieces,
strung together.  Each task keeps the ids of the pieces it has met, up to a
fixed number, and encodes only new ones; texts are then put together from that
table with NumPy.  Texts are cut only where both neighbours are certain: ASCII
characters and the accented Latin letters.  Anything else stays in one piece
with its neighbours and is left to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from cellarlake.llm.words import utf8_bytes

#: Distinct words whose ids a task keeps; the table starts afresh beyond that.
KEPT_WORDS = 600_000
_SPACE, _DIGIT, _LETTER, _SIGN, _QUOTE, _OTHER = range(6)
_CLASS = np.array(
    [_SPACE if b in (9, 10, 13, 32) else _OTHER if b >= 127 or b < 32 else _DIGIT if chr(b).isdigit()
     else _LETTER if chr(b).isalpha() else _QUOTE if chr(b) == "'" else _SIGN for b in range(256)],
    np.uint8,
)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: The characters by which byte-level vocabularies name the bytes that do not print.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Whether a text may be cut between a byte of the first class and one of the second.
_CUT = np.zeros((6, 6), bool)
_CUT[_SPACE] = _CUT[_DIGIT] = _CUT[:, _DIGIT] = True
_CUT[_SPACE, _SPACE] = _CUT[_DIGIT, _SPACE] = False
_CUT[_LETTER, [_SIGN, _QUOTE]] = _CUT[_SIGN, _LETTER] = True


def _cuts(data: np.ndarray, offsets: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Positions at which texts end or can be cut without changing their ids, from 0 to the end.

    The strings ``whole`` are tokens of their own wherever they stand and are never cut.
    """
    kinds = _CLASS[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC5))
    lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
    lead = lead[(data[lead] != 0xC4) | (data[lead + 1] != 0xB0)]  # a capital I with a dot, whose lower case is two characters
    kinds[lead] = kinds[lead + 1] = _LETTER
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = _CUT.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
    text = data.tobytes() if whole else b""
    for token in whole:
        at = text.find(token)
        while at >= 0:
            cut[at + 1 : at + len(token)] = False
            cut[[at, at + len(token)]] = True
            at = text.find(token, at + len(token))
    cut[offsets] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Encodes Arrow string columns with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)  # row w + 1: end of word w's ids

    def _pieces(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word.  Plain letters go straight to the model, everything else through the whole tokenizer."""
        plain = [w.isalpha() and (w.isascii() or (max(w) < "\u0130" and is_normalized("NFC", w))) for w in words]
        others = self._tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        rest, spell = iter(others), self._tokenizer.model.tokenize
        for word, is_plain in zip(words, plain):
            if is_plain and not word.isascii():
                word = word.lower().encode().decode("latin-1").translate(BYTE_NAMES)
            yield [token.id for token in spell(word)] if is_plain else next(rest).ids

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words (lower case where ASCII) to the table."""
        ids = list(self._pieces(words))
        row, end = len(self._known), self._ends[len(self._known)]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        ends = end + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self._ids = np.concatenate([self._ids[:end], flat])
        self._ends = np.concatenate([self._ends[: row + 1], ends])
        self._known.update(zip(words, range(row, row + len(words))))

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The table row of every word, and where each text's words start."""
        data, offsets = utf8_bytes(texts)
        cuts = _cuts(data, offsets, self._special)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(_LOWER[data])
        ).dictionary_encode()
        distinct = [word.rstrip(" \t\n\r") for word in words.dictionary.to_pylist()]
        if len(self._known) + len(distinct) > KEPT_WORDS:
            self._forget()
        self._learn(list(dict.fromkeys(word for word in distinct if word not in self._known)))
        rows = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        return rows[words.indices.to_numpy()], np.searchsorted(cuts, offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; 0 for NULL and empty texts."""
        rows, starts = self._words(texts)
        before = np.concatenate([[0], np.cumsum(self._ends[rows + 1] - self._ends[rows])])
        return np.diff(before[starts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start (with the end as last entry)."""
        rows, starts = self._words(texts)
        lengths = self._ends[rows + 1] - self._ends[rows]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(before[-1]) + np.repeat(self._ends[rows] - before[:-1], lengths)
        return self._ids[at], before[starts]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The task process's tokenizer for ``path``, with the words it has met so far."""
    return WordTokenizer(path)
