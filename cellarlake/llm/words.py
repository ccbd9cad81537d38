"""Words and shingles of Arrow text columns as flat NumPy arrays.

A word is a run of ASCII letters and digits and of any characters outside
ASCII, compared in lower case; everything else separates words.  Texts are
handled in slices of bounded size, so memory does not follow the batch; a
text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.where(_IS_WORD, _RANDOM.integers(1, 2**64, 256, dtype=np.uint64), np.uint64(0))
_PLACES = 1 << 12
_PLACE_CODES = _RANDOM.integers(1, 2**64, _PLACES, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 512) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``max_rows`` texts and, beyond one text, ``max_bytes``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
        stop = min(max(stop, start + 1), start + max_rows, len(ends))
        yield start, stop
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (with the end as last entry)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in reading order, its first byte, and the number of words of each text."""
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(at, offsets))
    if not len(at):
        return np.empty(0, np.uint64), at, counts
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    codes = _BYTE_CODES[data[at[0] :]] * _PLACE_CODES[place & (_PLACES - 1)]
    return mix(np.add.reduceat(codes, at - at[0])), at, counts


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: text number, 50-bit hash and times it occurs.

    A text of fewer than ``width`` words has one shingle of all its words; one
    without words has none.  Rows are ordered by text and hash.  A slice may
    hold 16,384 texts at most.
    """
    words, _, counts = hash_words(*utf8_bytes(pc.utf8_lower(texts)))
    ends = np.cumsum(counts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = words * factors[0]
    for i in range(1, width):
        sums[:-i] += words[i:] * factors[i]
    room = np.repeat(ends, counts) - np.arange(len(words))
    keep = room >= width
    for t in np.flatnonzero((counts > 0) & (counts < width)):
        first = ends[t] - counts[t]
        keep[first] = True
        sums[first] = (words[first : first + counts[t]] * factors[: counts[t]]).sum()
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[keep]
    keys = np.sort((owner << np.uint64(50)) | (mix(sums[keep]) >> np.uint64(14)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    times = np.diff(new, append=len(keys))
    keys = keys[new]
    return (keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1), times
