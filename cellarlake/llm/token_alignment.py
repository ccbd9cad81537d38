"""Aligning the tokens that two tokenizers cut from the same texts.

Tokens of both sides are intervals of bytes.  Sorted by start, with a running
maximum of their ends, they fall into groups: a new one begins where a token
starts at or beyond all ends so far, which is where both tokenizers cut.  Within a group the
tokens that share bytes are linked.

No token of either side reaches from a character into white space behind it,
so texts are cut there into units, and each task tokenizes and aligns a unit
once, however often it occurs.  A chunk of texts stores its units' numbers and
counts its linked pairs of token ids; only those counts are added up over the
corpus, and what a chunk needs of the sums comes back to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.llm.tokens import BYTE_NAMES
from cellarlake.llm.words import slices, utf8_bytes
from cellarlake.session import reliable_checkpoint

#: A chunk of texts ends beyond so many units or so many linked tokens in its distinct units.
CHUNK_UNITS, CHUNK_LINKS = 8_000_000, 1_500_000
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray):
    """Group intervals that overlap directly or through others, and link those that do directly.

    Both sides are ordered and do not overlap among themselves.  Returns the group of every interval, ``a`` before
    ``b``, and the rows of the linked intervals of each side.
    """
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.append(0, starts[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    first = np.searchsorted(ends_b, starts_a, side="right")
    linked = np.searchsorted(starts_b, ends_a, side="left") - first
    row_a = np.repeat(np.arange(len(starts_a)), linked)
    row_b = np.arange(linked.sum()) + np.repeat(first - np.cumsum(linked) + linked, linked)
    return group, row_a, row_b


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.int64, sizes.sum()), sizes


class TokenizerPair:
    """A byte-level BPE file and a SentencePiece model, with the bytes behind each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self._a.encode_special_tokens = True
        bytes_of = {chr(BYTE_NAMES.get(b, b)): b for b in range(256)}
        self._bytes_a = {i: bytes(bytes_of.get(c, 0) for c in token) for token, i in self._a.get_vocab().items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._space = [self._b.piece_to_id("▁")]

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of both tokenizers for units that start with a space, none where either loses bytes, and which lose none."""
        ids_a = [e.ids for e in self._a.encode_batch_fast(units, add_special_tokens=False)]
        # The model puts a space in front of whatever is not empty.
        ids_b = [ids or self._space for ids in self._b.encode([u[1:] for u in units], num_threads=1)]
        same = [b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b)) == u.encode()
                for u, a, b in zip(units, ids_a, ids_b)]
        return [a if s else [] for a, s in zip(ids_a, same)], [b if s else [] for b, s in zip(ids_b, same)], same

    def align(self, units: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
        """For each unit: its counts, its groups as text, and the linked id pairs of all units in order."""
        ids_a, ids_b, same = self.encode(units)
        (flat_a, sizes_a), (flat_b, sizes_b) = _flat(ids_a), _flat(ids_b)
        length = [np.fromiter((len(table[i]) for i in flat.tolist()), np.int64, len(flat))
                  for flat, table in ((flat_a, self._bytes_a), (flat_b, self._bytes_b))]
        ends = [np.cumsum(x) for x in length]
        group, row_a, row_b = overlaps(ends[0] - length[0], ends[0], ends[1] - length[1], ends[1])
        unit = np.repeat(np.tile(np.arange(len(units)), 2), np.concatenate([sizes_a, sizes_b]))
        side = np.repeat([0, 1], [len(flat_a), len(flat_b)])
        order = np.lexsort((side, group))
        u, g, s = unit[order], group[order], side[order]
        opens = np.append(True, g[1:] != g[:-1])[: len(g)]
        first = np.append(True, u[1:] != u[:-1])[: len(g)]
        mark = np.where(first, 0, np.where(opens, 1, np.where(s != np.append(0, s[:-1])[: len(g)], 2, 3)))
        words = [("", ";", "|", ",")[m] + str(i) for m, i in zip(mark.tolist(), np.concatenate([flat_a, flat_b])[order].tolist())]
        at = np.searchsorted(u, np.arange(len(units) + 1)).tolist()
        count = lambda rows: np.bincount(rows, minlength=len(units))
        counts = {"n_a": sizes_a, "n_b": sizes_b, "n_groups": count(u[opens]), "n_links": count(unit[row_a]), "same": np.array(same, np.int64)}
        return counts, ["".join(words[a:b]) for a, b in zip(at, at[1:])], (flat_a[row_a] << 32) | flat_b[row_b]


@lru_cache(maxsize=1)
def _tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts, a space put before each text, and where each text's units start.

    A text is cut before a space that follows a visible ASCII character or a letter of two bytes.
    """
    data, offsets = utf8_bytes(pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), ""))
    visible = (data > 32) & (data < 127)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = visible[:-1] & (data[1:] == 32)
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data.tobytes()))
    return units, np.searchsorted(cuts, offsets)


class _Chunk:
    """The distinct units of a run of texts, how often each occurs, and what aligning them gave."""

    def __init__(self, pair: TokenizerPair):
        self._pair, self._known, self._groups, self.units = pair, {}, [], 0
        self._counts = {name: np.zeros(0, np.int64) for name in (*_COUNTS, "same")}
        self._times, self._links, self.links = np.zeros(0, np.int64), [], 0

    def add(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Counts, digest of the groups and unit numbers of each text."""
        units, starts = _units(texts)
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [u for u in distinct if u not in self._known]:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            counts, groups, links = self._pair.align(new)
            self._counts = {name: np.append(old, counts[name]) for name, old in self._counts.items()}
            self._groups += groups
            self._links.append(links)
            self.links += len(links)
        number = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        total = {name: np.diff(np.append(0, np.cumsum(values[number]))[starts]) for name, values in self._counts.items()}
        filled = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
        whole = filled & (total["same"] == np.diff(starts))
        own = [number[a:b] if w else number[:0] for a, b, w in zip(starts, starts[1:], whole)]
        self._times = np.append(self._times, np.zeros(len(self._known) - len(self._times), np.int64))
        self._times += np.bincount(np.concatenate(own), minlength=len(self._known))
        self.units += len(number)
        digest = [hashlib.sha256(";".join(map(self._groups.__getitem__, n.tolist())).encode()).hexdigest() if w else ""
                  for n, w in zip(own, whole)]
        counts = {name: pa.array(np.where(whole, total[name], 0)) for name in _COUNTS}
        units = pa.array([n.astype(np.int32).tobytes() for n in own], pa.binary())
        return counts | {"groups_sha256": pa.array(digest), "units": units}

    def linked_pairs(self) -> dict[str, pa.Array]:
        """One row: distinct linked pairs, how often each is linked, and the number and places in it of each unit's links."""
        pairs, place = np.unique(np.concatenate([*self._links, np.zeros(0, np.int64)]), return_inverse=True)
        times, sizes = np.zeros(len(pairs), np.int64), self._counts["n_links"]
        np.add.at(times, place, np.repeat(self._times, sizes))
        return {"pairs": pa.array([pairs], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64())),
                "places": pa.array([place.astype(np.int32).tobytes()]), "sizes": pa.array([sizes.astype(np.int32).tobytes()])}


def _aligned_chunks(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per text, and after each chunk's texts one with its linked pairs (``pairs`` is NULL in the others)."""
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("id", texts.schema["id"].dataType),
        *(T.StructField(name, T.LongType()) for name in _COUNTS), T.StructField("groups_sha256", T.StringType()),
        T.StructField("units", T.BinaryType()), T.StructField("pairs", longs), T.StructField("times", longs),
        T.StructField("places", T.BinaryType()), T.StructField("sizes", T.BinaryType()),
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _tokenizer_pair(byte_file, piece_file), TaskContext.get().partitionId() << 32
        chunk, arrow = _Chunk(pair), None

        def rows(n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            columns["chunk"] = pa.array(np.full(n, number))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in arrow], schema=arrow)

        for batch in batches:
            arrow = pa.schema([
                ("chunk", pa.int64()), ("id", batch.column(0).type), *((n, pa.int64()) for n in _COUNTS), ("groups_sha256", pa.string()),
                ("units", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
                ("places", pa.binary()), ("sizes", pa.binary())])
            for start, stop in slices(batch.column(1), 4 << 20, 4096):
                part = batch.slice(start, stop - start)
                yield rows(len(part), {"id": part.column(0), **chunk.add(part.column(1))})
                if chunk.units > CHUNK_UNITS or chunk.links > CHUNK_LINKS:
                    yield rows(1, chunk.linked_pairs())
                    chunk, number = _Chunk(pair), number + 1
        if chunk.units:
            yield rows(1, chunk.linked_pairs())

    return texts.mapInArrow(align, schema)


def _weighed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add to each text of a chunk how many of its links are the best of their ``b`` token, and the sum of all links' counts."""
    is_text = pc.is_null(texts["places"])
    units, ids = texts.filter(pc.invert(is_text)), texts.filter(is_text)
    place, sizes = (np.frombuffer(units[name][0].as_py(), np.int32) for name in ("places", "sizes"))
    order = np.argsort(pairs["place"].to_numpy())
    owner, n = np.repeat(np.arange(len(sizes)), sizes), ids["units"].to_pylist()
    numbers = np.frombuffer(b"".join(n), np.int32)
    ends = np.cumsum([0] + [len(x) // 4 for x in n])
    sums = []
    for name in ("best", "total"):
        of_unit = np.zeros(len(sizes), np.int64)
        np.add.at(of_unit, owner, pairs[name].to_numpy()[order].astype(np.int64)[place])
        sums.append(pa.array(np.diff(np.append(0, np.cumsum(of_unit[numbers]))[ends])))
    columns = ["id", *_COUNTS]
    return pa.table([*(ids[c] for c in columns), *sums, ids["groups_sha256"]], names=[*columns, "n_best", "count_sum", "groups_sha256"])


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual its linked pairs are in the corpus.

    ``a`` tokens come from the byte-level BPE in ``byte_file``, ``b`` tokens
    from the SentencePiece model in ``piece_file``, both for the text with a
    space before it.  Per text: ``n_a`` and ``n_b`` tokens, ``n_groups`` and
    ``n_links``, ``n_best`` links whose id pair is the commonest of its ``b``
    id, ``count_sum``, the sum over its links of how many links of the corpus
    have the same id pair, and a digest of the groups written like
    ``a1,a2|b1;a3|b2,b3``.  Texts that are NULL or empty, or that either
    tokenizer does not give back byte for byte, have zeros and an empty digest.
    Rows that repeat an id, or have none, each have a row of their own.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    chunks = reliable_checkpoint(_aligned_chunks(texts, byte_file, piece_file), "aligned_texts")
    entries = chunks.where("pairs IS NOT NULL").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "entry")).select("chunk", "place", "entry.*")
    of_b = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(2**32 - 1)))
    totals = entries.groupBy("pairs").agg(F.sum("times").alias("total")).select(
        "pairs", "total", (F.col("total") == F.max("total").over(of_b)).alias("best"))
    known = entries.join(totals, "pairs").select(F.col("chunk").alias("of"), "place", "total", "best")
    schema = T.StructType([texts.schema["id"], *(T.StructField(n, T.LongType()) for n in (*_COUNTS, "n_best", "count_sum")),
                           T.StructField("groups_sha256", T.StringType())])
    aligned = chunks.drop("pairs", "times").groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(_weighed, schema)
    return aligned.withColumnRenamed("id", id_column)
