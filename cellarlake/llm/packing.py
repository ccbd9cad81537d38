"""Packing tokenised documents into sequences of fixed capacity.

Documents are tokenised once; only those longer than the capacity are cut.
What decides the packing is the number of pieces of each length, a table that
has as many rows as the capacity however many documents there are.  From it
the driver plans runs of equal sequences by linear grouping:

1. large lengths are split into groups of equal cardinality and rounded up to
   the largest length of their group;
2. the few rounded sizes are combined into configurations, each filling a
   sequence as well as the sizes that are left allow;
3. the pieces of a group replace its rounded size, which leaves some room;
4. small pieces fill the tightest room that takes them.

Pieces are then numbered within their length, and each looks up its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.llm.tokens import word_tokenizer
from cellarlake.llm.words import slices
from cellarlake.session import reliable_checkpoint

#: Number of groups of large lengths; pieces above this share of the capacity are large.
GROUPS, LARGE_SHARE = 256, 1 / 4


class _Run:
    """``n`` equal sequences: their free room and, per place in them, the length and first number of its pieces."""

    def __init__(self, n: int, room: int, places: list[tuple[int, int]]):
        self.n, self.room, self.places = n, room, places

    def split(self, n: int) -> "_Run":
        """Cut off the first ``n`` sequences."""
        head = _Run(n, self.room, list(self.places))
        self.n -= n
        self.places = [(length, first + n) for length, first in self.places]
        return head

    def add(self, length: int, first: int, each: int) -> None:
        self.places += [(length, first + k * self.n) for k in range(each)]
        self.room -= each * length


def _best_configuration(sizes: np.ndarray, left: np.ndarray, largest: int, capacity: int) -> dict[int, int]:
    """Numbers of the groups' sizes that fill a sequence best, beside one of the ``largest`` group."""
    room = capacity - int(sizes[largest])
    reached: dict[int, dict[int, int]] = {0: {}}
    for group in range(largest, len(sizes)):
        size, spare = int(sizes[group]), int(left[group]) - (group == largest)
        for filled, used in list(reached.items()):
            for times in range(1, min(spare, (room - filled) // size) + 1):
                reached.setdefault(filled + times * size, used | {group: times})
        if room in reached:
            break
    best = dict(reached[max(reached)])
    best[largest] = best.get(largest, 0) + 1
    return best


def _large_runs(counts: np.ndarray, least: int, capacity: int) -> Iterator[_Run]:
    lengths = np.arange(capacity - 1, least - 1, -1)
    ends = np.cumsum(counts[lengths])
    if not len(ends) or not ends[-1]:
        return
    share = -(-int(ends[-1]) // GROUPS)
    groups: list[list[list[int]]] = []  # per group: segments of [length, first number, count]
    room = 0
    for length in lengths[counts[lengths] > 0]:
        first, count = 0, int(counts[length])
        while count:
            if not room:
                groups.append([])
                room = share
            taken = min(room, count)
            groups[-1].append([int(length), first, taken])
            first, count, room = first + taken, count - taken, room - taken
    sizes = np.array([group[0][0] for group in groups])
    left = np.array([sum(s[2] for s in group) for group in groups])
    for largest in range(len(groups)):
        while left[largest]:
            chosen = _best_configuration(sizes, left, largest, capacity)
            n = min(int(left[g]) // times for g, times in chosen.items())
            for g, times in chosen.items():
                left[g] -= n * times
            while n:
                step = max(1, min(n, *(groups[g][0][2] // times for g, times in chosen.items())))
                run = _Run(step, capacity, [])
                for g, times in chosen.items():
                    for _ in range(times):
                        segment = groups[g][0]
                        run.add(segment[0], segment[1], 1)
                        segment[1] += step
                        segment[2] -= step
                        if not segment[2]:
                            groups[g].pop(0)
                n -= step
                yield run


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for all pieces, given the number of pieces of each length from 0 to ``capacity``.

    Rows are ``length, first number, first sequence, offset``, ordered by
    length and number: the piece of that length with number ``first + i``, up
    to the next row, goes to sequence ``first sequence + i`` at ``offset``.
    """
    least = max(1, int(capacity * LARGE_SHARE))
    rooms: dict[int, list[_Run]] = defaultdict(list)
    closed = [_Run(int(counts[capacity]), 0, [(capacity, 0)])]
    for run in _large_runs(counts, least, capacity):
        rooms[run.room].append(run)
    for length in range(least - 1, 0, -1):
        first, count = 0, int(counts[length])
        for room in range(length, capacity + 1):
            waiting = rooms.pop(room, []) if count else []
            while waiting and count:
                run = waiting.pop()
                each = min(room // length, count)
                if run.n > count // each:
                    waiting.append(run)
                    run = run.split(count // each)
                run.add(length, first, each)
                first, count = first + each * run.n, count - each * run.n
                rooms[run.room].append(run)
            rooms[room] += waiting
        each = capacity // length
        for n, size in ((count // each, each), (1, count % each)):
            if n and size:
                run = _Run(n, capacity, [])
                run.add(length, first, size)
                first += n * size
                rooms[run.room].append(run)
    places, sequence = [], 0
    for run in closed + [run for runs in rooms.values() for run in runs]:
        offset = 0
        for length, first in run.places if run.n else ():
            places.append((length, first, sequence, offset))
            offset += length
        sequence += run.n
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def _piece_schema(id_field: T.StructField, keep_ids: bool) -> T.StructType:
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
              ("ids_crc32", T.LongType()), ("_part", T.IntegerType()), ("_number", T.LongType())]
    fields += [("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []
    return T.StructType([id_field, *(T.StructField(name, kind) for name, kind in fields)])


def tokenised_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_column: str, text_column: str, keep_ids: bool
) -> DataFrame:
    """The documents' ids with ``end_id`` behind them, cut to ``capacity``, numbered by length within each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, stop in slices(batch.column(1), 4 << 20, 4096):
                rows = batch.slice(first, stop - first)
                ids, starts = tokenizer.encode(rows.column(1))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                at, raw = starts[doc] + start, memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                ordered, number = length[order], np.empty_like(length)
                number[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
                seen += np.bincount(length, minlength=capacity + 1)
                columns = [rows.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(doc), part, np.int32)),
                           pa.array(number)]
                if keep_ids:
                    ends = np.append(at, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    narrow = docs.select(id_column, text_column)
    schema = _piece_schema(narrow.schema[0], keep_ids)
    return narrow.mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``, and ``ids`` if asked for.

    Every row of ``docs`` is packed on its own, also where ids repeat or are
    NULL; a NULL or empty text is the end id alone.  ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit integers.  Pieces lie in their
    sequence without gaps from offset 0.
    """
    pieces = reliable_checkpoint(
        tokenised_pieces(docs, tokenizer_file, capacity, end_id, id_column, text_column, keep_ids), "pieces"
    )
    by_part = reliable_checkpoint(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = plan_sequences(counts, capacity)
    keys = places[:, 0] * (1 << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            row = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
            sequence = places[row, 2] + number - places[row, 1]
            kept = batch.select([c for c in batch.schema.names if c != "_number"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(places[row, 3]))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = by_part.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = pieces.join(starts, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    columns = [c for c in pieces.columns if c not in ("_part", "_number")]
    numbered = numbered.select(*columns, "_number")
    schema = T.StructType([f for f in numbered.schema if f.name != "_number"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema)
