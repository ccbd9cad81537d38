"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every distinct shingle of a document, weighted ``1 + ln(times it occurs)``,
is an event source whose arrivals form a Poisson process seeded by the
shingle alone and sped up by its weight.  Each arrival falls on one of the
sketch's registers, a register keeps the shingle that arrived first, and
generation stops once all registers are taken.  Two documents agree on a
register with the probability Jaccard similarity of their weighted shingles.

Groups of registers form bands; documents that share a band are candidates.
Candidates whose one-bit sketches are far apart are dropped, and the others
are verified on their whole texts.  Not all pairs of a band are compared:
first every member is compared with one document of the band, in large bands
with several in turn, and then only members that are still in different groups
with one another.  Large bands do that in blocks: a block gets each text once and
returns the links that join groups, so neither what is moved nor what comes back
follows the number of pairs.  What is skipped joins documents that are already
in one group, so the groups are those of all candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.llm.words import mix, shingles, slices, utf8_bytes
from cellarlake.operators.graph import connected_components
from cellarlake.operators.relational import join_listed
from cellarlake.session import reliable_checkpoint, temporary_copy

REGISTERS = 256
BAND_ROWS = 8
#: Unequal bits of two one-bit sketches; a pair at similarity 0.8 has 26 on average, with deviation 4.8.
MOST_UNEQUAL_BITS = 45
#: Beyond so many pairs a member, bands are joined by further stars before the rest is compared pair by pair.
MOST_PAIRS_PER_MEMBER = 4
_WORDS = REGISTERS // 64
#: Members from which a band is compared in blocks, and members of a block's side.
LARGE_BAND, BLOCK = 12, 512


def prob_minhash(owner: np.ndarray, keys: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """The ``texts`` x ``REGISTERS`` sketch: in each register the shingle that arrived first.

    ``owner``, ``keys`` and ``times`` are those of :func:`shingles`.  Rows of
    texts without shingles are zero.
    """
    sketch = np.zeros((texts, REGISTERS), np.uint32)
    if not len(keys):
        return sketch
    weights = 1.0 + np.log(times)
    reach = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(np.bincount(owner, weights, texts), 1e-9)
    open_texts = np.bincount(owner, minlength=texts) > 0
    while open_texts.any():
        mine = open_texts[owner]
        first = _first_arrivals(owner[mine], keys[mine], weights[mine], reach, texts)
        done = open_texts & (first != np.iinfo(np.uint64).max).all(axis=1)
        sketch[done] = first[done].astype(np.uint32)
        open_texts &= ~done
        reach = reach * 2
    return sketch


def _first_arrivals(owner, keys, weights, reach, texts) -> np.ndarray:
    """Per register, arrival time (upper half) and shingle (lower half) of the earliest arrival within reach."""
    first = np.full(texts * REGISTERS, np.iinfo(np.uint64).max)
    seeds, names = mix(keys), mix(keys + np.uint64(1)) & np.uint64(0xFFFFFFFF)
    limit, clock = reach[owner] * weights, np.zeros(len(keys))
    active, step, block = np.arange(len(keys)), 1, 1
    while len(active):
        counter = np.arange(step, step + block, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draws = mix(seeds[active, None] + counter)
        gaps = -np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        arrivals = clock[active, None] + np.cumsum(gaps, axis=1)
        inside = arrivals <= limit[active, None]
        which = active[np.nonzero(inside)[0]]
        when = (arrivals[inside] / weights[which]).astype(np.float32).view(np.uint32).astype(np.uint64)
        register = (draws[inside] & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, owner[which] * REGISTERS + register, (when << np.uint64(32)) | names[which])
        clock[active] = arrivals[:, -1]
        active = active[inside[:, -1]]
        step, block = step + block, min(block * 2, 64)
    return first.reshape(texts, REGISTERS)


def _content(texts: pa.Array, owner: np.ndarray, keys: np.ndarray, times: np.ndarray) -> list[bytes]:
    """16 bytes that are equal for texts of equal shingles; texts without words go by their characters."""
    halves = np.zeros((len(texts), 2), np.uint64)
    for half in (0, 1):
        np.add.at(halves[:, half], owner, mix(mix(keys + np.uint64(2 + half)) + times.astype(np.uint64)))
    has_words = np.bincount(owner, minlength=len(texts)) > 0
    data, offsets = utf8_bytes(texts)
    for t in np.flatnonzero(~has_words):
        own = data[offsets[t] : offsets[t + 1]].astype(np.uint64) + np.uint64(1)
        for half in (0, 1):
            halves[t, half] = mix(mix(own + np.uint64(half)) + np.arange(len(own), dtype=np.uint64)).sum()
    return [row.tobytes() for row in halves]


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bands = REGISTERS // BAND_ROWS
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                texts = part.column(1)
                owner, keys, times = shingles(texts, width)
                registers = prob_minhash(owner, keys, times, len(texts))
                has_words = np.bincount(owner, minlength=len(texts)) > 0
                joined = registers.reshape(-1, bands, BAND_ROWS).astype(np.uint64) @ factors
                joined = mix(joined + np.arange(bands, dtype=np.uint64))[has_words]
                ends = np.concatenate([[0], np.cumsum(has_words * bands)]).astype(np.int32)
                bits = np.packbits((registers & 1).astype(np.uint8), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(_content(texts, owner, keys, times), pa.binary())]
                    + [pa.array(np.ascontiguousarray(bits[:, i])) for i in range(_WORDS)]
                    + [pa.ListArray.from_arrays(pa.array(ends), pa.array(joined.reshape(-1).view(np.int64)))],
                    names=["id", "content", *(f"bits{i}" for i in range(_WORDS)), "bands"],
                )

    return sketch


def probability_jaccard(weights_a: np.ndarray, weights_b: np.ndarray) -> float:
    """Probability Jaccard similarity of two weight vectors over the same shingles (0: absent)."""
    pairs, counts = np.unique(np.stack([weights_a, weights_b]), axis=1, return_counts=True)
    a, b = pairs[:, (pairs > 0).all(axis=0)]
    shared = counts[(pairs > 0).all(axis=0)]
    spread = np.maximum(pairs[0] / a[:, None], pairs[1] / b[:, None]) @ counts
    return float((shared / spread).sum())


def _verified(width: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                sides = [shingles(part.column(c), width) for c in (2, 3)]
                tagged = [(o.astype(np.uint64) << np.uint64(50)) | k for o, k, _ in sides]
                both, at_a, at_b = np.intersect1d(*tagged, assume_unique=True, return_indices=True)
                n = part.num_rows
                pair = (both >> np.uint64(50)).astype(np.int64)
                sizes = [np.bincount(o, minlength=n) for o, _, _ in sides]
                shared = np.bincount(pair, minlength=n)
                score = shared / np.maximum(sizes[0] + sizes[1] - shared, 1)
                plain = np.ones(n, bool)
                for o, _, times in sides:
                    plain[o[times > 1]] = False
                starts = [np.searchsorted(o, np.arange(n + 1)) for o, _, _ in sides]
                shared_starts = np.searchsorted(pair, np.arange(n + 1))
                for p in np.flatnonzero(~plain):
                    score[p] = _weighted_score(sides, starts, slice(shared_starts[p], shared_starts[p + 1]), at_a, at_b, p)
                yield part.select([0, 1]).filter(pa.array(score >= threshold))

    return verify


def _weighted_score(sides, starts, shared: slice, at_a: np.ndarray, at_b: np.ndarray, p: int) -> float:
    a, b = (1.0 + np.log(sides[i][2][starts[i][p] : starts[i][p + 1]]) for i in (0, 1))
    in_a, in_b = at_a[shared] - starts[0][p], at_b[shared] - starts[1][p]
    only_b = np.delete(b, in_b)
    other = np.zeros(len(a))
    other[in_a] = b[in_b]
    return probability_jaccard(np.concatenate([a, np.zeros(len(only_b))]), np.concatenate([other, only_b]))


def _block_links(width: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Links between the two sides of a block, none between documents already joined by others."""

    def compare(block: pa.Table) -> pa.Table:
        left, right = (np.flatnonzero(block[side].to_numpy()) for side in ("left", "right"))
        ids = block["id"].combine_chunks()
        group = block["component"].to_numpy().copy()
        bits = np.stack([block[f"bits{i}"].to_numpy() for i in range(_WORDS)], axis=1)
        bands = np.stack(block["bands"].to_numpy())
        texts = block["text"].combine_chunks()
        parts = [(start, *shingles(texts.slice(start, stop - start), width)) for start, stop in slices(texts)]
        owner, keys, times = (np.concatenate(x) for x in ([o + start for start, o, _, _ in parts], [p[2] for p in parts], [p[3] for p in parts]))
        _, keys = np.unique(keys, return_inverse=True)
        sizes, starts = np.bincount(owner, minlength=len(ids)), np.searchsorted(owner, np.arange(len(ids) + 1))
        plain = np.bincount(owner[times > 1], minlength=len(ids)) == 0
        weight, links = np.zeros(len(keys) + 1), []
        for a in left:
            b = right[group[right] != group[a]]
            b = b[np.bitwise_count(bits[b] ^ bits[a]).sum(axis=1) <= MOST_UNEQUAL_BITS]
            b = b[(bands[b] == bands[a]).any(axis=1)]
            own = slice(starts[a], starts[a + 1])
            weight[keys[own]] = 1.0 + np.log(times[own])
            for other in b:
                if group[other] == group[a]:
                    continue
                theirs = slice(starts[other], starts[other + 1])
                shared = weight[keys[theirs]]
                both = np.count_nonzero(shared)
                if plain[a] and plain[other]:
                    score = both / max(sizes[a] + sizes[other] - both, 1)
                else:
                    only_a = np.ones(sizes[a], bool)
                    only_a[np.searchsorted(keys[own], keys[theirs][shared > 0])] = False
                    rest = weight[keys[own]][only_a]
                    score = probability_jaccard(np.concatenate([shared, rest]), np.concatenate([1.0 + np.log(times[theirs]), np.zeros(len(rest))]))
                if score >= threshold:
                    links.append((a, other))
                    group[group == group[other]] = group[a]
            weight[keys[own]] = 0
        rows = np.array(links, np.int64).reshape(-1, 2)
        return pa.table([ids.take(pa.array(rows[:, 0])), ids.take(pa.array(rows[:, 1]))], names=["src", "dst"])

    return compare


def _links_in_blocks(members: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between documents that share a band but not a group.

    Near copies share many bands, so the bands that have the same smallest member are taken together; their
    members are dealt to pairs of parts.
    """
    firsts = members.groupBy("band").agg(F.min("doc.id").alias("first"))
    near = members.join(firsts, "band").groupBy("first", "doc.id").agg(F.min(F.xxhash64("component")).alias("component"))
    near = reliable_checkpoint(near, "near_members")
    sizes = near.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    dealt = near.join(sizes, "first").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "first", "id", "component", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    sides = {"left": F.col("part") == F.col("i"), "right": F.col("part") == F.col("j")}
    full = placed.withColumns(sides).drop("part").join(sketches, "id").join(texts, "id")
    schema = T.StructType([T.StructField(c, texts.schema["id"].dataType) for c in ("src", "dst")])
    return reliable_checkpoint(full.groupBy("first", "i", "j").applyInArrow(_block_links(width, threshold), schema), "similar_pairs")


def _close(left: str, right: str) -> Column:
    unequal = sum(F.bit_count(F.col(f"{left}.bits{i}").bitwiseXOR(F.col(f"{right}.bits{i}"))) for i in range(_WORDS))
    return unequal <= MOST_UNEQUAL_BITS


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of bands that several groups share, with the ``component`` they belong to by ``links``."""
    groups = connected_components(links)
    placed = members.join(groups.withColumnRenamed("node", "_node"), F.col("doc.id") == F.col("_node"), "left").select(
        "band", "doc", F.coalesce("component", "doc.id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
    return reliable_checkpoint(placed.join(split.select("band"), "band"), "band_members")


def _star(members: DataFrame, turn: int) -> DataFrame:
    """Each member paired with one document of its band, another one in every turn, unless they share a group."""
    drawn = F.min_by(F.struct("doc", "component"), F.struct(F.xxhash64("doc.id", F.lit(turn)), "doc.id"))
    leaders = members.groupBy("band").agg(drawn.alias("leader"))
    return (
        members.join(leaders, "band").select("doc", "component", F.col("leader.doc").alias("other"),
                                             F.col("leader.component").alias("other_component"))
        .where((F.col("component") != F.col("other_component")) & _close("doc", "other"))
        .select(F.least("doc.id", "other.id").alias("src"), F.greatest("doc.id", "other.id").alias("dst")).distinct()
    )


def _pairs_across(members: DataFrame) -> int:
    """How many pairs of members of one band are in different groups."""
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.groupBy("band").agg(((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
    return int(pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0])


def _links(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (columns ``src, dst``) whose whole texts are similar enough."""
    pairs = reliable_checkpoint(pairs, "candidate_pairs")
    with_texts = (
        pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("src_text")), "src")
        .join(texts.select(F.col("id").alias("dst"), F.col("text").alias("dst_text")), "dst")
        .select("src", "dst", "src_text", "dst_text")
    )
    schema = T.StructType([with_texts.schema["src"], with_texts.schema["dst"]])
    return reliable_checkpoint(with_texts.mapInArrow(_verified(width, threshold), schema), "similar_pairs")


def _all_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links that give the same groups as all similar pairs of documents that share a band."""
    links = _links(_star(members.withColumn("component", F.col("doc.id")), 0), texts, width, threshold)
    apart = _grouped(members, links)
    turn, before, left = 1, float("inf"), _pairs_across(apart)
    while left > MOST_PAIRS_PER_MEMBER * apart.count() and left < 0.8 * before:
        links = links.unionByName(_links(_star(apart, turn), texts, width, threshold))
        apart = _grouped(members, links)
        turn, before, left = turn + 1, left, _pairs_across(apart)
    sizes = apart.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    small = apart.join(sizes.where(F.col("n") < LARGE_BAND), "band").drop("n")
    others = small.select("band", F.col("doc").alias("other"), F.col("component").alias("other_component"))
    across = (
        small.join(others, "band")
        .where((F.col("component") < F.col("other_component")) & _close("doc", "other"))
        .select(F.least("doc.id", "other.id").alias("src"), F.greatest("doc.id", "other.id").alias("dst"))
        .distinct()
    )
    links = links.unionByName(_links(across, texts, width, threshold))
    large = apart.join(sizes.where(F.col("n") >= LARGE_BAND), "band").drop("n")
    return links.unionByName(_links_in_blocks(large, sketches, texts, width, threshold))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: its id and ``group_id``, the smallest id of its near-duplicate group.

    Two documents are linked when the probability Jaccard similarity of their
    ``width``-word shingles is ``threshold`` or more (0.8 at least); groups
    are the connected components.  Equal texts always share a group, and a
    NULL text counts as empty.  A text of fewer words than ``width`` is one
    shingle.  Rows without an id are left out; an id that comes with several
    texts takes the smallest of their groups.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    schema = T.StructType(
        [texts.schema["id"], T.StructField("content", T.BinaryType())]
        + [T.StructField(f"bits{i}", T.LongType()) for i in range(_WORDS)]
        + [T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    sketches = reliable_checkpoint(texts.mapInArrow(_sketches(width), schema), "sketches")
    bits = [f"bits{i}" for i in range(_WORDS)]

    first = F.min(F.struct("id", *bits, "bands")).alias("first")
    firsts = reliable_checkpoint(sketches.groupBy("content").agg(first), "distinct_contents")
    copies, firsts = firsts.select("content", F.col("first.id").alias("first_id")), firsts.select("first.*")
    banded = firsts.select(F.struct("id", *bits).alias("doc"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = reliable_checkpoint(banded.join(shared, "band").select("band", "doc"), "band_members")
    # Only texts that share a band with others are moved from here on.
    in_bands = reliable_checkpoint(members.select("doc.id").distinct(), "ids_in_bands")
    candidates = join_listed(texts, in_bands, "id", "left_semi")
    with temporary_copy(candidates, "candidate_texts") as candidates:
        groups = connected_components(_all_links(members, firsts, candidates, width, threshold))

    return (
        sketches.select("id", "content")
        .join(copies, "content")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .groupBy(F.col("id").alias(id_column))
        .agg(F.min(F.coalesce("component", "first_id")).alias("group_id"))
    )


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest id.

    Rows without an id stay as they are.  Rows that share an id but not the
    text are documents of their own; of rows that repeat both, one stays.
    """
    identity = F.when(F.col(id_column).isNotNull(), F.struct(id_column, F.xxhash64(text_column)))
    named = docs.withColumn("_identity", identity)
    groups = near_duplicate_groups(named.select("_identity", text_column), "_identity", text_column)
    extra = groups.where(F.col("_identity") != F.col("group_id")).select("_identity")
    kept = join_listed(named, reliable_checkpoint(extra, "duplicates"), "_identity", "left_anti")
    repeated = kept.where("_identity IS NOT NULL").groupBy("_identity").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_identity")
    repeated = reliable_checkpoint(repeated, "repeated_rows")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "_identity", "left_semi").dropDuplicates(["_identity"])
    return kept.join(repeated, "_identity", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
