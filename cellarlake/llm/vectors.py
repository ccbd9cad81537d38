"""Near-duplicate embeddings through product quantisation.

Vectors are assigned to coarse inverted lists, and what a list's centre leaves
unexplained is stored as one code per subspace.  A vector is compared with the
lists near it by table look-ups: its products with all code words are computed
once and added up by the codes of the others.  Each code's rounding error is
known, so pairs that may reach the threshold are never dropped by it; they are
reranked by their exact cosine in double precision.

How many lists are near enough is calibrated when the index is fitted: for
sampled vectors, partners are drawn exactly at the threshold, and the margin
is set so that the given share of such pairs meets in some list.

Equal vectors are compared once.  Lists that grow too long are split into
blocks, and each block returns counts and a spanning forest of its links, so
output does not grow with the number of linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.operators.graph import connected_components
from cellarlake.session import reliable_checkpoint

#: Most vectors the index is fitted on; every vector is indexed.
SAMPLE = 16_384
#: Share of pairs exactly at the threshold that must meet in a list.
RECALL = 0.995
SUBSPACES, CODE_WORDS, MOST_LISTS, BLOCK = 8, 256, 4096, 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _means(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres; centres that lose all points keep their place."""
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class VectorIndex:
    """Coarse centres, code words per subspace, and the margin within which lists are searched."""

    centres: np.ndarray
    words: list[np.ndarray]
    parts: list[np.ndarray]
    margin: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, threshold: float, recall: float = RECALL) -> "VectorIndex":
        random = np.random.default_rng(0)
        unit = _unit(sample)
        centres = _means(unit, int(np.clip(rows**0.5 / 2, 1, MOST_LISTS)), random)
        near = unit @ centres.T
        home = near.argmax(axis=1)
        parts = [p for p in np.array_split(np.arange(unit.shape[1]), SUBSPACES) if len(p)]
        words = [_means((unit - centres[home])[:, part], CODE_WORDS, random) for part in parts]
        aside = random.normal(size=unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        partner = threshold * unit + (1 - threshold**2) ** 0.5 * aside / np.maximum(
            np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        their = partner @ centres.T
        row = np.arange(len(unit))
        missing = np.minimum(near.max(axis=1) - near[row, their.argmax(axis=1)], their.max(axis=1) - their[row, home])
        return cls(centres, words, parts, float(np.quantile(missing, recall)) + 1e-9)

    def near_lists(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products with the centres, and which lists are searched for each vector."""
        products = unit @ self.centres.T
        return products, products >= products.max(axis=1, keepdims=True) - self.margin

    def codes(self, unit: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes and the length of what they leave out."""
        residual = unit - self.centres[home]
        codes, left = np.empty((len(unit), len(self.parts)), np.uint8), np.zeros(len(unit))
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            distance = (words**2).sum(axis=1) - 2 * residual[:, part] @ words.T
            codes[:, i] = distance.argmin(axis=1)
            left += ((residual[:, part] - words[codes[:, i]]) ** 2).sum(axis=1)
        return codes, np.sqrt(left)


def _join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked nodes; ``parent`` points at each group's first node."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def compare_block(queries: pd.DataFrame, members: pd.DataFrame, index: VectorIndex, threshold: float, dtype: str):
    """Links of one block as rows ``id, links, peer``: vectors linked, and one neighbour in the spanning forest."""
    raw = [np.frombuffer(b"".join(f["vector"]), dtype).reshape(len(f), -1).astype(float) for f in (queries, members)]
    unit_q, unit_m = map(_unit, raw)
    ids = np.concatenate([queries["id"].to_numpy(), members["id"].to_numpy()])
    names, node = np.unique(ids, return_inverse=True)
    node_q, node_m = node[: len(queries)], node[len(queries) :]
    copies_q, copies_m = queries["copies"].to_numpy(), members["copies"].to_numpy()
    home = (unit_m @ index.centres.T).argmax(axis=1)
    codes, left = index.codes(unit_m, home)
    links, parent = np.zeros(len(names), np.int64), np.arange(len(names))
    for first in range(0, len(queries), 128):
        q = slice(first, first + 128)
        products, searched = index.near_lists(unit_q[q])
        estimate = products[:, home]
        for i, (part, words) in enumerate(zip(index.parts, index.words)):
            estimate += np.take(unit_q[q][:, part] @ words.T, codes[:, i], axis=1)
        at_q, at_m = np.nonzero(estimate >= threshold - left - 1e-9)
        keep = node_q[first + at_q] != node_m[at_m]
        at_q, at_m = first + at_q[keep], at_m[keep]
        for start in range(0, len(at_q), 1 << 16):
            a, b = at_q[start : start + (1 << 16)], at_m[start : start + (1 << 16)]
            linked = np.einsum("ij,ij->i", unit_q[a], unit_m[b]) >= threshold
            a, b = a[linked], b[linked]
            np.add.at(links, node_q[a], copies_m[b])
            unseen = ~searched[a - first, home[b]]  # the pair does not meet again in the other vector's own list
            np.add.at(links, node_m[b[unseen]], copies_q[a[unseen]])
            _join_groups(parent, node_q[a], node_m[b])
    found = np.flatnonzero((links > 0) | (parent != np.arange(len(names))))
    return pd.DataFrame({"id": names[found], "links": links[found], "peer": names[parent[found]]})


def _usable(vectors: DataFrame, dtype: str) -> DataFrame:
    """``id`` and the vector's bytes, NULL for vectors that cannot be compared."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column(1):
                values = None
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(dtype)
                    norm = np.linalg.norm(values.astype(float))
                    values = values if np.isfinite(norm) and norm > 0 else None
                packed.append(None if values is None else values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vector"])

    schema = T.StructType([vectors.schema["id"], T.StructField("vector", T.BinaryType())])
    return vectors.mapInArrow(pack, schema)


def link_vectors(
    embeddings: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vectors that are their component's smallest.  Vectors that are NULL,
    zero or that hold NULL or non-finite numbers link with nothing, and others
    only with vectors of their own length.  Rows without an id are left out.
    """
    given = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")).where("id IS NOT NULL")
    dtype = "<f4" if isinstance(given.schema["v"].dataType.elementType, T.FloatType) else "<f8"
    vectors = reliable_checkpoint(_usable(given, dtype), "vectors")
    distinct = reliable_checkpoint(
        vectors.where("vector IS NOT NULL").groupBy("vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct_vectors",
    )
    links = distinct.select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("peer")).limit(0)
    # Vectors of different lengths, say of two models, are indexed and compared apart.
    for size, rows in sorted(distinct.groupBy(F.octet_length("vector")).count().collect()):
        alike = distinct.where(F.octet_length("vector") == size)
        sample = alike.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).select("vector").collect()
        fitted = np.frombuffer(b"".join(bytes(r[0]) for r in sample), dtype).reshape(len(sample), -1).astype(float)
        index = VectorIndex.fit(fitted, rows, threshold)
        links = links.unionByName(reliable_checkpoint(_compared(alike, index, threshold, dtype), "vector_links"))
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("peer").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    firsts = (
        distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", F.coalesce("component", "id").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    component = F.coalesce("component", "id")
    return vectors.join(firsts, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )


def _compared(distinct: DataFrame, index: VectorIndex, threshold: float, dtype: str) -> DataFrame:
    """Compare the vectors list by list, long lists in blocks."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype)
                products, searched = index.near_lists(_unit(raw.reshape(batch.num_rows, -1).astype(float)))
                row, lists = np.nonzero(searched)
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["id", "copies", "vector"]).take(pa.array(row)).columns, pa.array(lists.astype(np.int32)),
                     pa.array(products.argmax(axis=1)[row] == lists)],
                    names=["id", "copies", "vector", "list", "at_home"],
                )

    narrow = distinct.select("id", "copies", "vector")
    schema = T.StructType([*narrow.schema, T.StructField("list", T.IntegerType()), T.StructField("at_home", T.BooleanType())])
    assigned = narrow.mapInArrow(assign, schema)
    blocks = reliable_checkpoint(
        assigned.groupBy("list").agg(
            F.ceil(F.count_if("at_home") / BLOCK).cast("int").alias("query_blocks"),
            F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("member_blocks"),
        ).where("query_blocks > 0"),
        "list_blocks",
    )
    placed = assigned.join(blocks, "list")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    drawn = lambda n: F.pmod(F.xxhash64("id", "list"), F.col(n)).cast("int")
    columns = ["list", "id", "copies", "vector"]
    queries = placed.where("at_home").select(
        *columns, F.lit(True).alias("asks"), drawn("query_blocks").alias("q"), spread("member_blocks").alias("m"))
    members = placed.select(
        *columns, F.lit(False).alias("asks"), spread("query_blocks").alias("q"), drawn("member_blocks").alias("m"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return compare_block(block[block["asks"]], block[~block["asks"]], index, threshold, dtype)

    out = T.StructType([T.StructField("id", distinct.schema["id"].dataType), T.StructField("links", T.LongType()),
                        T.StructField("peer", distinct.schema["id"].dataType)])
    return queries.unionByName(members).groupBy("list", "q", "m").applyInPandas(compare, out)
