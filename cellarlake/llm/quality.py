"""A quality classifier that learns which passages of a document matter.

Attention-based multiple-instance learning: labels are known for whole
documents only, while what makes a document bad may sit in a few passages.
Every passage is encoded, a gated attention network weighs the passages, and
the weighted sum of their encodings is scored.  All weights are learned
together from the document labels.

Passages are described by how their characters follow one another (letters of
either case, digits, spaces, punctuation, other signs) and by how often their
words repeat, so the model works in any language with letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.llm.words import hash_words, slices, utf8_bytes

PASSAGE_WORDS = 64
#: Most labelled documents a model is fitted on, and into how many parts of neighbouring passages, averaged, each is
#: condensed at most; scoring has no such bounds.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 6000, 200
HIDDEN, GATES, EPOCHS, BATCH, RATE, DECAY = 24, 12, 30, 64, 0.01, 1e-4

_KINDS = np.array(
    [0 if b >= 128 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if b == 32
     else 5 if b < 32 else 6 if chr(b) in ".,;:'\"()?-" else 7 for b in range(256)],
    np.int64,
)
FEATURES = 64 + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage in order, and the number of passages of each text (one at least)."""
    data, offsets = utf8_bytes(texts)
    words, at, counts = hash_words(data, offsets)
    nth = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    later = at[(nth > 0) & (nth % PASSAGE_WORDS == 0)]
    per_text = 1 + np.maximum(counts - 1, 0) // PASSAGE_WORDS
    starts = np.sort(np.concatenate([offsets[:-1], later]), kind="stable")
    sizes = np.diff(starts, append=len(data))
    n = len(starts)
    passage = np.repeat(np.arange(n), sizes)
    kinds = _KINDS[data]
    follows = np.ones(max(len(data) - 1, 0), bool)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    follows[inner - 1] = False
    steps = (passage[:-1] * 64 + kinds[:-1] * 8 + kinds[1:])[follows]
    shares = np.bincount(steps, minlength=64 * n).reshape(n, 64) / np.maximum(sizes, 1)[:, None]

    owner = passage[at]
    in_passage = np.maximum(np.bincount(owner, minlength=n), 1)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24))) >> np.uint64(40)
    more = [np.bincount(owner, repeats, n) / in_passage, np.bincount(distinct.astype(np.int64), minlength=n) / in_passage,
            np.minimum(sizes / in_passage, 50) / 10, np.log1p(sizes) / 5]
    return np.column_stack([np.sqrt(shares), *more]), per_text


def _condensed(passages: np.ndarray, most: int = TRAINING_PASSAGES) -> np.ndarray:
    """The passages of a document, neighbours averaged so that ``most`` are left and all of the text counts."""
    edges = np.linspace(0, len(passages), min(len(passages), most) + 1).astype(int)
    return np.add.reduceat(passages, edges[:-1]) / np.diff(edges)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Standardisation and weights; ``score`` takes what :func:`passage_features` returns."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, per_text: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(per_text) - per_text
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        energy = (t * g) @ w["energy"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), per_text))
        a = energy / np.repeat(np.add.reduceat(energy, starts), per_text)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ w["score"] + w["score0"])}

    def score(self, features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        return self.forward(features, per_text)["score"]

    def gradients(self, f: dict[str, np.ndarray], per_text: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the texts of one forward pass."""
        w, starts = self.weights, np.cumsum(per_text) - per_text
        out = (f["score"] - labels) / len(labels)
        dz = np.repeat(out, per_text)[:, None] * w["score"]
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), per_text))
        dt = de[:, None] * w["energy"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["energy"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode0": dh.sum(axis=0), "attend": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "energy": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ out, "score0": out.sum(keepdims=True)}


def fit_model(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit by Adam on the documents' passage features.  Without documents every score is 0.5."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "attend": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "energy": (GATES,), "score": (HIDDEN,), "score0": (1,)}
    weights = {k: random.normal(0, shape[0] ** -0.5, shape) * (k[-1] != "0") for k, shape in shapes.items()}
    if not bags:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights | {"score": np.zeros(HIDDEN)})
    flat = np.concatenate(bags)
    model = QualityModel(flat.mean(axis=0), flat.std(axis=0) + 1e-3, weights)
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(bags))
        for first in range(0, len(order), BATCH):
            chosen = order[first : first + BATCH]
            per_text = np.array([len(bags[i]) for i in chosen])
            done = model.forward(np.concatenate([bags[i] for i in chosen]), per_text)
            step += 1
            for k, gradient in model.gradients(done, per_text, labels[chosen]).items():
                gradient = gradient + DECAY * weights[k]
                m, v = moments[k]
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                rate = RATE * (1 - epoch / EPOCHS) / (1 - 0.9**step)
                weights[k] -= rate * m / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", most_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit a model on at most ``most_documents`` labelled documents, drawn by a hash of their ids.

    Labels are 0 or 1; rows without label or id are ignored, and of an id
    that is labelled twice the higher label counts.
    """
    sample = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("_id")).agg(F.max(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(most_documents)
    )
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column(1)):
                rows = batch.slice(first, stop - first)
                features, per_text = passage_features(rows.column(1))
                ends = np.cumsum(per_text)
                bags = [_condensed(features[end - n : end]).astype(np.float32).tobytes() for end, n in zip(ends, per_text)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(bags, pa.binary())],
                                                 names=["_id", "label", "bag"])

    schema = T.StructType([texts.schema["_id"], texts.schema["label"], T.StructField("bag", T.BinaryType())])
    rows = sorted(texts.select("_id", "text", "label").mapInArrow(encode, schema).collect())
    bags = [np.frombuffer(row["bag"], np.float32).reshape(-1, FEATURES).astype(float) for row in rows]
    return fit_model(bags, np.array([row["label"] for row in rows]))


def score_documents(docs: DataFrame, model: QualityModel, text_column: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, from 0 (bad) to 1 (good), for every row; NULL texts count as empty.

    A column that has this name already is replaced.
    """
    docs = docs.drop(score)
    at = docs.columns.index(text_column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(*passage_features(batch.column(at).slice(first, stop - first)))
                      for first, stop in slices(batch.column(at))]
            if scores:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=schema.names)

    schema = T.StructType([*docs.schema, T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(apply, schema)
