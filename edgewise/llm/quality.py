"""Quality scores from random-indexing word vectors and a small neural network.

A token is a run of letters and digits, or a run of other signs; case is folded.
Each token slot owns a sparse random index vector. A token's word vector is the
sum of its own index vector and those of its neighbours over the training texts,
scaled to unit length. A document is the mean of its tokens' vectors, and a
two-layer network turns it into a probability, whose temperature is set on rows
that the network was not trained on.

Defined cases: a null or empty text is the zero vector and gets the network's
answer to it; rows that repeat score alike; with no labelled rows, or one class
only, every text scores the share of label 1 (0.5 without rows).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.learning import FITTED_BYTES, sigmoid
from edgewise.llm.textblocks import mixed, row_bounds, text_chunks, tokens

SLOTS = 1 << 16
DIMENSIONS = 64
INDEX_ENTRIES = 4
NEIGHBOURS = (1, 2)
HIDDEN = 32
EPOCHS = 60


def index_vectors() -> np.ndarray:
    """The fixed sparse index vectors: a few entries of +1 or -1 for every slot."""
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    slots = np.arange(SLOTS)
    for entry in range(INDEX_ENTRIES):
        drawn = mixed((slots * INDEX_ENTRIES + entry + 1).astype(np.uint64))
        np.add.at(vectors, (slots, (drawn >> np.uint64(1)).astype(np.int64) % DIMENSIONS),
                  np.where(drawn & np.uint64(1), 1, -1).astype(np.float32))
    return vectors


def word_vectors(texts: pa.Array) -> np.ndarray:
    """Each slot's own index vector plus those of the neighbours it has in ``texts``."""
    index = index_vectors()
    vectors = index.copy()
    for _, data, offsets in text_chunks(pa.record_batch([texts], ["text"]), limit=FITTED_BYTES):
        hashes, _, _, rows = tokens(data, offsets)
        slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
        for gap in NEIGHBOURS:
            near = rows[gap:] == rows[:-gap]
            left, right = slots[:-gap][near], slots[gap:][near]
            for own, other in ((left, right), (right, left)):
                pairs, times = np.unique(own * SLOTS + other, return_counts=True)
                own, bounds = np.unique(pairs // SLOTS, return_index=True)
                if len(own):
                    vectors[own] += np.add.reduceat(index[pairs % SLOTS] * times[:, None].astype(np.float32), bounds)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    parts = [np.zeros((0, DIMENSIONS), np.float32)]
    for _, data, offsets in text_chunks(pa.record_batch([texts], ["text"]), limit=1 << 20):
        hashes, _, _, rows = tokens(data, offsets)
        means = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
        bounds = row_bounds(rows, len(means))
        counts = np.diff(bounds)
        filled = counts > 0
        if filled.any():
            slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
            means[filled] = np.add.reduceat(vectors[slots], bounds[:-1][filled]) / counts[filled, None]
        parts.append(means)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Word vectors, network weights and the temperature of its answers."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    share: float
    constant: bool = False

    def logits(self, documents: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((documents - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.constant:
            return np.full(len(texts), self.share)
        return sigmoid(self.logits(pooled(self.vectors, texts)) / self.temperature).astype(np.float64)


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """A hidden layer of rectified units and one logistic output, trained by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = (sigmoid(hidden @ w2 + b2[0]) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            gradients = [x[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit word vectors and network on four fifths of the rows and the temperature on the rest."""
    share = float(labels.mean()) if len(labels) else 0.5
    held = np.arange(len(labels)) % 5 == 4
    if len(np.unique(labels[~held])) < 2:
        return QualityModel(np.zeros((0, 0)), np.zeros(0), np.zeros(0), [], 1.0, share, constant=True)
    vectors = word_vectors(texts.filter(pa.array(~held)))
    x = pooled(vectors, texts)
    centre, scale = x[~held].mean(0), x[~held].std(0) + 1e-4
    layers = fit_network((x[~held] - centre) / scale, labels[~held].astype(float))
    model = QualityModel(vectors.astype(np.float32), centre, scale, layers, 1.0, share)
    if held.any():
        logits, wanted = model.logits(x[held]), labels[held]
        grid = np.geomspace(0.25, 8, 41)
        losses = [-np.log(np.where(wanted == 1, p, 1 - p) + 1e-9).mean() for p in (sigmoid(logits / t) for t in grid)]
        model.temperature = float(grid[int(np.argmin(losses))])
    return model


def quality_score(text: str | Column, model: QualityModel, spark: SparkSession) -> Column:
    """The probability, between 0 and 1, that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return score(text)
