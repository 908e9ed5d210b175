"""Toxic spans and scores from a linear-chain conditional random field.

Only whole documents are labelled, so the token labels come first: among the
tokens that toxic texts hold and clean texts do not, those that explain the most
toxic texts are picked one after another, and their occurrences in toxic texts
are the toxic tokens. The field then learns from each token and its two
neighbours, and from the step between states. Forward-backward gives every token
its marginal probability; a document's score is a logistic function of the
highest marginal and of the sum of all, and runs of likely tokens are its
offending spans.

Defined cases: a null or empty text has no spans and the score of a text without
toxic tokens; rows that repeat score alike; without labelled rows of both kinds
every text scores the share of label 1 (0.5 without rows) and has no spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.learning import sigmoid
from edgewise.llm.textblocks import mixed, row_bounds, text_chunks, tokens

SLOTS = 1 << 18
EPOCHS = 40
DAMPING = 25.0  # keeps features with little evidence, such as the neighbours of clean tokens, near zero
FEATURE_VALUES = np.array([1.0, 0.25, 0.25])  # the token itself counts most, so that it is known in new company
TAGGED = 0.5
ODDS_LIMIT = 1e12


def feature_slots(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Weight slots of each token's features: itself, the token before and the token after."""
    own = hashes | np.uint64(1)
    before, after = np.full_like(own, 2), np.full_like(own, 4)
    same = rows[1:] == rows[:-1]
    before[1:][same] = mixed(own[:-1][same])
    after[:-1][same] = mixed(mixed(own[1:][same]))
    return (np.stack([own, before, after]) >> np.uint64(7)).astype(np.int64) % SLOTS


def marginals(emission: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state, and its marginal probability.

    ``emission`` holds each token's factor for the toxic state, ``step`` the factors
    of the steps clean-toxic, toxic-clean and toxic-toxic (clean-clean is 1). All
    texts of a chunk advance together, the longest first, so that those still
    running are always the leading ones.
    """
    enter, leave, stay = step
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    first, last = bounds[:-1][order], bounds[1:][order] - 1
    running = len(order) - np.searchsorted(np.sort(length), np.arange(1, length.max(initial=0) + 1))
    forward, backward = np.empty_like(emission), np.ones_like(emission)
    odds = np.full(len(order), enter)
    for t, n in enumerate(running):
        at = first[:n] + t
        if t:
            odds = (enter + stay * odds[:n]) / (1 + leave * odds[:n])
        odds = np.minimum(odds[:n] * emission[at], ODDS_LIMIT)
        forward[at] = odds
    odds = np.ones(len(order))
    for t, n in enumerate(running[1:], 1):
        at = last[:n] - t
        ahead = emission[at + 1] * odds[:n]
        odds = (leave + stay * ahead) / (1 + enter * ahead)
        backward[at] = odds
    both = forward * backward
    return forward, backward, both / (1 + both)


def toxic_types(hashes: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Token hashes that mark toxic texts: each explains texts that those before it left unexplained."""
    types, place = np.unique(hashes, return_inverse=True)
    pairs = np.unique(rows * len(types) + place)
    text, kind = pairs // len(types), pairs % len(types)
    clean = np.bincount(kind[~toxic[text]], minlength=len(types))
    left, found = toxic.copy(), []
    least = max(3, int(0.01 * toxic.sum()))
    while left.any():
        held = np.bincount(kind[left[text]], minlength=len(types))
        gain = np.where(clean * 10 <= held, held, 0)
        best = int(np.argmax(gain))
        if gain[best] < least:
            break
        found.append(types[best])
        left[text[kind == best]] = False
    return np.array(found, np.uint64)


@dataclass
class ToxicityModel:
    """Feature weights, step factors and the logistic weights of the document score."""

    weights: np.ndarray
    step: np.ndarray
    scoring: np.ndarray
    share: float
    constant: bool = False

    def emission(self, slots: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(FEATURE_VALUES @ self.weights[slots] + self.weights[-1], -20, 20))


def document_features(marginal: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text: one, the log odds of its likeliest token, and the log of the expected toxic tokens."""
    highest, expected = np.full(len(bounds) - 1, 1e-6), np.full(len(bounds) - 1, 1e-6)
    filled = np.diff(bounds) > 0
    if filled.any():
        highest[filled] = np.maximum.reduceat(marginal, bounds[:-1][filled])
        expected[filled] += np.add.reduceat(marginal, bounds[:-1][filled])
    highest = np.clip(highest, 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(highest)), np.log(highest / (1 - highest)), np.log(expected)], 1)


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Label tokens, fit the field by gradient steps on its likelihood, then fit the document score."""
    share = float(labels.mean()) if len(labels) else 0.5
    empty = ToxicityModel(np.zeros(SLOTS + 1), np.ones(3), np.zeros(3), share, constant=True)
    if len(np.unique(labels)) < 2:
        return empty
    parts, base = [], 0
    for chunk, data, offsets in text_chunks(pa.record_batch([texts], ["text"])):
        hashes, _, _, rows = tokens(data, offsets)
        parts.append((hashes, rows + base))
        base += chunk.num_rows
    hashes, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
    toxic = labels == 1
    wanted = np.isin(hashes, toxic_types(hashes, rows, toxic)) & toxic[rows]
    if not wanted.any():
        return empty
    slots, bounds = feature_slots(hashes, rows), row_bounds(rows, len(texts))
    inner = np.ones(len(rows), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    inner = np.flatnonzero(inner)
    true_steps = np.array([(~wanted[inner - 1] & wanted[inner]).sum(), (wanted[inner - 1] & ~wanted[inner]).sum(),
                           (wanted[inner - 1] & wanted[inner]).sum()], float)
    model = ToxicityModel(np.zeros(SLOTS + 1), np.ones(3), np.zeros(3), share)
    model.weights[-1] = -3.0
    steps, memory, step_memory = np.log(np.full(3, 0.5)), np.zeros(SLOTS + 1), np.zeros(3)
    for _ in range(EPOCHS):
        model.step = np.exp(steps)
        emission = model.emission(slots)
        forward, backward, marginal = marginals(emission, bounds, model.step)
        error = wanted - marginal
        gradient = np.append(sum(v * np.bincount(s, error, SLOTS) for s, v in zip(slots, FEATURE_VALUES, strict=True)), error.sum()) - 0.01 * model.weights
        before, ahead = forward[inner - 1], emission[inner] * backward[inner]
        expected = np.stack([model.step[0] * ahead, model.step[1] * before, model.step[2] * before * ahead])
        step_gradient = true_steps - (expected / (1 + expected.sum(0))).sum(1) - 0.1 * steps
        memory += gradient ** 2
        step_memory += step_gradient ** 2
        model.weights += gradient / np.sqrt(memory + DAMPING)
        steps = np.clip(steps + 0.3 * step_gradient / np.sqrt(step_memory + 1e-8), -8, 8)
    model.step = np.exp(steps)
    features = document_features(marginals(model.emission(slots), bounds, model.step)[2], bounds)
    for _ in range(25):
        p = sigmoid(features @ model.scoring)
        curve = features.T @ (features * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        model.scoring = model.scoring + np.linalg.solve(curve, features.T @ (toxic - p) - 0.1 * model.scoring)
    return model


def judged(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    """A score and the offending character spans of each text."""
    scores, counts, firsts, lasts = [], [], [], []
    for _, data, offsets in text_chunks(pa.record_batch([texts], ["text"])):
        n = len(offsets) - 1
        hashes, starts, ends, rows = tokens(data, offsets)
        bounds = row_bounds(rows, n)
        if model.constant:
            scores.append(np.full(n, model.share))
            counts.append(np.zeros(n, np.int64))
            continue
        marginal = marginals(model.emission(feature_slots(hashes, rows)), bounds, model.step)[2]
        scores.append(sigmoid(document_features(marginal, bounds) @ model.scoring))
        hit = marginal >= TAGGED
        joined = np.zeros(len(hit) + 1, bool)
        joined[1:-1] = hit[1:] & hit[:-1] & (rows[1:] == rows[:-1])
        opens, closes = np.flatnonzero(hit & ~joined[:-1]), np.flatnonzero(hit & ~joined[1:])
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        origin = characters[offsets[rows[opens]]]
        firsts.append(characters[starts[opens]] - origin)
        lasts.append(characters[ends[closes]] - origin)
        counts.append(np.bincount(rows[opens], minlength=n))
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    spans = pa.StructArray.from_arrays([pa.array(join(x, np.int32)) for x in (firsts, lasts)], ["start", "end"])
    edges = np.append(0, np.cumsum(join(counts, np.int64))).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(join(scores, np.float64)), pa.ListArray.from_arrays(pa.array(edges), spans)],
                                      ["score", "spans"])


def toxicity(text: str | Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """A struct with the text's score (0 to 1) and its toxic spans, as character offsets [start, end)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(texts: pa.Array) -> pa.Array:
        return judged(shared.value, texts)

    return judge(text)
