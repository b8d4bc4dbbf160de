"""A text-quality classifier: n-gram indicators under naive Bayes and a linear SVM.

After Wang and Manning, "Baselines and Bigrams" (ACL 2012): a text is the set of
its byte n-grams; each n-gram's indicator is scaled by the log-ratio of its
smoothed share in good and in bad texts, and a linear model with hinge loss is
fitted on top by dual coordinate descent (Hsieh et al., ICML 2008). N-grams of
bytes need no word lists and see markup, capitals and symbols as well as words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import mixed, utf8

SLOTS = 1 << 18  # n-grams are hashed to this many indicators
SIZES = (2, 4)  # bytes in an n-gram
TRAINING_ROWS = 10_000


def indicators(text: bytes) -> np.ndarray:
    """The slots of all n-grams of a text, each once."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    seen = np.zeros(SLOTS, bool)
    for size in SIZES:
        gram = np.full(max(len(raw) - size + 1, 0), size, np.uint64)
        for i in range(size):
            gram = (gram << np.uint64(8)) | raw[i : i + len(gram)]
        seen[(mixed(gram) % np.uint64(SLOTS)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def packed_indicators(text: Column | str) -> Column:
    """A text's indicators as compressed bits: about as long as a short text, and never much over ``SLOTS / 8`` bytes."""

    def packed(text: bytes) -> bytes:
        seen = np.zeros(SLOTS, bool)
        seen[indicators(text)] = True
        return zlib.compress(np.packbits(seen).tobytes(), 1)

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([packed(t) for t in utf8(texts)], pa.binary())

    return pack(text)


def unpacked(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))).astype(np.int32)


@dataclass
class LinearModel:
    """One weight per slot. ``slope`` and ``shift`` turn a margin into the probability of a good text."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: bytes) -> float:
        own = indicators(text)
        margin = self.weights[own].sum() / np.sqrt(max(len(own), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    def share(own: list[np.ndarray]) -> np.ndarray:
        n = smooth + np.bincount(np.concatenate([*own, np.empty(0, np.int32)]), minlength=SLOTS)
        return n / n.sum()

    return np.log(share([r for r, g in zip(rows, good) if g]) / share([r for r, g in zip(rows, good) if not g]))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> LinearModel:
    """Fit texts given by their indicators by dual coordinate descent: one text's multiplier at a time, in a fixed random order per pass.

    The margins are calibrated on every fifth text, which the calibrating fit leaves out.
    """
    if good.all() or not good.any():  # one class only: nothing to tell apart
        return LinearModel(np.zeros(SLOTS), 0.0, 0.0, 6.0 if good.any() else -6.0)

    def descend(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        ratios = log_count_ratios([rows[i] for i in chosen], good[chosen])
        sign = np.where(good, 1.0, -1.0)
        # Both classes weigh the same in all.
        bound = cost * len(chosen) / 2 / np.where(good, good[chosen].sum(), (~good[chosen]).sum())
        values = {i: ratios[rows[i]] / np.sqrt(max(len(rows[i]), 1)) for i in chosen}
        norm = {i: float(v @ v) + 1.0 for i, v in values.items()}
        w, bias, alpha, order = np.zeros(SLOTS), 0.0, np.zeros(len(rows)), np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(chosen):
                slack = sign[i] * (float(w[rows[i]] @ values[i]) + bias) - 1
                new = min(max(alpha[i] - slack / norm[i], 0.0), bound[i])
                if new != alpha[i]:
                    step = (new - alpha[i]) * sign[i]
                    w[rows[i]] += step * values[i]
                    bias, alpha[i] = bias + step, new
        return w * ratios, bias

    everything = np.arange(len(rows))
    held = everything[::5]
    w, bias = descend(np.setdiff1d(everything, held)) if len(set(good[np.setdiff1d(everything, held)])) == 2 else descend(everything)
    margins = np.array([w[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + bias for i in held])
    slope, shift = calibrate(margins, good[held].astype(float))
    w, bias = descend(everything)
    return LinearModel(w.astype(np.float32), bias, slope, shift)


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and their labels (Platt scaling)."""
    soft = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x, v = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
        v = v + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (soft - p) - 1e-3 * (v - [1.0, 0.0]))
    return float(max(v[0], 0.0)), float(v[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> LinearModel:
    """Fit the model to at most ``rows`` labelled documents, chosen by a hash of their id. Only their indicators are collected."""
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    some = known.select(F.col(doc_id).alias("_id"), (F.col(label) > 0).alias("_good")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    chosen = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(some), "_id").limit(rows)
    got = chosen.select("_good", packed_indicators("_text").alias("_slots")).collect()
    if not got:
        return LinearModel(np.zeros(SLOTS), 0.0, 0.0, 0.0)
    return fit([unpacked(r["_slots"]) for r in got], np.array([r["_good"] for r in got]))


def quality_score(text: Column | str, model: LinearModel) -> Column:
    """The probability, 0 to 1, that a text is good. NULL counts as empty; every text gets a score."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in utf8(texts)], pa.float64())

    return judge(text)
