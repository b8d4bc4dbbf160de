"""Quality rules over document statistics, with boosted trees for the verdict.

Each text is reduced to a handful of statistics. Gradient-boosted trees, trained
on labelled documents, turn them into a verdict. Some features are constrained:
more symbols, repeated lines or repeated phrases can never raise a document's
score. The fitted trees are flattened into numpy arrays of nodes, so a whole
batch walks down all trees level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import covered, hashed_words, utf8, window_hashes

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
STATISTICS = f"struct<{','.join(f'{name}:long' for name in COUNTS)}>"
# Features of a document and the sign of their effect on its score; 0 leaves it free.
FEATURES = {
    "words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1, "repeat_words_per_word": -1,
    "upper_per_char": 0, "digits_per_char": 0, "marks_per_word": 0,
}
TRAINING_ROWS = 20_000


def text_counts(text: bytes) -> tuple[int, ...]:
    words, _, _ = hashed_words(text)
    bare = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(words, 3)
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = covered(len(words), np.flatnonzero(times[at] > 1), 3)
    without = lambda drop: len(bare) - len(bare.translate(None, drop))
    return (
        len(words), len(bare) - without(bytes(range(0x80, 0xC0))), without(SYMBOLS), len(lines) - len(set(lines)), int(repeated.sum()),
        len(lines), without(bytes(range(65, 91))), without(b"0123456789"), without(b"!?.,;:"),
    )


def statistics(text: Column | str) -> Column:
    """A text's counts, as a struct of ``COUNTS``. NULL and empty texts have 0 of everything.

    Words stand between ASCII white space. ``word_chars`` are their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words inside windows of
    three that the text holds at least twice.
    """

    @F.arrow_udf(STATISTICS)
    def measure(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(t) for t in utf8(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(COUNTS))

    return measure(text)


def features(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup, repeated, lines, upper, digits, marks = counts.astype(float).T
    w, c, n = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([words, chars / w, symbols / w, dup / n, repeated / w, upper / c, digits / c, marks / w])


@dataclass
class Trees:
    """Boosted trees as node arrays, one row per tree: node k's children are 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a good document for each row of features."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, smooth: float = 5.0) -> Trees:
    """Fit trees to logistic loss by Newton steps over binned features.

    A feature with sign -1 (1) only splits where the right side's value is no
    larger (smaller) than the left's, and both sides stay on their side of the
    midpoint further down, so the whole model is monotonic in it.
    """
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) for f in x.T]
    binned = np.column_stack([np.searchsorted(e, f, side="left") for e, f in zip(edges, x.T)])
    nodes, inner = 2 ** (depth + 1) - 1, 2**depth - 1
    fitted = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), depth)
    raw = np.zeros(len(x))
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = good - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            own, (low, high) = node == k, bounds[k]
            best, middle = (1e-6, None), None
            s, w = slope[own], weight[own]
            gain = lambda a, b: a * a / (b + smooth)
            for f, e in enumerate(edges):
                left_s = np.cumsum(np.bincount(binned[own, f], s, len(e) + 1))[:-1]
                left_w = np.cumsum(np.bincount(binned[own, f], w, len(e) + 1))[:-1]
                right_s, right_w = s.sum() - left_s, w.sum() - left_w
                a, b = (np.clip(v, low, high) for v in (left_s / (left_w + smooth), right_s / (right_w + smooth)))
                won = gain(left_s, left_w) + gain(right_s, right_w) - gain(s.sum(), w.sum())
                won[signs[f] * (b - a) < 0] = 0
                if len(won) and won.max() > best[0]:
                    cut = int(won.argmax())
                    best, middle = (won[cut], (f, cut)), (a[cut] + b[cut]) / 2
            children = (2 * k + 1, 2 * k + 2)
            bounds[children[0]] = bounds[children[1]] = (low, high)
            if best[1]:
                f, cut = best[1]
                fitted.feature[t, k], fitted.threshold[t, k] = f, edges[f][cut]
                if signs[f]:
                    lower, upper = children if signs[f] > 0 else children[::-1]
                    bounds[lower], bounds[upper] = (low, middle), (middle, high)
                node[own] = np.where(binned[own, f] <= cut, *children)
            else:
                node[own] = children[0]
        for k in range(inner, nodes):
            own = node == k
            fitted.value[t, k] = rate * np.clip(slope[own].sum() / (weight[own].sum() + smooth), *bounds[k])
        raw += fitted.value[t, node]
    return fitted


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> Trees | None:
    """Fit trees to at most ``rows`` labelled documents, chosen by a hash of their id; None without any."""
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    some = known.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_good")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    counted = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(some), "_id").select("_good", statistics(F.col("_text")).alias("c"))
    got = np.array([(r["_good"], *r["c"]) for r in counted.limit(2 * rows).collect()], np.int64).reshape(-1, 1 + len(COUNTS))
    return boost(features(got[:, 1:]), got[:, 0] > 0, list(FEATURES.values())) if len(got) else None


def score(counts: Column, model: Trees | None) -> Column:
    """A document's score, 0 to 1, from its ``statistics``; 1 when no model could be trained."""

    @F.arrow_udf("double")
    def judge(batch: pa.Array) -> pa.Array:
        table = np.column_stack([np.asarray(batch.field(name)) for name in COUNTS])
        return pa.array(model.score(features(table)) if model else np.ones(len(table)))

    return judge(counts)


def apply_rules(docs: DataFrame, model: Trees | None, least_words: int = 50, most_repeated: float = 0.5, least_score: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its statistics, whether it fails the base rules, and the verdict.

    The base rules ask for ``least_words`` words, no more than ``most_repeated``
    of them in repeated phrases. A document that passes is ``kept`` if the
    trees score it at ``least_score`` or more. NULL text has no words and fails.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), statistics(F.col(text)).alias("c"))
    judged = measured.withColumn("score", score(F.col("c"), model))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        judged.select("doc_id", *[f"c.{name}" for name in COUNTS[:5]], "score")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
