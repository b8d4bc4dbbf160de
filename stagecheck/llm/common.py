"""Small helpers that the text operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# ASCII white space, between which words stand.
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
# A random odd factor per byte, none for white space, and powers of another one.
BYTES = np.where(SPACES, np.uint64(0), np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1))
BASE = np.uint64(0x9E3779B97F4A7C15)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """From now on hand Python workers at most ``rows`` rows at a time.

    Spark's 10,000 documents are tens of megabytes, held several times over on
    either side, in every task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; NULL gives empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes], most: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``most`` bytes: words of few texts at a time take up memory."""
    sizes = np.cumsum([0, *map(len, texts)])[:-1] // most
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, BASE))


POWERS = powers(256)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, the same in every task, and the bytes at which words begin and end."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACES[raw], [True]))))
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.empty(0, np.uint64), first, last
    steps = np.diff(np.append(first, len(raw)))  # from word to word
    place = np.arange(first[0], len(raw)) - np.repeat(first, steps)
    factors = POWERS if steps.max() <= len(POWERS) else powers(int(steps.max()))
    sums = np.add.reduceat(BYTES[raw[first[0] :]] * factors[place], first - first[0])
    return mixed(sums + (last - first).astype(np.uint64)), first, last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash per pair, which depends on its order."""
    return mixed(a * BASE + b)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; fewer words than that give none.

    Windows double in width, and the last step pairs two that overlap.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    width = 1
    while 2 * width <= size:
        words = paired(words[:-width], words[width:])
        width *= 2
    rest = size - width
    return paired(words[: len(words) - rest], words[rest:]) if rest else mixed(words)


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:n]) > 0
