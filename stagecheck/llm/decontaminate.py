"""Find and remove benchmark passages in training text.

Benchmark texts are cut into windows of consecutive normalised words, and their
hashes are sent to every task. Training documents slide a window over their
words; a hit in the hash set is verified word by word before it counts. The
benchmark sent at once is bounded: a larger one is dealt into blocks, each a
pass over the documents that adds to the spans found so far.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import utf8, window_hashes
from stagecheck.sources.storage import stored

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of text in lower case: letters, digits, all beyond ASCII
HITS = "struct<n_words:long,n_hit:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
BLOCK_CHARS = 5_000_000  # benchmark text sent to tasks at once: its windows take up less than 50 MB


class BenchmarkWindows:
    """The windows of benchmark items, by window length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.codes: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray, int]]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in WORD.findall(text.lower())]
            if words:
                own = np.array(words, np.uint64)
                length = min(size, len(own))
                found.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(own.astype(np.uint32), length), window_hashes(own, length), k))
        self.tables = {}
        for length, parts in found.items():
            windows = np.concatenate([w for w, _, _ in parts])
            owner = np.concatenate([np.full(len(w), k, np.int32) for w, _, k in parts])
            hashes = np.concatenate([h for _, h, _ in parts])
            order = np.argsort(hashes, kind="stable")
            self.tables[length] = hashes[order], windows[order], owner[order]

    def search(self, text: bytes) -> tuple[int, np.ndarray, set[int]]:
        """The text's number of words, which of them are hit, and the items that occur."""
        words = WORD.findall(text.lower())
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        hit, items = np.zeros(len(codes), bool), set()
        unknown = np.r_[0, np.cumsum(codes == 0)]
        for length, (hashes, windows, owner) in self.tables.items():
            starts = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(codes) >= length else ()
            if not len(starts):
                continue
            own = window_hashes(codes, length)[starts]
            first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            for start, a, b in zip(starts[last > first], first[last > first], last[last > first]):
                same = (windows[a:b] == codes[start : start + length]).all(axis=1)
                if same.any():
                    hit[start : start + length] = True
                    items.update(owner[a:b][same].tolist())
        return len(words), hit, items


def spans_of(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def scan(text: Column, before: Column, block: BenchmarkWindows) -> Column:
    """Add a block's hits in a text to those found ``before``."""

    @F.arrow_udf(HITS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(utf8(texts), earlier.to_pylist()):
            n, hit, items = block.search(text)
            names = {block.items[k] for k in items} - {None}
            if old:
                names.update(old["items"])
                for span in old["spans"]:
                    hit[span["start"] : span["end"]] = True
            out.append({"n_words": n, "n_hit": int(hit.sum()), "spans": spans_of(hit), "items": sorted(names)})
        return pa.array(out, hits_type)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    hits_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
    return search(text, before)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    into: str = "hits", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a struct column ``into`` to documents: benchmark passages that occur in them.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window of ``size`` words), ``spans`` of hit words (end exclusive) and
    ``items``, the ids of the items with such a window, sorted as text. An item
    with fewer words is one window; one without words has none. Items without
    an id mark words but are not listed, and an id that repeats is listed once.
    NULL text has no words. An empty benchmark hits nothing.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length(item_text)), F.lit(0))).first()[0]
    blocks = chars // block_chars + 1
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.encode(F.col(item_text), "utf-8").alias("text")).where("text IS NOT NULL")
    found = docs.withColumn(into, F.lit(None).cast(HITS))
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == k)
        block = BenchmarkWindows([(r["item"], bytes(r["text"])) for r in own.collect()], size)
        found = found.withColumn(into, scan(F.col(text), F.col(into), block))
        if k + 1 < blocks:
            found = stored(found, "benchmark-hits")
    return found


def without_hits(text: Column, spans: Column) -> Column:
    """A text without the words in ``spans`` and what stands between them."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), found.to_pylist()):
            if text and own:
                raw = text.encode()
                at = [m.span() for m in WORD.finditer(raw.lower())]
                ends = [0, *(at[s["end"] - 1][1] for s in own)]
                begins = [*(at[s["start"]][0] for s in own), len(raw)]
                text = b"".join(raw[a:b] for a, b in zip(ends, begins)).decode()
            out.append(text)
        return pa.array(out, pa.string())

    return cut(text, spans)
