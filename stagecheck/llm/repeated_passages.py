"""Remove passages that repeat across a corpus, with an FM-index per shard.

A passage is a window of consecutive words. Where its word sequence starts
earlier in the corpus too, its words are removed.

- **Shards.** Each window is named by its anchor, the smallest hash among the
  short word sequences in it. Equal windows have equal anchors, so dealing
  windows out by anchor brings all occurrences of one together, and no document
  has to be compared with every shard. Neighbouring windows mostly share their
  anchor and travel as one segment. Of equal segments in a batch only the first
  travels: the others are repeats already, so a passage that a third of the
  corpus holds costs each shard one segment per batch.
- **Index.** A shard sorts the suffixes of its segments, keeps their
  Burrows-Wheeler transform in a wavelet matrix of packed bits, and streams the
  segments through it from right to left. A backward step adds the word on the
  left; a window's last word is dropped by widening its interval to all suffixes
  that agree in the words that remain. The interval of a window then holds all
  its occurrences, and the earliest one stays.

Segments without a window hash that occurs twice are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import hashed_words, mixed, paired, utf8, window_hashes

ANCHOR = 4  # words in an anchor
SHARD_CHARS = 6_000_000
SLICE_BYTES = 8 << 20
SPANS = "doc long, copy long, start int, end int"


class WaveletMatrix:
    """Counts of a symbol before a position, over packed bits with a running count per 64."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.levels = []
        for bit in range(depth - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(-len(ones) % 64 + 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed).astype(np.int64))]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before ``at``. ``start``: ``self.origin(symbol)``."""
        for bit, packed, before, zeros in self.levels:
            block, mask = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at - start

    def origin(self, symbol: np.ndarray) -> np.ndarray:
        return self.rank(symbol, np.zeros(len(symbol), np.int64), np.int64(0))


def pair_ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of each pair (a, b) among the distinct pairs."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1].astype(np.int64)


class PassageIndex:
    """An FM-index over segments of words, for windows of ``size`` words."""

    def __init__(self, codes: np.ndarray, size: int):
        """``codes``: words from 1 on, with a 0 behind each segment."""
        self.size, n = size, len(codes)
        ranks, width = {1: codes}, 1
        ahead = lambda r, k: np.r_[r[k:], np.zeros(min(k, n), np.int64)]
        while 2 * width <= size:
            ranks[2 * width] = pair_ranks(ranks[width], ahead(ranks[width], width))
            width *= 2

        def prefix(length: int) -> np.ndarray:
            """Ranks by the first ``length`` words: two overlapping parts of a power of two."""
            return pair_ranks(ranks[width], ahead(ranks[width], length - width)) if length >= width else pair_ranks(ranks[width // 2], ahead(ranks[width // 2], length - width // 2))

        order = prefix(size)
        self.suffixes = np.argsort(order, kind="stable")
        own = order[self.suffixes]
        self.classes = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])  # where each distinct window begins
        self.first = np.r_[0, np.cumsum(np.bincount(codes))]  # where suffixes of each first word begin
        self.bits = max(int(codes.max()).bit_length(), 1)
        self.transform = WaveletMatrix(codes[self.suffixes - 1], self.bits)
        self.origins = self.transform.origin(np.arange(len(self.first) - 1))
        shorter = prefix(size - 1)[self.suffixes] if size > 1 else np.zeros(n, np.int64)
        begins = np.flatnonzero(np.r_[True, shorter[1:] != shorter[:-1]])
        self.low = np.repeat(begins, np.diff(np.r_[begins, n]))
        self.high = np.repeat(np.r_[begins[1:], n], np.diff(np.r_[begins, n]))

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward step: the suffixes that begin with ``word`` and go on like those of an interval."""
        start, first = self.origins[word], self.first[word]
        return first + self.transform.rank(word, low, start), first + self.transform.rank(word, high, start)

    def occurrences(self, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the windows of segments: their positions, and where each one's interval begins."""
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        low, high = np.zeros(len(begins), np.int64), np.full(len(begins), len(codes))
        positions, found = [], []
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = int(np.searchsorted(-lengths, -step, side="right"))  # segments with a word at this step
            at = begins[:live] + lengths[:live] - step
            a, b = low[:live], high[:live]
            if step > self.size:
                a, b = self.low[a], self.high[a]
            low, high = self.extend(codes[at], a, b)
            if step >= self.size:
                positions.append(at)
                found.append(low)
        return np.concatenate([*positions, np.empty(0, np.int64)]), np.concatenate([*found, np.empty(0, np.int64)])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def segments(ids: np.ndarray, copies: np.ndarray, texts: list[bytes], size: int, shards: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Cut texts into segments and pack them by shard: segments' origins, their words, and spans known to repeat."""
    rows, pieces, keys, marks = [], [], [], []
    for k, text in enumerate(texts):
        own, first, last = hashed_words(text)
        if len(first) < size:
            continue
        anchors = sliding_min(window_hashes(own, ANCHOR), size - ANCHOR + 1)
        begins = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        ends = np.r_[begins[1:], len(anchors)] + size - 1
        sums = np.r_[np.uint64(0), np.cumsum(mixed(window_hashes(own, size)))]
        marks.append(paired(sums[ends - size + 1] - sums[begins], (ends - begins).astype(np.uint64)))
        rows.append(np.column_stack([np.full(len(begins), k), begins, ends]))
        keys.append(anchors[begins])
        pieces += [text[a:b] for a, b in zip(first[begins].tolist(), last[ends - 1].tolist())]
    if not rows:
        return
    doc, start, end = np.concatenate(rows).T
    shard, mark = (np.concatenate(keys) % np.uint64(shards)).astype(np.int64), np.concatenate(marks)
    order = np.lexsort((start, copies[doc], ids[doc], mark, shard))
    same = np.r_[False, mark[order][1:] == mark[order][:-1]]
    # A repeated row is the same document, not an earlier one.
    leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    itself = (ids[doc[order]] == ids[doc[leader]]) & (copies[doc[order]] == copies[doc[leader]]) & (start[order] == start[leader])
    table = np.column_stack([ids[doc], copies[doc], start, end])
    pack = zstandard.ZstdCompressor(3).compress
    for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(shard[order])) + 1):
        sent, known = order[own[~same[own]]], order[own[same[own] & ~itself[own]]]
        yield int(shard[order[own[0]]]), table[sent].tobytes(), pack(b" ".join([pieces[i] for i in sent])), table[known].tobytes()


def repeats(origins: np.ndarray, texts: list[bytes], size: int) -> np.ndarray:
    """Spans (doc, copy, start, end) of a shard's windows that also start earlier. ``texts``: all segments' words in order."""
    lengths = origins[:, 3] - origins[:, 2]
    hashes = np.concatenate([hashed_words(t)[0] for t in texts])
    begins = np.cumsum(np.r_[0, lengths[:-1]])
    windows = window_hashes(hashes, size)
    segment = np.repeat(np.arange(len(lengths)), lengths)[: len(windows)]
    inside = np.arange(len(windows)) + size <= (begins + lengths)[segment]
    own, at, times = np.unique(windows[inside], return_inverse=True, return_counts=True)
    chosen = np.unique(segment[inside][times[at] > 1])
    if not len(chosen):
        return np.empty((0, 4), np.int64)
    kept = np.repeat(np.isin(np.arange(len(lengths)), chosen), lengths)
    origins, lengths = origins[chosen], lengths[chosen]
    ends = np.cumsum(lengths + 1)
    begins = ends - lengths - 1
    codes = np.zeros(ends[-1], np.int64)
    place = np.ones(len(codes), bool)
    place[ends - 1] = False
    codes[place] = np.unique(hashes[kept], return_inverse=True)[1] + 1

    index = PassageIndex(codes, size)
    positions, low = index.occurrences(codes, begins, lengths)
    segment = np.repeat(np.arange(len(lengths)), lengths + 1)
    start = origins[segment, 2] + np.arange(len(codes)) - begins[segment]
    in_order = np.lexsort((start, origins[segment, 1], origins[segment, 0]))
    age = np.empty(len(codes), np.int64)
    changed = np.any(np.diff(np.column_stack([origins[segment, 0], origins[segment, 1], start])[in_order], axis=0), axis=1)
    age[in_order] = np.cumsum(np.r_[0, changed])
    earliest = np.minimum.reduceat(age[index.suffixes], index.classes)
    repeated = np.zeros(len(codes), bool)
    repeated[positions] = earliest[np.searchsorted(index.classes, low)] < age[positions]
    a, b = runs(repeated)
    return np.column_stack([origins[segment[a], 0], origins[segment[a], 1], start[a], start[a] + b - a + size - 1])


def repeated_spans(docs: DataFrame, size: int, shards: int) -> DataFrame:
    """Spans of words to remove per document: ``doc, copy, start, end``. ``docs``: ``doc, copy, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            ids, copies = (np.asarray(batch.column(c)) for c in ("doc", "copy"))
            sizes = np.cumsum([len(t) for t in texts]) // SLICE_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                rows = list(segments(ids[part], copies[part], [texts[i] for i in part], size, shards))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "origins", "words", "known"])

    def search(shard: pa.Table) -> pa.Table:
        table = lambda name: np.concatenate([np.frombuffer(x, np.int64) for x in shard.column(name).to_pylist()]).reshape(-1, 4)
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [unpack(x) for x in shard.column("words").to_pylist()]
        found = np.concatenate([table("known"), repeats(table("origins"), texts, size)])
        return pa.table({"doc": found[:, 0], "copy": found[:, 1], "start": found[:, 2].astype(np.int32), "end": found[:, 3].astype(np.int32)})

    dealt = docs.mapInArrow(cut, "shard long, origins binary, words binary, known binary")
    return dealt.groupBy("shard").applyInArrow(search, SPANS)


def without(text: Column, spans: Column) -> Column:
    """What is left of a text: ``n_words``, ``n_removed`` and ``kept``, the other words joined by a blank."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(utf8(texts), found.to_pylist()):
            words = text.split()
            kept = words
            if own:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, [s["start"] for s in own], 1)
                np.add.at(steps, [s["end"] for s in own], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    return cut(text, spans)


def remove_repeated_passages(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    A word goes if it lies in a window of ``size`` words (between ASCII white
    space, compared as they are) whose sequence starts earlier: in a document
    with a smaller id, or further up in the same one. Windows are judged on the
    input, not on what is left of it. NULL text has no words. Documents without
    an id come last. Rows that repeat both id and text are one document; of
    those that repeat an id only, the order is fixed but arbitrary.
    """
    if size <= ANCHOR:
        raise ValueError(f"a window needs more than {ANCHOR} words")
    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(F.col(text)).alias("copy"), F.col(text).alias("text"),
    )
    chars = own.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    spans = repeated_spans(own.select("doc", "copy", "text"), size, chars // SHARD_CHARS + 1)
    per_document = spans.groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = own.join(per_document, ["doc", "copy"], "left")
    return joined.select("doc_id", without(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*")
