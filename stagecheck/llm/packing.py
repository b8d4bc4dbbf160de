"""Best-fit-decreasing packing of tokenized documents into training sequences.

Best-fit decreasing places the longest piece first and puts each piece into the
open sequence that it fills most tightly. Pieces of equal length are
interchangeable, so the placement of a whole corpus follows from its histogram
of lengths, which has at most ``capacity`` rows however large the corpus is.
``best_fit_decreasing`` places each length's pieces run by run, with a segment
tree over remaining capacities that finds the tightest open sequences in
logarithmic time. Every piece then looks up its own place by its length and its
rank among the pieces of that length, on all executors at once. The packing is
that of one global best-fit-decreasing pass, not of many local ones.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecheck.llm.bpe import MergeTable
from stagecheck.sources.storage import stored

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PORTION = 12 << 20  # bytes of text that a task encodes at a time, about
RANK_GROUP = 50_000  # pieces that one task ranks together, about


def joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The runs ``own`` of ``values``, one after another; run i has ``sizes[i]`` values from ``starts[i]`` on."""
    n = sizes[own]
    ends = np.cumsum(n)
    at = np.repeat(starts[own] - ends + n, n)
    at += np.arange(len(at))
    return values[at]


class Encoder:
    """Token ids of whole texts, under a lower-case vocabulary that drops white space.

    A text's ids are those of its chunks between white space, one after another.
    A batch's distinct chunks are encoded once: plain words by merging them all
    in step, everything else by the tokenizer itself.
    """

    # Latin letters that normalization leaves as they are, apart from lower case.
    PLAIN = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"

    STEP = 20_000  # words merged together

    def __init__(self, path: str, most: int = 200_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        with open(path, encoding="utf-8") as f:
            self.merges = MergeTable(json.load(f)["model"])
        self.others: dict[str, np.ndarray] = {}

    def plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of plain words in lower case, and how many each word has."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(np.int64) if len(words) else np.zeros(1, np.int64)
        raw, ids, sizes = np.frombuffer(data or b"", np.uint8), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in range(0, len(words), self.STEP):  # merging takes some 100 bytes of memory per byte
            own = ends[i : i + self.STEP + 1]
            merged, word = self.merges.tokens(raw[own[0] : own[-1]], np.diff(own))
            ids.append(merged[np.argsort(word, kind="stable")])
            sizes.append(np.bincount(word, minlength=len(own) - 1))
        return np.concatenate(ids), np.concatenate(sizes)

    def other(self, chunks: list[str]) -> list[np.ndarray]:
        new = [c for c in chunks if c not in self.others]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        if len(self.others) > self.most:
            known = {c: self.others[c] for c in chunks if c in self.others}
            self.others = known
        self.others.update(zip(new, [np.array(e.ids, np.int64) for e in encoded]))
        return [self.others[c] for c in chunks]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids. NULL and empty texts have none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary
        bare = pc.ascii_rtrim(chunks, characters=".,")  # behind a plain word, these never share a token with it
        is_plain = pc.match_substring_regex(bare, self.PLAIN)
        words = pc.utf8_lower(bare.filter(is_plain)).dictionary_encode()
        ended = pc.extract_regex(chunks.filter(is_plain), "(?P<ending>[.,]*)$").field("ending").dictionary_encode()
        rest = chunks.filter(pc.invert(is_plain))

        # Parts: the words, then the endings, then everything else. A chunk is two of them; the last part is empty.
        ids, sizes = self.plain(words.dictionary)
        others = self.other(ended.dictionary.to_pylist() + rest.to_pylist())
        values = np.concatenate([ids, *others]).astype("<u4")
        sizes = np.r_[sizes, np.fromiter(map(len, others), np.int64, len(others)), 0]
        starts = np.cumsum(sizes) - sizes
        parts, flag = np.full((len(chunks), 2), len(sizes) - 1), np.asarray(is_plain)
        parts[flag, 0] = np.asarray(words.indices)
        parts[flag, 1] = len(words.dictionary) + np.asarray(ended.indices)
        parts[~flag, 0] = len(words.dictionary) + len(ended.dictionary) + np.arange(len(rest))

        # The ids of each chunk in one piece, then those of each text.
        values, sizes = joined(values, starts, sizes, parts.ravel()), sizes[parts].sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        ends, indices = np.asarray(split.offsets) - split.offsets[0].as_py(), np.asarray(coded.indices)
        for a, b in zip(ends, ends[1:]):
            yield joined(values, starts, sizes, indices[a:b])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def pieces_of(text: Column | str, tokenizer: str, capacity: int, end_id: int) -> Column:
    """A text's token ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers JSON file, the same on every
    executor, whose vocabulary is lower case and drops white space. NULL and
    empty texts give one piece that holds ``end_id`` alone.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        out, sizes = [], np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64) // PORTION
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        portions = (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
        for ids in (own.tobytes() + end for some in portions for own in encoder(tokenizer).encode(some)):
            out.append([
                {"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                for k in range(-(-len(ids) // (4 * capacity)))
                for part in (ids[4 * capacity * k : 4 * capacity * (k + 1)],)
            ])
        return pa.array(out, cut_type)

    cut_type = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
    # Called so, Spark doesn't encode every text a second time, in workers of their own, to filter out those without pieces.
    return cut.asNondeterministic()(text)


class OpenSequences:
    """Runs of open sequences by remaining capacity, under a segment tree.

    A node tells whether any capacity below it has open sequences, so the
    smallest sufficient capacity is found by one climb and one descent.
    """

    def __init__(self, capacity: int):
        self.width = 1 << (capacity + 1).bit_length()
        self.any = [False] * (2 * self.width)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.width
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._mark(room)

    def tightest(self, need: int) -> int | None:
        """The smallest remaining capacity of at least ``need`` that a sequence has."""
        node = need + self.width
        while not self.any[node]:
            while node & 1:  # a right child: what lies above it on this side is smaller
                node //= 2
            if node < 2:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.width

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run


def best_fit_decreasing(lengths: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Places for every piece of a histogram ``{length: pieces}``, as runs of ranks.

    A run covers the pieces of one ``length`` from rank ``rank`` on. Each
    sequence of it takes ``each`` of them: the i-th piece goes to sequence
    ``sequence + i // each`` at ``offset + i % each * length``.
    """
    sequences, used, rows = OpenSequences(capacity), 0, []
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, n = used, -(-left // each)
                used += n
            else:
                each = room // length
                first, n = sequences.take(room)
            rows.append((length, rank, each, first, capacity - room))
            full, rest = min(n, left // each), 0
            if full < n and (rest := left - full * each):
                sequences.add(room - rest * length, first + full, 1)
            sequences.add(room - each * length, first, full)
            opened = full + bool(rest)
            sequences.add(room, first + opened, n - opened)
            rank, left = rank + full * each + rest, left - full * each - rest
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "each", "sequence", "offset"), columns))


def ranked(pieces: DataFrame, n: int) -> DataFrame:
    """Add ``rank``: each of ``n`` pieces' place, from 0, among all pieces of its length.

    Pieces of one length are dealt into groups of bounded size, ranked within
    their group, and moved on by the sizes of the groups before it.
    """
    groups = n // RANK_GROUP + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    moved = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(moved, ["length", "_group"])
        .withColumn("rank", F.col("_own") + F.col("_before"))
        .drop("_group", "_own", "_before")
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best-fit decreasing finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Only documents longer than a sequence are cut.
    Pieces of a sequence follow each other without gaps. NULL text counts as
    empty. Rows that repeat a document id, or have none, are packed like any
    other; an empty table gives an empty result.
    """
    cut = docs.select(F.col(doc_id).alias("doc_id"), pieces_of(F.col(text), tokenizer, capacity, end_id).alias("p"))
    pieces = stored(cut.select("doc_id", F.inline("p")), "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = best_fit_decreasing(histogram, capacity)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, at = np.asarray(length), np.asarray(rank)
        # Runs are sorted by falling length, then rising rank: one search finds a piece's run.
        step = int(plan["rank"].max(initial=0)) + int(at.max(initial=0)) + 1
        run = np.searchsorted((capacity - plan["length"]) * step + plan["rank"], (capacity - size) * step + at, side="right") - 1
        i, each = at - plan["rank"][run], plan["each"][run]
        return pa.StructArray.from_arrays(
            [pa.array(plan["sequence"][run] + i // each), pa.array(plan["offset"][run] + i % each * size)], ["sequence_id", "offset"]
        )

    placed = ranked(pieces, sum(histogram.values())).withColumn("_place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")
