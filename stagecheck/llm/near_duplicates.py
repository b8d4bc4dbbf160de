"""Near-duplicate documents by MinHash and an inverted join over signature coordinates.

A document is its set of word shingles, and two are near duplicates if the
Jaccard similarity of their sets reaches a threshold. MinHash gives every
distinct set ``COORDINATES`` values, each of which two sets share with a
probability equal to their similarity. Sets are posted under their
(coordinate, value) pairs, and pairs of sets that share at least ``MATCHES`` of
them are confirmed on the full sets.

Three things keep the join small however common a text is:

- Equal sets are joined first and take part once.
- Two sets with enough matches must meet under one of each set's rarest values,
  so each is posted only under that prefix, and long lists are skipped.
- Every set is first compared with the smallest member of the longest lists it
  is in. What is then known to be linked, directly or through others, needs no
  further comparison, so a family of thousands of near copies costs thousands of
  comparisons and not millions. Only members of different families that share a
  list are compared after that, in blocks of bounded size.

A pair leaves a join only if it shares at least ``MATCHES`` coordinates and its
sketches of ``SKETCH`` collision bits, which tell similarities apart more finely,
agree well enough.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import hashed_words, utf8, window_hashes
from stagecheck.operators.links import components
from stagecheck.sources.storage import checkpoint_folder, stored

COORDINATES = 32
MATCHES = 16  # a pair at similarity 0.8 has fewer with a probability of about 1 in 20,000
COMMON = 4  # of a class's most common values, the lists whose smallest member it is compared with first
SKETCH = 2048  # bits; each is equal for two sets with a probability of half of 1 + their similarity
FIRST = 8  # 64-bit integers of a sketch that are compared first, where many pairs meet
BLOCK = 500  # members of one list that meet in one group, about


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    words, _, _ = hashed_words(text.lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(own: np.ndarray) -> list[int]:
    """The smallest value of each coordinate's hash over a set, packed with the coordinate's number."""
    factors = np.random.default_rng(64).integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
    return [(k << 32) | (int((own * f).min()) >> 32) for k, f in enumerate(factors)]


def shingle_set(text: Column, size: int) -> Column:
    @F.arrow_udf("struct<n_shingles:long,set_id:binary,posts:array<long>>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [shingles(t, size) for t in utf8(texts)]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            ["n_shingles", "set_id", "posts"],
        )

    return describe(text)


def similar(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether two texts' full shingle sets have a Jaccard similarity of ``percent`` or more."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, kept = [], None, None
        for x, y in zip(utf8(left), utf8(right)):
            if y != last:  # pairs come with the same text many times over
                last, kept = y, shingles(y, size)
            own = shingles(x, size)
            both = len(np.intersect1d(own, kept, assume_unique=True))
            out.append(100 * both >= percent * (len(own) + len(kept) - both))
        return pa.array(out, pa.bool_())

    return compare(a, b)


def sketch(own: np.ndarray) -> list[int]:
    """One bit of the smallest value of each of ``SKETCH`` hashes over a set, packed into 64-bit integers."""
    random = np.random.default_rng(2048)
    factors = random.integers(0, 2**31, SKETCH, np.uint32) * np.uint32(2) + np.uint32(1)
    masks = random.integers(0, 2**32, SKETCH, np.uint32)
    low = np.full(SKETCH, 2**32 - 1, np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        low = np.minimum(low, ((short[i : i + 1024] ^ masks[:, None]) * factors[:, None]).min(axis=1))
    return np.packbits((low * np.uint32(2654435769)) >> np.uint32(31)).view(np.int64).tolist()


def sketches(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(shingles(t, size)) for t in utf8(texts)], pa.list_(pa.int64()))

    return describe(text)


def close(percent: int, parts: int = SKETCH // 64, deviations: int = 4) -> Column:
    """The first ``parts`` integers of sketches ``a_bits`` and ``b_bits`` differ no more than those of similar sets.

    Of these, 1 in 30,000 would differ more at four standard deviations, 1 in 3,000,000 at five.
    """
    bits, differing = 64 * parts, (1 - percent / 100) / 2
    most = bits * differing + deviations * (bits * differing * (1 - differing)) ** 0.5
    return sum((F.bit_count(F.get("a_bits", F.lit(i)).bitwiseXOR(F.get("b_bits", F.lit(i)))) for i in range(parts)), F.lit(0)) <= int(most)


def colliding() -> Column:
    """Sets ``a`` and ``b`` share enough coordinates."""
    return F.size(F.array_intersect("a_own", "b_own")) >= MATCHES


def shared_posts(classes: DataFrame) -> DataFrame:
    """Each class's ``own`` values that others share with it, its ``prefix`` of the rarest, and its ``common`` ones.

    A value that no other class has cannot match. Of the m others, any
    ``MATCHES`` include one of the m - MATCHES + 1 rarest. Classes with fewer
    than ``MATCHES`` shared values match nothing and are left out.
    """
    posts = classes.select("class_id", F.explode("posts").alias("post"))
    # Grouped by the complement, the counts are dealt out anew for the join, whose hot values Spark can then split.
    counts = posts.groupBy(F.bitwise_not("post").alias("_not")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = posts.join(counts.select(F.bitwise_not("_not").alias("post"), "n"), "post")
    ranked = shared.groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("own"))
    enough = ranked.where(F.size("own") >= MATCHES)
    return enough.select(
        "class_id", F.col("own.post").alias("own"), F.slice("own.post", F.lit(1), F.size("own") - (MATCHES - 1)).alias("prefix"),
        F.slice("own.post", -COMMON, COMMON).alias("common"),
    )


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    own = texts.select(F.col("class_id").alias("a"), F.col("text").alias("a_text"))
    other = texts.select(F.col("class_id").alias("b"), F.col("text").alias("b_text"))
    both = pairs.join(own, "a").join(other, "b")
    return both.where(similar(F.col("a_text"), F.col("b_text"), size, percent)).select("a", "b")


def families(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``class_id, component_id`` for every class that is linked with another one."""
    posted = stored(shared_posts(classes), "near-duplicate-posts")
    texts = stored(texts.join(posted.select("class_id", "own"), "class_id").withColumn("bits", sketches(F.col("text"), size)), "near-duplicate-texts")
    # Stored, they carry no partitioning into the joins, so Spark can split the head of a large family there.
    bits = stored(texts.select("class_id", "bits", "own").dropDuplicates(["class_id"]), "near-duplicate-sketches")

    # First everyone with the smallest member of its longest lists.
    lists = posted.select("class_id", F.explode("common").alias("post"))
    smallest = lists.groupBy(F.bitwise_not("post").alias("_not")).agg(F.min("class_id").alias("b"), F.count(F.lit(1)).alias("n"))
    heads = smallest.where("n > 1").select(F.bitwise_not("_not").alias("post"), "b")
    pairs = lists.join(heads, "post").where("class_id > b").select(F.col("class_id").alias("a"), "b").distinct()
    near = pairs.join(bits.toDF("a", "a_bits", "a_own"), "a").join(bits.toDF("b", "b_bits", "b_own"), "b").where(close(percent) & colliding()).select("a", "b")
    near = stored(confirmed(near, texts, size, percent), "near-duplicate-pairs")
    linked = stored(components(near, "a", "b").select(F.col("node").alias("class_id"), F.col("component_id").alias("family")), "near-duplicate-families")

    # Then, in lists that hold more than one family, members of different families with each other.
    members = posted.join(linked, "class_id", "left").select(
        "class_id", F.coalesce("family", "class_id").alias("family"), "prefix", F.explode("prefix").alias("post")
    )
    several = (
        members.groupBy(F.bitwise_not("post").alias("_not"))
        .agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .select(F.bitwise_not("_not").alias("post"), F.expr(f"int(n div {BLOCK}) + 1").alias("blocks"))
    )
    unsettled = stored(members.join(several, "post").join(bits, "class_id"), "near-duplicate-lists")
    left = unsettled.select(
        "post", F.pmod(F.xxhash64("class_id"), "blocks").cast("int").alias("block"),
        F.col("class_id").alias("a"), F.col("family").alias("a_family"), F.col("bits").alias("a_bits"), F.col("own").alias("a_own"), F.col("prefix").alias("a_prefix"),
    )
    right = unsettled.select(
        "post", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("class_id").alias("b"), F.col("family").alias("b_family"), F.col("bits").alias("b_bits"), F.col("own").alias("b_own"), F.col("prefix").alias("b_prefix"),
    )
    # A pair that meets in several lists leaves the join from one of them.
    once = F.array_min(F.array_intersect("a_prefix", "b_prefix")) == F.col("post")
    other_family = (F.col("a") > F.col("b")) & (F.col("a_family") != F.col("b_family"))
    # Nearly all pairs end at a part of their sketches. Whole ones would make this condition, and with it the join, many times slower.
    across = left.join(right, ["post", "block"]).where(other_family & close(percent, FIRST, deviations=5) & colliding() & once)
    across = across.select("a", "b", "a_bits", "b_bits").dropDuplicates(["a", "b"]).where(close(percent))
    rest = confirmed(across.select("a", "b"), texts, size, percent)
    family = lambda end: members.select(F.col("class_id").alias(end), F.col("family").alias(f"{end}_family")).distinct()
    links = stored(rest.join(family("a"), "a").join(family("b"), "b").select("a_family", "b_family"), "near-duplicate-links")
    joined = components(links, "a_family", "b_family")
    merged = joined.select(F.col("node").alias("family"), "component_id")
    every = members.select("class_id", "family").distinct()
    return every.join(merged, "family", "left").select("class_id", F.coalesce("component_id", "family").alias("component_id"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest id
    reachable over links, and only that document of a group is ``kept``. Words
    stand between ASCII white space, and A-Z count as a-z. A text with fewer
    words is one shingle. One without words, or NULL, is linked with nothing.
    Rows that repeat an id count as one document. Rows without an id are kept
    only if no document with an id has the same set.
    """
    checkpoint_folder(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(texts.select("doc_id", shingle_set(F.col("text"), size).alias("s")).select("doc_id", "s.*"), "shingle-sets")
    classes = (
        sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("class_id"), F.min("posts").alias("posts"))
    )
    class_ids = classes.select(F.col("set_id").alias("_set"), "class_id")
    groups = families(classes, texts.select(F.col("doc_id").alias("class_id"), "text"), size, percent)
    of_set = class_ids.join(groups, "class_id", "left").select(F.substring("_set", 1, 16).alias("set_id"), F.coalesce("component_id", "class_id").alias("component_id"))
    joined = sets.join(of_set, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
