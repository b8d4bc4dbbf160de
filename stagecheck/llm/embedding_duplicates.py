"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

After Gong and Lazebnik (2011), vectors are centred, laid along their principal
components and rotated so that their signs are as close to them as can be, which
gives balanced bits. Norouzi, Punjani and Fleet (2012) cut such codes into keys:
vectors a few bits apart share a key in some table. What meets there and has
close codes is compared by its original vectors, so no pair below the threshold
is ever linked.

Keys get longer as the table grows, so that strangers seldom share one, and there
are as many tables as it takes for a pair right at the threshold to meet with a
probability of ``FOUND``, measured on a sample.

Groups of thousands of near copies would meet in every table. So each vector is
first compared with the smallest one it meets, which joins such a group into a
family. Within a family all vectors are compared in square tiles, which give
counts and not pairs. Only members of different families are compared as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.whitening import finite, matrix, usual_length
from stagecheck.operators.links import components
from stagecheck.sources.storage import checkpoint_folder, stored

SAMPLE = 4096  # vectors that the codes are learned from; every vector is coded
FOUND = 0.995
TILE = 4096  # members of a family on either side of a tile, about


def units(rows: np.ndarray) -> np.ndarray:
    """Rows divided by their lengths. The largest entry goes first, so that squares neither vanish nor overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotation(rows: np.ndarray, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """The rotation that brings the rows closest to their signs, improved step by step from a random one."""
    turn = np.linalg.qr(random.standard_normal((rows.shape[1], rows.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(rows.T @ np.where(rows @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return turn


@dataclass
class Codes:
    """Binary codes for unit vectors: ``tables`` keys of ``bits`` bits, and the most bits in which linked vectors differ."""

    mean: np.ndarray
    planes: np.ndarray
    bits: int
    tables: int
    most: int

    def signs(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.planes > 0

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """One integer per table."""
        return signs[:, : self.tables * self.bits].reshape(len(signs), self.tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))


def learn(sample: np.ndarray, rows: int, cosine: float) -> Codes:
    """Codes for a table of ``rows`` vectors, from a sample of unit vectors.

    Rotations are learned from half of the sample. Each vector of the other half,
    which they don't fit better than the rest of the table, gets a neighbour
    right at the threshold, in a random direction. Tables are added until enough
    of these pairs share a key.
    """
    random = np.random.default_rng(2011)
    learned, sample = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    aside = random.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    neighbours = cosine * sample + math.sqrt(1 - cosine**2) * aside
    mean = learned.mean(axis=0)
    axes = np.linalg.svd(learned - mean, full_matrices=False)[2].T
    bits = min(max(rows.bit_length(), 8), 32)
    codes = Codes(mean, np.empty((sample.shape[1], 0)), bits, 0, 0)
    met = np.zeros(len(sample), bool)
    while met.mean() < FOUND and codes.tables < 128:
        while codes.planes.shape[1] < (codes.tables + 1) * bits:
            codes.planes = np.hstack([codes.planes, axes @ rotation((learned - mean) @ axes, random)])
        own = slice(codes.tables * bits, (codes.tables + 1) * bits)
        apart = codes.signs(sample)[:, own] != codes.signs(neighbours)[:, own]
        met |= ~apart.any(axis=1)
        codes.tables += 1
    codes.planes = codes.planes[:, : codes.tables * bits]
    apart = (codes.signs(sample) != codes.signs(neighbours)).sum(axis=1)
    codes.most = math.ceil(apart.mean() + 5 * apart.std())
    return codes


def coded(vector: Column, codes: Codes) -> Column:
    """``keys``, one per table, and ``code``, all bits in 64-bit integers."""
    words = -(-codes.tables * codes.bits // 64)

    @F.arrow_udf("struct<keys:array<long>,code:array<long>>")
    def encode(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("keys", pa.list_(pa.int64())), ("code", pa.list_(pa.int64()))]))
        signs = codes.signs(units(matrix(column)))
        packed = np.packbits(np.pad(signs, ((0, 0), (0, words * 64 - signs.shape[1]))), axis=1).view(np.int64)
        lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (codes.keys(signs), packed)]
        return pa.StructArray.from_arrays(lists, ["keys", "code"])

    return encode(vector)


def close(codes: Codes) -> Column:
    """Codes ``a_code`` and ``b_code`` differ in no more bits than those of linked vectors."""
    words = -(-codes.tables * codes.bits // 64)
    return sum((F.bit_count(F.get("a_code", F.lit(i)).bitwiseXOR(F.get("b_code", F.lit(i)))) for i in range(words)), F.lit(0)) <= codes.most


def linked(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The pairs (a, b) whose original vectors have a cosine of ``cosine`` or more."""

    @F.arrow_udf("boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((units(matrix(a)) * units(matrix(b))).sum(axis=1) >= cosine if len(a) else [], pa.bool_())

    own, other = vectors.toDF("a", "a_vector"), vectors.toDF("b", "b_vector")
    return pairs.join(own, "a").join(other, "b").where(compare("a_vector", "b_vector")).select("a", "b")


def links_within(members: DataFrame, cosine: float) -> DataFrame:
    """``class, links`` from ``family, class, n, vector``: the rows of other classes in its family that each class is linked with."""
    # Grouped by the complement, the counts are dealt out anew for the join, where Spark can split a large family.
    counts = members.groupBy(F.bitwise_not("family").alias("_not")).agg(F.count(F.lit(1)).alias("size"))
    blocks = counts.select(F.bitwise_not("_not").alias("family"), F.expr(f"int(size div {TILE}) + 1").alias("blocks"))
    dealt = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # One column as key: rows dealt out by family would otherwise stay where they are, and all tiles of a family with them.
    tile = F.struct("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tiles = met.select(tile.alias("tile"), "block", "class", "n", "vector")

    def count(own: pa.Table) -> pa.Table:
        block, rows, n = own["block"].to_numpy(), units(matrix(own["vector"].combine_chunks())), own["n"].to_numpy()
        _, low, high = own["tile"][0].as_py().values()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        totals = np.zeros(len(rows), np.int64)
        for part in np.array_split(left, len(left) // 512 + 1):
            near = rows[part] @ rows[right].T >= cosine
            if low == high:
                near[np.arange(len(part)), np.searchsorted(right, part)] = False  # not with itself
            else:
                totals[right] += n[part] @ near
            totals[part] += near @ n[right]
        return pa.table({"class": own["class"], "links": pa.array(totals)})

    counted = tiles.groupBy("tile").applyInArrow(count, "class long, links long")
    return counted.groupBy("class").agg(F.sum("links").alias("links"))


def embedding_duplicates(docs: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str | None = "label") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with the same label, not NULL, are linked if their cosine is
    ``cosine`` or more; ``label`` None compares all. ``n_links`` counts the other
    vectors that a vector is linked with, ``component_id`` is the smallest id
    reachable over links, and only that vector of a group is ``kept``. Vectors
    that are NULL, empty or zero, or hold a NULL or non-finite entry, are linked
    with nothing, as are those of another length than most. Ids are expected once
    each; rows that repeat one count as vectors of their own.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    group = F.lit(0) if label is None else F.col(label)
    rows = docs.select(F.col(vec_id).alias("vec_id"), group.alias("label"), F.col(vector).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    alone = lambda of: of.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    length, n = usual_length(usable, "vector")
    if not n:
        return alone(rows)
    usable = usable.where(F.size("vector") == length)

    # Equal vectors are one class, so exact copies cost nothing further on.
    sample = usable.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE)
    codes = learn(units(np.array([r["vector"] for r in sample.collect()], np.float64)), n, cosine)
    grouped = usable.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least"))
    classes = stored(grouped.select(F.monotonically_increasing_id().alias("class"), "*", coded(F.col("vector"), codes).alias("c")).select("class", "label", "vector", "n", "least", "c.*"), "embedding-classes")
    vectors = classes.select("class", "vector")

    # Every class with the smallest one that it meets.
    posts = classes.select("class", "code", F.posexplode("keys").alias("table", "key"), "label").select("class", "code", F.struct("label", "table", "key").alias("post"))
    heads = posts.groupBy("post").agg(F.min(F.struct("class", "code")).alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = stored(posts.join(heads.select(F.struct("post.*").alias("post"), "head"), "post"), "embedding-posts")
    met = shared.select(F.col("class").alias("a"), F.col("code").alias("a_code"), F.col("head.class").alias("b"), F.col("head.code").alias("b_code"))
    nearest = met.where((F.col("a") > F.col("b")) & close(codes)).groupBy("a").agg(F.min("b").alias("b"))
    stars = stored(components(linked(nearest, vectors, cosine), "a", "b").select(F.col("node").alias("class"), F.col("component_id").alias("family")), "embedding-families")
    within = links_within(stars.join(classes.select("class", "n", "vector"), "class"), cosine)

    # Then members of different families that meet: those outside a post's largest family with all others.
    members = shared.join(stars, "class", "left").select("post", "class", "code", F.coalesce("family", "class").alias("family"))
    largest = members.groupBy("post", "family").count().groupBy("post").agg(F.max_by("family", F.struct("count", "family")).alias("main"), F.count(F.lit(1)).alias("families"))
    mixed = stored(members.join(largest.where("families > 1").select(F.struct("post.*").alias("post"), "main"), "post"), "embedding-mixed-posts")
    few = mixed.where("family != main").select("post", F.col("class").alias("a"), F.col("code").alias("a_code"), F.col("family").alias("a_family"))
    every = mixed.select("post", F.col("class").alias("b"), F.col("code").alias("b_code"), F.col("family").alias("b_family"), "main")
    once = (F.col("b_family") == F.col("main")) | (F.col("a") > F.col("b"))
    pairs = few.join(every, "post").where((F.col("a_family") != F.col("b_family")) & once & close(codes))
    found = stored(linked(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), vectors, cosine), "embedding-links")

    ends = found.select("a", "b").union(found.select("b", "a"))
    across = ends.join(classes.select(F.col("class").alias("b"), "n"), "b").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("links"))
    family = lambda end: stars.toDF(end, f"{end}_family")
    joined = found.join(family("a"), "a", "left").join(family("b"), "b", "left").select(F.coalesce("a_family", "a").alias("a"), F.coalesce("b_family", "b").alias("b"))
    merged = components(joined, "a", "b").select(F.col("node").alias("family"), F.col("component_id").alias("merged"))
    placed = classes.join(stars, "class", "left").withColumn("family", F.coalesce("family", "class")).join(merged, "family", "left")
    placed = placed.select("class", "label", "vector", "n", "least", F.coalesce("merged", "family").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    links = within.union(across).groupBy("class").agg(F.sum("links").alias("links"))
    result = placed.join(smallest, "component").join(links, "class", "left").select("label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    own = rows.join(result, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return own.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
