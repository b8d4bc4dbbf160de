"""Checks over directed links between entities.

An end of a link is a tuple of key columns (for example type, id and tract).
``reciprocal`` needs every link to have its reverse; ``link_counts`` does so per
pair of ends and counts the links each way; ``components`` groups
ends into families connected through any chain of links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, PASS, verdict
from stagecheck.operators.table import HIT, mark_matches


def reciprocal(
    edges: DataFrame,
    src: Sequence[Column],
    dst: Sequence[Column],
    keep: Sequence[str],
    message: Column | str = "no reverse link",
) -> DataFrame:
    """Add ``status``/``message``: PASS when some link runs from ``dst`` back to ``src``.

    A self-link is its own reverse. Any NULL end part matches nothing. The set
    of ends is reduced to distinct (src, dst) pairs before the join, so repeated
    links cost one row on that side; every input row keeps its own verdict, and
    Spark can split a link that repeats often.
    """
    if len(dst) != len(src):
        raise ValueError("both ends need the same number of key parts")
    judged = mark_matches(edges, [*dst, *src], [*src, *dst], edges)
    v = verdict((~F.col(HIT), FAIL, message))
    return judged.select(*keep, v.status.alias("status"), v.message.alias("message"))


def link_counts(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """One row per distinct (src, dst): ``links`` that way, ``reverse_links``, and ``status``.

    PASS when some link runs back, as a self-link does. Links with a NULL end
    are left out. Links are counted before they are joined, so the join's size
    is that of the distinct pairs.
    """
    whole = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    there = whole.groupBy(src, dst).agg(F.count(F.lit(1)).alias("links"))
    back = there.select(F.col(dst).alias(src), F.col(src).alias(dst), F.col("links").alias("reverse_links"))
    both = there.join(back, [src, dst], "left").na.fill(0, ["reverse_links"])
    return both.withColumn("status", F.when(F.col("reverse_links") > 0, PASS).otherwise(FAIL))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialize an iteration reliably and cut its lineage."""
    return df.checkpoint(eager=True)


def components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 200) -> DataFrame:
    """Connected components of an undirected graph given as pairs of node keys.

    Returns ``node, component_id, component_size`` for every node of a pair,
    where ``component_id`` is the smallest node key reachable from the node.
    Self-pairs make a node appear without linking it to anything else.

    Uses the alternating large-star / small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): each round is
    a few aggregations and joins over the edge list, with no per-node state
    collected anywhere, and the number of rounds grows with the logarithm of
    the component size rather than its diameter. Each round is checkpointed to
    ``spark.checkpoint.dir`` so the lineage stays short.
    """
    pairs = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    nodes = _checkpoint(pairs.select(F.col("x").alias("node")).union(pairs.select(F.col("y").alias("node"))).distinct())
    # Each undirected edge once, oriented from the larger key (hi) to the smaller (lo).
    current = _checkpoint(
        pairs.where(F.col("x") != F.col("y"))
        .select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
        .distinct()
    )
    for _ in range(max_rounds):
        current = _checkpoint(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labelled = nodes.join(current, nodes["node"] == current["hi"], "left").select(
        nodes["node"], F.coalesce(current["lo"], nodes["node"]).alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def _lowest(edges: DataFrame) -> DataFrame:
    """Each larger end's smallest neighbour ``m``, by the end as join key ``node`` (see ``_key``)."""
    return edges.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", _key("hi").alias("node"), "m")


def _key(node: str) -> Column:
    """A node as a struct: the join shuffles an aggregate anew by it, so Spark can split a hot node."""
    return F.struct(F.col(node).alias("key"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node of its closed neighbourhood.

    For each edge (hi, lo) the smaller end's neighbourhood minimum m(lo) is
    known from the edges where lo is the larger end; emit (hi, m(lo)).
    """
    joined = edges.withColumn("node", _key("lo")).join(_lowest(edges).drop("hi"), "node", "left")
    return joined.select("hi", F.least("m", "lo").alias("lo")).where(F.col("hi") != F.col("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and all its smaller neighbours to the smallest of them."""
    lowest = _lowest(edges)
    joined = edges.withColumn("node", _key("hi")).join(lowest.drop("hi"), "node")
    to_min = joined.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    hub = lowest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    both = to_min.union(hub).where(F.col("a") != F.col("b"))
    return both.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's centre.

    That holds when no node is both a centre (a ``lo``) and a leaf (a ``hi``)
    and no leaf has two centres. The check is one aggregation and an existence
    probe, not a comparison of whole edge sets.
    """
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return bad.limit(1).count() == 0
