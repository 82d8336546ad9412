"""Iterative graph algorithms on edge DataFrames.

Vertices are identified by a key struct (here ``struct(company, employee)``).
Each iteration is a join of the edges with the current vertex values and a
grouped aggregate; the driver only runs the loop and reads one or two
numbers per iteration to decide convergence.  Vertex tables are written to
the session's checkpoint folder after every iteration, so plans stay one iteration deep and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.skew import join_unique
from pulsekit.operators.storage import bucketed
from pulsekit.session import checkpoint_root, forget_checkpoint


def unique_numbers(vertices: DataFrame, keys: Sequence[str]) -> Callable[..., Column]:
    """A function from the values of ``keys`` to a long that no two rows of ``vertices`` share.

    ``vertices`` has each vertex once.  The long is a 64-bit hash, so edges get
    it without a join; should two vertices share one, another seed is taken.
    """
    total = vertices.count()
    for seed in count():
        if vertices.select(F.xxhash64(F.lit(seed), *keys)).distinct().count() == total:
            return lambda *values: F.xxhash64(F.lit(seed), *values)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    Alternates two contractions of the edge list until every vertex links to
    its component's smallest one: each vertex links first its larger
    neighbours, then its smaller ones, to the smallest vertex it can see.
    Long chains shrink geometrically, so the number of rounds grows with the
    logarithm of the graph, and the loop has no round limit.  Edges that join
    a vertex to itself are ignored.  Vertices may be of any orderable type;
    long ids are the fastest.  Output: vertex, component.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m")).distinct().checkpoint()
    while (total := _unfinished(pairs)):
        both = pairs.unionByName(pairs.select(F.col("m").alias("v"), F.col("v").alias("m")))
        seen = _link_to_smallest(both, 2 * total).where(F.col("n") > F.col("v"))
        larger = seen.select(F.col("n").alias("v"), F.least("low", "v").alias("m")).distinct().checkpoint()
        forget_checkpoint(pairs)
        seen = _link_to_smallest(larger, total)
        pairs = (
            seen.where(F.col("n") != F.col("low")).select(F.col("n").alias("v"), F.col("low").alias("m"))
            .unionByName(seen.select("v", F.col("low").alias("m")))
            .distinct().checkpoint()
        )
        forget_checkpoint(larger)
    roots = pairs.select(F.col("m").alias("vertex"), F.col("m").alias("component")).distinct()
    return pairs.select(F.col("v").alias("vertex"), F.col("m").alias("component")).unionByName(roots)


def _unfinished(pairs: DataFrame) -> int:
    """Number of edges, or 0 once no vertex links to two others or to one that links on."""
    ends = pairs.select(F.col("v").alias("x"), F.lit(1).alias("up")).unionByName(
        pairs.select(F.col("m").alias("x"), F.lit(0).alias("up")))
    ends = ends.groupBy("x").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    edges, open_ = ends.agg(F.sum("up"), F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0)))).first()
    return edges if open_ else 0


def _link_to_smallest(pairs: DataFrame, total: int) -> DataFrame:
    """Neighbour pairs (v, m) as (v, n, low): n the neighbour, low the smallest neighbour of v."""
    low = pairs.groupBy("v").agg(F.min("m").alias("low"), F.count(F.lit(1)).alias("rows"))
    return join_unique(pairs.withColumnRenamed("m", "n"), low, ["v"], total)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, near: tuple[str, str] | None = None) -> DataFrame:
    """Weighted PageRank over all vertices of ``edges`` (ranks add up to 1).

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u, v) / out(u)
    + mass of vertices without out-edges / N).  Iterates until the L1 change
    is below ``tol``; the remaining L1 error is then below
    ``tol * damping / (1 - damping)``.  The change shrinks by the damping
    factor in every round, so the loop needs no limit.

    Edges are stored once, in buckets, and stay there: a round moves only the
    ranks to them and sums back.  ``near`` names two columns of ``edges`` with
    the neighbourhoods of source and destination, each vertex having one.  The
    edges of a neighbourhood share a bucket, so the more of them end within
    it, the fewer sums are moved.

    Each round's ranks are checkpointed, which cuts the lineage, so a lost
    executor costs at most one round; the files of the round before are
    deleted.  Output: vertex, rank, in_weight (of all edges to the vertex).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near_u, near_v = map(F.col, near) if near else (F.xxhash64(src), F.xxhash64(dst))
    rows = edges.select(near_u.alias("near_u"), F.col(src).alias("u"), near_v.alias("near_v"), F.col(dst).alias("v"),
                        F.col(weight).alias("w"))
    rows = rows.repartition(buckets, "near_u").groupBy("near_u", "u", "near_v", "v").agg(F.sum("w").alias("w"))
    with bucketed(rows, buckets, "near_u") as e:
        ends = e.selectExpr("near_u AS near", "u AS vertex", "w AS out", "0 AS in").unionByName(
            e.selectExpr("near_v AS near", "v AS vertex", "0 AS out", "w AS in"))
        vertices = ends.groupBy("near", "vertex").agg(F.sum("out").alias("out"), F.sum("in").alias("in_weight")).checkpoint()
        n = vertices.count()
        if n == 0:
            return vertices.select("vertex", F.lit(None).cast("double").alias("rank"), "in_weight")
        ranks = vertices.select("near", "vertex", "out", F.lit(1.0 / n).alias("rank"))
        sink_mass = ranks.where("out = 0").agg(F.sum("rank")).first()[0] or 0.0
        change, stored = tol, None
        while change >= tol:
            given = ranks.where("out > 0").select(
                F.col("near").alias("near_u"), F.col("vertex").alias("u"), (F.col("rank") / F.col("out")).alias("share"))
            received = e.join(given.repartition(buckets, "near_u").hint("shuffle_hash"), ["near_u", "u"]).groupBy(
                F.col("near_v").alias("near"), F.col("v").alias("vertex")).agg(F.sum(F.col("share") * F.col("w")).alias("c"))
            base = (1.0 - damping) / n + damping * sink_mass / n
            new = ranks.withColumnRenamed("rank", "old").join(received, ["near", "vertex"], "left").select(
                "near", "vertex", "out", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
            ).checkpoint()
            stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d"),
                            F.sum(F.when(F.col("out") == 0, F.col("rank"))).alias("s")).first()
            if stored is not None:
                forget_checkpoint(stored)
            stored, ranks, sink_mass, change = new, new.drop("old"), stats["s"] or 0.0, stats["d"]
    return ranks.join(vertices.select("vertex", "in_weight"), "vertex").select("vertex", "rank", "in_weight")
