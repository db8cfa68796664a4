"""Connected components of a table of links, and of rows that are compared inside buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from tablelens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for links ``a``, ``b`` of long nodes.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    passes follows the logarithm of the number of nodes, and no step holds all
    neighbours of a node in memory. Links to oneself and NULLs are ignored; a
    node without another link does not appear.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = _state(stars)
    while state[0]:
        ways = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = ways.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(down.unionByName(low.withColumnRenamed("low", "b")).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def bucket_components(nodes: DataFrame, members: DataFrame, holding: Callable[[DataFrame], DataFrame], note: str = "node") -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every row of ``nodes``.

    ``members`` puts each ``node`` into one or more of the buckets in which it
    can meet its partners. ``holding`` gets pairs ``a``, ``b`` from common
    buckets, with the members' ``note`` as ``note_a`` and ``note_b``, and returns
    those that are links, further columns but the notes included.

    Large groups share their buckets. Each bucket first links its members to the
    one with the smallest note, which costs one comparison a member; only members
    that are still in different components are compared with the rest.
    """
    pivot = [F.min_by("node", note).alias("pivot"), F.min(note).alias("least")] if note != "node" else [F.min("node").alias("pivot")]
    least = "least" if note != "node" else "pivot"
    pivots = members.groupBy("bucket").agg(*pivot, F.count("*").alias("n")).where("n > 1")
    # A node's many buckets don't show in Spark's estimate of the size, which would have it collect them all for a broadcast.
    shared = saved(members.join(pivots.drop("n").hint("merge"), "bucket"))
    side = lambda node, noted, k: [F.col(node).alias(k), F.col(noted).alias(f"note_{k}")]
    starred = holding(shared.where("node <> pivot").select(*side("node", note, "a"), *side("pivot", least, "b")))
    stars = saved(connected_components(starred))

    rooted = saved(shared.join(stars, "node", "left").select("bucket", *dict.fromkeys(("node", note)), F.coalesce("root", "node").alias("root")))
    roots = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = roots.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("most"), F.count("*").alias("roots"))
    rooted = rooted.join(mixed.where("roots > 1"), "bucket")
    one = rooted.where("root <> most").select("bucket", *side("node", note, "a"), F.col("root").alias("root_a"))
    other = rooted.select("bucket", *side("node", note, "b"), F.col("root").alias("root_b"))
    links = holding(one.join(other.hint("merge"), "bucket").where("root_a <> root_b").drop("bucket"))
    joined = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    joined = joined.select(F.col("node").alias("root"), F.col("root").alias("low"))
    named = nodes.select("node").join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return saved(named.join(joined, "root", "left").select("node", F.coalesce("low", "root").alias("root")))
