"""Resharding that moves the fewest bytes.

A minimum-cost flow from the old shards' sizes to the new shards' capacities says
how many bytes each old shard keeps or hands to which new one. Inside a shard,
texts lie in blocks from the largest to the smallest, and the flow cuts this
order: what stays comes first, so mostly small texts move. Whole texts can't
meet the capacities exactly; a second flow evens out what is left with the
smallest texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablelens.llm.storage import saved


def cheapest_transfers(sizes: list[int], capacities: list[int], cost: list[list[int]] | None = None) -> list[list[int]]:
    """Bytes to send from each old shard to each new one, at the least total cost.

    Capacities must add up to the sizes or more. By default a byte costs 0 where
    it stays and 1 where it moves. Flow is sent along the cheapest path with room
    left until all bytes have a place.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the capacities can't hold all bytes")
    old, new = range(len(sizes)), range(len(capacities))
    cost = cost or [[int(i != j) for j in new] for i in old]
    sent = [[0] * len(capacities) for _ in old]
    left, room = list(sizes), list(capacities)
    while any(left):
        far = {("old", i): 0 for i in old if left[i]}
        via: dict = {}
        changed = True
        while changed:
            changed = False
            for i in old:
                for j in new:
                    there, back = ("new", j), ("old", i)
                    if back in far and far[back] + cost[i][j] < far.get(there, math.inf):
                        far[there], via[there], changed = far[back] + cost[i][j], back, True
                    if there in far and sent[i][j] and far[there] - cost[i][j] < far.get(back, math.inf):
                        far[back], via[back], changed = far[there] - cost[i][j], there, True
        at = min((("new", j) for j in new if room[j]), key=far.__getitem__)
        path = [at]
        while path[-1] in via:
            path.append(via[path[-1]])
        steps = list(zip(path[1:], path))
        undone = [sent[b[1]][a[1]] for a, b in steps if a[0] == "new"]
        flow = min(left[path[-1][1]], room[at[1]], *undone)
        for a, b in steps:
            if a[0] == "old":
                sent[a[1]][b[1]] += flow
            else:
                sent[b[1]][a[1]] -= flow
        left[path[-1][1]] -= flow
        room[at[1]] -= flow
    return sent


def _before(rows: DataFrame, value: Column) -> Column | DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the shard's rows that come earlier.

    Sums run inside small blocks; the blocks' own totals give each block its start.
    """
    block = ["shard", "scale", "part"]
    rows = rows.withColumn("_value", value)
    totals = rows.groupBy(*block).agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("shard").orderBy(F.desc("scale"), "part")
    starts = saved(totals.select(*block, (F.sum("_total").over(earlier) - F.col("_total")).alias("_start")))
    inside = Window.partitionBy(*block).orderBy("order", "doc_id", "mark").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("before", F.sum("_value").over(inside) - F.col("_value"))
    return summed.join(starts, block).withColumn("before", F.col("before") + F.col("_start")).drop("_value", "_start")


def _rebalance(rows: DataFrame, capacities: list[int]) -> DataFrame:
    """``rows`` with ``shard`` replaced by the one that the cheapest transfers give them to."""
    by_shard = {r["shard"]: r["size"] for r in rows.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    sizes = [by_shard.get(k, 0) for k in range(max([*by_shard, len(capacities) - 1]) + 1)]
    ranges = []
    for i, row in enumerate(cheapest_transfers(sizes, capacities)):
        upto, cuts = 0, []
        for j in sorted(range(len(capacities)), key=lambda j, i=i: (j != i, j)):
            if row[j]:
                upto += row[j]
                cuts.append(F.struct(F.lit(upto).cast("long").alias("upto"), F.lit(j).alias("to")))
        if cuts:
            ranges += [F.lit(i), F.array(*cuts)]
    if not ranges:
        return rows
    middle = F.col("before") + F.col("size") / 2
    to = F.filter(F.create_map(*ranges)[F.col("shard")], lambda cut: middle <= cut["upto"])[0]["to"]
    return _before(rows, F.col("size")).withColumn("shard", to).drop("before")


def reshard(docs: DataFrame, shards: int, capacities: list[int] | None = None) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``shard``, ``size``, ``mark``) a new shard and a slot in it.

    ``shard`` is the old shard, from 0; ``size`` is positive; ``mark`` tells rows
    with the same ``doc_id`` apart. Returns these with ``old_shard``, the new
    ``shard`` and ``slot``, which counts from 0 without gaps. Without
    ``capacities`` the new shards hold equal bytes, up to one text. Only the sizes of the shards
    come to the driver.
    """
    count, total = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacities = capacities or [total // shards + (k < total % shards) for k in range(shards)]
    parts = 16 + math.isqrt(count) // 16
    order = F.xxhash64("doc_id", "mark")
    rows = docs.select(
        "doc_id",
        "size",
        "mark",
        F.col("shard").alias("old_shard"),
        "shard",
        F.floor(4 * F.log2("size")).alias("scale"),
        F.pmod(order, F.lit(parts)).alias("part"),
        F.shiftrightunsigned(order, 8).alias("order"),
    )
    for _ in range(2):
        rows = saved(_rebalance(rows, capacities))
    return _before(rows, F.lit(1)).select("doc_id", "size", "mark", "old_shard", "shard", F.col("before").alias("slot"))


def placed_rows(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``placed`` (from :func:`reshard`) lists, with ``new_shard`` and ``slot``.

    Rows are matched by ``doc_id`` and, where ``docs`` has it, ``mark``. Rows that
    agree in these must be copies of each other: each place gets one of them.
    """
    key = [c for c in ("doc_id", "mark") if c in docs.columns]
    place = F.struct(F.col("shard").alias("new_shard"), "slot")
    places = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.collect_list(place).alias("_places"))
    met = docs.join(places, [docs[c].eqNullSafe(F.col(f"_{c}")) for c in key])
    single = F.size("_places") == 1
    once = met.where(single).unionByName(met.where(~single).dropDuplicates(key))
    return once.select(*docs.columns, F.inline("_places"))


def rewrite_affected(docs: DataFrame, placed: DataFrame, folder: str) -> list[int]:
    """Write the new shards that gained or lost a row to ``folder``, one subfolder each; returns them.

    ``docs`` holds the rows as :func:`placed_rows` takes them; ``placed`` comes
    from :func:`reshard`. Untouched shards keep their files.
    """
    moved = placed.where("shard <> old_shard")
    touched = moved.select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    affected = sorted(r[0] for r in touched.collect())
    # Every task writes a file for each shard: the texts are not shuffled once more only to have fewer files.
    placed_rows(docs, placed.where(F.col("shard").isin(affected))).write.partitionBy("new_shard").parquet(folder)
    return affected
