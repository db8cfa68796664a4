"""Joins: equi-joins with a row-origin indicator, and membership tests.

NULL keys never match (SQL semantics): matching NULL to NULL would build a
product of all NULL-keyed rows on both sides, a skewed join that grows
quadratically. ``null_equal=True`` asks for it explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
    null_equal: bool = False,
    validate: str | None = None,
) -> DataFrame:
    """Equi-join on ``on`` with pandas-style output.

    Key columns appear once (coalesced from both sides for outer joins);
    other columns present on both sides get ``suffixes``. ``indicator`` adds
    a column with 'both', 'left_only' or 'right_only'. Catalyst picks the
    strategy: a broadcast join when one side is known to be small, else a
    sort-merge join; adaptive execution splits skewed partitions.

    ``validate`` ('one_to_one', 'one_to_many', 'many_to_one') checks that the
    key is unique on the side(s) it names before joining, with one small
    eager aggregate per side, and raises ``ValueError`` otherwise.
    """
    on = list(on)
    if validate:
        sides = {"one_to_one": (left, right), "one_to_many": (left,), "many_to_one": (right,)}[validate]
        for side in sides:
            repeated = side.where(" AND ".join(f"`{k}` IS NOT NULL" for k in on)).groupBy(*on).count().where(
                "count > 1").limit(1).count()
            if repeated:
                raise ValueError(f"merge keys {on} are not unique as {validate!r} requires")
    lmark, rmark = "__in_left", "__in_right"
    lt = left.withColumn(lmark, F.lit(True)).alias("l")
    rt = right.withColumn(rmark, F.lit(True)).alias("r")
    cond = None
    for k in on:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) if null_equal else F.col(f"l.{k}") == F.col(f"r.{k}")
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)
    common = (set(left.columns) & set(right.columns)) - set(on)
    cols = []
    for k in on:
        if how in ("inner", "left", "left_outer"):
            cols.append(F.col(f"l.{k}").alias(k))
        elif how in ("right", "right_outer"):
            cols.append(F.col(f"r.{k}").alias(k))
        else:
            cols.append(F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k))
    for c in left.columns:
        if c not in on:
            cols.append(F.col(f"l.{c}").alias(c + suffixes[0] if c in common else c))
    for c in right.columns:
        if c not in on:
            cols.append(F.col(f"r.{c}").alias(c + suffixes[1] if c in common else c))
    if indicator:
        cols.append(
            F.when(F.col(f"l.{lmark}").isNotNull() & F.col(f"r.{rmark}").isNotNull(), "both")
            .when(F.col(f"l.{lmark}").isNotNull(), "left_only")
            .otherwise("right_only")
            .alias(indicator)
        )
    return joined.select(*cols)


def isin_table(df: DataFrame, other: DataFrame, on: Sequence[str], negate: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is (``negate``: is not) in ``other``.

    A semi or anti join: each row of ``df`` appears at most once, however
    often its key repeats in ``other``. A NULL key is never "in" ``other``,
    so ``negate=True`` keeps it. Only the existence of a key matters, so
    ``other`` is reduced to its distinct keys first, a partial aggregate
    that shuffles at most one row per key and task.
    """
    keys = other.select(*on).distinct()
    return df.join(keys, on=list(on), how="left_anti" if negate else "left_semi")
