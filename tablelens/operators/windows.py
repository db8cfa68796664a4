"""Ordered operators within groups: group statistics on rows, ranks, shifts, running and moving windows.

These use windows partitioned by the group columns, so each group is
sorted in one task; they suit groups such as accounts, whose size is
bounded by their activity. For one order over a whole table use
``tablelens.operators.ordering`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.ordering import OrderKey, _sort_column, normalize_keys

_MICROS_PER_DAY = 86_400_000_000


def _sort(order_by: Sequence[OrderKey]) -> list[Column]:
    return [_sort_column(c, a, nl) for c, a, nl in normalize_keys(order_by)]


def transform(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Attach group statistics to every row.

    The statistics are aggregated once per group (a partial aggregate) and
    joined back on the group key, instead of a window over each group.
    """
    stats = df.groupBy(*by).agg(*[a.alias(n) for n, a in aggs.items()])
    return df.join(stats, on=list(by), how="left")


def average_rank(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    ascending: bool = True,
    rank: str = "rank",
    pct: str | None = None,
) -> DataFrame:
    """Rank of ``col`` within each group, ties sharing the mean of their positions.

    ``rank() + (ties - 1) / 2``; a missing value gets a NULL rank and is not
    counted. ``pct`` divides by the group's number of ranked rows.
    """
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, col))
    r = F.rank().over(w) + (ties - 1) / 2.0
    out = df.withColumn(rank, F.when(F.col(col).isNotNull(), r.cast("double")))
    if pct:
        n = F.count(F.col(col)).over(Window.partitionBy(*by))
        out = out.withColumn(pct, F.col(rank) / n)
    return out


def rank(df: DataFrame, col: str, by: Sequence[str], method: str = "average", ascending: bool = True,
         out: str = "rank", pct: bool = False, order_by: Sequence[OrderKey] = ()) -> DataFrame:
    """Rank of ``col`` within each group by ``method``: average, min, max, dense or first.

    A missing value gets a NULL rank and is not counted. ``first`` breaks
    ties by ``order_by``. ``pct`` divides by the group's number of ranked rows.
    """
    if method == "average":
        return average_rank(df, col, by, ascending, rank=out, pct=out if pct else None)
    value = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(value)
    first = Window.partitionBy(*by).orderBy(value, *_sort(order_by))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, col))
    r = {
        "min": F.rank().over(w),
        "max": F.rank().over(w) + ties - 1,
        "dense": F.dense_rank().over(w),
        "first": F.row_number().over(first),
    }[method].cast("double")
    if pct:
        r = r / F.count(F.col(col)).over(Window.partitionBy(*by))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), r))


def shift(df: DataFrame, cols: Mapping[str, str], order_by: Sequence[OrderKey], by: Sequence[str],
          periods: int = 1) -> DataFrame:
    """``out = lag(col, periods)`` within each group in order; nothing is filled."""
    w = Window.partitionBy(*by).orderBy(*_sort(order_by))
    return df.withColumns({out: F.lag(c, periods).over(w) for out, c in cols.items()})


def diff_and_pct_change(df: DataFrame, col: str, order_by: Sequence[OrderKey], by: Sequence[str],
                        prev: str = "prev", change: str = "change",
                        pct_change: str = "pct_change") -> DataFrame:
    """Previous row's value, difference and relative change; NULL where undefined."""
    w = Window.partitionBy(*by).orderBy(*_sort(order_by))
    out = df.withColumn(prev, F.lag(col, 1).over(w))
    out = out.withColumn(change, F.col(col) - F.col(prev))
    return out.withColumn(pct_change, F.try_divide(F.col(change), F.col(prev)))


def cumulative(df: DataFrame, aggs: Mapping[str, Column], order_by: Sequence[OrderKey],
               by: Sequence[str], mask_on: str | None = None) -> DataFrame:
    """Running aggregates (sum, count, min, max, ...) from each group's first row to the current one.

    With ``mask_on`` a row whose ``mask_on`` value is missing gets NULL
    results (the running value skips it and resumes after it).
    """
    w = Window.partitionBy(*by).orderBy(*_sort(order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if mask_on is None:
        return df.withColumns({n: a.over(w) for n, a in aggs.items()})
    keep = F.col(mask_on).isNotNull()
    return df.withColumns({n: F.when(keep, a.over(w)) for n, a in aggs.items()})


def rolling_rows(df: DataFrame, aggs: Mapping[str, Column], n: int, order_by: Sequence[OrderKey],
                 by: Sequence[str], min_periods: int | None = None) -> DataFrame:
    """Moving aggregates over the current row and the ``n - 1`` before it.

    Results are NULL until the window holds ``min_periods`` rows (default ``n``).
    """
    need = n if min_periods is None else min_periods
    w = Window.partitionBy(*by).orderBy(*_sort(order_by)).rowsBetween(1 - n, 0)
    size = F.count(F.lit(1)).over(w)
    return df.withColumns({k: F.when(size >= need, a.over(w)) for k, a in aggs.items()})


def rolling_time(df: DataFrame, aggs: Mapping[str, Column], ts: str, days: float,
                 by: Sequence[str]) -> DataFrame:
    """Moving aggregates over rows with time in ``(t - days, t]``, ties at ``t`` included.

    A range frame on the timestamp in microseconds, so the bounds are exact.
    Time is cut into periods as long as the window. Each row also serves as
    context in the period after its own, so a task sorts one group's rows of
    two periods, however many rows the group has in all.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    width = int(round(days * _MICROS_PER_DAY))
    period = F.floor(F.col("__t") / F.lit(width))
    keyed = df.withColumn("__t", micros).withColumn("__own", period)
    keyed = keyed.withColumn("__period", F.explode(F.array_distinct(F.array(F.col("__own"), F.col("__own") + 1))))
    w = Window.partitionBy(*by, "__period").orderBy("__t").rangeBetween(1 - width, 0)
    out = keyed.withColumns({k: a.over(w) for k, a in aggs.items()})
    return out.where(F.col("__period").eqNullSafe(F.col("__own"))).drop("__t", "__own", "__period")
