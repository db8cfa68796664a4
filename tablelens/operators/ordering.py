"""Operators over one total order of a whole table, or of every group in it.

A window with no ``partitionBy`` puts every row into one task, and one
partitioned by an account puts a busy account into one. These operators
instead let Spark sort the table into ranges of the whole order
(``repartitionByRange``), save the ranges with their numbers, and combine two
steps: a window inside each range, and what earlier ranges hand on, from a
small table of one or two rows a range.

Ties on a hot sort key are split across ranges by the later keys, so one
value or group holding a third of the rows still spreads over many tasks.
Sort keys must form a total order for positions to be deterministic. NULL
sorts last by default, NaN after all numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.sources.files import saved

OrderKey = str | tuple

#: Rows that a task sorts for a window. More tasks, not larger ones, take up larger tables.
ROWS_A_TASK = 250_000
_RANGE = "__range"
_AGGREGATES = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
#: How the values of earlier ranges add up.
_COMBINED = {**_AGGREGATES, "count": F.sum}


def normalize_keys(order_by: Sequence[OrderKey]) -> list[tuple[str, bool, bool]]:
    """Each key as ``(column, ascending, nulls_last)``; NULL sorts last by default."""
    out = []
    for k in order_by:
        if isinstance(k, str):
            out.append((k, True, True))
        elif len(k) == 2:
            out.append((k[0], bool(k[1]), True))
        else:
            out.append((k[0], bool(k[1]), bool(k[2])))
    return out


def sort_columns(order_by: Sequence[OrderKey]) -> list[Column]:
    """Spark's sort expressions for the keys."""
    return [_sort_column(c, a, nl) for c, a, nl in normalize_keys(order_by)]


def in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` saved in ranges of ``order``, numbered in that order by ``__range``.

    Rows that are equal in all keys share a range. Spark chooses the bounds from
    a sample and merges small ranges, unless ``partitions`` fixes their number.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return saved(ranged.withColumn(_RANGE, F.spark_partition_id()))


def task_count(df: DataFrame) -> int:
    """So many tasks that none sorts many more than ``ROWS_A_TASK`` rows of a saved table, and no core is idle."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_A_TASK))


def global_positions(
    df: DataFrame,
    order_by: Sequence[OrderKey],
    running: Mapping[str, Column | str] | None = None,
    position: str | None = "position",
    totals: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` in the given order and inclusive running sums.

    ``running`` maps an output name to a column (or expression) whose running
    sum, in order, is wanted. With ``totals=True`` each row also gets
    ``<name>_total`` (and ``n_total``), the sum over the whole table.
    """
    order = sort_columns(order_by)
    running = {o: F.col(e) if isinstance(e, str) else e for o, e in (running or {}).items()}
    ranged = in_ranges(df.select("*", *[e.alias(f"__v_{o}") for o, e in running.items()]), order, partitions)
    inside = Window.partitionBy(_RANGE).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", F.row_number().over(inside).alias("__p"), *[F.sum(f"__v_{o}").over(upto).alias(f"__w_{o}") for o in running])

    sums = ranged.groupBy(_RANGE).agg(F.count("*").alias("__n"), *[F.sum(f"__v_{o}").alias(f"__s_{o}") for o in running])
    before, whole = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    offsets = sums.select(
        _RANGE,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        F.sum("__n").over(whole).alias("n_total"),
        *[F.coalesce(F.sum(f"__s_{o}").over(before), F.lit(0)).alias(f"__before_{o}") for o in running],
        *[F.sum(f"__s_{o}").over(whole).alias(f"{o}_total") for o in running],
    )
    out = [F.col(f"`{c}`") for c in df.columns]
    if totals:
        out += ["n_total", *[f"{o}_total" for o in running]]
    if position:
        out.append((F.col("__n_before") + F.col("__p") - 1).alias(position))
    out += [(F.col(f"__before_{o}") + F.col(f"__w_{o}")).alias(o) for o in running]
    return summed.join(F.broadcast(offsets), _RANGE).select(*out)  # one row a range


def _handed_on(
    ranged: DataFrame,
    by: Sequence[str],
    rows: DataFrame,
    values: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """``rows`` with ``outputs`` from the earlier ranges of their group, NULL where it has none.

    Only the first and the last group of a range can reach into others.
    ``values`` turns their rows into one row for each range and group, of which
    ``outputs`` take window expressions over the group's ranges.
    """
    group = F.struct(*by)
    ends = ranged.groupBy(_RANGE).agg(F.min(group).alias("__first"), F.max(group).alias("__last"))
    reaching = ranged.join(F.broadcast(ends), _RANGE).where(
        group.eqNullSafe(F.col("__first")) | group.eqNullSafe(F.col("__last")))
    keys = {b: f"__by{i}" for i, b in enumerate(by)}
    carry = values(reaching).select(
        F.col(_RANGE).alias("__at"), *[F.col(b).alias(k) for b, k in keys.items()], *[c.alias(o) for o, c in outputs.items()])
    on = [F.col(_RANGE) == F.col("__at"), *[F.col(b).eqNullSafe(F.col(k)) for b, k in keys.items()]]
    return rows.join(F.broadcast(carry), on, "left").drop("__at", *keys.values())  # at most two rows a range


def grouped_running(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[OrderKey],
    running: Mapping[str, tuple[str, str]],
    previous: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running aggregates and previous-row values within each ``by`` group, in ``order_by``.

    ``running`` maps an output name to ``(column, how)`` with ``how`` in
    count, sum, min, max: the aggregate over the group's rows up to and
    including the current one. ``previous`` maps an output name to a column
    whose value on the group's previous row is wanted (NULL on its first).
    ``order_by`` must break ties within a group.
    """
    previous = dict(previous or {})
    order = sort_columns(order_by)
    ranged = in_ranges(df, [*[F.col(b).asc_nulls_first() for b in by], *order], partitions)
    inside = Window.partitionBy(_RANGE, *by).orderBy(*order)
    out = _running(ranged, by, inside, inside.rowsBetween(Window.unboundedPreceding, Window.currentRow), running, previous)
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *running, *previous)


def as_of(df: DataFrame, by: Sequence[str], time: str, known: Mapping[str, tuple[str, str]], partitions: int | None = None) -> DataFrame:
    """What the rows of a group knew of each other: aggregates over the rows with an earlier ``time``.

    ``known`` maps an output name to ``(column, how)`` as in
    :func:`grouped_running`. Rows at the same time don't see each other. To
    look one table up in another, append both, with NULL in the columns that a
    table does not have: aggregates pass over NULL. ``time`` is a whole number,
    such as microseconds. A count is 0 and other aggregates are NULL where
    nothing came earlier; rows without a time see nothing.
    """
    ranged = in_ranges(df, [*[F.col(b).asc_nulls_first() for b in by], F.col(time).asc_nulls_first()], partitions)
    inside = Window.partitionBy(_RANGE, *by).orderBy(F.col(time).asc_nulls_first())
    out = _running(ranged, by, inside, inside.rangeBetween(Window.unboundedPreceding, -1), known, {})
    seen = [F.when(F.col(time).isNotNull(), F.col(o)).alias(o) if how != "count" else
            F.when(F.col(time).isNotNull(), F.coalesce(o, F.lit(0))).otherwise(0).alias(o) for o, (_, how) in known.items()]
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *seen)


def _running(ranged: DataFrame, by: Sequence[str], inside, frame, running: Mapping[str, tuple[str, str]], previous: Mapping[str, str]) -> DataFrame:
    """``ranged`` with the ``running`` aggregates over ``frame`` and the ``previous`` values, earlier ranges included."""
    def summed(rows: DataFrame, over) -> DataFrame:
        return rows.select("*", *[_AGGREGATES[how](c).over(over).alias(f"__w_{o}") for o, (c, how) in running.items()])

    def whole(rows: DataFrame) -> DataFrame:
        """The aggregates over each range and group, with the values of its last row."""
        if not previous:
            return rows.groupBy(_RANGE, *by).agg(*[_AGGREGATES[how](c).alias(f"__w_{o}") for o, (c, how) in running.items()])
        upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return summed(rows, upto).withColumn("__more", F.lead(F.lit(True)).over(inside)).where("__more IS NULL")

    ranges = Window.partitionBy(*by).orderBy(_RANGE)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    handed = {f"__c_{o}": _COMBINED[how](f"__w_{o}").over(earlier) for o, (_, how) in running.items()}
    handed |= {f"__q_{o}": F.lag(c).over(ranges) for o, c in previous.items()}
    within = summed(ranged.repartition(task_count(ranged), _RANGE, *by), frame)
    if previous:
        opens = (F.row_number().over(inside) == 1).alias("__opens")
        within = within.select("*", opens, *[F.lag(c).over(inside).alias(f"__l_{o}") for o, c in previous.items()])
    out = _handed_on(ranged, by, within, whole, handed)

    def both(o: str, how: str) -> Column:
        here, there = F.col(f"__w_{o}"), F.col(f"__c_{o}")
        if how in ("min", "max"):
            return (F.least if how == "min" else F.greatest)(here, there)
        return F.coalesce(here + there, here, there)

    return out.select(
        *[F.col(f"`{c}`") for c in ranged.columns],
        *[both(o, how).alias(o) for o, (_, how) in running.items()],
        *[F.when(F.col("__opens"), F.col(f"__q_{o}")).otherwise(F.col(f"__l_{o}")).alias(o) for o in previous],
    )


def grouped_rolling_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[OrderKey],
    col: str,
    n: int,
    mean: str | None = "mean",
    maximum: str | None = "max",
    min_periods: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Mean and maximum of ``col`` over each row and the ``n - 1`` rows before it in its group.

    Results are NULL until the window holds ``min_periods`` rows (default
    ``n``). The first rows of a range take the values that they lack from the
    group's last ``n - 1`` rows of earlier ranges.
    """
    need = n if min_periods is None else min_periods
    order = sort_columns(order_by)
    ranged = in_ranges(df, [*[F.col(b).asc_nulls_first() for b in by], *order], partitions)
    inside = Window.partitionBy(_RANGE, *by).orderBy(*order)
    # Rows without a value hold a place in the window, so values are wrapped.
    value = F.struct(F.col(col).cast("double").alias("v"))
    last_rows = F.collect_list(value).over(inside.rowsBetween(1 - n, 0))

    def tails(rows: DataFrame) -> DataFrame:
        ends = rows.select("*", last_rows.alias("__tail"), F.lead(F.lit(True)).over(inside).alias("__more"))
        return ends.where("__more IS NULL")

    # Every earlier range of a group holds one of its rows at least.
    earlier = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(1 - n, -1)
    out = _handed_on(ranged, by, ranged.withColumn("__here", last_rows), tails, {"__there": F.flatten(F.collect_list("__tail").over(earlier))})
    seen = F.concat(F.coalesce("__there", F.array().cast("array<struct<v:double>>")), "__here")
    rows = F.slice(seen, F.greatest(F.size(seen) - n + 1, F.lit(1)), n)
    out = out.withColumn("__rows", rows).withColumn("__values", F.filter(F.col("__rows")["v"], lambda v: v.isNotNull()))
    full = F.size("__rows") >= need
    total = F.aggregate("__values", F.lit(0.0), lambda s, v: s + v)
    outs = []
    if mean:
        outs.append(F.when(full & (F.size("__values") > 0), total / F.size("__values")).alias(mean))
    if maximum:
        outs.append(F.when(full, F.array_max("__values")).alias(maximum))
    return out.select(*[F.col(f"`{x}`") for x in df.columns], *outs)


def global_average_rank(
    df: DataFrame,
    col: str,
    ascending: bool = True,
    rank: str = "rank",
    pct: str | None = "pct",
    partitions: int | None = None,
) -> DataFrame:
    """Rank of ``col`` over all rows, ties sharing the mean of their positions.

    Works on the table of distinct values and their counts, so the ordering
    job is over distinct values; the ranks are then joined back by value
    (adaptive execution splits a hot value's partition). Rows with a missing
    value (NULL or NaN) get NULL rank.
    """
    value = nan_to_null(col) if df.schema[col].dataType.typeName() in ("double", "float") else F.col(col)
    counts = df.select(value.alias("__value")).where("__value IS NOT NULL").groupBy("__value").agg(F.count("*").alias("__c"))
    ranked = global_positions(
        counts, [("__value", ascending)], running={"__cum": "__c"}, position=None, totals=True, partitions=partitions)
    ranked = ranked.select(
        "__value",
        (F.col("__cum") - F.col("__c") + (F.col("__c") + 1) / 2.0).alias(rank),
        F.col("__cum_total").alias("__rows"),
    )
    out = df.join(ranked, F.col(col) == F.col("__value"), "left").drop("__value")
    if pct:
        out = out.withColumn(pct, F.col(rank) / F.col("__rows"))
    return out.drop("__rows")


def slice_rows(df: DataFrame, order_by: Sequence[OrderKey], start: int, stop: int,
               position: str = "position") -> DataFrame:
    """Rows at 0-based positions ``[start, stop)`` of the order.

    Planned as a distributed top-k (``TakeOrderedAndProject`` with offset):
    each task keeps at most ``stop`` rows, so the cost does not depend on the
    table size beyond one scan. Needs ``stop`` to be small.
    """
    keys = normalize_keys(order_by)
    sort_cols = [_sort_column(c, a, nl) for c, a, nl in keys]
    page = df.orderBy(*sort_cols).offset(start).limit(max(0, stop - start))
    numbered = page.withColumn(
        position, F.lit(start - 1) + F.row_number().over(Window.orderBy(*sort_cols))
    )
    return numbered


def _sort_column(name: str, ascending: bool, nulls_last: bool) -> Column:
    c = F.col(name)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def sort_values(df: DataFrame, order_by: Sequence[OrderKey]) -> DataFrame:
    """Multi-key global sort; NULL sorts last unless a key says otherwise."""
    return df.orderBy(*[_sort_column(c, a, nl) for c, a, nl in normalize_keys(order_by)])


def top_k(
    df: DataFrame,
    order_by: Sequence[OrderKey],
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of the order, overall or within each ``by`` group.

    Per group it filters ``row_number() <= k`` on a literal, which Spark
    plans as a ``WindowGroupLimit`` before and after the shuffle, so a task
    never keeps more than ``k`` rows of a group.
    """
    sort_cols = [_sort_column(c, a, nl) for c, a, nl in normalize_keys(order_by)]
    if not by:
        top = df.orderBy(*sort_cols).limit(k)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*sort_cols)))
    w = Window.partitionBy(*by).orderBy(*sort_cols)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))


def concat(frames: Sequence[DataFrame], join: str = "outer") -> DataFrame:
    """Append frames by column name, keeping duplicates.

    ``join='outer'`` keeps every column (NULL where a frame lacks it);
    ``join='inner'`` keeps only the columns all frames share.
    """
    if join == "inner":
        common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
        frames = [f.select(*common) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
