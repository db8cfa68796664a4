"""Cleaning: missing values, repeats, and binning by value or by quantile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablelens.operators.ordering import OrderKey, _sort_column, grouped_running, normalize_keys, top_k
from tablelens.operators.quantiles import exact_quantiles, mode_by


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _nan_as_null(df: DataFrame, name: str) -> Column:
    """Column ``name`` with NaN as NULL."""
    kind = df.schema[name].dataType
    if isinstance(kind, (DoubleType, FloatType)):
        return F.nanvl(F.col(name), F.lit(None).cast(kind))
    return F.col(name)


def dropna(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any",
           thresh: int | None = None) -> DataFrame:
    """Drop rows with missing (NULL or NaN) values in ``subset`` (default: all columns).

    ``how='any'`` drops a row with any missing value, ``how='all'`` only a row
    missing all of them; ``thresh`` keeps rows with at least that many present.
    """
    cols = list(subset) if subset is not None else df.columns
    tests = [_present(df, c) for c in cols]
    if thresh is not None:
        present = sum((t.cast("int") for t in tests), F.lit(0))
        return df.where(present >= thresh)
    keep = tests[0]
    for t in tests[1:]:
        keep = (keep & t) if how == "any" else (keep | t)
    return df.where(keep)


def drop_duplicates(df: DataFrame, subset: Sequence[str], order_by: Sequence[OrderKey] | None = None,
                    keep: str = "any") -> DataFrame:
    """One row per ``subset`` key.

    ``keep='any'`` suits tables whose rows with equal keys are copies: it is
    a partial aggregate, so copies collapse in each map task before the
    shuffle. ``keep='first'`` or ``'last'`` keeps the first or last row in
    ``order_by`` (``min``/``max`` of a struct, also partial); ``keep='none'``
    drops every key that occurs more than once.
    """
    subset = list(subset)
    if keep == "any":
        return df.dropDuplicates(subset)
    if keep == "none":
        single = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("__n")).where("__n = 1").drop("__n")
        on = [df[c].eqNullSafe(single[c]) for c in subset]
        return df.join(single, on=on, how="left_semi")
    if keep not in ("first", "last") or not order_by:
        raise ValueError("keep='first' or 'last' needs order_by; or use 'any' or 'none'")
    keys = normalize_keys(order_by)
    if keep == "last":
        keys = [(c, not ascending, not nulls_last) for c, ascending, nulls_last in keys]
    return top_k(df, keys, 1, by=subset, rank="__rank").drop("__rank")


def fillna(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values (NULL, and NaN in float columns) with a constant per column."""
    out = df
    for c, v in values.items():
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            col = F.nanvl(col, F.lit(None).cast(df.schema[c].dataType))
        out = out.withColumn(c, F.coalesce(col, F.lit(v)))
    return out


def fillna_by_group(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    strategy: str = "median",
    out: str | None = None,
) -> DataFrame:
    """Fill missing ``col`` with its group's median, mean or mode.

    The group statistic is computed once per group and joined back, rather
    than computed over a window, so a group with few distinct keys does not
    put all its rows into one task.
    """
    out = out or col
    clean = df.select(*by, F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double")).alias(col))
    if strategy == "median":
        stat = exact_quantiles(clean, col, {"__fill": 0.5}, by=by)
    elif strategy == "mean":
        stat = clean.groupBy(*by).agg(F.avg(col).alias("__fill"))
    elif strategy == "mode":
        stat = mode_by(clean, col, by, name="__fill")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    joined = df.join(stat, on=[df[b].eqNullSafe(stat[b]) for b in by], how="left")
    joined = joined.select(df["*"], stat["__fill"])
    return joined.withColumn(out, F.coalesce(_nan_as_null(df, col), F.col("__fill"))).drop("__fill")


def fill_along(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[OrderKey],
    by: Sequence[str],
    direction: str = "forward",
    suffix: str = "",
) -> DataFrame:
    """Forward (or backward) fill of ``cols`` within each ``by`` group in order.

    Each value becomes the latest value that is neither NULL nor NaN at or before the row
    (at or after it, for backward). Only existing rows are filled.
    """
    keys = normalize_keys(order_by)
    sort_cols = [_sort_column(c, a, nl) for c, a, nl in keys]
    w = Window.partitionBy(*by).orderBy(*sort_cols)
    if direction == "forward":
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fill = lambda c: F.last(c, ignorenulls=True).over(frame)
    elif direction == "backward":
        frame = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        fill = lambda c: F.first(c, ignorenulls=True).over(frame)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    return df.withColumns({f"{c}{suffix}": fill(_nan_as_null(df, c)) for c in cols})


def occurrences(
    df: DataFrame,
    subset: Sequence[str],
    order_by: Sequence[OrderKey],
    occurrence: str = "occurrence",
    partitions: int | None = None,
) -> DataFrame:
    """1-based occurrence number of each row among rows with equal ``subset``.

    Counts along one order of the whole table (``grouped_running``), so a value
    repeated in a third of the rows still spreads over many tasks. ``order_by``
    must break every tie within a group.
    """
    counted = grouped_running(df.withColumn("__one", F.lit(1)), subset, order_by, {occurrence: ("__one", "count")}, partitions=partitions)
    return counted.withColumn(occurrence, F.col(occurrence).cast("int")).drop("__one")


def duplicated(df: DataFrame, subset: Sequence[str], order_by: Sequence[OrderKey],
               flag: str = "is_repeat", partitions: int | None = None) -> DataFrame:
    """Flag rows that repeat an earlier row (in ``order_by``) with equal ``subset``."""
    out = occurrences(df, subset, order_by, partitions=partitions)
    return out.withColumn(flag, F.col("occurrence") > 1)


def cut(x: Column, edges: Sequence[float], right: bool = True) -> Column:
    """Bin code of ``x`` on explicit edges; NULL outside them or when ``x`` is NULL.

    With ``right=True`` bins are ``(e_i, e_{i+1}]``; otherwise ``[e_i, e_{i+1})``.
    """
    n = len(edges) - 1
    expr = None
    for i in range(n):
        lo, hi = F.lit(float(edges[i])), F.lit(float(edges[i + 1]))
        inside = (x > lo) & (x <= hi) if right else (x >= lo) & (x < hi)
        expr = F.when(inside, F.lit(i)) if expr is None else expr.when(inside, F.lit(i))
    return expr


def cut_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Edges for ``cut`` into ``bins`` equal-width bins over ``[lo, hi]``.

    The first edge is lowered by 0.1% of the range so that right-closed bins
    hold the minimum; a zero range is widened by 0.1% of the value each side.
    """
    if lo == hi:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
        return [lo + i * ((hi - lo) / bins) for i in range(bins)] + [hi]
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)] + [hi]
    edges[0] = lo - 0.001 * (hi - lo)
    return edges


def qcut(df: DataFrame, col: str, q: int = 10, bin_name: str = "bin") -> DataFrame:
    """Equal-count bins of ``col`` on its exact quantile edges.

    Edges are the exact quantiles at i/q (linear interpolation; the first is
    the minimum, the last the maximum). Repeated edges are dropped and the
    remaining bins numbered from 0; ``x`` is in bin b when
    ``e_b < x <= e_{b+1}``, the first bin also holding ``e_0``. Equal values
    always share a bin. Adds ``bin``, ``lo`` and ``hi``; NULL for a missing value.
    """
    probs = {f"e{i}": i / q for i in range(q + 1)}
    edges = exact_quantiles(df, col, probs).collect()
    if not edges:
        return df.withColumn(bin_name, F.lit(None).cast("int")).withColumn(
            "lo", F.lit(None).cast("double")).withColumn("hi", F.lit(None).cast("double"))
    vals = [edges[0][f"e{i}"] for i in range(q + 1)]
    uniq = []
    for v in vals:
        if not uniq or v != uniq[-1]:
            uniq.append(v)
    if len(uniq) == 1:
        uniq = [uniq[0], uniq[0]]
    x = F.col(col)
    n = len(uniq) - 1
    expr = None
    for b in range(n):
        lo, hi = F.lit(float(uniq[b])), F.lit(float(uniq[b + 1]))
        inside = ((x >= lo) if b == 0 else (x > lo)) & (x <= hi)
        expr = F.when(inside, F.lit(b)) if expr is None else expr.when(inside, F.lit(b))
    los = F.array(*[F.lit(float(v)) for v in uniq[:-1]])
    his = F.array(*[F.lit(float(v)) for v in uniq[1:]])
    binned = df.withColumn(bin_name, expr)
    return binned.withColumn("lo", F.get(los, F.col(bin_name))).withColumn(
        "hi", F.get(his, F.col(bin_name))
    )


def recode(c: Column, mapping: Mapping, default=None, keep_unmatched: bool = False) -> Column:
    """Look ``c`` up in ``mapping``.

    Unmatched and NULL values give ``default``, or with ``keep_unmatched``
    their own value.
    """
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, c)
    if keep_unmatched:
        return F.coalesce(found, c)
    return found if default is None else F.coalesce(found, F.lit(default))


def choose(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """Value of the first matching condition, else ``default``."""
    expr = None
    for cond, val in cases:
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    return expr.otherwise(F.lit(default)) if default is not None else expr
