"""Aggregation and reshaping: group statistics, extremes, pivots, melt, dummies, resampling, correlation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FREQ = {"hour": "1 hour", "day": "1 day", "week": "7 days", "month": "1 month", "year": "1 year"}


_SIMPLE = {
    "count": lambda c: F.count(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
    "nunique": lambda c: F.count_distinct(c),
}


def aggregate(df: DataFrame, by: Sequence[str] = (), dropna: bool = True,
              **named: tuple[str, str]) -> DataFrame:
    """Global or grouped statistics: ``name=(column, how)``.

    ``how`` is one of size, count, sum, mean, min, max, std, var, nunique,
    median. NaN counts as missing; a sum over only missing values is 0; a
    group whose key is NULL is dropped unless ``dropna=False``. All simple
    statistics come from one partial aggregate; medians are exact
    (``tablelens.operators.quantiles``) and joined on the group key.
    """
    from tablelens.operators.quantiles import exact_quantiles

    by = list(by)
    base = df
    if dropna and by:
        for b in by:
            base = base.where(F.col(b).isNotNull())
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def clean(c: str) -> Column:
        return F.nanvl(F.col(c), F.lit(None).cast("double")) if c in floats else F.col(c)

    simple, medians = [], {}
    for name, (col, how) in named.items():
        if how == "size":
            simple.append(F.count(F.lit(1)).alias(name))
        elif how == "median":
            medians[name] = col
        elif how in _SIMPLE:
            simple.append(_SIMPLE[how](clean(col)).alias(name))
        else:
            raise ValueError(f"unknown statistic {how!r}")
    out = base.groupBy(*by).agg(*simple) if simple else base.select(*by).distinct()
    for name, col in medians.items():
        med = exact_quantiles(base.select(*by, clean(col).alias(col)), col, {name: 0.5}, by=by)
        if by:
            out = out.join(med, on=[out[b].eqNullSafe(med[b]) for b in by], how="left").select(
                out["*"], med[name])
        else:
            from tablelens.operators.charts import attach_row

            out = attach_row(out, med)
    return out.select(*by, *named.keys())


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str],
             normalize: str | None = None) -> DataFrame:
    """Counts of each ``col`` level per ``row`` value, 0 for empty cells.

    ``normalize``: None for counts, 'index' for shares of each row,
    'columns' for shares of each column, 'all' for shares of the total.
    Levels are given, so the output schema is fixed.
    """
    counts = df.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(lv)).alias(lv) for lv in levels])
    lv_cols = [F.col(f"`{lv}`") for lv in levels]
    if normalize is None:
        return counts
    if normalize == "index":
        total = sum(lv_cols[1:], lv_cols[0])
        return counts.select(row, *[(c / total).alias(lv) for c, lv in zip(lv_cols, levels)])
    whole = Window.partitionBy()
    if normalize == "columns":
        return counts.select(row, *[(c / F.sum(c).over(whole)).alias(lv) for c, lv in zip(lv_cols, levels)])
    if normalize == "all":
        total = sum(lv_cols[1:], lv_cols[0])
        grand = F.sum(total).over(whole)
        return counts.select(row, *[(c / grand).alias(lv) for c, lv in zip(lv_cols, levels)])
    raise ValueError("normalize must be None, 'index', 'columns' or 'all'")


def arg_extreme(
    df: DataFrame,
    col: str,
    key: str,
    by: Sequence[str],
    largest: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per group, the row with the largest (or smallest) ``col``; the smallest ``key`` wins a tie.

    ``min(struct(±col, key, carry...))`` over rows with a value: a partial
    aggregate, so a group with very many rows still needs only bounded
    memory per task. Returns ``by``, ``key``, ``col`` and ``carry`` columns.
    """
    sign = -1 if largest else 1
    rank_val = F.col(col) * F.lit(sign)
    best = F.min(
        F.struct(rank_val.alias("__v"), F.col(key).alias(key), F.col(col).alias(col),
                 *[F.col(c).alias(c) for c in carry])
    ).alias("__b")
    out = df.where(F.col(col).isNotNull()).groupBy(*by).agg(best)
    return out.select(*by, *[F.col(f"__b.{c}").alias(c) for c in [key, col, *carry]])


def filter_groups(df: DataFrame, by: Sequence[str], having: Column, name: str | None = None,
                  stat: Column | None = None) -> DataFrame:
    """Rows of the groups whose aggregate passes ``having``.

    The group test is one aggregate per group; its result is joined back.
    With ``name`` and ``stat`` the group statistic is kept as a column.
    """
    stat_name = name or "__stat"
    stat_col = stat if stat is not None else F.count(F.lit(1))
    groups = df.groupBy(*by).agg(stat_col.alias(stat_name)).where(having)
    out = df.join(groups, on=list(by), how="inner")
    return out if name else out.drop(stat_name)


def pivot_table(
    df: DataFrame,
    index: str,
    columns: str,
    values: str,
    levels: Sequence[str],
    fill_value: float = 0.0,
    margins: bool = False,
    margins_name: str = "All",
    total_name: str = "all",
    agg: str = "sum",
) -> DataFrame:
    """``agg`` (sum, mean, count, min, max) of ``values`` by ``index`` (rows) and ``columns`` levels.

    Levels are given, not discovered, so the output schema is fixed and no
    extra job runs. With ``margins`` (sums only) a ``total_name`` column
    holds each row's total and a ``margins_name`` row holds column totals,
    recomputed from the rows.
    """
    levels = list(levels)
    fns = {"sum": F.sum, "mean": F.avg, "count": F.count, "min": F.min, "max": F.max}
    if margins and agg != "sum":
        raise ValueError("margins are defined for sums only")
    wide = df.groupBy(index).pivot(columns, levels).agg(fns[agg](values))
    wide = wide.select(
        F.col(index).cast("string").alias(index),
        *[F.coalesce(F.col(f"`{lv}`"), F.lit(fill_value)).alias(lv) for lv in levels],
    )
    if not margins:
        return wide
    total = None
    for lv in levels:
        total = F.col(f"`{lv}`") if total is None else total + F.col(f"`{lv}`")
    wide = wide.withColumn(total_name, total)
    totals = wide.agg(*[F.coalesce(F.sum(F.col(f"`{c}`")), F.lit(fill_value)).alias(c) for c in [*levels, total_name]])
    totals = totals.select(F.lit(margins_name).alias(index), *[F.col(f"`{c}`") for c in [*levels, total_name]])
    return wide.unionByName(totals)


def crosstab_shares(df: DataFrame, row: str, col: str, levels: Sequence[str],
                    count_name: str = "n") -> DataFrame:
    """Counts of ``col`` levels per ``row`` value as shares of the row total.

    Values of ``col`` outside ``levels`` count in the row total only.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)] + [
        F.count_if(F.col(col) == F.lit(lv)).alias(f"__c_{i}") for i, lv in enumerate(levels)
    ]
    out = df.groupBy(row).agg(*aggs)
    return out.select(
        row,
        count_name,
        *[(F.col(f"__c_{i}") / F.col(count_name)).alias(lv) for i, lv in enumerate(levels)],
    )


def melt(df: DataFrame, id_vars: Sequence[str], value_vars: Sequence[str],
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column, missing values kept."""
    return df.unpivot(list(id_vars), list(value_vars), var_name, value_name)


def get_dummies(c: Column, levels: Sequence[str], prefix: str, drop_first: bool = False) -> list[Column]:
    """A 0/1 int column per level; a missing or other value is 0 everywhere.

    ``drop_first`` leaves out the first level (all zeros then mean that level
    or an unlisted value).
    """
    kept = list(levels)[1:] if drop_first else list(levels)
    return [c.eqNullSafe(F.lit(lv)).cast("int").alias(f"{prefix}{lv}") for lv in kept]


def period_start(ts: Column, freq: str) -> Column:
    """Start of the hour, day, Monday-based week, month or year of ``ts``, as timestamp_ntz."""
    unit = {"hour": "hour", "day": "day", "week": "week", "month": "month", "year": "year"}[freq]
    return F.date_trunc(unit, ts.cast("timestamp_ntz")).cast("timestamp_ntz")


def period_bounds(df: DataFrame, ts: str, freq: str) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last period start over ``df`` (one small eager aggregate)."""
    row = df.agg(F.min(period_start(F.col(ts), freq)).alias("a"),
                 F.max(period_start(F.col(ts), freq)).alias("b")).collect()[0]
    if row["a"] is None:
        return None
    return row["a"], row["b"]


def period_sequence(start: dt.datetime, stop: dt.datetime, freq: str) -> Column:
    """Array of every period start from ``start`` to ``stop`` inclusive."""
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(stop.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.sequence(lo, hi, F.expr(f"interval {_FREQ[freq]}"))


def resample(
    df: DataFrame,
    ts: str,
    freq: str,
    aggs: Mapping[str, Column],
    by: Sequence[str] = (),
    period: str = "period",
    zero_fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Aggregates per period (and group), including periods with no rows.

    Periods run from the first to the last period present in ``df``; every
    group present gets every period. The period list comes from one small
    eager job; the grid is generated per group with ``explode(sequence())``
    and left-joined to the aggregates, so no cross join is planned.
    ``zero_fill`` gives the value of each aggregate in empty periods.
    """
    bounds = period_bounds(df, ts, freq)
    spark = df.sparkSession
    if bounds is None:
        return df.groupBy(*by, period_start(F.col(ts), freq).alias(period)).agg(*[
            a.alias(n) for n, a in aggs.items()])
    keyed = df.withColumn(period, period_start(F.col(ts), freq))
    agg = keyed.groupBy(*by, period).agg(*[a.alias(n) for n, a in aggs.items()])
    seq = period_sequence(bounds[0], bounds[1], freq)
    if by:
        groups = df.select(*by).distinct()
        grid = groups.select(*by, F.explode(seq).alias(period))
    else:
        grid = spark.range(1).select(F.explode(seq).alias(period))
    out = grid.join(agg, on=[grid[c].eqNullSafe(agg[c]) for c in [*by, period]], how="left")
    out = out.select(*[grid[c] for c in [*by, period]], *[agg[n] for n in aggs])
    if zero_fill:
        out = out.withColumns({n: F.coalesce(F.col(n), F.lit(v)) for n, v in zero_fill.items()})
    return out


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` over pairwise complete rows.

    ``(x, y, n, r)``: one aggregate of ``regr_count`` and centred sums of
    squares and products per pair, then ``inline``. ``r`` is NULL when
    fewer than two rows are complete or either column is constant on them.
    """
    clean = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            pairs.append((i, j))
            ya, xb = F.col(b), F.col(a)
            aggs += [
                F.regr_count(ya, xb).alias(f"n_{i}_{j}"),
                F.regr_sxy(ya, xb).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(ya, xb).alias(f"sxx_{i}_{j}"),
                F.regr_syy(ya, xb).alias(f"syy_{i}_{j}"),
            ]
    row = clean.agg(*aggs)
    entries = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        sxy, sxx, syy = F.col(f"sxy_{i}_{j}"), F.col(f"sxx_{i}_{j}"), F.col(f"syy_{i}_{j}")
        r = F.when(
            (n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
        )
        r = F.when(F.lit(i == j) & r.isNotNull(), F.lit(1.0)).otherwise(r)
        entries.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"),
                                n.cast("long").alias("n"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"),
                                    n.cast("long").alias("n"), r.alias("r")))
    return row.select(F.inline(F.array(*entries)))


def group_share(df: DataFrame, value: str, by: Sequence[str], share: str = "share") -> DataFrame:
    """Each row's ``value`` as a share of its ``by`` group total (window over a small table)."""
    return df.withColumn(share, F.col(value) / F.sum(value).over(Window.partitionBy(*by)))
