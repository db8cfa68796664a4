"""Chart data: reduce a large table to the small table a chart draws.

Every operator returns a long-form DataFrame whose size depends on bins,
grid points and groups, not on input rows. Missing values (NULL or NaN)
in a plotted column are dropped. Group columns (hue, facet) lead the output.

Bin edges follow one rule everywhere: ``edge_i = lo + i * ((hi - lo) / n)``
for ``i < n`` and ``edge_n = hi``; bin ``b`` holds ``edge_b <= x < edge_b+1``
and the last bin also holds ``hi``. A zero range is widened by 0.5 on each
side. Edges are literals in the plan, and a value's bin is found by a
balanced tree of exact comparisons against them, so floating-point rounding
of ``(x - lo) / width`` never moves a value that lies on an edge.

Statistics that rows are compared with have one row per chart group. They are
broadcast, so that rows are not shuffled by a column with a few values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import merge
from tablelens.operators.quantiles import exact_quantiles, value_counts_by

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (ungrouped statistics) to every row.

    The row is a scalar subquery: computed once, then used as a value in the
    projection, with no join. An empty frame gives NULL columns.
    """
    s = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("__s")).scalar()
    return df.select("*", *[s.getField(c).alias(c) for c in one_row.columns])


def _clean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    out = df.select(
        *by, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols]
    )
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """The ``bins + 1`` shared edges for values in ``[lo, hi]``."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    return [lo + i * width for i in range(bins)] + [hi]


def _reached(x: Column, bounds: Sequence[float]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``x``, by exact comparison in a binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(x < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def bin_of(x: Column, edges: Sequence[float]) -> Column:
    """Bin index of ``x`` (assumed within the edges) by exact comparison; NULL stays NULL."""
    return F.when(x.isNotNull(), _reached(x, [float(e) for e in edges[1:-1]]))


def _min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {
        c: (None if row[f"lo{i}"] is None else (float(row[f"lo{i}"]), float(row[f"hi{i}"])))
        for i, c in enumerate(cols)
    }


def _edge_cols(edges: Sequence[float], b: Column) -> tuple[Column, Column]:
    los = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    his = F.array(*[F.lit(float(e)) for e in edges[1:]])
    return F.get(los, b), F.get(his, b)


def histogram(
    df: DataFrame,
    x: str,
    bins: int | Sequence[float] = 20,
    by: Sequence[str] = (),
    value_range: tuple[float, float] | None = None,
    weights: str | None = None,
) -> DataFrame:
    """``(by..., bin, lo, hi, count, density)`` on edges shared by all groups.

    ``bins`` is a number of equal-width bins (edges from the data's range, or
    ``value_range``) or an explicit ascending list of edges; values outside
    explicit edges are left out. Every group present gets every bin, empty
    ones with count 0. With ``weights``, count is the sum of the weight
    column. density is ``count / (n * (hi - lo))`` with ``n`` the group's
    total, so it integrates to 1.
    """
    by = list(by)
    clean = _clean(df, [x], by)
    if weights:
        clean = df.select(*by, F.nanvl(F.col(x).cast("double"), F.lit(None).cast("double")).alias(x),
                          F.col(weights).cast("double").alias("__w")).where(
            F.col(x).isNotNull() & F.col("__w").isNotNull())
    if not isinstance(bins, int):
        edges = [float(e) for e in bins]
        clean = clean.where((F.col(x) >= edges[0]) & (F.col(x) <= edges[-1]))
    elif value_range is None:
        mm = _min_max(clean, [x])[x]
        if mm is None:
            return clean.sparkSession.createDataFrame(
                [], ", ".join([f"`{b}` string" for b in by] + [
                    "bin int", "lo double", "hi double", "count bigint", "density double"])
            )
        edges = equal_width_edges(*mm, bins)
    else:
        lo, hi = value_range
        clean = clean.where((F.col(x) >= lo) & (F.col(x) <= hi))
        edges = equal_width_edges(lo, hi, bins)
    n_bins = len(edges) - 1
    measure = F.sum("__w") if weights else F.count(F.lit(1))
    counts = clean.groupBy(*by, bin_of(F.col(x), edges).alias("bin")).agg(measure.alias("count"))
    seq = F.sequence(F.lit(0), F.lit(n_bins - 1))
    if by:
        grid = clean.select(*by).distinct().select(*by, F.explode(seq).alias("bin"))
    else:
        grid = clean.sparkSession.range(1).select(F.explode(seq).alias("bin"))
    keys = [*by, "bin"]
    zero = F.lit(0.0) if weights else F.lit(0)
    out = grid.join(counts, on=[grid[k].eqNullSafe(counts[k]) for k in keys], how="left").select(
        *[grid[k] for k in keys], F.coalesce(counts["count"], zero).alias("count")
    )
    blo, bhi = _edge_cols(edges, F.col("bin"))
    out = out.withColumn("lo", blo).withColumn("hi", bhi)
    n = F.sum("count").over(Window.partitionBy(*by))
    out = out.withColumn("density", F.col("count") / (n * (F.col("hi") - F.col("lo"))))
    count = F.col("count") if weights else F.col("count").cast("long")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), "lo", "hi", count.alias("count"), "density")


def histogram2d(df: DataFrame, x: str, y: str, bins: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Counts on a ``bins`` by ``bins`` grid, every cell included: a scatter plot for large data.

    Each axis has its own edges from its minimum and maximum over all rows,
    shared by the ``by`` groups; every group present gets every cell.
    """
    by = list(by)
    clean = _clean(df, [x, y], by)
    mm = _min_max(clean, [x, y])
    if mm[x] is None:
        return clean.sparkSession.createDataFrame(
            [], ", ".join([f"`{b}` string" for b in by] + [
                "x_bin int", "y_bin int", "x_lo double", "x_hi double", "y_lo double", "y_hi double",
                "count bigint"]))
    ex, ey = equal_width_edges(*mm[x], bins), equal_width_edges(*mm[y], bins)
    counts = clean.groupBy(
        *by, bin_of(F.col(x), ex).alias("x_bin"), bin_of(F.col(y), ey).alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("count"))
    seq = F.sequence(F.lit(0), F.lit(bins - 1))
    groups = clean.select(*by).distinct() if by else clean.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(seq).alias("x_bin")).select(*by, "x_bin", F.explode(seq).alias("y_bin"))
    keys = [*by, "x_bin", "y_bin"]
    out = grid.join(counts, on=[grid[k].eqNullSafe(counts[k]) for k in keys], how="left").select(
        *[grid[k] for k in keys], counts["count"])
    xlo, xhi = _edge_cols(ex, F.col("x_bin"))
    ylo, yhi = _edge_cols(ey, F.col("y_bin"))
    return out.select(
        *by,
        F.col("x_bin").cast("int").alias("x_bin"), F.col("y_bin").cast("int").alias("y_bin"),
        xlo.alias("x_lo"), xhi.alias("x_hi"), ylo.alias("y_lo"), yhi.alias("y_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Pair-plot counts: a 2-D grid for each pair ``x`` before ``y`` and a histogram per column.

    ``(by..., x_col, y_col, x_bin, y_bin, count)``. Each column has its own edges
    over all its non-missing values, shared by all groups of ``by``. Pair cells are listed when non-empty;
    the diagonal (``y_col = x_col``, ``y_bin`` NULL) lists every bin. Each row
    is expanded into its cells with ``inline`` and counted in one aggregate.
    """
    cols, by = list(cols), list(by)
    clean = df.select(*by, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    mm = _min_max(clean, cols)
    edges = {c: equal_width_edges(*mm[c], bins) for c in cols if mm[c] is not None}
    binned = clean.select(*by, *[
        (bin_of(F.col(c), edges[c]) if c in edges else F.lit(None)).cast("int").alias(f"b_{c}")
        for c in cols
    ])
    cells = []
    for i, a in enumerate(cols):
        cells.append(F.when(F.col(f"b_{a}").isNotNull(), F.struct(
            F.lit(a).alias("x_col"), F.lit(a).alias("y_col"), F.col(f"b_{a}").alias("x_bin"),
            F.lit(None).cast("int").alias("y_bin"))))
        for b in cols[i + 1:]:
            cells.append(F.when(F.col(f"b_{a}").isNotNull() & F.col(f"b_{b}").isNotNull(), F.struct(
                F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(f"b_{a}").alias("x_bin"),
                F.col(f"b_{b}").alias("y_bin"))))
    exploded = binned.select(*by, F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("c"))
    counts = exploded.groupBy(*by, "c.x_col", "c.y_col", "c.x_bin", "c.y_bin").agg(
        F.count(F.lit(1)).alias("count"))
    bars = F.array(*[F.struct(F.lit(c), F.lit(c), F.lit(b)) for c in edges for b in range(bins)])
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1)
    bars = groups.select(*by, F.inline(bars.cast("array<struct<x_col:string,y_col:string,x_bin:int>>")))
    diag = merge(bars, counts.where(F.col("y_bin").isNull()), [*by, "x_col", "y_col", "x_bin"], "left", null_equal=True).select(
        *by, "x_col", "y_col", "x_bin", F.lit(None).cast("int").alias("y_bin"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    pairs = counts.where(F.col("y_bin").isNotNull()).select(
        *by, "x_col", "y_col", "x_bin", "y_bin", F.col("count").cast("long").alias("count"))
    return pairs.unionByName(diag)


def _kde_stats(clean: DataFrame, x: str, by: Sequence[str], gridsize: int, cut: float,
               bw_adjust: float) -> DataFrame:
    stats = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp(x).alias("__s"),
        F.min(x).alias("__min"), F.max(x).alias("__max"),
    ).where((F.col("__n") >= 2) & (F.col("__s") > 0))
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)) * F.lit(bw_adjust)
    stats = stats.withColumn("__h", h)
    return stats.withColumn("__a", F.col("__min") - F.lit(cut) * F.col("__h")).withColumn(
        "__b", F.col("__max") + F.lit(cut) * F.col("__h"))


# Beyond 38.6 bandwidths exp(-z^2 / 2) underflows to exactly 0.0 in double precision.
_KERNEL_REACH = 39.0


def _density_on_grid(points: DataFrame, stats: DataFrame, x: str, weight: str, by: Sequence[str],
                     gridsize: int) -> DataFrame:
    """Sum of weighted Gaussian kernels at each grid point; ``points`` carries the group stats.

    Each point is expanded only over the grid points within ``_KERNEL_REACH``
    bandwidths of it: every term left out is exactly 0.0, so the sums equal
    the full sums, and the work per point stops growing with the grid once
    the grid is finer than the bandwidth. Grid points with no term get 0.
    """
    keys = [*by, "__n", "__h", "__a", "__b"]
    step = (F.col("__b") - F.col("__a")) / F.lit(gridsize - 1)
    reach = F.lit(_KERNEL_REACH) * F.col("__h")
    k_lo = F.greatest(F.lit(0), F.ceil((F.col(x) - reach - F.col("__a")) / step).cast("int"))
    k_hi = F.least(F.lit(gridsize - 1), F.floor((F.col(x) + reach - F.col("__a")) / step).cast("int"))
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<int>"))
    # The expansion is CPU-bound on few input rows: spread the points over
    # every core rather than the few partitions their size alone would get.
    spread = points.repartition(points.sparkSession.sparkContext.defaultParallelism)
    expanded = spread.select(*keys, x, weight, F.explode(ks).alias("k"))
    g = F.col("__a") + F.col("k") * (F.col("__b") - F.col("__a")) / F.lit(gridsize - 1)
    z = (g - F.col(x)) / F.col("__h")
    summed = expanded.groupBy(*by, "k").agg(F.sum(F.col(weight) * F.exp(F.lit(-0.5) * z * z)).alias("__s"))
    grid = stats.select(*keys).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(gridsize - 1))).alias("k"))
    joined = grid.join(summed, on=[*by, "k"], how="left")
    gk = F.col("__a") + F.col("k") * (F.col("__b") - F.col("__a")) / F.lit(gridsize - 1)
    total = F.coalesce(F.col("__s"), F.lit(0.0))
    return joined.select(
        *by, F.col("k").cast("int").alias("k"), gk.alias("x"),
        (total / (F.col("__n") * F.col("__h") * F.lit(_SQRT_2PI))).alias("density"),
    )


def kde(df: DataFrame, x: str, by: Sequence[str] = (), gridsize: int = 200, cut: float = 3.0,
        bw_adjust: float = 1.0) -> DataFrame:
    """Exact Gaussian kernel density on a grid, per group.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, times ``bw_adjust``); the
    grid runs from ``min - cut h`` to ``max + cut h``. Each distinct value is
    counted once with its multiplicity, joined to its group's statistics and
    expanded over the grid; the sums per grid point are partial aggregates.
    Work is distinct values times grid points. Groups with fewer than two
    values or zero spread give no rows.
    """
    by = list(by)
    clean = _clean(df, [x], by)
    stats = _kde_stats(clean, x, by, gridsize, cut, bw_adjust)
    counts = value_counts_by(clean, x, by)
    points = counts.join(F.broadcast(stats), on=by) if by else attach_row(counts, stats)
    return _density_on_grid(points, stats, x, "__c", by, gridsize)


def kde_binned(df: DataFrame, x: str, by: Sequence[str] = (), gridsize: int = 200,
               cut: float = 3.0, bw_adjust: float = 1.0, rel_error: float = 0.005) -> DataFrame:
    """Kernel density like ``kde``, from linearly binned data, within a stated error.

    Each value's weight is split between the two nearest points of a fine
    bin lattice of spacing ``d``; the grid and bandwidth are exact. Linear
    binning moves each kernel by at most ``d^2 max|K''| / 8 = 0.0499 d^2 / h^3``.
    The peak of the density is at least ``0.997 / (b - a)``, so with
    ``d = 0.5 h sqrt(rel_error * 0.997 * h / (0.0499 (b - a)))`` the error at
    every grid point is at most a quarter of ``rel_error`` times the peak.
    The lattice size depends on ``(b - a) / h`` only, not on the row count.
    """
    by = list(by)
    clean = _clean(df, [x], by)
    stats = _kde_stats(clean, x, by, gridsize, cut, bw_adjust)
    span = F.col("__b") - F.col("__a")
    step = F.lit(0.5) * F.col("__h") * F.sqrt(
        F.lit(rel_error * 0.997 / 0.0499) * F.col("__h") / span)
    stats = stats.withColumn("__d", step)
    rows = clean.join(F.broadcast(stats), on=by) if by else attach_row(clean, stats)
    t = (F.col(x) - F.col("__min")) / F.col("__d")
    j = F.floor(t)
    frac = t - j
    keys = [*by, "__n", "__h", "__a", "__b", "__min", "__d"]
    pieces = rows.select(*keys, F.explode(F.array(
        F.struct(j.alias("j"), (F.lit(1.0) - frac).alias("w")),
        F.struct((j + 1).alias("j"), frac.alias("w")),
    )).alias("p"))
    lattice = pieces.groupBy(*keys, F.col("p.j").alias("j")).agg(F.sum("p.w").alias("__w"))
    lattice = lattice.withColumn("__c0", F.col("__min") + F.col("j") * F.col("__d"))
    return _density_on_grid(lattice, stats, "__c0", "__w", by, gridsize)


def ecdf(df: DataFrame, x: str, points: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Share of values ``<= p`` for each point ``p`` of a fixed grid, per group.

    Each value is counted at the first grid point at or above it (exact
    comparisons against the literal grid); running sums over the small
    ``groups x points`` table give the cumulative counts.
    """
    by = list(by)
    pts = sorted(float(p) for p in points)
    clean = _clean(df, [x], by)
    first_idx = F.lit(len(pts)) - _reached(-F.col(x), [-p for p in reversed(pts)])
    counts = clean.groupBy(*by, first_idx.alias("__i")).agg(F.count(F.lit(1)).alias("__c"))
    totals = counts.groupBy(*by).agg(F.sum("__c").alias("n"))
    grid_pts = F.array(*[F.lit(p) for p in pts])
    grid = totals.select(*by, "n", F.posexplode(grid_pts).alias("__i", "point"))
    joined = merge(grid, counts, [*by, "__i"], "left", null_equal=True)
    w = Window.partitionBy(*by).orderBy("__i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("n_le", F.sum(F.coalesce(F.col("__c"), F.lit(0))).over(w))
    return out.select(*by, "point", "n", F.col("n_le").cast("long").alias("n_le"),
                      (F.col("n_le") / F.col("n")).alias("share"))


def box_stats(df: DataFrame, x: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Exact quartiles (linear interpolation); whiskers are the furthest values
    within ``whis * IQR`` of the box; outliers lie beyond the fences. The
    whisker pass runs over distinct values with their counts.
    """
    by = list(by)
    clean = _clean(df, [x], by)
    qs = exact_quantiles(clean, x, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, count_name="n")
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    qs = qs.withColumn("__lo", F.col("q1") - F.lit(whis) * F.col("iqr")).withColumn(
        "__hi", F.col("q3") + F.lit(whis) * F.col("iqr"))
    counts = value_counts_by(clean, x, by)
    j = merge(counts, qs, by, null_equal=True) if by else attach_row(counts, qs)
    v = F.col(x)
    outside = (v < F.col("__lo")) | (v > F.col("__hi"))
    agg = j.groupBy(*by, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(outside, F.col("__c"))), F.lit(0)).alias("n_outliers"),
    )
    return agg.select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr",
                      "whisker_lo", "whisker_hi", F.col("n_outliers").cast("long").alias("n_outliers"))


def outliers(df: DataFrame, x: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Rows whose ``x`` lies outside the group's ``whis * IQR`` fences, with the fences."""
    by = list(by)
    clean_x = F.nanvl(F.col(x).cast("double"), F.lit(None).cast("double"))
    rows = df.withColumn(x, clean_x).where(F.col(x).isNotNull())
    qs = exact_quantiles(rows, x, {"__q1": 0.25, "__q3": 0.75}, by=by)
    iqr = F.col("__q3") - F.col("__q1")
    fences = qs.select(*by, (F.col("__q1") - F.lit(whis) * iqr).alias("lo_fence"),
                       (F.col("__q3") + F.lit(whis) * iqr).alias("hi_fence"))
    j = merge(rows, fences, by, null_equal=True) if by else attach_row(rows, fences)
    return j.where((F.col(x) < F.col("lo_fence")) | (F.col(x) > F.col("hi_fence")))


def violin(df: DataFrame, x: str, by: Sequence[str] = (), gridsize: int = 100,
           cut: float = 3.0) -> DataFrame:
    """Kernel density scaled to a peak of 1 per group, with the group's quartiles."""
    by = list(by)
    dens = kde(df, x, by, gridsize=gridsize, cut=cut)
    peak = F.max("density").over(Window.partitionBy(*by))
    dens = dens.withColumn("width", F.col("density") / peak).drop("density")
    clean = _clean(df, [x], by)
    qs = exact_quantiles(clean, x, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by)
    return merge(dens, qs, by, null_equal=True) if by else attach_row(dens, qs)


def estimate(df: DataFrame, y: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Bar or point data: n, mean, sample sd, standard error and a normal interval per group."""
    clean = _clean(df, [y], by)
    out = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"),
                                 F.stddev_samp(y).alias("sd"))
    se = F.when(F.col("n") > 1, F.col("sd") / F.sqrt(F.col("n")))
    out = out.withColumn("sd", F.when(F.col("n") > 1, F.col("sd"))).withColumn("se", se)
    return out.withColumn("ci_lo", F.col("mean") - F.lit(z) * F.col("se")).withColumn(
        "ci_hi", F.col("mean") + F.lit(z) * F.col("se"))


def composition(totals: DataFrame, category: str, value: str, top: int = 8,
                other: str = "other") -> DataFrame:
    """Pie or stacked-bar rows from per-category totals: the ``top`` largest, the rest as ``other``.

    Categories are ordered by value descending, then name; ``other`` comes
    last and only if anything remains. Adds position, share and the stack
    bounds. ``totals`` holds one row per category, so it is small.
    """
    order = Window.orderBy(F.col(value).desc(), F.col(category).asc())
    ranked = totals.withColumn("__r", F.row_number().over(order))
    kept = ranked.where(F.col("__r") <= top).select(
        category, value, (F.col("__r") - 1).alias("position"))
    rest = ranked.where(F.col("__r") > top).agg(
        F.sum(value).alias(value), F.count(F.lit(1)).alias("__k")
    ).where(F.col("__k") > 0).select(F.lit(other).alias(category), value,
                                     F.lit(top).cast("int").alias("position"))
    rows = kept.select(category, value, F.col("position").cast("int")).unionByName(rest)
    whole = Window.partitionBy()
    rows = rows.withColumn("share", F.col(value) / F.sum(value).over(whole))
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("stack_lo", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
    return rows.withColumn("stack_hi", F.col("stack_lo") + F.col("share"))


def scatter_points(df: DataFrame, key: str, by: Sequence[str], max_points: int, order_key: Column,
                   ) -> DataFrame:
    """At most ``max_points`` rows per group, the first by ``order_key`` then ``key``.

    With an order key hashed from the row key the pick is reproducible and
    independent of partitioning. The literal row-number limit is planned as
    a ``WindowGroupLimit`` on both sides of the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(order_key, F.col(key))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max_points).drop("__r")


def trendline(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares slope, intercept and R² of ``y`` on ``x`` per group, with n.

    From one aggregate of centred sums; slope and intercept are NULL when
    fewer than two rows or ``x`` is constant, R² also when ``y`` is constant.
    """
    clean = _clean(df, [x, y], by)
    ya, xa = F.col(y), F.col(x)
    out = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(ya, xa).alias("sxx"), F.regr_syy(ya, xa).alias("syy"),
        F.regr_sxy(ya, xa).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    out = out.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return out.withColumn("r2", r2).select(*by, F.col("n").cast("long"), "slope", "intercept", "r2")


def hierarchy(leaves: DataFrame, path: Sequence[str], value: str, root: str = "all",
              labels: Sequence[str] | None = None) -> DataFrame:
    """Treemap or sunburst nodes from leaf rows: id, parent, label, depth, total, share of parent.

    ``leaves`` has the path columns (one row per leaf, 0 where nothing is
    below it) and ``value``. ``rollup`` sums every level in one aggregate;
    ``id`` joins labels from the root with '/'. The node table is as small as
    the leaf table, and each node is joined to its parent's total.
    """
    path = list(path)
    labels = list(labels or path)
    nodes = leaves.rollup(*path).agg(F.sum(value).alias("total"), F.grouping_id().alias("__g"))
    depth_expr = None
    n = len(path)
    for d in range(n + 1):
        gid = (1 << (n - d)) - 1
        depth_expr = F.when(F.col("__g") == gid, F.lit(d)) if depth_expr is None else depth_expr.when(
            F.col("__g") == gid, F.lit(d))
    nodes = nodes.withColumn("depth", depth_expr).where(F.col("depth").isNotNull())
    parts = [F.lit(root)] + [F.col(p) for p in path]

    def id_at(d_col: Column) -> Column:
        arr = F.array(*[p.cast("string") for p in parts])
        return F.array_join(F.slice(arr, 1, d_col + 1), "/")

    label_arr = F.array(F.lit(root), *[F.col(lb).cast("string") for lb in labels])
    nodes = nodes.withColumn("id", id_at(F.col("depth")))
    nodes = nodes.withColumn("parent", F.when(F.col("depth") > 0, id_at(F.col("depth") - 1)))
    nodes = nodes.withColumn("label", F.get(label_arr, F.col("depth")))
    totals = nodes.select(F.col("id").alias("__pid"), F.col("total").alias("__ptotal"))
    out = nodes.join(totals, nodes["parent"] == totals["__pid"], "left")
    share = F.when(F.col("depth") == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("total"), F.col("__ptotal")))
    return out.select("id", "parent", "label", F.col("depth").cast("int").alias("depth"),
                      F.coalesce(F.col("total"), F.lit(0.0)).alias("total"), share.alias("share"))
