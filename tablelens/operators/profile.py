"""Inspection: column info, summary statistics, categorical summaries, value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablelens.functions.columns import nan_to_null
from tablelens.operators.joins import merge
from tablelens.operators.quantiles import approx_quantiles, exact_quantiles, mode_by
from tablelens.sources.files import saved

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _present(df: DataFrame, name: str):
    """NULL-or-NaN-aware presence test for one column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def info(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, rows, non-missing, missing share.

    All counts come from a single aggregate over the table; NaN counts as missing.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(_present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col("__rows").alias("n_rows"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    out = row.select(F.inline(F.array(*entries)))
    return out.withColumn(
        "missing_share", 1 - F.try_divide(F.col("non_null").cast("double"), F.col("n_rows"))
    )


def describe(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    exact: bool = True,
    percentiles: dict[str, float] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``col`` per group.

    NULL and NaN values are left out. Exact quartiles interpolate linearly
    (position q (n-1)); with ``exact=False`` they come from a bounded sketch.
    """
    by = list(by)
    pcts = percentiles or QUARTILES
    clean = df.select(*by, F.nanvl(F.col(col), F.lit(None).cast("double")).alias(col)).where(
        F.col(col).isNotNull()
    )
    stats = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    if exact:
        qs = exact_quantiles(clean, col, pcts, by=by)
    else:
        qs = approx_quantiles(clean, col, pcts, by=by, accuracy=accuracy)
    out = merge(stats, qs, by, "left", null_equal=True) if by else _attach_single(stats, qs)
    return out.select(*by, "count", "mean", "std", "min", *pcts.keys(), "max")


def describe_columns(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    percentiles: dict[str, float] | None = None,
    name: str = "column_name",
) -> DataFrame:
    """n, mean, sample std, min, exact quantiles, max and mode of every numeric column of ``cols`` per group.

    One row per group and column, named in ``name``, also where a group has no
    value for it. NULL and NaN are left out; the smallest of equally frequent
    values is the mode. Everything comes from one table of value counts.
    """
    keys, pcts = [*by, name], percentiles or QUARTILES
    entries = [F.struct(F.lit(c).alias(name), nan_to_null(F.col(f"`{c}`").cast("double")).alias("value")) for c in cols]
    counts = saved(df.select(*by, F.inline(F.array(*entries))).groupBy(*keys, "value").agg(F.count("*").alias("n")))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    stats = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("total"), (F.sum(F.col("value") * F.col("n")) / F.sum(known)).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("rank"), "value"))).getField("value").alias("mode"))
    stats = saved(stats)
    squares = merge(counts, stats.select(*keys, "mean"), keys, null_equal=True).groupBy(*keys).agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2))).alias("squares"))
    out = merge(stats, squares, keys, null_equal=True)
    out = merge(out, exact_quantiles(counts, "value", pcts, keys, weight="n"), keys, "left", null_equal=True)
    std = F.when(F.col("total") > 1, F.sqrt(F.col("squares") / (F.col("total") - 1)))
    return out.select(*keys, F.col("total").alias("n"), "mean", std.alias("std"), "min", *pcts, "max", "mode")


def _attach_single(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of two one-row frames side by side."""
    from tablelens.operators.charts import attach_row

    return attach_row(left, right)


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct values, most frequent value and its count.

    Values compare exactly as stored; on a tie the smallest value in
    code-point order wins. The columns are unpivoted into one long
    ``(column_name, value)`` table, so one aggregation handles all of them.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("e")
    ).select("e.column_name", "e.value")
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("nn"), F.col("value").alias("v"))).alias("m"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("m.v").alias("top"),
        (-F.col("m.nn")).cast("long").alias("freq"),
    )


def value_counts(df: DataFrame, col: str | Sequence[str], dropna: bool = False, normalize: bool = True) -> DataFrame:
    """Count, and share of all rows, of each value of ``col`` as stored, or of each combination of several columns.

    A missing value is its own row unless ``dropna``. The total is a
    one-row aggregate of the counts, broadcast to them, so a column with
    many distinct values never meets in one task.
    """
    from tablelens.operators.charts import attach_row

    cols = [col] if isinstance(col, str) else list(col)
    base = df.na.drop(subset=cols) if dropna else df
    counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    if normalize:
        total = counts.agg(F.sum("n").alias("__total"))
        counts = attach_row(counts, total).withColumn("share", F.col("n") / F.col("__total")).drop("__total")
    return counts


def nunique(df: DataFrame, col: str, by: Sequence[str] = (), exact: bool = True,
            rsd: float = 0.01, name: str = "n_unique") -> DataFrame:
    """Distinct non-NULL values of ``col`` per group, exact or by HyperLogLog++."""
    agg = F.count_distinct(col) if exact else F.approx_count_distinct(col, rsd)
    return df.groupBy(*by).agg(agg.alias(name))


def _long(df: DataFrame, cols: Sequence[str], dtype: str) -> DataFrame:
    """``(column_name, value)`` rows for ``cols``, values cast to ``dtype``."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(dtype).alias("value"))
               for c in cols]
    return df.select(F.inline(F.array(*entries)))


def profile_columns(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per column: counts, missing share, distinct values, numeric summary, top text value.

    Numeric columns get mean, sample std, min, exact quartiles and max; text
    columns get their most frequent value (smallest on a tie) and its count.
    The columns of each kind are unpivoted into one long table and
    summarized by column name together, so the table is read once per kind.
    """
    cols = list(order or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_present(df, c)).alias(f"__nn{i}") for i, c in enumerate(cols)]
    aggs += [
        F.count_distinct(F.when(_present(df, c), F.col(c))).alias(f"__nu{i}")
        for i, c in enumerate(cols)
    ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("pos"),
            F.col("__rows").alias("n_rows"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col(f"__nu{i}").alias("n_unique"),
        )
        for i, c in enumerate(cols)
    ]
    head = df.agg(*aggs).select(F.inline(F.array(*entries)))
    out = head
    if numeric:
        # One long (column_name, value) table, summarized by column in one pass.
        long = _long(df, numeric, "double")
        nums = describe(long, "value", by=["column_name"]).select(
            "column_name", "mean", "std", "min", "p25", "p50", "p75", "max")
        out = out.join(nums, "column_name", "left")
    if text:
        txts = mode_by(_long(df, text, "string"), "value", ["column_name"], name="top", freq="freq")
        out = out.join(txts, "column_name", "left")
    return out.withColumn(
        "missing_share", 1 - F.try_divide(F.col("non_null").cast("double"), F.col("n_rows"))
    ).orderBy("pos")
