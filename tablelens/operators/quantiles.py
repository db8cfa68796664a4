"""Exact and approximate quantiles, and the mode, per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory. ``exact_quantiles`` instead:

1. counts each distinct ``(group, value)`` pair, a partial aggregate that
   collapses repeats before the shuffle;
2. sums the counts in order within each group, in ranges of the whole order
   (``tablelens.operators.ordering``), so a hot group spreads over many tasks;
3. keeps, per group and quantile, only the one or two pairs that hold the
   order statistics at ``floor(q (n-1))`` and ``ceil(q (n-1))``, and
   interpolates linearly between them.

The result equals NumPy's default (linear) quantile and DuckDB's
``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.joins import merge
from tablelens.operators.ordering import grouped_running
from tablelens.sources.files import saved


def value_counts_by(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``(by..., value, __c)``: how often each value, NULL and NaN left out, occurs per group.

    ``weight`` names a column that says how many values a row stands for.
    """
    if df.schema[value].dataType.typeName() in ("double", "float"):
        df = df.withColumn(value, nan_to_null(value))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__c"))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    count_name: str | None = None,
    partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group with an exact, linearly interpolated quantile per entry of ``probs``.

    ``probs`` maps output column name to a probability in [0, 1]. NULL and NaN
    are ignored; a group with no values gives no row. With ``count_name`` the
    number of values is returned as well. Positions are computed in whole
    numbers: a tenth of ten steps is exactly one step.
    """
    size, places, rests = F.col("__n"), {}, {}
    for name, q in probs.items():
        share = Fraction(q).limit_denominator(1_000_000)
        steps = F.lit(share.numerator).cast("long") * (size - 1)
        below = F.floor(steps / share.denominator).cast("long")
        rests[name] = steps % share.denominator / share.denominator
        places[f"__lo_{name}"] = below
        places[f"__hi_{name}"] = below + F.when(rests[name] > 0, 1).otherwise(0)
    found = values_at(df, value, places, by, "__n", partitions, weight)
    outs = []
    for name, rest in rests.items():
        low, high = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        outs.append(F.when(rest == 0, low).otherwise(low + (high - low) * rest).cast("double").alias(name))
    if count_name:
        outs.append(size.alias(count_name))
    return found.select(*by, *outs)


def values_at(
    df: DataFrame,
    value: str,
    places: Mapping[str, Column],
    by: Sequence[str] = (),
    size: str = "n",
    partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group with the values at given places of its sorted values, and their number as ``size``.

    ``places`` maps an output name to a 0-based place, which may depend on the
    column ``size``. A place outside the group gives NULL. ``weight`` names a
    column that says how many values a row stands for.
    """
    by = list(by)
    counts = saved(value_counts_by(df, value, by, weight))
    ordered = grouped_running(counts, by, [value], {"__cum": ("__c", "sum")}, partitions=partitions)
    sizes = counts.groupBy(*by).agg(F.sum("__c").alias(size)).select(*by, size, *[at.alias(p) for p, at in places.items()])
    if by:
        joined = merge(ordered, sizes, by, null_equal=True)
    else:
        row = sizes.select(F.struct("*").alias("row")).scalar()
        joined = ordered.select("*", *[row.getField(c).alias(c) for c in sizes.columns])
    holds = lambda place: (F.col("__cum") - F.col("__c") <= F.col(place)) & (F.col(place) < F.col("__cum"))
    found = joined.where(reduce(or_, map(holds, places)))
    return found.groupBy(*by, size).agg(*[F.max(F.when(holds(p), F.col(value))).alias(p) for p in places])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles with a rank error of at most ``1 / accuracy`` of the group size.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches, so memory does not grow with the data. Each result is a value
    that occurs in the group.
    """
    qs = list(probs.values())
    arr = F.percentile_approx(F.col(value), qs, accuracy).alias("__q")
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(arr)
    return out.select(*by, *[F.col("__q")[i].alias(n) for i, n in enumerate(probs)])


def mode_by(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "mode",
            freq: str | None = None) -> DataFrame:
    """Most frequent non-NULL value per group; the smallest value wins a tie.

    ``min(struct(-count, value))`` is a partial aggregate over the distinct
    ``(group, value)`` counts.
    """
    counts = value_counts_by(df, value, by)
    best = F.min(F.struct((-F.col("__c")).alias("nc"), F.col(value).alias("v"))).alias("__m")
    out = counts.groupBy(*by).agg(best)
    cols = [*by, F.col("__m.v").alias(name)]
    if freq:
        cols.append((-F.col("__m.nc")).alias(freq))
    return out.select(*cols)
