"""Mixing of sources by temperature, realised as whole blocks of a seeded permutation.

A source's share of the tokens is raised to an exponent between 0 and 1 and
normalised: 1 keeps the shares, 0 makes all sources equal. The exponent is the
smallest that keeps to the limits, found by narrowing its interval. The token
budget is the smallest at which every document is drawn at least once, so that
no text is lost; sources that should weigh more than that are drawn again, whole
epochs first and then as many blocks as come closest to their budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.storage import saved

_GRID = 32
_ROUNDS = 4


def word_count(text: Column | str) -> Column:
    """Words of a text between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, max_repeats: float, min_entropy: float | None = None) -> float:
    """The exponent for the shares in ``totals.tokens``.

    The smallest one at which no source is repeated more than ``max_repeats``
    times; with ``min_entropy`` (a share of the largest possible entropy), the
    largest one that reaches it, if repeats allow. Sources without tokens don't count.
    """
    known = totals.where("tokens > 0").select(F.log(F.col("tokens").cast("double")).alias("t"))
    low, high, count = known.agg(F.min("t"), F.max("t"), F.count("*")).first()
    if count < 2 or low == high:
        return 1.0
    allowed = _narrow(lambda grid: [math.exp((1 - a) * (high - low)) <= max_repeats for a in grid])
    if min_entropy is None:
        return allowed

    def too_uneven(grid: list[float]) -> list[bool]:
        sums = []
        for a in grid:
            weight = F.exp(a * (F.col("t") - high))
            sums += [F.sum(weight), F.sum(weight * a * (F.col("t") - high))]
        row = known.agg(*sums).first()
        return [math.log(z) - s / z < min_entropy * math.log(count) for z, s in zip(row[::2], row[1::2], strict=True)]

    return max(allowed, _narrow(too_uneven))


def _narrow(holds: callable) -> float:
    """The smallest exponent from 0 to 1 from which on ``holds`` is true, by repeated subdivision."""
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        grid = [low + (high - low) * k / _GRID for k in range(_GRID + 1)]
        first = next((k for k, ok in enumerate(holds(grid)) if ok), _GRID)
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def mixing_plan(sized: DataFrame, *, max_repeats: float = 2.0, min_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """For each ``source`` of ``sized`` (``doc_id``, ``source``, ``tokens``): its weight and draws.

    Columns: ``source``, ``tokens``, ``weight`` (sums to 1), ``epochs`` (whole
    draws), ``blocks`` and ``extra_blocks`` (how many blocks of the source are
    drawn once more). NULL is a source like any other; a source without tokens
    is drawn once.
    """
    totals = saved(sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens")))
    docs = totals.agg(F.sum("docs")).first()[0] or 0
    blocks = max(1, math.isqrt(docs))
    exponent = find_exponent(totals, max_repeats, min_entropy)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    norm, budget = totals.agg(F.sum(power), F.max(F.when(F.col("tokens") > 0, F.col("tokens") / power))).first()
    repeats = F.when(F.col("tokens") > 0, F.round(F.lit(budget or 0.0) * power / F.col("tokens"), 9)).otherwise(1.0)
    wanted = totals.select(
        "source",
        "tokens",
        (power / F.lit(norm or 1.0)).alias("weight"),
        F.floor(repeats).alias("epochs"),
        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"),
    )
    sums = sized.groupBy("source", _block(blocks, seed).alias("block")).agg(F.sum("tokens").alias("part"))
    upto = F.expr("sum(part) OVER (PARTITION BY source ORDER BY block)")
    by_block = sums.select(F.col("source").alias("s"), "block", (upto - F.col("part") / 2).alias("middle"))
    cut = wanted.join(by_block, F.col("source").eqNullSafe(F.col("s")) & (F.col("middle") < F.col("rest")), "left")
    return saved(
        cut.groupBy("source", "tokens", "weight", "epochs").agg(
            F.lit(blocks).alias("blocks"), F.coalesce(F.max("block") + 1, F.lit(0)).alias("extra_blocks")
        )
    )


def _block(blocks: int | Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(blocks))


def _copies(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` once for each draw, with ``_weight``, ``_block`` and ``_epoch``."""
    blocks = (plan.agg(F.max("blocks")).first()[0]) or 1
    plan = plan.select(F.col("source").alias("_source"), F.col("weight").alias("_weight"), "epochs", "extra_blocks")
    docs = docs.withColumn("_block", _block(blocks, seed))
    drawn = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]))
    times = plan["epochs"] + (F.col("_block") < plan["extra_blocks"]).cast("long")
    return drawn.select(*[docs[c] for c in docs.columns], "_weight", F.explode(F.sequence(F.lit(1), times)).alias("_epoch"))


def mixture(docs: DataFrame, *, max_repeats: float = 2.0, min_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """Every draw of the mixture: ``doc_id``, ``source``, ``tokens``, ``weight``, ``epoch``, ``block``, ``place``.

    Sorting by ``place`` and then ``doc_id`` gives the training order: in each
    epoch the blocks of all sources are permuted.
    """
    sized = saved(docs.select("doc_id", "source", word_count(docs["text"]).alias("tokens")))
    drawn = _copies(sized, mixing_plan(sized, max_repeats=max_repeats, min_entropy=min_entropy, seed=seed), seed)
    place = F.struct(F.col("_epoch"), F.xxhash64(F.lit(seed), "source", "_epoch", "_block"))
    return drawn.select(
        "doc_id",
        "source",
        "tokens",
        F.col("_weight").alias("weight"),
        F.col("_epoch").alias("epoch"),
        F.col("_block").alias("block"),
        F.format_string("%05d-%016x", place["_epoch"], place["col2"]).alias("place"),
    )


def mix(docs: DataFrame, *, max_repeats: float = 2.0, min_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mixture draws them, columns unchanged."""
    sized = saved(docs.select("doc_id", "source", word_count(docs["text"]).alias("tokens")))
    plan = mixing_plan(sized, max_repeats=max_repeats, min_entropy=min_entropy, seed=seed)
    return _copies(docs, plan, seed).select(*docs.columns)
