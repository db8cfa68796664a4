"""Importance resampling: draw the documents that look most like a target corpus.

Word runs fall into hashed buckets. A bucket's gain says how much more often the
target uses it, and a document weighs the sum of its gains, looked up in one
array. Gumbel noise on the weights turns the highest scores into a random draw
without replacement.

Scores are ranked by a radix sort over all rows. Each pass takes one digit of the
key, from the lowest to the highest: it counts the digits in every block of
rows, sums the counts in the order of digit and block, and so knows where each
row goes. Rows with equal digits keep their order. No pass compares rows, and no
task holds more than one digit of one block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tablelens.llm.storage import saved

#: Most bits of a digit, and rows of a block.
DIGIT_BITS = 14
BLOCK_ROWS = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_REMEMBERED = 200_000


class _Buckets(dict):
    """Buckets of features, remembered for a bounded number of them."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.buckets
        return found


def _features(texts: Iterator[str | None], buckets: int, run: int) -> Iterator[np.ndarray]:
    """The buckets of all runs of 1 to ``run`` words of each text; repeats count."""
    known = _Buckets(buckets)
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
        runs = [words, *(map(b" ".join, zip(*(words[k:] for k in range(n)))) for n in range(2, run + 1))]
        yield np.fromiter((known[f] for part in runs for f in part), np.int64)


def _counts(batches: Iterator[pa.RecordBatch], buckets: int, run: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for found in _features(batch.column(0).to_pylist(), buckets, run):
            total += np.bincount(found, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, buckets: int, run: int = 1) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket; one number a bucket comes to the driver."""
    found = texts.select("text").mapInArrow(partial(_counts, buckets=buckets, run=run), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of smoothed bucket frequencies, target to source, rounded down."""
    s_all, t_all, size = int(source.sum()), int(target.sum()), len(source)
    ratio = lambda s, t: (t + 1) * (s_all + size) / ((s + 1) * (t_all + size))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(source, target)], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray, run: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        rows = [(len(f), int(gain[f].sum())) for f in _features(texts, len(gain), run)]
        words = [len((t or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()) for t in texts] if run > 1 else [n for n, _ in rows]
        features, weights = zip(*rows, strict=True) if rows else ((), ())
        columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, features, weights))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])


def _digits(rows: DataFrame, high: str, low: str) -> list[Column]:
    """Digits of the key ``high``, then ``low``, both long, from the lowest to the highest; only bits that differ."""
    sizes = rows.agg(*[f(c) for c in (high, low) for f in (F.min, F.max)]).first()
    if sizes[0] is None:
        return [F.lit(0).cast("long")]
    flip = F.lit(-(1 << 63))  # makes negative numbers the smaller ones when bits are compared
    digits = []
    for column, least, most in ((low, *sizes[2:]), (high, *sizes[:2])):
        bits = ((least ^ most) & ((1 << 64) - 1)).bit_length()
        value = F.col(column).bitwiseXOR(flip) if bits == 64 else F.col(column)
        for k in range(passes := -(-bits // DIGIT_BITS)):
            start, end = bits * k // passes, bits * (k + 1) // passes
            digits.append(F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << end - start) - 1)))
    return digits or [F.lit(0).cast("long")]  # one pass numbers rows that all have the same key


def radix_ranked(rows: DataFrame, high: str, low: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``, from 0, in ascending order of the long columns ``high``, then ``low``.

    Neither may be NULL. Rows that agree in both have neighbouring places.
    """
    rows = saved(rows.withColumn("block", F.spark_partition_id().cast("long")).withColumn("place", F.monotonically_increasing_id()))
    for digit in _digits(rows, high, low):
        rows = rows.withColumn("digit", digit)
        counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
        upto = Window.partitionBy("digit").orderBy("block")
        counts = saved(counts.select("digit", "block", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n"))
        smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row a digit
        starts = counts.groupBy("digit").agg(F.sum("n").alias("all")).select("digit", F.coalesce(F.sum("all").over(smaller), F.lit(0)).alias("start"))
        offsets = counts.join(starts, "digit").select("digit", "block", (F.col("start") + F.col("before")).alias("offset"))
        inside = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
        moved = rows.withColumn("inside", inside).join(offsets, ["digit", "block"]).withColumn("place", F.col("offset") + F.col("inside"))
        rows = saved(moved.withColumn("block", F.floor(F.col("place") / block_rows)).drop("digit", "inside", "offset"))
    return rows.drop("block")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, run: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, preferring those like ``target``.

    Both tables have ``text``. A word is a run of digits, letters without case
    (A to Z) and characters beyond ASCII; features are runs of 1 to ``run``
    words. Returns for each row of ``docs`` its ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1 for the highest score, ties to the
    smaller ``doc_id``, NULL where it isn't drawn. NULL is an empty text; a row
    without ``doc_id`` comes last among equal scores. Noise depends on the
    ``doc_id`` alone, so rows that repeat one get the same.
    """
    gain = gains(bucket_counts(docs, buckets, run), bucket_counts(target, buckets, run))
    kinds = "doc_id long, n_words long, n_features long, weight long"
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_weigh, gain=gain, run=run), kinds)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= min_words)
    keyed = able.withColumn("high", -F.col("score")).withColumn("low", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    drawn = able.count() * percent // 100
    ranked = radix_ranked(keyed, "high", "low")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(others)
