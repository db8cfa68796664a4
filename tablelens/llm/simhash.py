"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are embedded as the bit counts of two-bit segments. The Manhattan
distance between two such count vectors never exceeds the number of differing
bits. The segments form seven groups; counts that lie at most four
apart in total agree exactly on three whole groups at least, so the grid of all
35 choices of three groups brings every close pair into a common cell. Pairs
from a cell are then verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.graph import bucket_components
from tablelens.llm.storage import saved

#: Seed of the shingle hashes.
SEED = 42
MAX_DISTANCE = 4
_GROUP_SEGMENTS = (5, 5, 5, 5, 4, 4, 4)
_CHOSEN = len(_GROUP_SEGMENTS) - MAX_DISTANCE
_HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, after[:-1])[: max(1, len(words) - shingle_words + 1)]
    ends = (after - 1)[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of a text column: ASCII letters lower-cased, repeated shingles counted each time."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def _cells(prints: DataFrame) -> DataFrame:
    """``print`` once for each cell of the grid that its bit counts lie in.

    Segments are counted at two offsets; a group without a differing bit agrees
    on all counts inside it.
    """

    def counts(low: Column) -> Column:
        """The bit counts of two-bit segments, two bits for each."""
        high, pairs = F.shiftrightunsigned(low, 1), F.lit(0x5555555555555555)
        return low.bitwiseXOR(high).bitwiseAND(pairs).bitwiseOR(F.shiftleft(low.bitwiseAND(high).bitwiseAND(pairs), 1))

    masks, at = [], 0
    for size in _GROUP_SEGMENTS:
        masks.append(tuple(((1 << 2 * n) - 1) << at for n in (size, size - 1)))
        at += 2 * size
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    cells = [
        F.xxhash64(F.lit(k), *[F.col(name).bitwiseAND(F.lit(signed(sum(m[i] for m in c)))) for i, name in enumerate(("even", "odd"))])
        for k, c in enumerate(combinations(masks, _CHOSEN))
    ]
    counted = prints.select("print", counts(F.col("print")).alias("even"), counts(F.shiftrightunsigned("print", 1)).alias("odd"))
    return counted.select("print", F.explode(F.array(*cells)).alias("cell"))


def print_components(prints: DataFrame) -> DataFrame:
    """``print`` and ``root`` for every row of ``prints``, which must be distinct.

    Prints are linked if they differ in at most ``MAX_DISTANCE`` bits, also
    through others; ``root`` is the smallest print reached.
    """
    nodes = prints.select(F.col("print").alias("node"))
    members = _cells(prints).select(F.col("print").alias("node"), F.col("cell").alias("bucket"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    found = bucket_components(nodes, members, lambda pairs: pairs.where(near))
    return found.withColumnRenamed("node", "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most four bits, the row's own included. Texts without words
    have fingerprint 0 and are linked like any other. Rows without a ``doc_id``
    take part but never give a component its name.
    """
    hashed = saved(docs.select("doc_id", simhash(docs["text"], shingle_words).alias("print")))
    prints = saved(hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = print_components(prints).join(prints, "print")
    first = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(roots.join(first, "root").select("print", "component_id"))
    return hashed.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` that name their component, one for each group of near copies.

    Columns are unchanged. Rows that repeat a ``doc_id`` are one document and
    stay or go together; rows without a ``doc_id`` stay.
    """
    groups = near_duplicates(docs, shingle_words)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
