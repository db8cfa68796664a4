"""Similarity join of word-shingle sets that treats small and large sets differently.

Two sets are linked if what they share is at least nine tenths of what they hold
together. Then they share a subset whose size follows from theirs. Small sets
have few subsets of that size, so each lists them all and meets its partners
where they list the same one. Large sets have too many; they are entered in
inverted lists under a few of their members instead, so few that two linked sets
still meet in one list. The boundary is where the two ways cost least in total,
counted on the sets themselves.

Which members go into the lists is free as long as all sets agree on it: members
that many sets hold, such as those of a licence text, come last. Members are told
apart by hashes of 48 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.graph import bucket_components
from tablelens.llm.storage import saved, setting

#: Sets are linked if 100 times what they share is at least so many times what they hold together.
PERCENT = 90
#: Sets beyond this size have too many subsets to list, whatever the lists cost.
MOST_SMALL = 40
#: So many of the commonest members are known to all tasks when they order a set's members.
COMMON_MEMBERS = 1 << 18
#: Rows go to Python in batches of so many bytes; a task holds several copies of one.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HELD, _ROWS_AT_ONCE = 1 << 20, 1000
_EVEN, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Hashes(dict):
    """Hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _HELD // 4:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _EVEN
    return x ^ (x >> np.uint64(32))


def _shingles(text: str | None, shingle_words: int, known: _Hashes) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter((known[w] for w in words), np.uint64, len(words))
    run = min(shingle_words, len(words))
    count = len(words) - run + 1
    mixed = np.full(count, run, np.uint64)
    for k in range(run):
        mixed = _mixed(mixed * _ODD + hashes[k : k + count])
    return np.unique(mixed >> np.uint64(16))


def _parity(members: np.ndarray) -> np.ndarray:
    """Bits, about one for each member, that tell whether an odd number of members falls on them."""
    bits = 64 << max(0, len(members) // 64).bit_length()
    return np.packbits(np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def _parity_differences(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many bits two sets' parities differ: never more than the members in which the sets do."""

    def differing(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        while len(y) > len(x):
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
        return int(np.bitwise_count(x ^ y).sum())

    return pd.Series(list(map(differing, a, b)), dtype="int64")


def _packed(members: np.ndarray) -> bytes:
    """Six bytes for each member."""
    return members.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    members = np.zeros((len(packed) // 6, 8), np.uint8)
    members[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return members.view(np.uint64).ravel()


def _in_common(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many members two sets share."""
    shared = (len(np.intersect1d(_unpacked(x), _unpacked(y), assume_unique=True)) for x, y in zip(a, b))
    return pd.Series(shared, dtype="int64")


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``node`` (a hash of the set), ``size``, ``members`` and their ``parity``."""
    known = _Hashes()
    for batch in (b.slice(k, _ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, _ROWS_AT_ONCE)):
        found = [_shingles(t, shingle_words, known) for t in batch.column(1).to_pylist()]
        columns = {
            "doc_id": batch.column(0),
            "node": pa.array([xxhash.xxh64_intdigest(f.tobytes()) >> 1 for f in found], pa.int64()),
            "size": pa.array([len(f) for f in found], pa.int32()),
            "members": pa.array(map(_packed, found), pa.binary()),
            "parity": pa.array([_parity(f).tobytes() for f in found], pa.binary()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members that several sets of one stretch of rows hold."""

    def found() -> pa.RecordBatch:
        members, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(members[n > 3].view(np.int64)), pa.array(n[n > 3])], ["member", "n"])

    held, size = [], 0
    for batch in batches:
        for packed in batch.column(0).to_pylist():
            held.append(_unpacked(packed))
            size += len(held[-1])
            if size >= _HELD:
                yield found()
                held, size = [], 0
    if held:
        yield found()


def overlap_needed(a: int, b: int, percent: int = PERCENT) -> int:
    """How many members two linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int = PERCENT) -> range:
    """The sizes that a set linked to one of this size can have."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def subset_count(size: int, percent: int = PERCENT) -> int:
    """How many subsets a set lists to meet all possible partners."""
    needed = ((overlap_needed(size, other, percent), min(size, other)) for other in partner_sizes(size, percent) if other)
    return sum(comb(size, n) for n, most in needed if n <= most)


def _subset_keys(members: np.ndarray, largest: int, percent: int) -> Iterator[int]:
    """Keys of all subsets that a partner of up to ``largest`` members could share, one for each of its sizes."""
    size, total = len(members), int(members.sum(dtype=np.uint64))
    for other in partner_sizes(size, percent):
        n = overlap_needed(size, other, percent)
        if other > largest or n > min(size, other):
            continue
        pair = min(size, other) << 32 | max(size, other)
        for left_out in combinations(members.tolist(), size - n):
            yield xxhash.xxh64_intdigest(((total - sum(left_out)) % (1 << 64)).to_bytes(8, "little"), pair)


def _list_keys(members: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The members under which a set is entered in the lists: its rarest, one more than a linked set may lack."""
    count = len(members) - -(-percent * len(members) // 100) + 1
    known, often = common
    at = np.searchsorted(known[:-1], members)
    return members[np.lexsort((members, np.where(known[at] == members, often[at], 0)))[:count]]


def _buckets(batches: Iterator[pa.RecordBatch], boundary: int, common: tuple, percent: int) -> Iterator[pa.RecordBatch]:
    """``node``, ``size`` and ``bucket`` for every subset and list that a set is entered under.

    ``before`` is the number of members that come before a list's in the set's order.
    """
    for batch in (b.slice(k, _ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, _ROWS_AT_ONCE)):
        sizes, entries, places, buckets = [], [], [], []
        for members in map(_unpacked, batch.column(1).to_pylist()):
            subsets = _subset_keys(members, boundary, percent) if len(members) <= boundary else ()
            lists = _list_keys(members, common, percent) if partner_sizes(len(members), percent)[-1] > boundary else members[:0]
            subsets = np.fromiter(subsets, np.uint64)
            buckets += [subsets, lists]
            places += [np.zeros(len(subsets), np.int32), np.arange(len(lists), dtype=np.int32)]
            entries.append(len(subsets) + len(lists))
            sizes.append(len(members))
        columns = {
            "node": np.repeat(batch.column(0).to_numpy(), entries),
            "size": np.repeat(np.array(sizes, np.int32), entries),
            "before": np.concatenate(places),
            "bucket": np.concatenate(buckets).view(np.int64),
        }
        yield pa.RecordBatch.from_pydict(columns)


def cheapest_boundary(counts: dict[int, int], scanned: dict[int, int], percent: int = PERCENT) -> int:
    """The largest size of a small set, from how many sets have each size and what their lists hold."""

    def cost(boundary: int) -> int:
        listed = sum(n * subset_count(size, percent) for size, n in counts.items() if size <= boundary)
        return listed + sum(n for size, n in scanned.items() if partner_sizes(size, percent)[-1] > boundary)

    return min(range(MOST_SMALL + 1), key=cost)


def similar_sets(docs: DataFrame, shingle_words: int = 3, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's set holds its distinct runs of ``shingle_words`` words, or all
    words as one run if it has fewer; ASCII letters are lower-cased. Documents
    are linked if 100 times the number of common runs is at least ``percent``
    times the number that either has; ``component_id`` is the smallest
    ``doc_id`` reachable, the row's own included. NULL and texts without words
    have an empty set and are linked with nothing. Rows without ``doc_id`` take
    part but never give a component its name.
    """
    with setting(docs.sparkSession, _BATCH_SETTING, str(BATCH_BYTES)):
        return _similar_sets(docs, shingle_words, percent)


def _similar_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    kinds = "doc_id long, node long, size int, members binary, parity binary"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_sets, shingle_words=shingle_words), kinds)
    signed = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    nodes = saved(signed.where("size > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")))

    often = signed.select("members").mapInArrow(_repeated, "member long, n long").groupBy("member").agg(F.sum("n").alias("n"))
    often = often.orderBy(F.desc("n"), "member").limit(COMMON_MEMBERS).toPandas()
    known = often["member"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    common = np.append(known[order], np.uint64(0)), np.append(often["n"].to_numpy(np.int64)[order], 0)

    def entered(rows: DataFrame, boundary: int) -> DataFrame:
        work = partial(_buckets, boundary=boundary, common=common, percent=percent)
        # Equal sets are one node, entered once.
        return rows.select("node", "members").mapInArrow(work, "node long, size int, before int, bucket long").distinct()

    small = signed.where(F.col("size").between(1, 100 * MOST_SMALL // percent))
    lists = saved(entered(small, 0))
    held = lists.groupBy("bucket").agg(F.count("*").alias("n"))
    scanned = dict(lists.join(held, "bucket").groupBy("size").agg(F.sum("n")).collect())
    counts = small.select("node", "size").distinct().groupBy("size").agg(F.count("*"))
    boundary = cheapest_boundary(dict(counts.collect()), scanned, percent)

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        """``pairs`` with the ``column`` of both sets as ``of_a`` and ``of_b``, read from one row of each."""

        def side(k: str) -> DataFrame:
            rows = pairs.join(nodes.select(F.col("node").alias(k), F.col("row")), k)
            return saved(rows).join(signed.select("row", F.col(column).alias(f"of_{k}")), "row").drop("row")

        return side("a").join(side("b"), pairs.columns)

    def linked(pairs: DataFrame) -> DataFrame:
        sizes = [F.col("note_a.size"), F.col("note_b.size")]
        most = F.floor((100 - percent) * sum(sizes) / (100 + percent)).alias("most")
        # At their first common member, two sets can share no more than what follows it in both.
        follow = F.least(*[F.col(f"{note}.size") - F.col(f"{note}.before") for note in ("note_a", "note_b")])
        met = pairs.where((100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (2 * follow >= sum(sizes) - most))
        met = saved(met.select("*", most).drop("note_a", "note_b").distinct())
        # Linked sets differ in ``most`` members at most. Few other pairs get past this test of small columns.
        differing = F.pandas_udf(_parity_differences, "long")
        near = with_both(met, "parity").where(differing("of_a", "of_b") <= F.col("most"))
        near = with_both(saved(near.drop("of_a", "of_b")), "members")
        # What is left of both sets without their common members must be as little.
        held = (F.octet_length("of_a") + F.octet_length("of_b")) / 6
        common = F.pandas_udf(_in_common, "long")
        return near.where(held - 2 * common("of_a", "of_b") <= F.col("most")).drop("of_a", "of_b", "most")

    # Copies with different edits may only be linked through their common source, which has no rare members of its own.
    members = entered(signed.where("size > 0"), boundary).select("node", "bucket", F.struct("before", "size").alias("place"))
    roots = bucket_components(nodes, members, linked, note="place")
    named = nodes.join(roots, "node")
    groups = saved(named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "component_id"))
    out = signed.select("doc_id", "node", "size").join(groups, "node", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))
