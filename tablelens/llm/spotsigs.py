"""Document fingerprints from spot signatures.

After each common word (an anchor), the next two words that are not common form
a signature. Navigation and lists hold few common words and so leave little
trace; running text leaves a set that small edits barely change. Two texts are as
alike as the Jaccard similarity of their sets. The ratio of the set sizes bounds
that similarity: the search for near copies deals the sets out by size and only
compares sets of neighbouring sizes that share one of their rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablelens.llm.graph import bucket_components
from tablelens.llm.storage import saved

#: The commonest words of English, German, French and Spanish running text.
ANCHORS = (
    "the of and to in is that it was for on are with as be by at this from or an "
    "der die und den von das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les des en un du une que est pour qui dans par sur pas plus au "
    "el los las y del se por con una su para al lo como o si"
).split()
#: So many words in a row without an anchor are signed by pairs of neighbouring words.
UNMARKED = 7
#: Members of a set that its fingerprint shows.
SKETCH = 32


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words that reads each letter once."""
    tails: dict[str, list[str]] = {}
    for word in dict.fromkeys(words):
        tails.setdefault(word[:1], []).append(word[1:])
    ends = tails.pop("", None) is not None
    longer = "|".join(letter + _any_of(rest) for letter, rest in tails.items())
    return f"(?:{longer}){'?' * ends}" if longer else ""


_WORD, _GAP = r"[\p{L}\p{N}]++", r"[^\p{L}\p{N}]++"
_COMMON = rf"{_any_of(ANCHORS)}(?![\p{{L}}\p{{N}}])"
_SKIP = rf"(?:{_GAP}{_COMMON})*+{_GAP}"
_AFTER_ANCHOR = rf"[^\p{{L}}\p{{N}}]{_COMMON}(?={_SKIP}({_WORD}{_SKIP}{_WORD}))"
_STRETCH = rf"(?:{_GAP}(?!{_COMMON}){_WORD}){{{UNMARKED},}}+"


def spots(text: Column) -> Column:
    """The set of signatures of a text, as hashes.

    Stretches of ``UNMARKED`` or more words without an anchor, as in lists or
    other languages, give all their pairs of neighbouring words. Each signature
    depends on the words near it alone, so an edit changes only those around it.
    A text without any signature is its own one. NULL is an empty text.
    """
    lower = F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))))

    def pairs(stretch: Column) -> Column:
        split = F.array(F.split(F.ltrim(stretch), _GAP))  # once, not for each word
        part = lambda words, start: F.slice(words, F.lit(start), F.size(words) - 1)
        return F.transform(split, lambda words: F.zip_with(part(words, 1), part(words, 2), lambda a, b: F.hash(a, b)))[0]

    chains = F.transform(F.regexp_extract_all(lower, F.lit(_AFTER_ANCHOR)), lambda found: F.split(found, _GAP))
    ends = F.transform(chains, lambda words: F.hash(words[0], F.element_at(words, -1)))
    stretches = F.flatten(F.transform(F.regexp_extract_all(lower, F.lit(_STRETCH), F.lit(0)), pairs))
    found = F.array_distinct(F.concat(ends, stretches))
    return F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.hash(lower))))[0]


def fingerprint(spots: Column) -> Column:
    """The size of a set of signatures, a digest of its members, and the ``SKETCH`` smallest ones.

    Among the smallest members of two sets together, the share that both have
    estimates how alike the sets are; for small sets it is exact.
    """
    members = F.array_sort(spots)
    least = F.transform(F.slice(members, 1, SKETCH), lambda m: F.substring(F.hex(m.cast("long") + F.lit(1 << 32)), -8, 8))
    return F.concat(F.format_string("%06d-%016x-", F.size(spots), F.xxhash64(members)), F.array_join(least, ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; 0 where their sizes rule out ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(small < least * large, 0.0).otherwise(common / (small + large - common))


def _rarest(sets: DataFrame, least: float) -> DataFrame:
    """``node``, ``spot`` and ``place`` for the signatures of which two alike sets share at least one.

    Sets that are alike in ``least`` of their signatures can't differ in all of
    the rarest ones, if these are one more than the rest. Signatures that no
    other set has come first and lead nowhere, so only shared ones are returned.
    ``place`` has the number of rarer signatures, ``before``, and the set's ``size``.
    """
    single = sets.select("node", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    held = saved(single.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1"))
    common = F.array_sort(F.collect_list(F.struct("n", "spot")))
    ranked = single.join(held, "spot").groupBy("node", "size").agg(common.alias("common"))
    needed = F.size("common") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1
    rare = F.slice("common", F.lit(1), F.greatest(needed, F.lit(0)))
    before = F.col("size") - F.size("common") + F.col("at")
    placed = ranked.select("node", "size", "common", F.posexplode(rare).alias("at", "rare"))
    return saved(placed.select("node", "rare.spot", F.struct(before.alias("before"), "size").alias("place")))


def near_copies(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """``signed`` with ``group_id``: the smallest ``doc_id`` of the row's group of near copies.

    ``signed`` has ``doc_id`` and ``spots``. Rows are linked if their sets have a
    Jaccard similarity of ``least`` or more, also through others. Equal sets are
    compared as one. A group without any ``doc_id`` has NULL.
    """
    key = F.xxhash64(F.array_sort("spots"))
    sets = saved(signed.groupBy(key.alias("node")).agg(F.min("doc_id").alias("first_id"), F.any_value("spots").alias("spots")))
    length = F.floor(F.log("place.size") / -math.log(least) + 1e-9)
    members = _rarest(sets, least).select("node", "spot", "place", F.explode(F.array(length, length + 1)).alias("length"))

    def alike(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("node").alias(n), F.col("spots").alias(f"spots_{n}")) for n in "ab")
        # At their rarest common signature, two sets can share no more than what follows it in both.
        a_size, b_size = F.col("note_a.size"), F.col("note_b.size")
        follow = F.least(a_size - F.col("note_a.before"), b_size - F.col("note_b.before"))
        pairs = pairs.where(follow >= least / (1 + least) * (a_size + b_size) - 1e-9).drop("note_a", "note_b")
        met = pairs.distinct().join(a, "a").join(b, "b")
        return met.where(likeness(F.col("spots_a"), F.col("spots_b"), least) >= least).select(*pairs.columns)

    members = members.select("node", "place", F.struct("length", "spot").alias("bucket"))
    roots = bucket_components(sets, members, alike, note="place")
    named = sets.select("node", "first_id").join(roots, "node")
    first = named.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = saved(named.join(first, "root").select(F.col("node").alias("_node"), "group_id"))
    return signed.join(groups, key == F.col("_node")).select(*[signed[c] for c in signed.columns], "group_id")


def neighbours(rows: DataFrame) -> DataFrame:
    """``rows`` (``key``, ``n_chars``) with ``next`` and ``previous``, in descending order of ``key``.

    The order is a ring: the last row is followed by the first. Keys are unique;
    they are sorted in ranges, of which only the ends are compared across ranges.
    """
    ranged = saved(rows.select("key", "n_chars").repartitionByRange(F.desc("key")).withColumn("range", F.spark_partition_id()))
    row = F.struct("key", "n_chars")
    ring = Window.orderBy("range")  # one row a range
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ranged.groupBy("range").agg(F.max(row).alias("top"), F.min(row).alias("low")).select(
        "range",
        F.coalesce(F.lead("top").over(ring), F.first("top").over(whole)).alias("after"),
        F.coalesce(F.lag("low").over(ring), F.last("low").over(whole)).alias("before"),
    )
    inside = Window.partitionBy("range").orderBy(F.desc("key"))
    near = ranged.select("*", F.lead(row).over(inside).alias("next"), F.lag(row).over(inside).alias("previous"))
    return near.join(ends, "range").select(
        "key", "n_chars", F.coalesce("next", "after").alias("next"), F.coalesce("previous", "before").alias("previous"))


def edit_check(docs: DataFrame) -> DataFrame:
    """How far fingerprints hold when half a text is replaced, for every row of ``docs``.

    The edited text ends in the start of the next document (by descending
    ``doc_id``) in place of as many of its own characters. Returns ``doc_id``,
    ``n_chars``, ``edited`` (the text), ``spots``, ``edited_spots`` and
    ``next_spots``. Rows with the same ``doc_id`` follow each other by a checksum
    of their text, and those without one come last. Rows equal in both have one
    place in the order, and each of them gets the same result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct("doc_id", F.xxhash64(text).alias("mark")).alias("key"), text.alias("text"))
    signed = texts.select("key", F.length("text").alias("n_chars"), spots(F.col("text")).alias("spots"))
    signed = saved(signed.groupBy("key").agg(F.any_value("n_chars").alias("n_chars"), F.any_value("spots").alias("spots")))
    order = saved(neighbours(signed))
    # Only what is kept of a text and what it is given are moved together, and each step's files go before the next.
    start = F.substring("text", F.lit(1), F.floor(F.col("previous.n_chars") / 2).cast("int"))
    given = texts.join(order.select("key", "previous"), "key").select(F.col("previous.key").alias("key"), start.alias("start"))
    given = saved(given).groupBy("key").agg(F.any_value("start").alias("start"))
    length = F.length("text")
    kept = texts.select("key", length.alias("n_chars"), F.substring("text", F.lit(1), length - F.floor(length / 2).cast("int")).alias("kept"))
    after = order.select("key", F.col("next.key").alias("next")).join(signed.select(F.col("key").alias("next"), F.col("spots").alias("next_spots")), "next")
    own = signed.select("key", "spots").join(after.select("key", "next_spots"), "key")
    edited = kept.join(given, "key").select("key", "n_chars", F.concat("kept", "start").alias("edited"))
    edited = edited.withColumn("edited_spots", spots(F.col("edited")))
    return edited.join(own, "key").select(
        F.col("key.doc_id").alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), "edited", "spots", "edited_spots", "next_spots")
