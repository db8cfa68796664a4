"""Quality rules on text that repeats itself, from a suffix array over each text's words.

Neighbours in the suffix array share a longest common prefix; every interval of
such prefixes is a maximal repeated run of words. A word position therefore
starts a repeat as long as the longer of its suffix's two common prefixes. The
union of the repeats gives the covered share of the text, the longest one the
longest repeat, and a text is kept if both stay under their limits.

Texts are handled one by one inside a task: nothing is shuffled, and memory
follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Texts are joined up to about this many words for one suffix array.
WORDS_AT_ONCE = 200_000

_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "covered_share double, longest_repeat long, kept boolean"
)


def repeat_lengths(ids: np.ndarray) -> np.ndarray:
    """For each position, how many words from there on also follow another position.

    ``ids`` numbers the words. Each text must end in a number that occurs once,
    so that no repeat crosses its end. The suffix array grows by prefix doubling;
    only suffixes that are still tied are sorted again.
    """
    n = len(ids)
    if n < 2:
        return np.zeros(n, np.int64)
    ids = ids.astype(np.int64)
    key = ids * (ids.max() + 2) + np.append(ids[1:] + 1, 0)
    order = np.argsort(key, kind="stable")
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    starts = _starts(key[order])
    rank[order] = np.maximum.accumulate(np.where(starts, slots, 0))
    same = [ids, rank]  # equal values at a level: equal runs of 1, 2, 4, ... words
    tied = slots[~(starts & np.append(starts[1:], True))]
    width = 2
    while tied.size:
        at = order[tied]
        key = rank[at] * (n + 1) + rank[at + width] + 1
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[tied] = at
        starts = _starts(key)
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))]
        same.append(rank)
        tied = tied[~(starts & np.append(starts[1:], True))]
        width *= 2
    pairs = np.flatnonzero(same[0][order[:-1]] == same[0][order[1:]])
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(same) - 1, -1, -1):
        common += (same[level][left + common] == same[level][right + common]).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.append(True, ordered[1:] != ordered[:-1])


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    at = np.flatnonzero(longest >= least)
    change = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + longest[at], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def _measure(texts: list[str], words: list[list[bytes]], least: int) -> list[tuple]:
    """Repeated words in three-word windows, covered words and longest repeat of each text."""
    ids, first = [], 0
    for own in words:
        number = {w: first + k for k, w in enumerate(dict.fromkeys(own))}
        ids.extend(map(number.__getitem__, own))
        first += len(number) + 1
        ids.append(first - 1)
    longest = repeat_lengths(np.array(ids, np.int64))
    ends = np.cumsum([len(own) + 1 for own in words])
    begins = np.append(0, ends[:-1])
    sums = [np.add.reduceat(_covered(longest, k).astype(np.int64), begins) for k in (3, least)]
    return list(zip(*sums, np.maximum.reduceat(longest, begins), strict=True))


def text_rules(
    text: Column | str, *, least_repeat: int = 8, max_covered: float = 0.3, max_repeat: int = 100
) -> Column:
    """A struct of word counts, repetition measures and the verdict ``kept`` of a text.

    ``least_repeat``: words from which on a repeat counts as covering text;
    ``max_covered``: largest share of words in such repeats; ``max_repeat``:
    longest repeat in words. Texts under 50 words, or with more than half of
    their words in repeated three-word windows, fail before that. A NULL or
    empty text has no words and fails.
    """

    @F.pandas_udf(_FIELDS)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts, words, held = [], [], [], 0
            for text in batch:
                text = text if isinstance(text, str) else ""
                texts.append(text)
                words.append(text.encode("utf-8", "surrogatepass").split())
                held += len(words[-1])
                if held > WORDS_AT_ONCE:
                    rows += _rows(texts, words)
                    texts, words, held = [], [], 0
            yield pd.DataFrame(rows + (_rows(texts, words) if texts else []), columns=[f.split()[0] for f in _FIELDS.split(", ")])

    def _rows(texts: list[str], words: list[list[bytes]]) -> list[tuple]:
        out = []
        for text, own, (tripled, covered, longest) in zip(texts, words, _measure(texts, words, least_repeat), strict=True):
            n = len(own)
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            failed = n < 50 or 100 * tripled > 50 * n
            out.append(
                (
                    n,
                    len(text) - sum(map(text.count, SPACES)),
                    sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)),
                    int(tripled),
                    bool(failed),
                    covered / max(n, 1),
                    int(longest),
                    bool(not failed and covered <= max_covered * n and longest <= max_repeat),
                )
            )
        return out

    return rules(text)


def repetition_report(docs: DataFrame, **limits: float) -> DataFrame:
    """``doc_id`` with the measures and verdict of :func:`text_rules`, one row per row of ``docs``."""
    return docs.select("doc_id", text_rules(F.col("text"), **limits).alias("rules")).select("doc_id", "rules.*")


def keep_varied(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` whose text passes :func:`text_rules`, columns unchanged."""
    return docs.where(text_rules(docs["text"], **limits)["kept"])
