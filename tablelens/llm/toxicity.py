"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their five-letter beginnings, hashed. The model
adds a weight for each term and, through short vectors, one for each pair of
terms that occur together: words that are harmless alone can count as an attack
side by side. It is fitted in one task on a bounded sample of labelled texts, with
the terms that tell the two labels apart best, and then scores all texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

HASH_BITS = 24
STEM = 5
_MARKS = ".,!?;:|\"'()"
_REMEMBERED = 300_000


def term_hashes(word: str) -> tuple[int, ...]:
    """The hashes of a lower-case word and of its beginning."""
    word = word.strip(_MARKS)
    terms = [f"={word}", word[:STEM]] if len(word) >= STEM else [f"={word}"]
    return tuple(zlib.crc32(t.encode("utf-8", "surrogatepass")) & ((1 << HASH_BITS) - 1) for t in terms)


def term_counts(text: str | None) -> tuple[dict[int, int], int]:
    """How often each hashed term occurs in a text, and its number of words."""
    words = (text or "").lower().split()
    counts: dict[int, int] = Counter()
    for word, n in Counter(words).items():
        for term in term_hashes(word):
            counts[term] += n
    return counts, len(words)


def density(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A term's value in a text: its logarithmic frequency per hundred words."""
    return np.log1p(100 * count / (words + 20))


@dataclass
class FactorizationMachine:
    """Weights and vectors of the chosen terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, row: np.ndarray, term: np.ndarray, value: np.ndarray, label: np.ndarray, *, max_terms: int, factors: int, steps: int
    ) -> FactorizationMachine:
        """Fit to sparse rows: ``value`` of hashed ``term`` in text ``row``; ``label`` is 0 or 1 for each text."""
        toxic = max(label.sum(), 1)
        clean = max(len(label) - label.sum(), 1)
        terms, at = np.unique(term, return_inverse=True)
        hits = np.bincount(at, label[row], len(terms))
        all_hits = np.bincount(at, minlength=len(terms))
        share = all_hits / max(len(label), 1)
        spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
        score = np.where(all_hits >= min(5, 1 + len(label) // 200), (hits / toxic - (all_hits - hits) / clean) / spread, -np.inf)
        best = np.sort(np.argsort(-score, kind="stable")[:max_terms])
        best = best[np.isfinite(score[best])]
        slot = np.full(len(terms), -1)
        slot[best] = np.arange(len(best))
        used = slot[at] >= 0
        row, col, value = row[used], slot[at][used], value[used]
        rate = (label.sum() + 0.5) / (len(label) + 1)
        model = cls(terms[best], float(np.log(rate / (1 - rate))), np.zeros(len(best)), np.zeros((len(best), factors)))
        model.vectors += np.random.default_rng(5).normal(0, 0.05, model.vectors.shape)
        moments = [np.zeros_like(model.weights), np.zeros_like(model.weights), np.zeros_like(model.vectors), np.zeros_like(model.vectors)]
        for step in range(1, steps + 1):
            raw, sums = model._raw(row, col, value, len(label))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) / max(len(label), 1)
            slope = error[row] * value
            own = model.vectors[col] * value[:, None]
            grad = np.bincount(col, slope, len(best)) + 1e-4 * model.weights
            grads = np.stack([np.bincount(col, slope * (sums[row, f] - own[:, f]), len(best)) for f in range(factors)], axis=1)
            for k, (target, g, rate) in enumerate(((model.weights, grad, 0.05), (model.vectors, grads + 1e-3 * model.vectors, 0.01))):
                mean, square = moments[2 * k : 2 * k + 2]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                target -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model.bias -= 2 * error.sum()
        return model

    def _raw(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.vectors[col] * value[:, None]
        sums = np.stack([np.bincount(row, own[:, f], n) for f in range(own.shape[1])], axis=1)
        pairs = (sums**2).sum(axis=1) - np.bincount(row, (own**2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weights[col] * value, n) + pairs / 2, sums

    def score(self, texts: list[str | None], known: dict[str, tuple[int, ...]]) -> np.ndarray:
        """Probabilities for ``texts``; ``known`` remembers which terms of the model a word has."""
        slots = {int(t): k for k, t in enumerate(self.terms)}
        row, col, count, words = [], [], [], np.zeros(len(texts))
        for k, text in enumerate(texts):
            own = (text or "").lower().split()
            words[k] = len(own)
            found: Counter[int] = Counter()
            for word, n in Counter(own).items():
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(slots[t] for t in term_hashes(word) if t in slots)
                for term in terms:
                    found[term] += n
            row += [k] * len(found)
            col += found.keys()
            count += found.values()
        row = np.array(row, np.int64)
        value = density(np.array(count, float), words[row])
        raw, _ = self._raw(row, np.array(col, np.int64), value, len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, sample: int = 10_000, max_terms: int = 1_000, factors: int = 4, steps: int = 300
) -> FactorizationMachine:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id. Rows with a NULL label are left out; without any label the model calls
    every text equally likely.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*term_counts(t), y) for t, y in zip(batch["text"], batch["toxic"], strict=True)]
            yield pd.DataFrame(
                [(np.fromiter(c, np.int32), np.fromiter(c.values(), np.int32), n, y) for c, n, y in rows],
                columns=["terms", "counts", "words", "toxic"],
            )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"terms": [], "counts": [], "words": [], "toxic": []}), *batches])
        sizes = np.array([len(t) for t in rows["terms"]], np.int64)
        row = np.repeat(np.arange(len(rows)), sizes)
        joined = lambda name: np.concatenate([np.zeros(0, np.int32), *rows[name]]).astype(np.int64)
        words = rows["words"].to_numpy(float)
        value = density(joined("counts"), words[row])
        model = FactorizationMachine.fit(
            row, joined("terms"), value, rows["toxic"].to_numpy(float), max_terms=max_terms, factors=factors, steps=steps
        )
        yield pd.DataFrame(
            {"term": [-1, *model.terms], "weight": [model.bias, *model.weights], "vector": [[], *model.vectors.tolist()]}
        )

    counted = texts.mapInPandas(terms, "terms array<int>, counts array<int>, words int, toxic int")
    rows = counted.repartition(1).mapInPandas(fit, "term long, weight double, vector array<double>").collect()
    bias = next(r["weight"] for r in rows if r["term"] == -1)
    rows = [r for r in rows if r["term"] >= 0]
    return FactorizationMachine(
        np.array([r["term"] for r in rows], np.int64),
        bias,
        np.array([r["weight"] for r in rows], float),
        np.array([r["vector"] for r in rows], float).reshape(len(rows), factors),
    )


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """The model's probability, from 0 to 1, that a text is toxic; NULL is an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            if len(known) > _REMEMBERED:
                known.clear()
            yield pd.Series(model.score(batch.tolist(), known))

    return score(text)
