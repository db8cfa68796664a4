"""Log-probabilities of texts under a bigram model with deleted interpolation.

A word's probability mixes three maximum-likelihood estimates: after the word
before it, on its own, and uniform over the vocabulary. The weights depend on how
often the word before occurs in the training texts, and expectation-maximisation
learns them on held-out counts: each training token in turn is deleted from all
counts and predicted by the rest.

Texts are numbered in chunks of bounded size. A chunk asks for the counts of its
distinct words and pairs of words, in buckets by hash, and gets the sums over all
chunks back, so that what is exchanged has no hot key and no task holds the whole
vocabulary. Sums are exact; words are told apart by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.storage import saved

CHUNK_TOKENS = 1_500_000
#: Distinct words and pairs that one bucket sums up at a time, about.
BUCKET_KEYS = 1_000_000
_END = b"\n"  # no word holds white space


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first: small numbers take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 6)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of numbered texts: row keys, token counts, training flags, numbers and word hashes."""
    task, made = TaskContext.get().partitionId(), 0
    rows, flags, sizes, tokens, held = [], [], [], [], 0
    numbers = _Numbers({_END: 0})

    def chunk() -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), "<u8", len(numbers)) >> np.uint64(1) << np.uint64(1)
        columns = {
            "chunk": [f"{task}-{made}"],
            "rows": [rows],
            "training": [flags],
            "sizes": [sizes],
            "tokens": [_pack(np.concatenate(tokens))],
            "words": [words.tobytes()],
        }
        return pa.RecordBatch.from_pydict(columns, schema=_CHUNK)

    for batch in batches:
        for row, flag, text in zip(*(batch.column(c).to_pylist() for c in ("row", "training", "text")), strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(_END)
            rows.append(row)
            flags.append(flag)
            sizes.append(len(words))
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held += len(words)
            if held >= CHUNK_TOKENS:
                yield chunk()
                made += 1
                rows, flags, sizes, tokens, held = [], [], [], [], 0
                numbers = _Numbers({_END: 0})
    if rows:
        yield chunk()


_CHUNK = pa.schema(
    [
        ("chunk", pa.string()),
        ("rows", pa.list_(pa.string())),
        ("training", pa.list_(pa.bool_())),
        ("sizes", pa.list_(pa.int32())),
        ("tokens", pa.binary()),
        ("words", pa.binary()),
    ]
)


def _keys(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of a chunk's words (even) and pairs (odd), and where each token's word and pair stand in them."""
    before = np.append(0, tokens[:-1]).astype(np.int64)  # every text follows an end
    pairs, pair = np.unique(before * len(words) + tokens, return_inverse=True)
    first, second = words[pairs // len(words)], words[pairs % len(words)]
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    keys = np.concatenate([words, mixed | np.uint64(1)])
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[tokens], place[len(words) + pair]


def _ask(rows: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """For each chunk and bucket the keys with the chunk's own training counts."""
    edges = np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - int(math.log2(buckets)))
    for frame in rows:
        for row in frame.itertuples():
            tokens = _unpack(row.tokens, "<i4")
            keys, word, pair = _keys(tokens, np.frombuffer(row.words, "<u8"))
            training = np.repeat(np.array(row.training, bool), row.sizes)
            counts = np.bincount(word[training], minlength=len(keys)) + np.bincount(pair[training], minlength=len(keys))
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            parts = [(k, row.chunk, keys[a:b], counts[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pd.DataFrame(
                [(k, c, _pack(np.diff(x, prepend=np.uint64(0))), _pack(n.astype("<u4"))) for k, c, x, n in parts],
                columns=["bucket", "chunk", "keys", "counts"],
            )


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The sums over all chunks for the keys of one bucket, back to each chunk; ``distinct`` words on the first row."""
    keys = [np.cumsum(_unpack(k, "<u8"), dtype=np.uint64) for k in asked["keys"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, np.concatenate([_unpack(c, "<u4") for c in asked["counts"]]), len(known)).astype("<i8")
    parts = np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])
    distinct = np.zeros(len(asked), np.int64)
    distinct[0] = np.count_nonzero((known & np.uint64(1) == 0) & (sums > 0))
    return pd.DataFrame({"bucket": asked["bucket"], "chunk": asked["chunk"], "sums": [_pack(p) for p in parts], "distinct": distinct})


def _counted(chunk: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    """A chunk with the training counts of each token's word and pair in place of the numbers."""
    row = chunk.iloc[0]
    _, word, pair = _keys(_unpack(row["tokens"], "<i4"), np.frombuffer(row["words"], "<u8"))
    found = np.concatenate([_unpack(s, "<i8") for s in sums.sort_values("bucket")["sums"]])
    out = {c: [row[c]] for c in ("rows", "training", "sizes")}
    return pd.DataFrame({**out, "word": [_pack(found[word])], "pair": [_pack(found[pair])], "distinct": [sums["distinct"].sum()]})


def _scale(count: np.ndarray) -> np.ndarray:
    """Counts in steps of an eighth of their magnitude: exact up to 16."""
    power = np.maximum(np.frexp(count.astype(float))[1] - 4, 0)
    return (power << 5) | (count >> power)


def _value(step: np.ndarray) -> np.ndarray:
    power = step >> 5
    return np.where(power > 0, ((step & 31) + 0.5) * 2.0**power, step & 31)


def _contexts(word: np.ndarray, sizes: np.ndarray, ends: float) -> np.ndarray:
    """How often the word before each token occurs; a text's first word follows an end."""
    before = np.append(0, word[:-1])
    before[np.append(0, np.cumsum(sizes)[:-1])] = ends
    return before


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts are as frequent as each other if their counts have equally many binary digits."""
    return np.frexp(context.astype(float))[1]


def _held_out(rows: Iterator[pd.DataFrame], ends: int) -> Iterator[pd.DataFrame]:
    """How many training tokens have which counts once they are deleted themselves."""
    for frame in rows:
        for row in frame.itertuples():
            word, pair = _unpack(row.word, "<i8"), _unpack(row.pair, "<i8")
            context = _contexts(word, row.sizes, ends)
            training = np.repeat(np.array(row.training, bool), row.sizes)
            steps = [_scale(c[training] - 1) for c in (context, word, pair)]
            cells, n = np.unique((steps[0] << 40) | (steps[1] << 20) | steps[2], return_counts=True)
            yield pd.DataFrame({"cell": cells, "n": n})


def learn_weights(cells: np.ndarray, n: np.ndarray, tokens: int, words: int, rounds: int = 60) -> np.ndarray:
    """Weights (uniform, word, pair) for each bucket of contexts, by expectation-maximisation.

    ``cells`` packs the counts of context, word and pair without the token
    itself; ``n`` says how many tokens have them.
    """
    context, word, pair = (_value((cells >> k) & 0xFFFFF) for k in (40, 20, 0))
    bucket = _bucket(context)
    estimates = np.stack([np.full(len(n), 1 / (words + 1)), word / max(tokens - 1, 1), np.minimum(pair / np.maximum(context, 1), 1)])
    weights = np.full((3, 64), 1 / 3)
    seen = np.maximum(np.bincount(bucket, n, 64), 1e-9)
    for _ in range(rounds):
        shares = weights[:, bucket] * estimates
        shares *= n / shares.sum(axis=0)
        weights = np.stack([np.bincount(bucket, s, 64) for s in shares]) / seen
    unseen = weights.sum(axis=0) < 0.5
    weights[:, unseen] = np.array([[0.5], [0.5], [0.0]])
    floor = np.array([[1e-6], [0.0], [0.0]])
    return (weights + floor) / (weights + floor).sum(axis=0)


def _scores(rows: Iterator[pd.DataFrame], ends: int, tokens: int, words: int, weights: np.ndarray) -> Iterator[pd.DataFrame]:
    for frame in rows:
        for row in frame.itertuples():
            word, pair = _unpack(row.word, "<i8"), _unpack(row.pair, "<i8")
            context = _contexts(word, row.sizes, ends)
            uniform, single, double = weights[:, _bucket(context)]
            mixed = uniform / (words + 1) + single * word / max(tokens, 1) + double * pair / np.maximum(context, 1)
            base = np.log10((word + 0.5) / (tokens + 0.5 * (words + 1)))
            first = np.append(0, np.cumsum(row.sizes)[:-1])
            total = lambda x, first=first: np.add.reduceat(x, first)
            yield pd.DataFrame(
                {
                    "row": row.rows,
                    "n_tokens": row.sizes,
                    "n_known": total((word > 0).astype(np.int64)),
                    "train_tokens": tokens,
                    "base_score": total(base),
                    "score": total(np.log10(mixed)),
                }
            )


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for each row of ``docs`` (``row``: long key, ``training``: boolean, ``text``).

    Returns ``row``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    the training texts hold), ``train_tokens``, ``base_score`` (log10 of
    smoothed word frequencies) and ``score`` (log10 of the model's probability).
    ASCII letters are lower-cased; NULL is an empty text, which holds an end.
    """
    kinds = "chunk string, rows array<string>, training array<boolean>, sizes array<int>, tokens binary, words binary"
    # Keys travel as text: lists of numbers with a NULL among them would lose digits.
    chunks = saved(docs.select(F.col("row").cast("string"), F.coalesce("training", F.lit(False)).alias("training"), "text").mapInArrow(_chunks, kinds))
    trained = F.arrays_zip("training", "sizes")
    trained = F.aggregate(F.filter(trained, lambda t: t["training"]), F.lit(0).cast("long"), lambda s, t: s + t["sizes"])
    texts = F.size(F.filter("training", lambda t: t)).cast("long")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda s, n: s + n)
    tokens, ends, total = (x or 0 for x in chunks.agg(F.sum(trained), F.sum(texts), F.sum(size)).first())
    buckets = 1 << max(6, math.ceil(math.log2(max(total, 1) / BUCKET_KEYS)))
    asked = chunks.mapInPandas(partial(_ask, buckets=buckets), "bucket int, chunk string, keys binary, counts binary")
    sums = asked.groupBy("bucket").applyInPandas(_answer, "bucket int, chunk string, sums binary, distinct long")
    kinds = "rows array<string>, training array<boolean>, sizes array<int>, word binary, pair binary, distinct long"
    counted = saved(chunks.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInPandas(_counted, kinds))
    words = counted.agg(F.sum("distinct")).first()[0] or 0
    cells = counted.mapInPandas(partial(_held_out, ends=ends), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float), tokens, words)
    score = partial(_scores, ends=ends, tokens=tokens, words=words, weights=weights)
    scores = counted.mapInPandas(
        score, "row string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scores.withColumn("row", F.col("row").cast("long"))
