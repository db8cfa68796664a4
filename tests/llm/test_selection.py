"""Resampling, set joins and clustering against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tablelens.llm import importance, orchard, queries, set_join

SCHEMA = "doc_id long, text string, place string, bucket int, size int"
WORDS = "the cat of sat and dog ran to mat in sun is red that sky der und la casa".split()


def texts() -> list[str | None]:
    """Short and long texts with copies, near copies and a passage that most of them share."""
    rng = random.Random(5)
    shared = " ".join(f"licence{k}" for k in range(40))
    out: list[str | None] = [None, "", " \n", "one", "One", "two words", "TWO  words", "x" * 3000, "größe 😀 ½ größe", "a-b a_b A.B"]
    for n in (5, 9, 12, 13, 21, 30, 45, 80, 300):
        words = [f"{rng.choice(WORDS)}{rng.randrange(999)}" for _ in range(n)]
        for changes in (0, 0, 1, 1, 2, 3):
            copy = list(words)
            for _ in range(changes):
                copy[rng.choice([0, n - 1, rng.randrange(n)])] = f"new{rng.randrange(9)}"
            out.append(" ".join(copy))
            out.append(" ".join(copy[rng.randrange(2) :]) + " end" * rng.randrange(2))
        out.append(f"{shared} {' '.join(words[: n // 2])}")
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [((1 << 60) + 3 * k, t, "p", 1, 2) for k, t in enumerate(texts())]
    rows += rows[12:15]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(rows: list[tuple], percent: int) -> Counter:
    """Each row's set size and component, by comparing all pairs."""
    def shingles(text: str | None) -> frozenset:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_match_comparison_of_all_pairs(documents, percent):
    rows, df = documents
    expected = components(rows, percent)
    assert len({c for _, _, c in expected}) < len(expected) - 20
    assert Counter(map(tuple, set_join.similar_sets(df, percent=percent).collect())) == expected


@pytest.mark.parametrize("boundary", [0, 8, 14, set_join.MOST_SMALL])
def test_sets_meet_whatever_the_boundary(documents, monkeypatch, boundary):
    rows, df = documents
    small = [r for r in rows if len((r[1] or "").split()) < 24]
    monkeypatch.setattr(set_join, "cheapest_boundary", lambda *_: boundary)
    found = set_join.similar_sets(df.where("size(split(trim(text), ' +')) < 24 OR text IS NULL"))
    assert Counter(map(tuple, found.collect())) == components(small, 90)


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    read = set_join._sets

    def measured(batches, shingle_words):
        def small():
            for batch in batches:
                if batch.nbytes > 2 * limit:
                    raise ValueError(f"a batch of {batch.nbytes} bytes")
                yield batch

        return read(small(), shingle_words)

    limit = 4 << 20
    monkeypatch.setattr(set_join, "_sets", measured)
    long = spark.range(0, 300, 1, 1).selectExpr("id AS doc_id", "concat(id, repeat('x', 100000)) AS text")
    assert set_join.similar_sets(long).where("doc_id = component_id").count() == 300


def test_parity_never_differs_in_more_than_the_members():
    rng = np.random.default_rng(9)
    for size in (1, 60, 70, 500, 2000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.union1d(a[rng.random(len(a)) < 0.9], rng.integers(0, 1 << 63, size // 5).astype(np.uint64))
        differences = set_join._parity_differences(*([[set_join._parity(x).tobytes()] for x in (a, b)]))[0]
        assert 0 <= differences <= len(np.setxor1d(a, b))


def test_boundary_follows_the_cost():
    counts = {10: 100, 20: 100}
    assert set_join.cheapest_boundary(counts, {10: 10**9, 20: 10}) in range(11, 20)
    assert set_join.cheapest_boundary(counts, {10: 10, 20: 10}) == 0


def test_resampling_matches_plain_python(spark, documents):
    rows, df = documents
    target = ["one cat sat", None, "licence1 licence2 größe", "cat5 dog7"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 50
    counts = [Counter(bucket(w) for t in part for w in words(t)) for part in ([r[1] for r in rows], target)]
    s_all, t_all = (sum(c.values()) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * (s_all + 50) / ((counts[0][b] + 1) * (t_all + 50)))) for b in range(50)]
    scored = []
    for doc_id, text, *_ in rows:
        weight = sum(gain[bucket(w)] for w in words(text))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = able[: len(able) * 40 // 100]
    expected = Counter((*r, k) for k, r in enumerate(drawn, 1)) + Counter((*r, None) for r in [*able[len(drawn) :], *(r for r in scored if r[1] < 20)])
    found = importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, buckets=50)
    assert Counter(map(tuple, found.collect())) == expected


def test_radix_ranks_match_a_sort(spark):
    rng = random.Random(6)
    some = [(rng.choice([-3, 0, 5, 1 << 40]), rng.choice([-(1 << 63), -1, 0, 7, (1 << 63) - 1, rng.randrange(9)]), k) for k in range(300)]
    for rows in (some, [(5, 5, k) for k in range(50)], [(a % 3, b % 1000, k) for a, b, k in some]):
        df = spark.createDataFrame(rows, "a long, b long, k long").repartition(4)
        found = importance.radix_ranked(df, "a", "b", block_rows=32).orderBy("place").collect()
        assert [r["place"] for r in found] == list(range(len(rows)))
        assert [(r["a"], r["b"]) for r in found] == sorted((a, b) for a, b, _ in rows)
        assert sorted(r["k"] for r in found) == sorted(k for *_, k in rows)


def test_orchard_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(7)
    for size, spread in ((2, 3), (3, 40), (8, 5)):
        vectors, centroids = rng.integers(-spread, spread, (500, size)), rng.integers(-spread, spread, (12, size))
        all_distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, least = orchard.nearest(vectors, centroids)
        assert (best == all_distances.argmin(axis=1)).all() and (least == all_distances.min(axis=1)).all()


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(8)
    rows = [(int(k), (rng.normal(size=4) + 3 * (k % 3)).astype("float32").tolist()) for k in range(200)]
    rows += [rows[0], (900, rows[1][1])]
    odd = [(901, None), (902, []), (903, [1.0] * 3), (904, [1.0, None, 1.0, 1.0]), (905, [float("nan")] * 4), (906, [float("inf")] * 4)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = orchard.cluster(df, clusters=5, size=4)

    vectors = [[math.floor(64 * x) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest(), rows[k][1]))
    centroids = [vectors[k] for k in order[:5]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for last in (False, False, False, True):
        nearest = [min((far(v, c), k) for k, c in enumerate(centroids)) for v in vectors]
        if not last:
            for k in range(5):
                mine = [v for v, (_, n) in zip(vectors, nearest) if n == k]
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centroids[k]
    inertia = Counter()
    for d, k in nearest:
        inertia[k] += d
    name = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    expected = Counter((i, k, d, inertia[k], sum(inertia.values()), name(k)) for (i, _), (d, k) in zip(rows, nearest))
    assert Counter(map(tuple, found.collect())) == expected


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (queries.target_resample, queries.shingle_set_components, queries.embedding_clusters):
        assert query(spark, str(tmp_path)).collect() == []
