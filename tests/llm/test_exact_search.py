"""Exact search and clustering of vectors, and word differences of sources, against brute force on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import divergence, exact_search, subvector_clusters

SCHEMA = "vec_id long, embedding array<float>, part string, length int"
INF, NAN = float("inf"), float("nan")


def vector_rows(length: int = 64) -> list[tuple]:
    """Random vectors with copies and ties among them, and rows that can't take part."""
    vectors = np.random.default_rng(1).normal(size=(150, length)).astype(np.float32) / 4
    vectors[100:130] = vectors[3]
    vectors[0] = 0
    rows = [(i, [float(x) for x in v], "a", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None], [NAN] * length, [INF] + [0.0] * (length - 1)]
    return rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[5][1], None, None)]


def top(rows: list[tuple], query: int, k: int) -> list[tuple]:
    codes = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in rows}
    scores = sorted((-int(codes[query] @ v), i) for i, v in codes.items() if i != query and len(v) == len(codes[query]))
    return [(rank + 1, i, -lost) for rank, (lost, i) in enumerate(scores[:k])]


@pytest.mark.parametrize("shard", [2**21, 640])
def test_exact_top_k_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(exact_search, "SHARD_VALUES", shard)
    monkeypatch.setattr(exact_search, "BLOCK_VALUES", shard)
    monkeypatch.setattr(exact_search, "MERGED", 2)
    rows = [*vector_rows(), (2000, [1.0, 2.0], None, None), (2001, [3.0, -1.0], None, None), (2002, [1e30, 0.0], None, None)]
    table = spark.createDataFrame([*rows, rows[7]], SCHEMA)  # one row comes twice
    got = {}
    for r in exact_search.exact_top_k(table, table.filter("vec_id % 20 = 0 OR vec_id > 1999"), k=20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    valid = [(i, v) for i, v, *_ in rows if i is not None and (i < 1000 or i > 1999)]
    want = {q: top(valid, q, 20) for q in range(0, 150, 20)}
    assert {q: sorted(got[q]) for q in want} == want
    assert sorted(got[2000])[1:] == [(2, 2001, 64 * 64 * 1)]
    assert sorted(got[2000])[0][1] == 2002  # a huge component is cut, not lost
    empty = table.limit(0)
    assert exact_search.exact_top_k(empty, table).count() == exact_search.exact_top_k(table, empty).count() == 0


def test_integer_products_stay_exact_for_large_components():
    vectors = np.array([[2**30, 1], [2**30, 3], [2**30 + 1, 0]], np.int64)
    scores, ids = exact_search.best_of_shard(np.array([9]), np.array([[2**30, 1]], np.int64), np.arange(3), vectors, 2)
    assert ids.tolist() == [[2, 1]] and scores.tolist() == [[2**60 + 2**30, 2**60 + 3]]


@pytest.mark.parametrize("chunk", [16_384, 40])
def test_clusters_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(subvector_clusters, "CHUNK", chunk)
    rows = vector_rows(8)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = list(range(150))
    vectors = np.floor(1024 * np.array([v for _, v, *_ in rows[:150]], float)).astype(int)
    first = sorted(ids, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    centroids = vectors[first].copy()
    for _ in range(4):
        cluster = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in set(cluster):
            centroids[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = distances.argmin(1), distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {(i, c, d, distance[cluster == c].sum(), distance.sum(), digests[c]) for i, c, d in zip(ids, cluster, distance)}
    got = subvector_clusters.subvector_clusters(table, k=5, rounds=4, dimensions=8).collect()
    assert {tuple(r) for r in got} == want and len(got) == 150
    assert subvector_clusters.subvector_clusters(table.limit(0)).count() == 0
    assert {r.cluster for r in subvector_clusters.subvector_clusters(table.filter("vec_id < 3"), dimensions=8).collect()} == {0, 1, 2}


def test_dictionaries_lose_nothing():
    vectors = np.random.default_rng(2).integers(-3, 3, (500, 9))
    blocks = subvector_clusters.dictionaries(vectors)
    assert len(blocks) < 9
    assert (np.concatenate([entries[codes] for entries, codes in blocks], axis=1) == vectors).all()


# Invented prose: few words, so that most are common, with marks, digits, accents and capitals between them.
WORDS = ["Haus", "haus", "été", "ÉTÉ", "x", "don't", "a1b", "naïve-look", "\x00", "日本", "the", "The"]


def texts() -> list[tuple]:
    random = np.random.default_rng(4)
    rows = []
    for i in range(240):
        lang, source = ["en", "de", None][i % 3], ["s1", "s2", "", None, "s3"][i % 5]
        words = random.choice(WORDS[: 4 + i % 9], size=random.integers(1, 30))
        rows.append((i, " ".join(words), lang, source, "x"))
    return [*rows, (900, None, "en", "silent", None), (901, "", "fr", "s1", None), (902, "rare words", "fr", "s2", None), (903, "the " * 50_000, "en", "s1", None)]


def expected(rows: list[tuple]) -> set[tuple]:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    fold = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts, docs = {}, {}
    for _, text, lang, source, _ in rows:
        found = term.findall((text or "").translate(fold))
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= 10]

        def shares(n: Counter) -> dict:
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        by_source = {s: shares(n) for (l, s), n in counts.items() if l == lang}
        whole = shares(sum((n for (l, _), n in counts.items() if l == lang), Counter()))
        for source, p in by_source.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in by_source.items() if other != source)
            telling = sorted((-apart(p[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t])[:10]
            for part, items in (("pair", pairs), ("term", telling)):
                out |= {(lang, source, part, item.decode(), -lost, k + 1) for k, (lost, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("segment", [65_536, 3])
def test_source_divergence_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(divergence, "SEGMENT", segment)
    monkeypatch.setattr(divergence, "TILE", 2)
    monkeypatch.setattr(divergence, "PIECE", 100)
    monkeypatch.setattr(divergence, "HELD", 20)
    rows = texts()
    docs = spark.createDataFrame([*rows, rows[0]], "id long, text string, lang string, source string, total string")
    got = divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in got} == expected([*rows, rows[0]]) and len(got) == len(expected([*rows, rows[0]]))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    assert divergence.shares(np.array([10**12, 7]), 3 * 10**12 + 1).tolist() == [
        1 + 10**9 * (10**12 + 2) // (3 * 10**12 + 1), 1 + 10**9 * 9 // (3 * 10**12 + 1)]
