"""Corpus operators against brute force and the tokenizer libraries, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import tracemalloc
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe, labelled, licenses, near_duplicates, packing, quality, sharding, token_files, toxicity, vector_duplicates,
    vector_search, words,
)
from skyledger.llm.components import connected_components
from skyledger.session import run_folder

SCHEMA = "doc_id long, text string, sequence_id string, shard string, _group int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_text(seed: int, n: int) -> str:
    """Invented words, not real prose."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeilmnorstu", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = made_up_text(1, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 20)]
    odd = [None, "", " ", "\n\n  a\tb \x1e\x1c c d  ", "Hello hello  HELLO", "I'll  été ΣΑΣ 12 345!!! <|endoftext|>", "x" * 30_000, made_up_text(9, 20_000)]
    texts = [" ".join(base), " ".join(base), *near, *odd, *(made_up_text(k, 60) for k in range(20, 60))]
    return [(k, t, "old", None, k) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA)


def shingles(text, n):
    found = (text or "").lower().split()
    return {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {k: shingles(t, 4) for k, t, *_ in rows}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    assert {k: got[k].component_id for k in root} == root
    assert all(got[k].n_shingles == len(s) and got[k].kept == (root[k] == k) for k, s in sets.items())
    assert got[None].kept and got[None].component_id is None


def test_large_groups_are_compared_in_blocks(docs, rows, monkeypatch):
    want = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    monkeypatch.setattr(near_duplicates, "MOST_LISTED", 0)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 4, 80).collect()} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([*((k + 1, k) for k in range(40)), (90, 91), (7, 7), (None, 3)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_byte_bpe_equals_the_library_and_decodes(docs, rows):
    from skyledger.llm.ranks import encoding

    encoder = encoding(RANKS)
    encoded = byte_bpe.encode_documents(docs, RANKS, common=50)
    got = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    for k, text, *_ in rows:
        assert np.frombuffer(got[k].ids, "<u4").tolist() == encoder.encode_ordinary(text or "")
        assert bytes(got[k].decoded).decode() == (text or "")


def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = f"{run_folder(spark, 'test')}/tokens"
    token_files.write_token_files(docs.filter("doc_id IS NOT NULL"), folder, partial(words.library_encoder, path), 2, parts=3)
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for k, text, *_ in rows:
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[k].ids, "<u4").tolist() == want and got[k].start == start
        start += len(want)


def test_packing_is_whole_and_tight(docs, rows):
    pieces = packing.token_pieces(docs, RANKS, 128, 2).cache()
    packed = packing.pack_pieces(pieces, 128).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert ends[-1] <= 128 and [offset for offset, _ in sorted(held)] == ends[:-1]
    total = sum(r.length for r in packed)
    assert len(packed) == pieces.count() and len(by_sequence) <= 1.05 * total / 128 + 1
    whole = packing.sequences(packing.pack_pieces(pieces, 128))
    assert sum(len(r.ids) for r in whole.collect()) == 4 * total


def test_shards_are_even_and_stable(spark, docs):
    table = docs.select("doc_id", "shard").unionAll(spark.range(1000, 3000).selectExpr("id", "null"))
    runs = []
    for n in (7, 8):
        placed = sharding.shard_documents(table, n).collect()
        slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(n)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
        runs.append({r.doc_id: r.shard for r in placed})
    assert sum(runs[0][k] != runs[1][k] for k in runs[0]) < 0.5 * len(runs[0])


def test_classifiers_on_held_out_documents(spark):
    # Invented labels: shouted texts are bad, those with the word "grobble" are toxic.
    made = [(k, made_up_text(k, 80), k % 4 != 0, k % 5 == 0) for k in range(900)]
    texts = [(k, (t if good else t.upper() + "!!") + (" you gr0bble " * toxic), "x") for k, t, good, toxic in made]
    docs = spark.createDataFrame([*texts, (-1, None, None), (-2, "", None)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(k, int(g), int(t)) for k, _, g, t in made] + [(-9, None, None)], "doc_id long, quality int, toxic int")
    bad = quality.score_quality(docs, quality.fit_rules(labelled.labelled_sample(docs, labels, "quality")))
    toxic = toxicity.score_toxicity(docs, toxicity.fit_lexicon(labelled.labelled_sample(docs, labels, "toxic")))
    for scored, column, label in ((bad, "quality", 2), (toxic, "toxicity", 3)):
        got = {r.doc_id: r[column] for r in scored.filter(labelled.held_out() | (F.col("doc_id") < 0)).collect()}
        assert 0 <= got[-1] == got[-2] <= 1
        assert np.mean([(got[m[0]] >= 0.5) == m[label] for m in made if m[0] in got]) > 0.97


def test_licences_in_any_spelling(spark):
    known = licenses.known_digests(spark, (*licenses.LICENSES, ("Test", "Copyright 1999 A\nThis licence is free; keep it.")))
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 Someone\nTHIS LICENSE   is free - keep it"), (2, "prose\nreleased under the MIT licence\nmore"),
                                  (3, None), (4, ""), (None, "All rights reserved.")], "doc_id long, text string")
    got = {r.doc_id: (r.license_id, r.notices) for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {1: ("Test", ["Test"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []),
                   None: ("LicenseRef-all-rights-reserved", ["LicenseRef-all-rights-reserved"])}


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((600, 24))
    x[100:180] = x[100] + 0.18 * r.standard_normal((80, 24))
    x[200:210] = x[200]
    rows = [(k, v.tolist(), k % 2 if k < 100 else 0, "s") for k, v in enumerate(x)]
    odd = [(900, None, 0, ""), (901, [0.0] * 24, 0, ""), (902, [float("nan")] * 24, 0, ""), (903, [1.0], 0, ""), (904, rows[200][1], None, "")]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id string")


def test_vector_duplicates_equal_brute_force(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([k % 2 if k < 100 else 0 for k in range(600)])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(600)
    for _ in range(600):
        new = np.where(linked, root, 600).min(axis=1)
        if (new == root).all():
            break
        root = new
    got = {r.vec_id: r for r in vector_duplicates.vector_duplicates(table).collect()}
    assert [got[k].component_id for k in range(600)] == root.tolist()
    assert [got[k].n_links for k in range(600)] == (linked.sum(1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 905))


def test_nearest_vectors_recall(vectors):
    x, table = vectors
    found = vector_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 11)) and np.allclose([g[2] for g in got], [score[g[1]] if g[1] < 600 else x[200] @ x[q] for g in got])
        hits += len({g[1] for g in got} & set(np.argsort(-score, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * 30


def test_vectors_meet_those_of_their_length(spark, monkeypatch):
    short, long = [[1.0, 0.1], [1.0, 0.11], [-1.0, 3.0]], [[1.0, 0.0, k / 50] for k in range(7)]
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(short + long)], "vec_id long, embedding array<double>, label int")
    for rows in (20_000, 1):  # with one sampled row, one of the lengths has no fitted index
        monkeypatch.setattr(vector_duplicates, "SAMPLE_ROWS", rows)
        got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_duplicates(table).collect()}
        assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), **{k: (6, 3) for k in range(3, 10)}}
    found = vector_search.nearest_vectors(table, table.filter("vec_id IN (0, 3)"), 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), *((3, k, 3 + k) for k in range(1, 6))]


def test_vectors_reach_lists_in_bounded_memory():
    r = np.random.default_rng(5)
    units = vector_duplicates.units_of(r.standard_normal((1_000, 64)))
    index = vector_duplicates.ProductQuantiser(vector_duplicates.units_of(r.standard_normal((1_000, 64))), [], [])
    tracemalloc.start()
    reached = index.reached(units, 0, 0.3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert reached[0] and most < 100e6


def test_vector_blocks_join_what_they_link(vectors, monkeypatch):
    table = vectors[1]
    rows = lambda: sorted(map(tuple, vector_duplicates.vector_duplicates(table).collect()))
    whole = rows()
    monkeypatch.setattr(vector_duplicates, "BLOCK_VALUES", 24 * 150)
    monkeypatch.setattr(vector_duplicates, "TILE", 16)
    assert rows() == whole


def test_nearest_vectors_compare_few_pairs_exactly(monkeypatch):
    x = np.random.default_rng(7).standard_normal((30_000, 48))
    ids, compared, scores_of = np.arange(len(x)), [], vector_search.scores_of
    monkeypatch.setattr(vector_search, "scores_of", lambda a, b, q, v: compared.append(len(q)) or scores_of(a, b, q, v))
    own, found, _ = vector_search.search(ids, x, ids[:100], x[:100], 20)
    scores = x[:100] @ x.T
    scores[ids[:100], ids[:100]] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(found[own == q]) & set(true[q])) / 20 for q in range(100)]) >= 0.95
    assert sum(compared) < 0.1 * 100 * len(x)


def test_exception_phrases_with_long_neighbours():
    long = "x" * 200
    lexicon = toxicity.Lexicon({"grobble ": 3.0}, {(long, "grobble "), ("grobble ", long)})
    found = lexicon.automaton()
    for text in (f"{long} grobble", f"{long}{' .' * 90}grobble", f"grobble {long}", f"grobble {'.' * 200} {long}"):
        assert lexicon.density(text, found) == 0
    assert lexicon.density(f"{long}x grobble", found) > 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == byte_bpe.encode_documents(none, RANKS).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, RANKS, 64, 2), 64).count() == sharding.shard_documents(none, 3).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates.vector_duplicates(empty).count() == vector_search.nearest_vectors(empty, empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(none, quality.fit_rules(labelled.labelled_sample(none, labels, "quality"))).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_lexicon(labelled.labelled_sample(none, labels, "toxic"))).count() == docs.count()
