"""The corpus jobs and the pipeline over small stored tables, whose columns are named like the stages' own."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.session import run_folder


def made_up_text(seed: int, n: int) -> str:
    """Invented words, not real prose."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeilmnorstu", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    # Invented labels: shouted texts are bad, those with the word "grobble" are toxic. Every 50th repeats the one before.
    made = [made_up_text(k - (k % 50 == 49), 70) for k in range(600)]
    made = [t.upper() + "!!" if k % 10 == 3 else t + " you grobble" * 2 if k % 10 == 6 else t for k, t in enumerate(made)]
    return dict(enumerate([*made, None, "", "été 123 \U0001f600"]))


@pytest.fixture(scope="module")
def tables(spark, texts):
    folder = f"{run_folder(spark, 'test')}/tables"
    docs = spark.createDataFrame([(k, t, "xx", "s", -k, f"q{k}", None) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, statistics long, quality string, toxicity double")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 10 != 3), int(k % 10 == 6)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_scores_and_held_out_documents(spark, tables, texts):
    for job, bad, threshold in ((queries.text_toxicity, 6, 0.5), (queries.text_quality, 3, 0.3)):
        rows = job(spark, tables).collect()
        assert len(rows) == len(texts) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
        assert all(r.predicted == (r.score >= threshold) and 0 <= r.score <= 1 for r in rows)
        wrong = [r.doc_id for r in rows if r.doc_id < 600 and (r.predicted == 1) != ((r.doc_id % 10 == bad) == (bad == 6))]
        assert len(wrong) <= 6


def test_token_digests_equal_the_library(spark, tables, texts):
    from skyledger.llm.ranks import encoding

    encoder = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = {k: encoder.encode_ordinary(t or "") for k, t in texts.items()}
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.byte_bpe_round_trip(spark, tables).collect()}
    assert got == {k: (len(ids[k]), digest(" ".join(map(str, ids[k])).encode()), digest((t or "").encode())) for k, t in texts.items()}
    for r in queries.document_packing(spark, tables).collect():
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in [*ids[r.doc_id], 2])) and r.piece == r.start == 0


def test_shards_hold_equal_numbers(spark, tables, texts):
    rows = queries.document_shards(spark, tables).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in texts.items()}
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(24)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {25, 26}


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, tables, texts):
    docs = queries.read(spark, tables, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert all(r.statistics == -k and r.quality == f"q{k}" and r.toxicity is None and r.text == texts[k] for k, r in rows.items())
    clean = {k for k in range(600) if k % 10 not in (3, 6) and k % 50 != 49}
    assert len(clean - rows.keys()) <= 6 and not any(k % 50 == 49 for k in rows)
    assert len([k for k in rows if k < 600 and k % 10 in (3, 6)]) <= 6


def test_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert len({r.doc_id for r in packed}) > 400 and len({r.sequence_id for r in packed}) <= 1.05 * sum(r.length for r in packed) / 1024 + 1
