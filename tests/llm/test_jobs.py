"""The corpus jobs and the pipeline over the smallest tables, against plain versions in Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from greenmarket.llm import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def most_full_first(lengths, room):
    """The number of sequences that plain best-fit packing takes, longest piece first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else room) - n)
    return len(gaps)


@pytest.mark.parametrize(("job", "folds", "held", "limit"), [(jobs.toxicity_scores, 3, 1, 0.7), (jobs.quality_scores, 5, 0, 0.3)])
def test_scores_cover_all_documents_and_mark_the_held_out_fold(spark, folder, texts, job, folds, held, limit):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)


def test_nearest_vectors(spark, folder):
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = set()
    for q in vectors:
        if q % 50 == 0:
            best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.similar_vectors(spark, folder).collect()} == want


def test_contaminated_documents(spark, folder, texts):
    def pieces(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    held = {d: pieces(t) for d, t in texts.items()}
    items = {r.item_id: pieces(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    want = {(d, i) for d, own in held.items() for i, item in items.items() if item and len(item & own) >= 0.8 * len(item)}
    assert {(r.doc_id, r.item_id) for r in jobs.contaminated_documents(spark, folder).collect()} == want


def test_repeated_passages(spark, folder, texts):
    data = {d: t.encode() for d, t in texts.items()}
    starts = Counter(hash(t[i:i + 200]) for t in data.values() for i in range(len(t) - 199))
    want = set()
    for d, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if starts[hash(t[i:i + 200])] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        want.add((d, len(t), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in jobs.repeated_passages(spark, folder).collect()} == want


def test_fingerprints(spark, folder, texts):
    rows = jobs.near_duplicate_groups(spark, folder).collect()
    prints = {}
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64(" ".join(words[i:i + 3]), 42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r.doc_id: r.fingerprint for r in rows} == {d: f"{p:016x}" for d, p in prints.items()}
    group = {r.doc_id: r.component_id for r in rows}
    assert all(group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)


def test_tokens_and_packing(spark, folder, texts, tokenizer):
    ids = {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for d, t in texts.items()}
    start, want = 0, set()
    for d in sorted(ids):
        want.add((d, start, len(ids[d]), checksum(ids[d])))
        start += len(ids[d])
    assert {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in jobs.stored_tokens(spark, folder).collect()} == want

    pieces = jobs.packed_sequences(spark, folder).collect()
    places = defaultdict(list)
    for r in pieces:
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in pieces) == start
    for placed in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [at for at, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(places) <= most_full_first([r.length for r in pieces], 2048)


def test_findings_and_perspectives(spark, folder, texts):
    assert {r.doc_id for r in jobs.secret_findings(spark, folder).collect()} <= set(texts)
    talks = {r.conv_id for r in spark.read.parquet(f"{folder}/conversations.parquet").where("trim(text) != '' and role is not null").collect()}
    assert {r.conv_id for r in jobs.conversation_perspectives(spark, folder).collect()} <= talks


def test_each_pipeline_stage_takes_effect(spark, folder, texts, tokenizer, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    leaked = {r.doc_id for r in jobs.contaminated_documents(spark, folder).collect()}
    columns, kept = docs.columns, [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2]
    # Eleven toxic examples teach the model only so much; accuracy is tested on larger samples.
    assert len(kept[1] & toxic) < 0.5 * len(toxic) and len(kept[0] - kept[1] - toxic) <= 0.02 * len(texts)
    assert kept[2] - kept[3] == kept[2] & leaked and kept[4] == kept[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in packed} == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
