"""Deduplication, search, tokens and packing against brute force on small, odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from greenmarket.llm import decontamination, packing, repeats, search, simhash, token_files, tokens
from greenmarket.llm.components import connected_components

SCHEMA = "doc_id long, text string, Text2 string, `text2` string"


def made_up_texts() -> list[tuple]:
    """Random words with copies, shared passages, empty, null and long texts; all invented for the test."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(60), text(150)
    texts = ["", None, "  ", "one", "Two words", "a  b\n\nc ", "don't <|endoftext|> stop!!", text(9000), "z" * 700, base, base, base.upper()]
    texts += [f"{text(rng.randint(0, 80))} {passage} {text(rng.randint(0, 80))}" for _ in range(12)]
    texts += [base.replace(base.split()[i], "changed", 1) for i in range(8)] + [text(rng.randint(1, 120)) for _ in range(20)]
    return [(i * 3, t, None, "x") for i, t in enumerate(texts)] + [(None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


def test_removed_passages_are_those_that_start_elsewhere(spark, docs):
    texts = {i: (t or "").encode() for i, t, *_ in made_up_texts()}
    starts: dict[bytes, int] = {}
    for t in texts.values():
        for p in range(len(t) - 199):
            starts[t[p:p + 200]] = starts.get(t[p:p + 200], 0) + 1
    for r in repeats.removed(docs).collect():
        t = texts[r.doc_id]
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if starts[t[p:p + 200]] > 1:
                gone[p:p + 200] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (r.n_removed, r.n_spans) == (gone.sum(), (np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())


def test_components_are_those_of_all_close_fingerprints(docs):
    def plain(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, plain(t)) for i, t, *_ in made_up_texts()]
    group = {k: k for k, _ in enumerate(rows)}
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            group[a] = min(group[b] for b, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= 3)
    names = {g: min(i for k, (i, _) in enumerate(rows) if group[k] == g and i is not None) for g in set(group.values())}
    want = sorted((str(i), f, names[group[k]]) for k, (i, f) in enumerate(rows))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    kept = [r.doc_id for r in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([*names.values(), None], key=str)


def test_a_dense_bucket_keeps_its_links_when_it_is_split(spark):
    close = [(x << 8) | y for x in range(40) for y in (0, 1, 3)]
    prints = spark.createDataFrame([(p,) for p in close], "fp long")
    whole, split = (simhash.connected_components(simhash.links(prints, 3, size)) for size in (4096, 8))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_benchmark_items_inside_long_texts(spark, docs):
    long_text = made_up_texts()[7][1]
    words = long_text.split()
    items = [(1, " ".join(words[4000:4020])), (2, " ".join(words[10:40] + ["new"] * 2)), (3, " ".join(words[:10] + ["new"] * 30)),
             (4, None), (5, ""), (6, "two WORDS!"), (None, "one"), (1, " ".join(words[4000:4020]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()}
    assert got == {(21, 1), (21, 2), (12, 6)}
    clean = decontamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2


def test_benchmark_items_too_short_for_a_shingle(spark):
    texts = ["it rained, and Seven Blue Lanterns! burned on", "seven blue", "yes", "he said yes", "seven lanterns blue", None]
    items = [(1, "seven blue lanterns"), (2, "yes"), (3, "and seven blue lanterns"), (4, "blue seven lanterns")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contained_items(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1.0), (0, 3, 1.0), (2, 2, 1.0)]


def test_typographic_signs_and_capitals_do_not_hide_an_item(spark):
    words = "вода течёт под старым мостом и где the river λόγος turns été slowly past seven mills".split()
    texts = [" ".join(words), " ".join(words).upper(), "\u00a0".join(words), " ".join(f"\u201c{w}\u201d" for w in words), "\u2014".join(words), " ".join(words[:7])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for item in texts[:5]:
        found = decontamination.contained_items(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
        assert sorted((r.doc_id, r.containment) for r in found.collect()) == [(i, 1.0) for i in range(5)]


def test_stored_tokens_and_packing_are_exact(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(made_up_texts(), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in rows}
    token_files.write(docs, str(tmp_path / "tokens"))
    before, want = 0, {}
    for i, *_ in rows:
        want[i] = (before, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        before += len(ids[i])
    assert {r.doc_id: tuple(r)[1:] for r in token_files.digest(spark, str(tmp_path / "tokens")).collect()} == want
    assert token_files.read(spark, str(tmp_path / "tokens"), [9]).first().ids == ids[9].tolist()

    placed = packing.pack(docs, 128).collect()
    sequences: dict[int, list] = {}
    for r in placed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in placed) == before
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 128
    assert len(sequences) <= before / 128 * 1.05 + 1


def test_special_tokens_in_texts_get_their_own_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, whole = tokens.Encoder(definition), Tokenizer.from_str(definition)
    for text in ("end <|endoftext|> next", "<|endoftext|>", "a<|endoftext|>b, c", "a \n<|endoftext|>\nb", "a.<|endoftext|><|endoftext|>! <|endoftext|> ", "<|endoftext| >"):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids and (50256 in ids) == ("<|endoftext|>" in text)


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = random.Random(5)
    vectors = [(i, [float(rng.randint(-2, 2)) for _ in range(6)]) for i in range(120)] + [(200 + i, [1.0] * 6) for i in range(30)]
    odd = [(300, None), (301, [1.0, None, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6)]
    table = search.quantised(spark.createDataFrame(vectors + odd, "vec_id long, v array<double>"), "v", 256)
    got = sorted(tuple(r) for r in search.top_k(table.where("vec_id % 50 = 0"), table, 5).collect())
    want = []
    for q, a in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(int(256 * x) * int(256 * y) for x, y in zip(a, b)), i) for i, b in vectors if i != q)
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want)


def test_scores_are_made_a_few_queries_at_a_time(monkeypatch):
    monkeypatch.setattr(search, "_TILE_SCORES", 30)
    left, right = (pd.DataFrame({"x": [[i * s, i % 3, 1] for i in range(n)]}) for n, s in ((17, 2), (9, 5)))
    tiles = list(search._products(left, right))
    assert [first for first, _ in tiles] == list(range(0, 17, 3))
    assert (np.concatenate([scores for _, scores in tiles]) == np.stack(left.x) @ np.stack(right.x).T).all()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.removed(none).count() == simhash.near_duplicates(none).count() == packing.pack(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert search.top_k(vectors, vectors).count() == 0


def test_a_word_is_merged_once_whatever_signs_follow():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, merged = tokens.Encoder(definition), []
    plain = encoder.later._merged
    encoder.later._merged = lambda word: merged.append(word) or plain(word)
    text = "an élan élan, élan. élan?! élan"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert len(merged) == 1


def test_each_step_towards_components_has_a_small_plan(spark, monkeypatch):
    edges, plans = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (None, 3)], "a long, b long"), []
    kind = type(edges)
    store = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(10)} | {(20, 20), (21, 20)}
    assert max(p.count("LogicalRDD") for p in plans) <= 8
