"""Near-duplicates by shared shingles, spelling variants and vector codes against brute force; all rows are invented for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from greenmarket.llm import codes, forest, spelling


def edited_texts() -> list[tuple]:
    """Copies of a few texts with more and more words changed, beside null, blank and very short texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeÉ", k=rng.randint(2, 6))) for _ in range(400)]
    texts: list[str | None] = ["", None, " \n", "one", "ONE", "two words", "Two  words", " ".join(rng.choices(vocabulary, k=8000))]
    for size in (30, 90, 400):
        base = rng.choices(vocabulary, k=size)
        for changed in range(45):
            copy = list(base)
            for at in rng.sample(range(size), min(size, changed * size // 900)):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [(i * 2 + 7, t, "x", i) for i, t in enumerate(texts)] + [(None, "two words", None, 0), (None, None, None, 0), (7, "shares an id", None, 0)]


@pytest.mark.parametrize("limit", [1 << 20, 9000])
def test_near_duplicates_equal_all_pairs(spark, limit):
    rows = edited_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, Component string, component long").repartition(3)
    sets = {}
    for i, text, *_ in rows[:-3]:
        words = (text or "").replace("\n", " ").translate({c: c + 32 for c in range(65, 91)}).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = forest.near_duplicates(docs, limit=limit).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        elif r.doc_id != 7:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    assert len(set(root.values())) < len(root) - 50


def test_near_duplicates_of_no_documents(spark):
    assert forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choices("abñ", k=rng.randint(4, 7))) for _ in range(60)]
    counts = Counter({s: rng.choice([1, 2, 3, 40, 500]) for s in stems}) + Counter({"ccccc": 3, "cccccd": 40, "cccccdd": 500, None: 4})
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)], "word string, Form int")
    n = {w: c for w, c in counts.items() if w and len(w) >= 4 and c >= 2}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    expected, form = {}, {}
    for w in n:
        others = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        form[w] = others[0] if others and n[others[0]] >= 10 * n[w] else None
        expected[w] = (form[w], n[w], len(others), n.get(form[w]))
    got = {r.word: r for r in spelling.variants(words, min_length=4).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected
    for w, r in got.items():
        while form[w]:
            w = form[w]
        assert r.root == w
    assert any(form.values()) and any(r.root not in (r.form, r.word) for r in got.values())


def test_words_are_whole_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Éclairs don't STRASSE-ſtraße x2naïveté"), (2, None), (None, "Zeppelin")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words(docs, 6).collect()) == ["naïveté", "strasse", "zeppelin", "Éclairs"]


@pytest.mark.parametrize("rows", [0, 5, 700])
def test_vector_codes_are_the_nearest_entries(spark, rows):
    rng = np.random.default_rng(rows)
    x = rng.integers(-40, 40, (rows, 11))
    x[rows // 2:] = x[:rows - rows // 2]
    vectors = spark.createDataFrame([(i * 2, v.tolist()[:11 - i % 2], "e") for i, v in enumerate(x)], "vec_id long, vector array<long>, Error string").repartition(3)
    x[1::2, 10] = 0
    books = codes.train(vectors, parts=4, entries=8, rounds=3)
    parts = np.hstack([x, np.zeros((rows, 1), int)]).reshape(rows, 4, 3)
    for i in range(4 if rows else 0):
        book = parts[:8, i].copy()
        for _ in range(3):
            own = ((parts[:, i, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(own.tolist()):
                book[e] = parts[own == e, i].sum(axis=0) // (own == e).sum()
        assert (books[i] == book).all()
    coded = codes.encode(vectors.withColumnRenamed("Error", "note"), books).collect()
    assert len(coded) == rows
    for r in coded:
        distances = ((parts[r.vec_id // 2][:, None] - books) ** 2).sum(axis=2)
        assert (list(r.code), r.error) == (distances.argmin(axis=1).tolist(), distances.min(axis=1).sum())
