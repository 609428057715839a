"""Classifiers on held-out texts, secrets and chat formatting; all rows are invented for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from greenmarket.llm import chat, quality, secrets, toxicity
from greenmarket.llm.texts import runs


@pytest.fixture(scope="module")
def labelled(spark):
    """Every third text holds an insult and every fourth is one word over and over."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = [rng.choice(words)] * 40 if i % 4 == 0 else rng.choices(words, k=40)
        if i % 3 == 0:
            text[rng.randrange(40)] = "blockhead" + rng.choice(["", "s", "ed"])
        rows.append((i, " ".join(text), "en" if i % 2 else None, int(i % 3 == 0), int(i % 4 != 0)))
    rows += [(1000, None, None, None, None), (1001, "", "en", None, 1), (None, "abc", "en", 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int").cache()


def test_toxicity_on_held_out_texts(labelled):
    model = toxicity.train(labelled, labelled.where("doc_id % 5 > 0"))
    scored = toxicity.score(labelled.withColumnRenamed("toxic", "label"), model)
    assert scored.count() == labelled.count()
    held = scored.where("doc_id % 5 = 0 and label is not null").collect()
    assert sum(r.toxic == (r.label == 1) for r in held) >= 0.95 * len(held)


def test_toxicity_sees_the_same_words_in_other_capitals_and_signs():
    plain, dressed = (toxicity.word_buckets(next(runs(pa.array([t]))))[0].tolist() for t in ("ты дурак été", "\u201cТЫ\u00a0ДУРАК\u201d\u2014ÉTÉ\u2026"))
    assert plain == dressed


def test_toxicity_does_not_depend_on_the_texts_beside():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(50)]
    texts = [" ".join([*["blockhead"] * (i % 2), *rng.choices(words, k=8)]) for i in range(200)] + ["", "one"]
    model = toxicity.fit(texts, np.array([i % 2 for i in range(200)] + [0, 0]), [None] * 202, steps=2000)
    score = lambda *t: [x for r in runs(pa.array(t)) for x in model.scores(r)]
    alone = [score(t)[0] for t in texts]
    assert score(*texts) == alone and score(*texts[::-1]) == alone[::-1]
    assert max(alone[:200:2]) < 0.5 < min(alone[1:200:2])


def test_quality_on_held_out_texts(labelled):
    model = quality.train(labelled, labelled.where("doc_id % 5 > 0"))
    scores = {r.doc_id: r.quality for r in quality.score(labelled, model).collect()}
    held = [i for i in range(0, 600, 5)]
    assert sum((scores[i] >= 0.5) == (i % 4 != 0) for i in held) >= 0.95 * len(held)
    assert 0 <= scores[1000] <= 1


def test_secrets_are_blanked_and_harmless_values_stay(spark):
    rng = random.Random(2)
    code = lambda letters, n: "".join(rng.choices(letters, k=n))
    rows = [(i, f"some words token = \"{code('0123456789abcdef', 40)}\" and 4{code('0123456789', 15)} or b.{i}@mail7.example.com end", "src") for i in range(60)]
    rows += [(100, None, None), (101, "", None), (102, "nothing here", "src"), (None, "key AKIA" + "Q" * 16 + " end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert len(out) == len(rows) and out[100] is None and out[102] == "nothing here"
    for i, text, _ in rows[:60]:
        assert out[i] == text.replace(text.split('"')[1], "[secret]")
    assert out[None] == "key [secret] end"
    assert secrets.scan(docs.where("false")).count() == 0


def test_secrets_of_any_length_and_signs_are_blanked(spark):
    """All keys and passwords are made up for the test."""
    texts = {'password = "Tr0ub4dor&3" end': "Tr0ub4dor&3", "pwd: hunter": "hunter", '{"api_key": "correct horse", "x": 1}': "correct horse",
             f"use sk-{'abcdeFGHIJ' * 2}. Then": "sk-" + "abcdeFGHIJ" * 2, f"https://ghp_{'abcdefghijkl' * 3}@github.com/a": "ghp_" + "abcdefghijkl" * 3,
             "secret='it\\'s me'": "it\\'s me", "user_password=x;": "x", "author: John Smith": None, 'token = ""': None}
    rng = random.Random(6)
    known = [f"token = \"{''.join(rng.choices('0123456789abcdef', k=40))}\" and b.{i}@mail7.example.com end" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, *known])), "doc_id long, text string")
    found = {r.doc_id: r.value for r in secrets.scan(docs).where("secret").collect()}
    out = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    for i, (text, value) in enumerate(texts.items()):
        assert found.get(i) == value and out[i] == (text.replace(value, "[secret]") if value else text)


def test_secrets_are_told_from_harmless_values_without_a_model(spark):
    """A corpus without any issued key or labelled finding; the passwords are made up for the test."""
    harmless = ["write to bob.12@mail.example.com or open article2021-05.html", "Her password: unknown to all", "call 0049-30-1234567890 now"]
    assigned = {'password = "84629173"': 'password = "[secret]"', "secret = https://hooks.example.com/x9f8a7b6c5": "secret = [secret]"}
    for texts, expected in ((harmless, harmless), ([*assigned, *harmless], [*assigned.values(), *harmless])):
        docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, _id int, _secrets string, value string")
        out = secrets.redacted(docs)
        assert out.columns == docs.columns
        assert [tuple(r) for r in out.orderBy("doc_id").collect()] == [(i, t, 1, "x", None) for i, t in enumerate(expected)]


def test_speakers_never_share_a_name(spark):
    turns = [(1, 0, "bob lee", "a"), (1, 1, "bob_lee", "b"), (1, 2, None, "c"), (1, 3, "unknown", "d"), (1, 4, "eve", "e")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).where("speaker in ('eve', 'unknown')").collect()
    heads = {(r.speaker, r.turn): r.text.split("\n")[0] for r in rows}
    assert len({heads["eve", t] for t in range(5)}) == 5
    assert heads["unknown", 3] == "<|start|>assistant" and heads["unknown", 2].startswith("<|start|>user")


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob lee", "Hello"), (1, 3, "ann", None), (1, None, None, "?"), (2, 0, "system", "alone")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("speaker", "position").collect()
    assert {(r.conv_id, r.speaker) for r in rows} == {(1, "ann"), (1, "bob lee")} and len(rows) == 10
    ann = [r for r in rows if r.speaker == "ann"]
    assert "".join(r.text for r in ann) == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi < |end|><|end|>\n<|start|>user name=bob_lee\nHello<|end|>\n"
        "<|start|>assistant\n<|end|>\n<|start|>user name=unknown\n?<|end|>\n")
    assert [r.text[r.learn_from:r.learn_to] for r in ann] == ["", "Hi < |end|><|end|>", "", "<|end|>", ""]
