"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of two learned vectors, found by the hash of the
word and of its first four letters, so that unseen forms of a known stem still
count.  Filters one, two and three words wide slide over the whole text, each
keeps its highest response, and a logistic layer turns these into a score.

The network is fitted in NumPy on a bounded sample of labelled texts.  For
scoring, embeddings and filters are multiplied out into one table of filter
responses per word bucket, so a text costs two table rows per word.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.llm.samples import fitted
from greenmarket.llm.texts import Run, Slices, append_column, lower, runs, spans

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1


@dataclass
class ToxicityModel:
    """Filter responses per bucket and offset, the output layer and the thresholds by language."""

    responses: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    threshold: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, run: Run) -> np.ndarray:
        """Scores from 0 to 1 of the texts of a run.

        Windows start on a text's own words and reach at most into the empty
        words after it.  Without words every filter's response is 0.
        """
        words, bounds = word_buckets(run)
        after = (bounds[1:, None] - np.arange(1, PAD + 1)).ravel()
        filled = np.diff(bounds) > PAD
        per_width = self.responses.shape[1] // sum(WIDTHS)
        starts = len(words) - PAD
        pooled, at = [], 0
        for width in WIDTHS:
            total = np.zeros((starts, per_width), np.float32)
            for k in range(width):
                part = self.responses[:, at + k * per_width:at + (k + 1) * per_width]
                total += part[words[k:starts + k, 0]] + part[words[k:starts + k, 1]]
            total[after] = -np.inf
            pooled.append(np.where(filled[:, None], np.maximum.reduceat(total, bounds[:-1], axis=0), 0))
            at += width * per_width
        z = (np.maximum(np.hstack(pooled) + self.filter_bias, 0) * self.output).sum(axis=1) + self.output_bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def word_buckets(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets per word, with empty words after each text, and where each text begins."""
    run = lower(run)
    starts, stops, bounds = spans(run, letters_only=True)
    slices = Slices(run.data)
    whole = slices.hash(starts, stops) % np.uint64(BUCKETS)
    stem = slices.hash(starts, np.minimum(stops, starts + 4)) % np.uint64(BUCKETS)
    text = np.repeat(np.arange(len(run)), np.diff(bounds))
    padded = bounds + PAD * np.arange(len(bounds))
    out = np.full((padded[-1] + PAD, 2), 2 * BUCKETS, np.int32)
    at = np.arange(len(starts)) + PAD * text
    out[at, 0] = whole
    out[at, 1] = stem + np.uint64(BUCKETS)
    return out, padded


def fit(texts: list[str], labels: np.ndarray, langs: list[str | None], *, dim: int = 8, filters: int = 8,
        steps: int = 15_000, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Fit the network on four fifths of the texts, in whole passes, and the thresholds on the rest."""
    rng = np.random.default_rng(seed)
    column = pa.array(texts, pa.string())
    features = []
    for run in runs(column):
        words, bounds = word_buckets(run)
        features += [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    params = {"e": rng.normal(0, 0.1, (2 * BUCKETS + 1, dim)), "ob": np.zeros(1), "o": rng.normal(0, 0.3, len(WIDTHS) * filters)}
    params["e"][-1] = 0
    for w in WIDTHS:
        params[f"w{w}"], params[f"b{w}"] = rng.normal(0, 0.5 / np.sqrt(w), (w * dim, filters)), np.zeros(filters)
    squares = {k: np.zeros_like(v) for k, v in params.items()}
    held = np.arange(len(texts)) % 5 == 4
    train = np.flatnonzero(~held)
    for _ in range(-(-steps // max(1, len(train)))):
        for i in rng.permutation(train):
            _step(params, squares, features[i], labels[i], rate)
    e = params["e"]
    tables = [e @ params[f"w{w}"][k * dim:(k + 1) * dim] for w in WIDTHS for k in range(w)]
    model = ToxicityModel(np.hstack(tables).astype(np.float32), np.concatenate([params[f"b{w}"] for w in WIDTHS]),
                          params["o"], float(params["ob"][0]), 0.5)
    scores = np.concatenate([model.scores(r) for r in runs(column)]) if texts else np.zeros(0)
    langs = np.array([x or "" for x in langs], object)
    model.threshold = _threshold(scores[held], labels[held], 0.5)
    model.thresholds = {x: _threshold(scores[held & (langs == x)], labels[held & (langs == x)], model.threshold)
                        for x in sorted(set(langs) - {""})}
    return model


def _step(params: dict, squares: dict, words: np.ndarray, label: int, rate: float) -> None:
    """One step of stochastic gradient descent with rates by the past gradients (Adagrad)."""
    e = params["e"]
    x = e[words[:, 0]] + e[words[:, 1]]
    n = len(words) - PAD
    pooled, parts = [], []
    for w in WIDTHS:
        windows = np.hstack([x[k:n + k] for k in range(w)]) if n else np.zeros((1, w * e.shape[1]))
        responses = windows @ params[f"w{w}"]
        best = responses.argmax(axis=0)
        pooled.append(responses[best, np.arange(responses.shape[1])] + params[f"b{w}"])
        parts.append((w, best, windows[best]))
    h = np.concatenate(pooled)
    active = np.maximum(h, 0)
    g = 1 / (1 + np.exp(-np.clip(active @ params["o"] + params["ob"][0], -30, 30))) - label
    back = np.where(h > 0, g * params["o"], 0)

    def move(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += gradient * gradient
        params[name][rows] -= rate * gradient / np.sqrt(squares[name][rows] + 1e-6)

    move("o", g * active)
    move("ob", np.array([g]))
    rows, gradients, at = [], [], 0
    for w, best, chosen in parts:
        gw = back[at:at + len(best)]
        at += len(best)
        if n:
            into = (params[f"w{w}"] * gw).T.reshape(len(best), w, -1)
            for k in range(w):
                for side in (0, 1):
                    rows.append(words[best + k, side])
                    gradients.append(into[:, k])
        move(f"w{w}", chosen.T * gw)
        move(f"b{w}", gw)
    if rows:
        rows, where = np.unique(np.concatenate(rows), return_inverse=True)
        summed = np.zeros((len(rows), e.shape[1]))
        np.add.at(summed, where, np.concatenate(gradients))
        learned = rows < 2 * BUCKETS
        move("e", summed[learned], rows[learned])


def _threshold(scores: np.ndarray, labels: np.ndarray, default: float) -> float:
    """The middle of the range of cutoffs with the fewest errors; ``default`` unless both labels occur."""
    if len(set(labels.tolist())) < 2:
        return default
    order = np.argsort(scores, kind="stable")
    s, y = scores[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
    edges = np.concatenate(([0.0], (s[1:] + s[:-1]) / 2, [1.0]))
    return float(np.clip(edges[errors == errors.min()].mean(), 0.2, 0.8))


def train(docs: DataFrame, labels: DataFrame, *, per_class: int = 3000, max_chars: int = 10_000) -> ToxicityModel:
    """Fit on at most ``2 * per_class`` labelled texts of at most ``max_chars`` characters.

    ``labels`` holds doc_id and toxic.  Without labels of both kinds every
    text scores alike.
    """
    return fitted(lambda sample: fit(sample.text.tolist(), sample.y.to_numpy(), sample.lang.tolist()), docs, labels, "toxic", per_class, max_chars)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append toxicity (0 to 1) and toxic, by the threshold of the row's language.

    Every row is returned once, with all its columns.  The score depends on
    the whole text alone; a null text scores like an empty one, and a null or
    unknown language takes the common threshold.  Columns named toxicity or
    toxic are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(r) for r in runs(texts))]))

    kept = docs.drop("toxicity", "toxic")
    out = append_column(kept, "toxicity", "double", scored)
    cutoff = F.lit(model.threshold)
    if "lang" in kept.columns:
        for lang, value in model.thresholds.items():
            cutoff = F.when(F.col("lang") == lang, value).otherwise(cutoff)
    return out.withColumn("toxic", F.col("toxicity") >= cutoff)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows below their language's threshold, with all their columns, whatever their names."""
    names = [c if c in ("text", "lang") else f"c{i}" for i, c in enumerate(docs.columns)]
    return score(docs.toDF(*names), model).where("not toxic").select(*names).toDF(*docs.columns)
