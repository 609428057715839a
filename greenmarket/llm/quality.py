"""Text quality scores from supervised subword embeddings.

A text is the average of learned vectors of its words, its pairs of
neighbouring words and its character 3- and 4-grams, each found by a hash.  A
softmax layer on the average gives the probability of good quality.  The hash
of a word pair is the exclusive or of both words, so a word that follows
itself always has the same vector, whichever word it is.

The vectors are fitted by stochastic gradient descent in NumPy on a bounded
sample of labelled texts.  Averaging and the layer are linear, so for scoring
each vector shrinks to one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from greenmarket.llm.samples import labelled_texts
from greenmarket.llm.texts import Run, Slices, append_column, mixed, runs, spans

BUCKETS = 1 << 17
GRAMS = (3, 4)


@dataclass
class QualityModel:
    """The difference between the two classes' outputs for each hashed feature, and their bias."""

    weights: np.ndarray
    bias: float

    def scores(self, run: Run) -> np.ndarray:
        """Probability of good quality, 0 to 1, of the texts of a run."""
        total, count = np.zeros(len(run)), np.zeros(len(run))
        for buckets, bounds in features(run):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
            total += sums[bounds[1:]] - sums[bounds[:-1]]
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def features(run: Run) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the hashed features of each kind, and the number before each text."""
    slices = Slices(run.data)
    starts, stops, bounds = spans(run, letters_only=False)
    words = slices.hash(starts, stops)
    yield _buckets(words, 1), bounds
    first = np.ones(len(words), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = False
    second = np.flatnonzero(first)
    yield _buckets(words[second] ^ words[second - 1], 2), np.searchsorted(second, bounds)
    for n in GRAMS:
        begins = np.ones(len(run.data), bool)
        for k in range(1, n):
            begins[np.maximum(run.bounds[1:] - k, run.bounds[:-1])[np.diff(run.bounds) > 0]] = False
        at = np.flatnonzero(begins)
        yield _buckets(slices.hash(at, at + n), n), np.searchsorted(at, run.bounds)


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(kind)) & np.uint64(BUCKETS - 1)).astype(np.int32)


def fit(texts: list[str], labels: np.ndarray, *, dim: int = 8, steps: int = 20_000, rate: float = 0.5,
        seed: int = 7) -> QualityModel:
    """Fit vectors and the softmax layer, passing over the texts in a random order."""
    rng = np.random.default_rng(seed)
    shares = []
    for run in runs(pa.array(texts, pa.string())):
        kinds = list(features(run))
        for i in range(len(run)):
            found, times = np.unique(np.concatenate([b[o[i]:o[i + 1]] for b, o in kinds]), return_counts=True)
            shares.append((found, (times / max(1, times.sum()))[:, None]))
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    layer, bias = np.zeros((dim, 2)), np.zeros(2)
    passes = -(-steps // max(1, len(texts)))
    for k in range(passes):
        speed = rate * (1 - k / passes)
        for i in rng.permutation(len(texts)):
            found, share = shares[i]
            mean = (vectors[found] * share).sum(axis=0)
            z = mean @ layer + bias
            gap = np.exp(z - z.max())
            gap /= gap.sum()
            gap[labels[i]] -= 1
            into = layer @ gap
            layer -= speed * np.outer(mean, gap)
            bias -= speed * 0.1 * gap
            vectors[found] -= speed * len(found) ** 0.5 * share * into
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, *, per_class: int = 3000, max_chars: int = 10_000) -> QualityModel:
    """Fit on at most ``2 * per_class`` labelled texts of at most ``max_chars`` characters.

    ``labels`` holds doc_id and quality (1: good).  Without labels every text
    scores 0.5.
    """
    sample = labelled_texts(docs, labels, "quality", per_class, max_chars)
    return fit(sample.text.tolist(), sample.y.to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Doc_id and the quality score of every row's whole text.

    Repeated rows each give a row, a null text scores like an empty one, and
    a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(r) for r in runs(texts))]))

    return append_column(docs.select("doc_id", "text"), "quality", "double", scored).drop("text")
