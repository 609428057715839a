"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

An item is contained in a document if at least ``share`` of its distinct word
shingles occur there.  Items are partitioned by their number of shingles, and
each partition has its own signature length: one more than the shingles that
an item of that size may miss.  A signature is the item's shingles with the
smallest hashes, so any document that contains the item holds at least one
of them, however long the document is.  Candidates found that way are then
checked on all shingles.  An item with too few words for a shingle is one shingle
of its own length, and documents are also cut into shingles of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from greenmarket.llm.texts import Run, Slices, append_column, lower, runs, shingles, spans

_SIEVE_BITS = 22


def _words(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a run's texts, without regard to case and punctuation."""
    run = lower(run)
    starts, stops, bounds = spans(run, letters_only=True)
    return Slices(run.data).hash(starts, stops), bounds


def _item_shingles(column: pa.Array, words: int, shortest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, words in a shingle and distinct shingles of each item."""
    for run in runs(column):
        hashes, bounds = _words(run)
        for i in range(len(run)):
            own = hashes[bounds[i]:bounds[i + 1]]
            width = len(own) if shortest <= len(own) < words else words
            yield run.first_row + i, width, np.unique(shingles(own, np.array([0, len(own)]), width)[0])


class ItemIndex:
    """Signatures and shingles of benchmark items with equally long shingles."""

    def __init__(self, items: pd.DataFrame, share: float):
        self.shingles = [np.frombuffer(s, np.uint64) for s in items.shingles]
        self.item_id = items.item_id.tolist()
        self.share = share
        sizes = np.array([len(s) for s in self.shingles])
        partition = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        minima, owner = [], []
        for p in np.unique(partition):
            members = np.flatnonzero(partition == p)
            length = max(int(n) - math.ceil(share * int(n) - 1e-9) + 1 for n in sizes[members])
            for i in members:
                minima.append(self.shingles[i][:length])
                owner.append(np.full(len(minima[-1]), i))
        minima, owner = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (minima, owner))
        order = np.argsort(minima, kind="stable")
        self.minima, self.owner = minima[order], owner[order].astype(np.int64)
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.minima >> np.uint64(64 - _SIEVE_BITS)] = True

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text, item and containment of each match among a run's texts."""
        at = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
        low, high = (np.searchsorted(self.minima, hashes[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        owner = self.owner[np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange((high - low).sum())] if len(at) else low
        text = np.searchsorted(bounds, np.repeat(at, high - low), "right") - 1
        pairs = np.unique(np.stack([text, owner]), axis=1)
        previous, own = -1, None
        for t, i in pairs.T:
            if t != previous:
                previous, own = t, np.unique(hashes[bounds[t]:bounds[t + 1]])
            wanted = self.shingles[i]
            found = np.searchsorted(own, wanted)
            held = (own[np.minimum(found, len(own) - 1)] == wanted).sum() / len(wanted)
            if held >= self.share - 1e-9:
                yield int(t), int(i), float(held)


def _found(texts: pa.Array, indexes: dict[int, ItemIndex]) -> Iterator[tuple[int, object, float]]:
    """Row, item_id and containment of each match, with one index for each length of shingle."""
    for run in runs(texts):
        hashes, bounds = _words(run)
        for width, index in indexes.items():
            for text, item, held in index.matches(*shingles(hashes, bounds, width)):
                yield run.first_row + text, index.item_id[item], held


def _indexes(items: DataFrame, words: int, shortest: int, share: float, block_mb: int) -> Iterator[Broadcast]:
    """Item indexes of about ``block_mb`` megabytes each, which together hold all items."""
    kind = items.schema["item_id"].dataType.simpleString()

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(i, w, s.tobytes()) for i, w, s in _item_shingles(b.column(1), words, shortest) if len(s)]
            at, width, held = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(at, pa.int64())), pa.array(width, pa.int32()),
                                              pa.array(held, pa.binary())], names=["item_id", "width", "shingles"])

    known = items.select("item_id", "text").where("item_id is not null")
    sets = known.mapInArrow(prepared, f"item_id {kind}, width int, shingles binary").distinct().checkpoint()
    size = sets.agg(F.sum(F.length("shingles") + 64)).first()[0] or 0
    blocks = max(1, -(-size // (block_mb << 20)))
    for k in range(blocks):
        block = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == k).toPandas()
        yield items.sparkSession.sparkContext.broadcast({int(w): ItemIndex(rows, share) for w, rows in block.groupby("width")})


def contained_items(docs: DataFrame, items: DataFrame, *, words: int = 5, shortest: int = 3, share: float = 0.8,
                    block_mb: int = 16) -> DataFrame:
    """Doc_id, item_id and containment of every benchmark item found in a document.

    ``docs`` holds doc_id and text, ``items`` holds item_id and text.  Words
    are runs of letters and digits in lower case.  An item of fewer than
    ``words`` words must occur as a whole.  One of fewer than ``shortest``
    words, such as a bare "yes", says nothing where it occurs in a longer text,
    so it matches only texts of the same words.
    Null and empty texts match nothing, and items without an id take no part.
    A document or item that is listed twice gives its matches once.

    Items are sent to the executors in blocks of about ``block_mb``
    megabytes, and each block passes over all documents.
    """
    kind = items.schema["item_id"].dataType
    schema = f"array<struct<item_id: {kind.simpleString()}, containment: double>>"
    found = None
    for index in _indexes(items, words, shortest, share, block_mb):
        def searched(texts: pa.Array, index=index) -> pa.Array:
            held = [[] for _ in range(len(texts))]
            for row, item, share_held in _found(texts, index.value):
                held[row].append({"item_id": item, "containment": share_held})
            return pa.array(held, pa.list_(pa.struct([("item_id", to_arrow_type(kind)), ("containment", pa.float64())])))

        part = append_column(docs.select("doc_id", "text"), "held", schema, searched)
        part = part.select("doc_id", F.inline("held"))
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_contaminated(docs: DataFrame, items: DataFrame, *, words: int = 5, shortest: int = 3, share: float = 0.8,
                         block_mb: int = 16) -> DataFrame:
    """The rows whose text contains no benchmark item, with their columns as they were.

    Matching and blocks are those of :func:`contained_items`.
    """
    for index in _indexes(items, words, shortest, share, block_mb):
        def clean(texts: pa.Array, index=index) -> pa.Array:
            keep = np.ones(len(texts), bool)
            for row, _, _ in _found(texts, index.value):
                keep[row] = False
            return pa.array(keep)

        names = [c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
        docs = append_column(docs.toDF(*names), "clean", "boolean", clean).where("clean").select(*names).toDF(*docs.columns)
    return docs
