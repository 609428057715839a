"""Packs tokenised documents into sequences of a fixed length by bulk-synchronous best fit.

Documents and the gaps left in open sequences are sorted by size.  Since
sizes are whole numbers up to the sequence length, both fall into few runs of
equal size.  In each sweep the longest waiting run of documents takes its
successor among the gaps, the smallest that fits; rank within the runs
settles which document gets which gap.  Then the gaps are updated and the
next sweep begins.  A sweep moves whole runs, so its cost does not depend on
the number of documents; each document then finds its place by its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.llm import tokens
from greenmarket.llm.texts import append_column


@dataclass
class Places:
    """Runs of pieces of one length, by first rank, with their first sequence and the offset there."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces of given lengths and ranks."""
        at = np.searchsorted(self.length * (1 << 44) + self.rank, length * (1 << 44) + rank, "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def best_fit(counts: dict[int, int], size: int) -> Places:
    """Places for ``counts[n]`` pieces of each length n, the longest first, each in the smallest gap that fits."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    opened, out = 0, []
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            gap = next((g for g in range(length, size) if gaps[g]), size)
            if gap < size:
                first, free = gaps[gap].pop()
            else:
                first, free = opened, -(-waiting // (size // length))
                opened += free
            taken = min(waiting, free)
            out.append((length, rank, first, size - gap))
            gaps[gap - length].append((first, taken))
            if free > taken:
                gaps[gap].append((first + taken, free - taken))
            rank, waiting = rank + taken, waiting - taken
    table = np.array(sorted(out), np.int64).reshape(-1, 4)
    return Places(*table.T)


def pieces(docs: DataFrame, size: int, *, tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """Doc_id, piece, start, length and ids_crc32 of every document's tokens, cut where they exceed ``size``.

    All pieces but the first are ``size`` tokens long.
    """
    shared = tokens.load(docs.sparkSession, tokenizer)
    fields = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for ids in tokens.encode(texts, shared, end):
            n = len(ids) // 4
            edges = [0, *range((n - 1) % size + 1, n + 1, size)]
            rows.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(memoryview(ids)[4 * a:4 * b])}
                         for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))])
        return pa.array(rows, pa.list_(pa.struct(list(fields.items()))))

    made = append_column(docs.select("doc_id", "text"), "pieces",
                         "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>", cut)
    return made.select("doc_id", F.inline("pieces"))


def pack(docs: DataFrame, size: int = 2048, *, tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """The pieces of all documents with sequence_id and offset.

    Every row of ``docs`` is packed, repeated rows each on their own.  A null
    text is an empty one and takes the one token ``end``.
    """
    cut = pieces(docs, size, tokenizer=tokenizer, end=end).checkpoint()
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "piece", "ids_crc32"]
    cut = cut.withColumn("slot", F.pmod(F.xxhash64(*columns), F.lit(slots)))
    groups = cut.groupBy("length", "slot").count()
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(best_fit(counts, size))
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slot").orderBy(*columns, "start")
    ranked = cut.withColumn("within", F.row_number().over(within) - 1).join(groups, ["length", "slot"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = places.value.find(b.column(3).to_numpy(), b.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*b.columns[:5], *map(pa.array, found)], names=[*b.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(placed, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
