"""Short codes for vectors by product quantisation, with Orchard's search for the nearest entry.

Vectors are cut into equal parts and each part is replaced by the number of
its nearest codebook entry.  Every entry keeps a list of the other entries,
nearest first.  A search starts at some entry and walks its list; once it meets
an entry nearer to the sought point, it goes on with that entry's list.  Entries
already measured are skipped.  It ends where the list is more than twice as far
from the current entry as the point: by the triangle inequality, no later entry
can be as near.

All arithmetic is on whole numbers, so codes do not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS = 8192


class Codebook:
    """Entries for one part of the vectors, with each entry's distance-sorted list of all entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = _squares(entries[:, None], entries[None])
        self.order = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.order, axis=1)
        self.by_first = np.argsort(entries[:, 0], kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lower number if equally near, and its squared distance."""
        firsts = self.entries[self.by_first, 0]
        at = self.by_first[np.minimum(np.searchsorted(firsts, points[:, 0]), len(firsts) - 1)]
        best = _squares(points, self.entries[at])
        place = np.zeros(len(points), np.int64)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[np.arange(len(points)), at] = True
        going = np.arange(len(points))
        while len(going):
            going = going[place[going] < len(self.entries)]
            going = going[self.gaps[at[going], place[going]] <= 4 * best[going]]
            entry = self.order[at[going], place[going]]
            place[going] += 1
            new = ~seen[going, entry]
            point, entry = going[new], entry[new]
            seen[point, entry] = True
            distance = _squares(points[point], self.entries[entry])
            nearer = (distance < best[point]) | ((distance == best[point]) & (entry < at[point]))
            point = point[nearer]
            at[point], best[point], place[point] = entry[nearer], distance[nearer], 0
        return at, best


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _cut(column: pa.Array, parts: int, width: int) -> Iterator[np.ndarray]:
    """Blocks of vectors as rows x parts x width; shorter vectors are filled up with zeros."""
    for start in range(0, len(column), _ROWS):
        block = column.slice(start, _ROWS)
        sizes = np.diff(block.offsets.to_numpy())
        out = np.zeros((len(block), parts * width), np.int64)
        out[np.arange(parts * width) < sizes[:, None]] = block.flatten().to_numpy()
        yield out.reshape(len(block), parts, width)


def train(vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as parts x entries x width, by ``rounds`` rounds of k-means over all vectors.

    ``vectors`` holds vec_id and vector, an array of whole numbers.  The first
    entries are the vectors with the smallest ids; with fewer vectors there are
    fewer entries.  A round sends the sums of each entry's parts to the driver,
    which do not grow with the table.  Entries without parts stay as they are.
    """
    widest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-widest // parts))
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    column = pa.array([r.vector for r in first], pa.list_(pa.int64()))
    books = np.concatenate([np.zeros((0, parts, width), np.int64), *_cut(column, parts, width)]).transpose(1, 0, 2)
    if not len(first):
        return books
    for _ in range(rounds):
        summed = vectors.select("vector").mapInArrow(_summed(books), "slot int, place int, total bigint")
        sums = np.zeros((parts * len(first), width + 1), np.int64)
        for slot, place, total in summed.groupBy("slot", "place").agg(F.sum("total")).collect():
            sums[slot, place] = total
        used = sums[:, -1] > 0
        flat = books.reshape(-1, width).copy()
        flat[used] = sums[used, :-1] // sums[used, -1:]
        books = flat.reshape(books.shape)
    return books


def _summed(books: np.ndarray):
    """Sums a partition's parts by their nearest entry; the last place holds their number."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for block in _cut(batch.column(0), parts, width):
                for i, book in enumerate(search):
                    slots = i * entries + book.nearest(block[:, i])[0]
                    np.add.at(sums, slots, np.hstack([block[:, i], np.ones((len(block), 1), np.int64)]))
        slot, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(place, pa.int32()), pa.array(sums[slot, place])],
                                         names=["slot", "place", "total"])

    return summed


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Append code (one byte for each part) and error (the squared distance to the coded vector).

    Every row of ``vectors`` is returned once with its other columns; columns
    named code or error are replaced.  ``books`` has at most 256 entries a part.
    """
    kept = vectors.drop("code", "error")
    at = kept.columns.index("vector")
    parts, _, width = books.shape

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books if len(b)]
        for batch in batches:
            codes, errors = [], [np.zeros(0, np.int64)]
            for block in _cut(batch.column(at), parts, width):
                found = [book.nearest(block[:, i]) for i, book in enumerate(search)]
                codes += [row.tobytes() for row in np.stack([f[0] for f in found], axis=1).astype(np.uint8)]
                errors.append(sum(f[1] for f in found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))],
                                             names=[*batch.schema.names, "code", "error"])

    plain = kept.toDF(*(f"c{i}" for i in range(len(kept.columns))))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in plain.schema]
    return plain.mapInArrow(coded, ", ".join([*fields, "code binary, error bigint"])).toDF(*kept.columns, "code", "error")
