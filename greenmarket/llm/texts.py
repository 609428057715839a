"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

Texts stay in Arrow's buffers: a column is cut into runs of whole texts of half
a megabyte, and NumPy finds and hashes the words of a run together, so
memory depends on the run and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from sys import maxunicode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Run:
    """Consecutive whole texts: their bytes or code points, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a text column into runs of whole texts; a null counts as an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield Run(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, b, np.uint64)))) for b in (_BASE, inverse))


class Slices:
    """Hashes of any slices of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(1 << max(19, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(maxunicode + 1)), bool, maxunicode + 1)


def lower(run: Run) -> Run:
    """The texts of a run of bytes in lower case, as code points."""
    data = run.data.tobytes()
    texts = [data[a:b].decode("utf-8", "replace").lower() for a, b in pairwise(run.bounds.tolist())]
    return Run(run.first_row, np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum([0, *map(len, texts)]))


def spans(run: Run, letters_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the words of a run, and the number of words before each text.

    Words are runs of letters and digits, which takes a run of code points, or
    else of anything but white space.
    """
    if not len(run.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(run.bounds), np.int64)
    inside = _letters()[run.data] if letters_only else ~_SPACE[run.data]
    edges = np.zeros(len(inside) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[run.bounds] = True
    edge = np.flatnonzero(edges)
    word = inside[edge[:-1]]
    starts, stops = edge[:-1][word], edge[1:][word]
    return starts, stops, np.searchsorted(starts, run.bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the number of them before each text.

    A text with fewer words gives one shingle of all its words; one without
    words gives none.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k:k + len(rolled)]
    keep = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    out = np.zeros(out_bounds[-1], np.uint64)
    whole = keep < len(rolled)
    out[whole] = rolled[keep[whole]]
    h = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        h[more] = h[more] * _BASE + words[bounds[short[more]] + k]
    out[out_bounds[short]] = h
    return mixed(out), out_bounds


def append_column(docs: DataFrame, name: str, kind: str, compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Append a column that ``compute`` makes from each batch of whole texts.

    Rows and all other columns stay as they are, also where names repeat or
    differ only in case.
    """
    text = docs.columns.index("text")
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))

    def appended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, compute(b.column(text))], names=[*b.schema.names, "made"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in plain.schema]
    return plain.mapInArrow(appended, ", ".join([*fields, f"made {kind}"])).toDF(*docs.columns, name)
