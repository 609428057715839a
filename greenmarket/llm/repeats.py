"""Removes long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere.  Which strings repeat is read off a Burrows-Wheeler transform:
breadth-first backward extension of its intervals finds the common prefixes of
neighbouring suffixes in increasing order and stops at ``length``.  Suffixes
not parted by then begin with the same string.

No task could hold the transform of a whole corpus, so the text is dealt out
by content.  Every string of ``length`` bytes names the smallest hash among
the short grams inside it, and strings that are equal name the same one.
Strings that start side by side mostly agree on it and travel together as one
stretch of text.  Stretches that are alone with their gram cannot repeat, and
equal stretches settle each other, so only those that differ in part are
transformed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.llm.texts import Run, Slices, append_column, runs

GRAM = 48
_LOW = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 20


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def stretches(run: Run, length: int) -> dict[str, np.ndarray]:
    """Stretches of a run's texts: text, first start, number of starts, gram and content hash."""
    starts = np.arange(len(run.data) - length + 1)
    text = np.searchsorted(run.bounds, starts, "right") - 1
    inside = starts + length <= run.bounds[text + 1] if len(starts) else np.zeros(0, bool)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "starts": none, "gram": none, "content": none}
    slices = Slices(run.data)
    at = np.arange(len(run.data) - GRAM + 1)
    grams = slices.hash(at, at + GRAM)
    least = _window_minima((grams & ~_LOW) | (at.astype(np.uint64) & _LOW), length - GRAM + 1)
    anchor = starts + ((least.astype(np.int64) - starts) & int(_LOW))
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    edges = np.flatnonzero(new | ~inside)
    stop = np.append(edges, len(starts))[np.searchsorted(edges, first, "right")]
    return {"text": text[first], "first": first - run.bounds[text[first]], "starts": stop - first,
            "gram": grams[anchor[first]].view(np.int64), "content": slices.hash(first, stop + length - 1).view(np.int64)}


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` symbols from there on, by prefix doubling."""
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(7, np.int64)))
    keys = np.zeros(n, np.int64)
    for k in range(7):
        keys = (keys << 9) | padded[k:k + n]
    sorted_to = 7
    while True:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], (ordered[1:] != ordered[:-1]).astype(np.int64))))
        if sorted_to >= depth or rank[order[-1]] == n:
            return order
        after = np.zeros(n, np.int64)
        after[:max(0, n - sorted_to)] = rank[sorted_to:]
        keys = rank * (n + 1) + after
        sorted_to *= 2


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position on also start elsewhere.

    Symbol 0 ends each text; positions with a 0 among their symbols are meaningless.
    """
    n = len(symbols)
    order = suffix_order(symbols, length)
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    transform = symbols[order - 1]
    back = row[order - 1]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    owner = np.empty(n, np.int64)
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for common in range(length):
        size = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        of = np.repeat(np.arange(len(low)), size)
        extends = (transform[rows] > 0) | (common == 0)
        to = back[rows[extends]]
        owner[to] = of[extends]
        to.sort()
        if not len(to):
            break
        cut = np.concatenate(([True], (to[1:] != to[:-1] + 1) | (owner[to[1:]] != owner[to[:-1]]) | (symbols[order[to[1:]]] != symbols[order[to[:-1]]]), [True]))
        low, high = to[cut[:-1]], to[cut[1:]] + 1
        fresh = ~parted[high]
        parted[high] = True
        low, high = low[fresh], high[fresh]
    alone = parted[:-1] & parted[1:]
    out = np.empty(n, bool)
    out[order] = ~alone
    return out


def _repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Text, first and last-but-one of each run of starts that repeat among the texts."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    joined[bounds[1:] - 1] = 0
    repeated = repeated_starts(joined, length)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        flags = np.concatenate(([False], repeated[a:max(a, b - length)], [False]))
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        yield from ((i, int(x), int(y)) for x, y in zip(edges[::2], edges[1::2]))


def covered(docs: DataFrame, length: int = 200) -> DataFrame:
    """Doc_id, text and spans of every row: the byte ranges (from, to) that repeat, in order of from.

    Texts are taken as UTF-8; a null text is empty, and matches never cross
    texts.  Rows that are repeated as a whole match each other like any
    other texts.  spans may overlap, and is null where nothing repeats.
    """
    keyed = docs.select(F.struct("doc_id", F.hash("text").alias("h")).alias("ref"), "text")
    kind = pa.list_(pa.struct([("first", pa.int64()), ("starts", pa.int32()), ("gram", pa.int64()), ("content", pa.int64())]))

    def cut(texts: pa.Array) -> pa.Array:
        found = [(stretches(run, length), len(run)) for run in runs(texts)]
        counts = np.concatenate([[0], *(np.bincount(s["text"], minlength=n) for s, n in found)])
        fields = [pa.array(np.concatenate([np.zeros(0, np.int64), *(s[f.name] for s, _ in found)])).cast(f.type) for f in kind.value_type]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind.value_type)))

    every = append_column(keyed, "s", "array<struct<first: bigint, starts: int, gram: bigint, content: bigint>>", cut)
    gram, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    shared = (every.select("ref", F.inline("s")).withColumn("copies", F.count("*").over(alike)).withColumn("leads", F.row_number().over(alike.orderBy("first")) == 1)
              .withColumn("differ", F.min("content").over(gram) != F.max("content").over(gram)).where("copies > 1 or differ").checkpoint())

    copied = shared.where("copies > 1").select("ref", F.col("first").alias("from"), (F.col("first") + F.col("starts") + length - 1).alias("to"))
    wanted = shared.where("differ and leads").groupBy("ref").agg(F.collect_list(F.struct("gram", "first", "starts")).alias("w"))
    binary = F.encode("text", "utf-8")
    taken = (keyed.join(wanted, "ref").select("ref", F.transform("w", lambda w: F.struct(
        w.gram.alias("gram"), w.first.alias("first"), F.substring(binary, w.first + 1, w.starts + length - 1).alias("bytes"))).alias("w"))
        .select("ref", F.inline("w")).select("gram", "first", "bytes", "ref"))

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            rows = list(_repeats(chunk.column(2).to_pylist(), length))
            i, a, b = (np.array(x, np.int64) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
            first = chunk.column(1).to_numpy()[i]
            ref = chunk.column(3).combine_chunks().take(pa.array(i))
            yield pa.RecordBatch.from_arrays([ref, pa.array(first + a), pa.array(first + b + length - 1)], names=["ref", "from", "to"])

    ref = keyed.schema["ref"].dataType.simpleString()
    partly = taken.repartition("gram").sortWithinPartitions("gram").mapInArrow(transformed, f"ref {ref}, from bigint, to bigint")
    spans = copied.unionAll(partly).groupBy("ref").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))
    return keyed.join(spans, "ref", "left").select("ref.doc_id", "text", "spans")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of about a megabyte of text, never cutting the rows of one gram."""
    kept: list[pa.RecordBatch] = []
    for b in batches:
        kept.append(b)
        if sum(x.nbytes for x in kept) < _CHUNK:
            continue
        rows = pa.Table.from_batches(kept)
        gram = rows.column(0).to_numpy()
        new = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        size = np.cumsum(pc.binary_length(rows.column(2)).to_numpy())
        at = 0
        while len(later := new[(new > at) & (size[new - 1] >= (size[at - 1] if at else 0) + _CHUNK)]):
            yield rows.slice(at, int(later[0]) - at)
            at = int(later[0])
        kept = rows.slice(at).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def removed(docs: DataFrame, length: int = 200) -> DataFrame:
    """Doc_id, kept (the bytes that stay), n_bytes, n_removed and n_spans of every row."""
    found = covered(docs, length)
    doc_kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b.column(1), b.column(2)):
                data = (text.as_py() or "").encode()
                kept, at, gone = [], 0, 0
                for s in spans.as_py() or []:
                    if s["from"] > at or not gone:
                        kept.append(data[at:s["from"]])
                        gone += 1
                    at = max(at, s["to"])
                kept = b"".join([*kept, data[at:]])
                rows.append((kept, len(data), len(data) - len(kept), gone))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), *(pa.int64(),) * 3)))],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return found.mapInArrow(cut, f"doc_id {doc_kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
