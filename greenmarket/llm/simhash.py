"""Near-duplicate documents by SimHash fingerprints and the general pigeonhole principle.

The 64 bits are cut into parts.  If part i allows t_i differing bits and the
t_i + 1 add up to one more than the distance wanted, two fingerprints within
that distance differ by at most t_i bits in some part i.  So each fingerprint
is filed under its value of every part, and looked up under all values within
t_i bits.

Bits that tend to agree go into the same part, which leaves the other parts
selective.  The number of parts and the t_i are those with the fewest expected
look-ups and candidates, found by dynamic programming over the bits' counts in
all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.llm.components import connected_components
from greenmarket.llm.texts import append_column, runs

_BITS = 64
_SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the ``words``-word shingles of a text in ASCII lower case; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    size = np.fromiter(map(len, found), np.int64, len(found))
    stops = np.cumsum(size + 1) - 1
    starts = (stops - size)[:max(1, len(found) - words + 1)].tolist()
    stops = stops[min(words, len(found)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Doc_id and the fingerprint, as a signed long, of each row's whole text."""
    def made(texts: pa.Array) -> pa.Array:
        out = [fingerprint(run.data[a:b].tobytes(), words) for run in runs(texts) for a, b in zip(run.bounds[:-1], run.bounds[1:])]
        return pa.array(np.array(out, np.uint64).view(np.int64))

    return append_column(docs.select("doc_id", "text"), "fp", "bigint", made).drop("text")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j set, for all i and j."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_BITS, _BITS), np.int64)
        for b in batches:
            bits = _bits(b.column(0).to_numpy())
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(_BITS), pa.int32()), *map(pa.array, total.T)],
                                         names=["bit", *(f"n{j}" for j in range(_BITS))])

    rows = prints.select("fp").mapInArrow(counted, ", ".join(["bit int", *(f"n{j} bigint" for j in range(_BITS))]))
    sums = rows.groupBy("bit").agg(*(F.sum(f"n{j}") for j in range(_BITS))).collect()
    out = np.zeros((_BITS, _BITS), np.int64)
    for r in sums:
        out[r[0]] = r[1:]
    return prints.count(), out


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts, each grown by the bit that agrees most with those in it."""
    share = np.diag(both) / max(1, total)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs(both / max(1, total) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(_BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(_BITS), parts)):
        part = [max(left, key=lambda i: (tie[i, list(left)].sum(), -i))]
        left.discard(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda i: (tie[i, part].sum(), -i)))
            left.discard(part[-1])
        out.append(sorted(part))
    return out


def allocate(total: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the number of differing bits to look up in each."""
    share = np.diag(both) / max(1, total)
    agree = share ** 2 + (1 - share) ** 2
    best = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = group_bits(total, both, parts)
        plans = {0: (0.0, [])}
        for bits in groups:
            near = np.array([1.0])
            for i in bits:
                near = np.convolve(near, [agree[i], 1 - agree[i]])
            nxt: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, max_bits - used + 1):
                    lookups = sum(comb(len(bits), k) for k in range(t + 1)) * total
                    c = cost + lookups + total * total / 2 * near[:t + 1].sum()
                    if c < nxt.get(used + t + 1, (float("inf"),))[0]:
                        nxt[used + t + 1] = (c, chosen + ([(bits, t)] if t >= 0 else []))
            plans = nxt
        if max_bits + 1 in plans:
            best = min(best, plans[max_bits + 1], key=lambda x: x[0])
    return best[1]


def links(prints: DataFrame, max_bits: int = 3, bucket_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Each bucket returns a spanning forest of its close fingerprints, at most
    one link per member.  Buckets of more than ``bucket_rows`` rows are split
    by a hash into blocks, and every pair of blocks is compared by itself.
    """
    filed = None
    for number, (bits, allowed) in enumerate(allocate(*bit_counts(prints), max_bits)):
        mask = sum(1 << i for i in bits)
        flips = [sum(1 << i for i in c) for k in range(1, allowed + 1) for c in combinations(bits, k)]
        home = F.struct((F.col("fp").bitwiseAND(F.lit(_signed(mask)))).alias("key"), F.lit(True).alias("home"))
        part = prints.select(F.lit(number).alias("part"), home.alias("at"), "fp")
        if flips:
            flipped = F.explode(F.array(*(F.lit(_signed(x)) for x in flips)))
            guests = prints.select("fp", flipped.alias("flip"))
            key = F.col("fp").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(_signed(mask)))
            part = part.unionAll(guests.select(F.lit(number), F.struct(key.alias("key"), F.lit(False).alias("home")), "fp"))
        filed = part if filed is None else filed.unionAll(part)
    filed = filed.select("part", "at.key", "at.home", "fp")
    sizes = filed.groupBy("part", "key").agg(F.count("*").alias("size"), F.max("home").alias("used")).where("used and size > 1")
    blocks = F.ceil(F.col("size") / bucket_rows).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    spread = (filed.join(sizes, ["part", "key"]).withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("part", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp", "home"))
    group = ["part", "key", "i", "j"]
    ordered = spread.repartition(*group).sortWithinPartitions(*group)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fp, home, starts in _whole_groups(batches, group):
            a, b = _forest(fp, home, starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], names=["a", "b"])

    return ordered.mapInArrow(linked, "a bigint, b bigint").distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fingerprints, their home flags and the starts of the groups, never cutting a group."""
    kept: list[np.ndarray] | None = None
    for b in batches:
        now = [b.column(c).to_numpy(zero_copy_only=False) for c in (*group, "fp", "home")]
        kept = now if kept is None else [np.concatenate(x) for x in zip(kept, now)]
        new = np.flatnonzero(np.any([x[1:] != x[:-1] for x in kept[:len(group)]], axis=0)) + 1
        if len(new):
            yield kept[-2][:new[-1]], kept[-1][:new[-1]], np.concatenate(([0], new[:-1]))
            kept = [x[new[-1]:] for x in kept]
    if kept is not None and len(kept[0]):
        yield kept[-2], kept[-1], np.zeros(1, np.int64)


def _forest(fp: np.ndarray, home: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect what is close within each group; one row of a pair must be at home."""
    bits = fp.view(np.uint64)
    sizes = np.diff(np.concatenate((starts, [len(fp)])))
    root = np.arange(len(fp))
    end = np.repeat(starts + sizes, sizes)
    rows = np.arange(len(fp))
    step = 1
    while len(rows):
        rows = rows[rows + step < end[rows]]
        other = rows + step
        near = (np.bitwise_count(bits[rows] ^ bits[other]) <= max_bits) & (home[rows] | home[other])
        a, b = rows[near], other[near]
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, low, high = a[apart], b[apart], np.minimum(ra, rb)[apart], np.maximum(ra, rb)[apart]
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(fp)))
    return root[moved], moved


def near_duplicates(docs: DataFrame, *, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Doc_id, fingerprint (long) and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to.  Null and
    empty texts have fingerprint 0 and are linked like others.  A null doc_id
    stays null and never names a component of other rows.  Repeated rows each
    give a row.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(links(distinct.select("fp"), max_bits))
    member = distinct.join(parts, distinct.fp == parts.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    names = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, *, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that of its smallest doc_id, columns as they were.

    Of rows with the same doc_id one stays.  Rows without a doc_id cannot be
    named and all stay.
    """
    groups = near_duplicates(docs, words=words, max_bits=max_bits)
    kept = groups.select(F.col("component_id").alias("doc_id")).distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionAll(docs.where("doc_id is null"))
