"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets.

A signature holds the smallest hashes of a document's shingles.  Each tree of the
forest sorts the signatures from another place on, so documents that agree most
there lie together.  The documents that share the first values in a tree form a
region and are compared with each other.  Where a region is crowded, its
documents must agree on more and more values.

What a crowded region thus leaves uncompared is made up for afterwards.  Links
have joined most of its documents by then, so only those outside its largest
group still have to meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.llm.components import connected_components
from greenmarket.llm.texts import Run, Slices, append_column, mixed, runs, shingles, spans

_SEED = 11
# Comparing a document costs about as much as this many shingles more.
_OWN_COST = 256
_FILTER_BITS = 1 << 26


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``words``-word shingles of each text, as 64-bit hashes, with A-Z in lower case."""
    for run in runs(texts):
        data = np.where((run.data >= 65) & (run.data <= 90), run.data + np.uint8(32), run.data)
        starts, stops, bounds = spans(Run(run.first_row, data, run.bounds), letters_only=False)
        found, at = shingles(Slices(data).hash(starts, stops), bounds, words)
        for a, b in pairwise(at.tolist()):
            yield np.unique(found[a:b])


def signatures(docs: DataFrame, *, words: int = 5, values: int = 42) -> DataFrame:
    """Doc_id, the number n of distinct shingles, two hashes of their set, and the signature of each row."""
    rng = np.random.default_rng(_SEED)
    flips, factors = rng.integers(0, 1 << 32, (2, values), np.uint32)

    def signed(texts: pa.Array) -> pa.Array:
        rows = [_signed(s, flips, factors | np.uint32(1)) for s in shingle_sets(texts, words)]
        sizes, same, other, lists = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(other, pa.int64()), pa.array(lists, pa.list_(pa.int32()))],
            names=["n", "same", "other", "values"])

    kind = "struct<n: bigint, same: bigint, other: bigint, values: array<int>>"
    return append_column(docs.select("doc_id", "text"), "s", kind, signed).select("doc_id", "s.*")


def _signed(found: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> tuple:
    if not len(found):
        return 0, 0, 0, None
    least = np.full(len(flips), np.iinfo(np.uint32).max, np.uint32)
    high = (found >> np.uint64(32)).astype(np.uint32)
    for part in np.array_split(high, -(-len(high) // 4096)):
        np.minimum(least, ((part ^ flips[:, None]) * factors[:, None]).min(axis=1), out=least)
    return len(found), found.sum().view(np.int64), mixed(found).sum().view(np.int64), least.view(np.int32)


def _regions(sets: DataFrame, trees: int, depth: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Groups of sets to compare, as (region, block, id), and the first regions of more than ``limit`` shingles."""
    rows = sets.select("id", "n", "values", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    shared, out, crowded_first = depth, None, None
    while True:
        prefix = F.slice(F.concat("values", "values"), F.col("tree") * depth + 1, F.lit(shared))
        keyed = rows.withColumn("region", F.xxhash64("tree", prefix))
        sizes = (keyed.groupBy("region").agg(F.count("*").alias("members"), F.sum(F.col("n") + _OWN_COST).alias("weight"),
                                             F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("low"), F.max("id").alias("high"))
                 .where("members > 1").checkpoint())
        last = shared == trees * depth
        # Trees often bring the same sets together: one region speaks for all that have the same members.
        ready = (sizes.where(F.lit(last) | (F.col("weight") <= limit)).groupBy("who", "members", "weight", "low", "high")
                 .agg(F.min("region").alias("region")).withColumn("blocks", F.ceil(F.col("weight") / limit)))
        # A region that is still crowded at full depth is cut into blocks, which two of its sets link together.
        block = F.when(F.col("id").isin(F.col("low"), F.col("high")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("id"), F.col("blocks"))))
        now = keyed.join(ready, "region").select("region", F.explode(block).alias("block"), "id")
        out = now if out is None else out.unionAll(now)
        crowded = sizes.where(F.col("weight") > limit)
        if crowded_first is None:
            crowded_first = keyed.join(crowded.select("region", "weight"), "region").select("region", "weight", "id")
        if last or crowded.isEmpty():
            return out, crowded_first
        rows = keyed.join(crowded, "region", "left_semi").drop("region")
        shared = min(trees * depth, 3 * shared)


def _rest(crowded: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """What crowded regions still have to compare, as (region, block, id, component).

    Every set stays in its own block, and those outside the region's largest
    component visit all blocks.
    """
    known = crowded.join(groups, "id")
    sizes = known.groupBy("region", "component").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("region").agg(F.max(F.struct("members", "component")).alias("most"), F.count("*").alias("components"))
               .where("components > 1").select("region", F.col("most.component").alias("largest")))
    blocks = F.ceil(F.col("weight") / limit)
    block = F.when(F.col("component") == F.col("largest"), F.array(F.pmod(F.xxhash64("id"), blocks))).otherwise(F.sequence(F.lit(0), blocks - 1))
    return known.join(largest, "region").select("region", F.explode(block).alias("block"), "id", "component")


def _needed_sets(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """Id and shingles (64-bit hashes as bytes) of the documents in ``needed``, and of a few others.

    A bitmap of fixed size says which documents are not needed, so that their
    texts are passed over where they are read.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    # Spark's bitmaps count their bits from 1.
    marks = (needed.groupBy(F.bitmap_bucket_number(spot + 1).alias("at"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot + 1)).alias("bits")).collect())
    bits = np.zeros((_FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in marks:
        bits[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column(2).to_numpy()
            wanted = b.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            found = [s.tobytes() for s in shingle_sets(wanted.column(1), words)]
            yield pa.RecordBatch.from_arrays([wanted.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    return named.withColumn("spot", spot).mapInArrow(made, "id bigint, shingles binary")


def _links(places: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar sets within each region and block."""
    places = places.checkpoint()
    sets = _needed_sets(docs, places.select("id").distinct(), words)

    def linked(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")]
        ids = group.column("id").to_numpy()
        a, b = _forest(found, np.unique(group.column("component").to_numpy(), return_inverse=True)[1], percent)
        return pa.table({"a": ids[a], "b": ids[b]})

    return places.join(sets, "id").groupBy("region", "block").applyInArrow(linked, "a bigint, b bigint").distinct()


def _forest(sets: list[np.ndarray], root: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect what is similar; sets with the same root are connected already."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mark = np.zeros(len(shingle), np.int32)
    pairs = [np.zeros((0, 2), np.int64)]
    for i in range(len(sets) - 1):
        size, later = sizes[i], sizes[i + 1:]
        open_ = (root[i + 1:] != root[i]) & (100 * np.minimum(size, later) >= percent * np.maximum(size, later))
        if not open_.any():
            continue
        own = shingle[starts[i]:starts[i + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[shingle[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        mark[own] = 0
        near = i + 1 + np.flatnonzero(open_ & (100 * common >= percent * (size + later - common)))
        if len(near):
            others, first = np.unique(root[near], return_index=True)
            pairs.append(np.stack([np.full(len(first), i), near[first]], axis=1))
            root[np.isin(root, others)] = root[i]
    return tuple(np.concatenate(pairs).T)


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 85, trees: int = 14, depth: int = 3,
                    limit: int = 1 << 20) -> DataFrame:
    """Doc_id, n_shingles, component_id and kept of every row.

    Two documents are linked if at least ``percent`` % of all their distinct
    shingles are in both; component_id is the smallest doc_id that links lead
    to, and kept marks the document it names.  A linked pair at 85 % is missed
    by all trees once in 600,000 times, closer pairs more rarely.  Documents
    without words are linked with nothing, and rows without a doc_id neither:
    they have no component_id and are kept.  Rows that share a doc_id count as
    linked.  ``limit`` bounds the shingles that are compared in one go.
    """
    prints = signatures(docs, words=words, values=trees * depth).checkpoint()
    sets = prints.where("doc_id is not null and n > 0").groupBy("n", "same", "other").agg(F.min("doc_id").alias("id"), F.first("values").alias("values"))
    sets = sets.checkpoint()
    regions, crowded = _regions(sets, trees, depth, limit)
    links = _links(regions.withColumn("component", F.col("id")), docs, words, percent).checkpoint()
    groups = _named(sets, links)
    if not crowded.isEmpty():
        rest = _links(_rest(crowded, groups, limit), docs, words, percent)
        groups = _named(sets, links.unionAll(rest).checkpoint())
    copies = ["n", "same", "other"]
    named = sets.join(groups, "id").select(*copies, "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (prints.join(named, copies, "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _named(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Id and component of every set."""
    parts = connected_components(links)
    return sets.select("id").distinct().join(parts, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("component")).checkpoint()
