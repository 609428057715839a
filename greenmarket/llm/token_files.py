"""Token ids of documents in ORC files, in ascending order of document id.

ORC stores integers run-length encoded and cuts a file into stripes, which
tasks read side by side.  Its row indexes and Bloom filters on doc_id let a
reader that wants some documents skip the other stripes and rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenmarket.llm import tokens

STRIPE_BYTES = 16 << 20


def write(docs: DataFrame, path: str, *, tokenizer: str | None = None, end: int = 0) -> None:
    """Write doc_id, first, stop and ids of every row to a new folder ``path``.

    ids are those of the whole text and then ``end``; a null text is an empty
    one.  Files ascend by doc_id, nulls first, and rows of one doc_id by a
    hash of their text.  first and stop count the ids in the file before the
    row and up to its end.
    """
    shared = tokens.load(docs.sparkSession, tokenizer)
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.slice(at, 1000)
                ids = tokens.encode(part.column(1), shared, end)
                bounds = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(before + bounds[:-1]), pa.array(before + bounds[1:]),
                                                  pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)], names=["doc_id", "first", "stop", "ids"])
                before += int(bounds[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encoded, f"doc_id {kind}, first bigint, stop bigint, ids array<int>").write
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.stripe.size", str(STRIPE_BYTES)).option("compression", "zstd").orc(path))


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Doc_id, first, stop and ids of all documents, or of those listed, reading only their stripes."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def digest(spark: SparkSession, path: str) -> DataFrame:
    """Doc_id, start, n_tokens and ids_crc32 of every stored document.

    start counts the ids of all documents before it in the whole order.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(3)
            data, at = memoryview(ids.values.to_numpy()).cast("B"), ids.offsets.to_numpy()
            checks = [zlib.crc32(data[4 * i:4 * j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(np.diff(at).astype(np.int64)), pa.array(checks, pa.int64())],
                                             names=["doc_id", "file", "first", "n_tokens", "ids_crc32"])

    rows = spark.read.orc(path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = (rows.select("doc_id", F.col("_metadata.file_name").alias("file"), "first", "ids")
            .mapInArrow(summed, f"doc_id {kind}, file string, first bigint, n_tokens bigint, ids_crc32 bigint"))
    files = spark.read.orc(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.max("stop").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
