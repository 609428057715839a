"""Exact top-k search by inner product, with three-phase uniform thresholds.

The components of all vectors are cut into lists.  A list knows only its own
part of each score, and tasks work on one list for a block of queries and a
block of rows.

1. Every list names its best rows for each query.  Their whole scores give a
   cutoff that the k best rows reach for certain.
2. A row that reaches the cutoff reaches an equal share of it in at least one
   list, so each list returns the rows above that share.
3. The scores of these rows are resolved exactly, and the best k stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TILE_SCORES = 4 << 20


def quantised(vectors: DataFrame, column: str, scale: float, *keep: str) -> DataFrame:
    """Vec_id and vector, with each component x as floor(``scale`` * x), and the columns ``keep``.

    Rows without an id, with a null vector or with a null or non-finite
    component are left out.
    """
    x = F.col(column).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull()).where(usable)
            .select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"), *keep))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5, *, lists: int = 2, block: int = 16384) -> DataFrame:
    """Query_id, rank, vec_id and score of the ``k`` best rows for each query but itself.

    Both tables hold vec_id and vector, an array of whole numbers.  Equal
    scores rank by vec_id.  Shorter vectors count as padded with zeros.  If
    there are fewer than ``k`` other rows, all are returned; repeated rows
    count once.
    """
    widest = rows.unionAll(queries.select(*rows.columns)).agg(F.max(F.size("vector"))).first()[0] or 0
    def padded(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(widest) - F.size("vector"))).alias("vector")).distinct()

    # Of equal vectors only the k + 1 smallest ids can be among any query's best.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    kept = padded(rows).withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).drop("n").checkpoint()
    asked = padded(queries)
    sought = asked.groupBy("vector").agg(F.min("vec_id").alias("q")).checkpoint()
    row_blocks, query_blocks = (max(1, -(-df.count() // block)) for df in (kept, sought))
    width = max(1, -(-widest // lists))
    parts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(lists - 1)), lambda i: F.struct(i.alias("part"), F.slice("vector", i * width + 1, width).alias("x"))))
    one = _blocks(kept.select("vec_id", parts.alias("p")), "vec_id", "r", row_blocks, "q_block", query_blocks)
    many = _blocks(sought.select("q", parts.alias("p")), "q", "q_block", query_blocks, "r", row_blocks)
    group = ["part", "r", "q_block"]

    def resolved(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0).cast("bigint"), lambda s, v: s + v)
        return (pairs.distinct().join(sought.select("q", F.col("vector").alias("a")), "q")
                .join(kept.select("vec_id", F.col("vector").alias("b")), "vec_id").select("q", "vec_id", product.alias("score")))

    def best_of_list(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        n = min(k + 1, len(right))
        best = [np.argpartition(scores, len(right) - n, axis=1)[:, -n:].ravel() for _, scores in _products(left, right)]
        return _pairs(left, right, [np.repeat(np.arange(len(left) if n else 0), n)], best)

    def above_share(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        share = left.cutoff.to_numpy()[:, None] / lists if len(left) else None
        reached = [(first, *np.nonzero(scores >= share[first:first + len(scores)])) for first, scores in _products(left, right)]
        return _pairs(left, right, [first + at for first, at, _ in reached], [row for _, _, row in reached])

    place = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    first = resolved(many.groupBy(*group).cogroup(one.groupBy(*group)).applyInPandas(best_of_list, "q bigint, vec_id bigint"))
    reached = first.withColumn("n", F.row_number().over(place)).where(F.col("n") <= k + 1)
    cutoffs = reached.groupBy("q").agg(F.when(F.count("*") > k, F.min("score")).cast("double").alias("cutoff"))
    cut = many.join(cutoffs, "q").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    second = resolved(cut.groupBy(*group).cogroup(one.groupBy(*group)).applyInPandas(above_share, "q bigint, vec_id bigint"))
    best = second.withColumn("n", F.row_number().over(place)).where(F.col("n") <= k + 1).drop("n")
    names = asked.join(sought, "vector").select(F.col("vec_id").alias("query_id"), "q")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (names.join(best, "q").where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(df: DataFrame, key: str, own: str, owns: int, other: str, others: int) -> DataFrame:
    """Deal rows to ``owns`` blocks by their key, each repeated for every block of the other side."""
    return df.select(key, "p.part", "p.x", F.pmod(F.xxhash64(key), F.lit(owns)).cast("int").alias(own),
                     F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _products(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """First query and inner products of some queries at a time, about 32 MB of scores.

    They are exact: in doubles while these hold every sum, else in 64-bit integers.
    """
    if left.empty or right.empty:
        return
    a, b = np.stack(left.x), np.stack(right.x)
    if a.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    step = max(1, _TILE_SCORES // len(b))
    for first in range(0, len(a), step):
        yield first, a[first:first + step] @ b.T


def _pairs(left: pd.DataFrame, right: pd.DataFrame, queries: list[np.ndarray], rows: list[np.ndarray]) -> pd.DataFrame:
    """Q and vec_id of the pairs at these places of the two blocks."""
    at, row = (np.concatenate([np.zeros(0, np.int64), *places]) for places in (queries, rows))
    return pd.DataFrame({"q": left.q.to_numpy()[at], "vec_id": right.vec_id.to_numpy()[row]})
