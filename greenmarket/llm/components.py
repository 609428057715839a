"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of ``edges`` (a, b).

    Alternates the large-star and small-star steps: every node links its
    larger neighbours, then its smaller ones, to its smallest neighbour, until
    nothing changes.  Each step is written to the checkpoint folder, so a
    lost executor costs no earlier step, and no plan holds more than one.
    Edges with a null end are ignored.
    """
    now = _smaller_first(edges.select("a", "b").where("a is not null and b is not null")).checkpoint()
    mark = _mark(now)
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked(both, F.col("b") > F.col("a")).checkpoint()
        small = _linked(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), F.lit(True), keep=True)
        now, before = _smaller_first(small).checkpoint(), mark
        mark = _mark(now)
        if mark == before:
            break
    ends = now.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return ends.unionAll(now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _smaller_first(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _linked(edges: DataFrame, chosen, keep: bool = False) -> DataFrame:
    """Replace each chosen edge a-b by one from b to the smallest neighbour of a, or a itself.

    A node's edges are dealt to several parts, so one with very many spreads over tasks.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_PARTS)))
    by_part = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    least = by_part.groupBy("a").agg(F.least(F.min("m"), F.col("a")).alias("m"))
    joined = dealt.join(by_part.select("a", "part").join(least, "a"), ["a", "part"])
    out = joined.where(chosen).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.unionAll(least.select("a", F.col("m").alias("b"))) if keep else out


def _mark(edges: DataFrame) -> tuple:
    """A count and a sum of hashes that change with the set of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
