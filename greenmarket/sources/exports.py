"""Ordered export of reports to CSV files.

The files of a report, read in the order of their names, hold its lines in one
global order.  The sort is a distributed range sort, so a long report is
written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.sources.warehouse import checkpoint_root

# monotonically_increasing_id() holds the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def write_in_order(df: DataFrame, path: str, order: list[Column]) -> DataFrame:
    """Write ``df`` to CSV files with a header line each, replacing earlier ones.

    Returns the written lines with their position (from 1) over all files.
    The sorted lines are kept first, so that files and positions agree.
    """
    checkpoint_root(df.sparkSession)
    lines = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    (lines.drop("_at").write.mode("overwrite")
     .options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    part = F.shiftright("_at", _PLACE_BITS)
    # One row per written file, of which there are at most as many as shuffle partitions.
    files = lines.groupBy(part.alias("_part")).count()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at") - F.shiftleft(F.col("_part"), _PLACE_BITS) + 1
    return (lines.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("position", place.cast("int")).drop("_part", "_start", "_at"))
