"""Running totals and ranks over a global order, without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row to one task.
That is fine for a few dozen months but not for a catalogue that grows with
the data.  ``ordered_running_total`` puts each row in a band that depends on
its own value alone, with equal steps in the value's logarithm.  The bands'
sums are few however many rows there are, so one small window adds them up,
and the rows themselves are added up inside their bands.  All of it is one
lazy plan: nothing runs while it is being defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band(value: Column, steps: int) -> Column:
    """A whole number that never falls as ``value`` grows, ``steps`` for each e-fold; 0 up to a value of 0."""
    return F.floor(F.log1p(F.greatest(value, F.lit(0)).cast("double")) * F.lit(steps)).cast("int")


def ordered_running_total(df: DataFrame, order: list[Column], value: Column, by: tuple[str, ...] = (),
                          steps: int = 200, cum_name: str = "cum", rank_name: str = "rank",
                          total_name: str = "total") -> DataFrame:
    """Add the running sum of ``value`` (ROWS frame, current row included), the
    1-based position and the grand total, all within ``by`` and along ``order``.

    ``order`` must begin with ``value``, largest first.  ``value`` must be exact
    (decimal or integral) so the sums do not depend on the partitioning.
    """
    rows = df.withColumn("_value", value).withColumn("_band", band(F.col("_value"), steps))
    bands = rows.groupBy(*by, "_band").agg(F.sum("_value").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy(*by).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select(
        *[F.col(b).alias(f"_by_{b}") for b in by], F.col("_band").alias("_of"),
        F.coalesce(F.sum("_sum").over(higher), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias(total_name))
    # NULL is a group of its own, so the group columns are matched null-safely.
    on = F.col("_band") == F.col("_of")
    for b in by:
        on = on & F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    within = Window.partitionBy(*by, "_band").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(before, on)
            .withColumn(cum_name, F.col("_sum_before") + F.sum("_value").over(running))
            .withColumn(rank_name, (F.col("_rows_before") + F.row_number().over(within)).cast("int"))
            .select(*df.columns, total_name, cum_name, rank_name))


def share_of_total(value: Column | str, by: tuple[str, ...] = ()) -> Column:
    """The total of ``value`` over ``by`` (or over everything), for aggregated rows."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(Window.partitionBy(*by))
