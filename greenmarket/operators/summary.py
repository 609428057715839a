"""Sums of sales per item and day: a small table from which reports add up their figures.

The sums are whole units (10^-4 RMB, 10^-6 kg and RMB/kg), so adding them up
again gives exactly what the lines would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.operators.reports import gross, kg, price, sales_sums


def item_day_sums(fact: DataFrame) -> DataFrame:
    """Lines, discounted lines and sums of revenue, weight and price per sale date and item.

    Only sales count.  A null item is a group of its own, and unknown items
    are included.
    """
    sums = sales_sums(fact, "sale_date", "item_code")
    return sums.select("sale_date", "item_code", "n", "n_disc", *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("s_gross", "s_qty", "s_price")])


def sales_by_item_day(stored: DataFrame) -> DataFrame:
    """One row per sale date and item with its totals in RMB and kilograms, from stored sums."""
    return sales_sums(stored, "sale_date", "item_code").select(
        "sale_date", "item_code", F.col("n").alias("lines"), F.col("n_disc").alias("discounted_lines"),
        kg().cast("double").alias("volume_kg"), gross().cast("double").alias("revenue_rmb"), price().cast("double").alias("price_sum"))
