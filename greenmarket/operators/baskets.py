"""Baskets: the sale lines of one receipt, and the items bought together on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.calendar import WEEKDAY_NAMES, weekday_num
from greenmarket.functions.flags import txn_type
from greenmarket.functions.numeric import ratio, unit_sum, units
from greenmarket.operators.facts import gross_revenue, valid_lines


def basket_lines(receipt_lines: DataFrame) -> DataFrame:
    """Valid sale lines that name their receipt; equal lines all stay."""
    return valid_lines(receipt_lines).where(F.col("receipt_id").isNotNull() & (txn_type("sale_or_return") == "sale"))


def basket_size_by_weekday(receipt_lines: DataFrame) -> DataFrame:
    """Baskets per weekday with their average number of lines and value.

    A basket whose lines carry several dates belongs to the earliest.
    """
    value = gross_revenue(F.col("quantity_sold_kg"), F.col("unit_price_rmb_kg"))
    baskets = (basket_lines(receipt_lines).groupBy("receipt_id")
               .agg(F.min("sale_date").try_cast("date").alias("day"), F.count("*").alias("n"), unit_sum(value, 4).alias("s_value")))
    g = baskets.groupBy(weekday_num("day").alias("day_num")).agg(
        F.count("*").alias("baskets"), F.sum("n").alias("n"), F.sum(F.col("s_value").cast("decimal(38,0)")).alias("s_value"))
    return g.select(
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_num") + 1).alias("day_name"),
        "day_num", "baskets",
        ratio("n", "baskets", 2).alias("avg_lines"),
        ratio(units("s_value", 4), "baskets", 2).alias("avg_value_rmb"))


def items_bought_together(receipt_lines: DataFrame) -> DataFrame:
    """Every pair of items that share a receipt, with its lift over chance.

    Pairs are formed within a receipt only, so their number follows the
    receipts' lengths; they are counted before any other join.
    """
    on_receipt = basket_lines(receipt_lines).where("item_code is not null").select("receipt_id", "item_code").distinct()
    other = on_receipt.select("receipt_id", F.col("item_code").alias("item_b"))
    pairs = (on_receipt.withColumnRenamed("item_code", "item_a").join(other, "receipt_id").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("receipts_together")))
    bought = on_receipt.groupBy("item_code").agg(F.count("*").alias("receipts"))
    receipts = on_receipt.agg(F.count_distinct("receipt_id")).scalar()
    a = bought.select(F.col("item_code").alias("item_a"), F.col("receipts").alias("receipts_a"))
    b = bought.select(F.col("item_code").alias("item_b"), F.col("receipts").alias("receipts_b"))
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "receipts_together", "receipts_a", "receipts_b",
        (receipts.cast("double") * F.col("receipts_together") / chance).alias("lift"))
