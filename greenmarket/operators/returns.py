"""Returns, discounts and the netting of lines by transaction sign.

Returns with a negative quantity never reach the fact, so these reports
only see returns recorded with a positive quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.calendar import month_start
from greenmarket.functions.numeric import exact_sum, ratio, rounded, share_pct
from greenmarket.operators.facts import sales_only
from greenmarket.operators.reports import through_products


def net_returns_summary(fact: DataFrame) -> DataFrame:
    """Monthly lines, returns, return rate and signed volume and revenue (all fact rows)."""
    sign = F.col("txn_sign")
    g = (fact.groupBy(month_start("sale_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("lines"),
              F.count_if(F.col("txn_type") == "return").alias("return_lines"),
              exact_sum(sign * F.col("quantity_sold_kg")).alias("s_qty"),
              exact_sum(sign * F.col("gross_revenue_rmb"), 4).alias("s_gross")))
    return g.select("month", "lines", "return_lines",
                    share_pct("return_lines", "lines", 2).alias("return_rate_pct"),
                    rounded("s_qty", 2).alias("net_volume_kg"),
                    rounded("s_gross", 2).alias("net_revenue"))


def returns_by_item(fact: DataFrame) -> DataFrame:
    """Per item: sale and return lines, return rate and returned kilograms."""
    is_ret = F.col("txn_type") == "return"
    g = (fact.where(F.col("txn_type").isin("sale", "return"))
         .groupBy("item_code")
         .agg(F.count_if(F.col("txn_type") == "sale").alias("sale_lines"),
              F.count_if(is_ret).alias("return_lines"),
              exact_sum(F.when(is_ret, F.col("quantity_sold_kg"))).alias("s_ret")))
    return g.select("item_code", "sale_lines", "return_lines",
                    share_pct("return_lines", F.col("sale_lines") + F.col("return_lines"), 2)
                    .alias("return_rate_pct"),
                    F.coalesce(rounded("s_ret", 2), F.lit(0.0)).alias("returned_kg"))


def discount_rate_by_month_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly share of discounted lines per category, with average prices of both kinds."""
    disc = F.col("has_discount")
    price = F.col("unit_price_rmb_kg")
    rows = sales_only(fact).withColumn("month", month_start("sale_date"))
    items = rows.groupBy("month", "item_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(disc).alias("n_disc"),
        exact_sum(F.when(disc, price)).alias("s_disc"),
        exact_sum(F.when(~disc, price)).alias("s_full"))
    g = (through_products(items, products, "category_name")
         .groupBy("month", "category_name")
         .agg(*[F.sum(c).alias(c) for c in ("n", "n_disc", "s_disc", "s_full")]))
    return g.select(
        "month", "category_name",
        F.col("n").alias("transactions"),
        F.col("n_disc").alias("discounted"),
        share_pct("n_disc", "n", 2).alias("discount_rate_pct"),
        ratio("s_disc", "n_disc", 2).alias("avg_price_discounted"),
        ratio("s_full", F.col("n") - F.col("n_disc"), 2).alias("avg_price_full"),
    )
