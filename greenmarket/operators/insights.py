"""Further analyses of the same sales, costs and shrinkage data.

* ``shrinkage_cost_by_item``: how much of what each item sold was lost to
  spoilage and trim, in kilograms, in revenue and at wholesale cost.
* ``discount_uplift_by_category``: whether discounted lines sell more
  kilograms per line than full-price lines, per month and category.
* ``item_price_elasticity``: per item, the slope of log daily volume on log
  daily average price, a first read of price sensitivity.
* ``category_margin_bridge``: month-over-month change of each category's
  gross profit split into volume, price and cost effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.functions.calendar import month_start
from greenmarket.functions.numeric import AMOUNT, exact, exact_sum, ratio, rounded, unit_sum
from greenmarket.operators.facts import sales_only
from greenmarket.operators.margins import costed_totals
from greenmarket.operators.reports import through_products


def shrinkage_cost_by_item(fact: DataFrame) -> DataFrame:
    """Per item over costed sales: kilograms, revenue and cost lost to the loss rate.

    The lost weight of a line is its quantity less the loss-adjusted
    quantity; its cost is that weight at the same-day wholesale cost.
    """
    rows = sales_only(fact, costed=True)
    lost_kg = exact("quantity_sold_kg") - exact("effective_qty_kg", AMOUNT)
    g = rows.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity_sold_kg").alias("s_qty"),
        exact_sum("effective_qty_kg", 4).alias("s_eff"),
        (exact_sum("gross_revenue_rmb", 4) - exact_sum("net_revenue_rmb", 4)).alias("s_lost_rev"),
        F.sum(lost_kg * exact("wholesale_price_rmb_kg")).alias("s_lost_cost"))
    return g.select("item_code", "lines", rounded("s_qty", 2).alias("sold_kg"),
                    rounded(F.col("s_qty") - F.col("s_eff"), 2).alias("lost_kg"),
                    rounded("s_lost_rev", 2).alias("lost_revenue_rmb"),
                    rounded("s_lost_cost", 2).alias("lost_cost_rmb"))


def discount_uplift_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Kilograms per discounted line against per full-price line, per month and category.

    uplift_pct = 100 * (discounted kg per line / full-price kg per line - 1),
    NULL when either kind of line is missing.
    """
    disc = F.col("has_discount")
    rows = sales_only(fact).withColumn("month", month_start("sale_date"))
    items = rows.groupBy("month", "item_code").agg(
        F.count_if(disc).alias("n_disc"), F.count_if(~disc).alias("n_full"),
        exact_sum(F.when(disc, F.col("quantity_sold_kg"))).alias("s_disc"),
        exact_sum(F.when(~disc, F.col("quantity_sold_kg"))).alias("s_full"))
    g = (through_products(items, products, "category_name")
         .groupBy("month", "category_name")
         .agg(*[F.sum(c).alias(c) for c in ("n_disc", "n_full", "s_disc", "s_full")]))
    s_disc = F.coalesce(F.col("s_disc"), F.lit(0))
    s_full = F.coalesce(F.col("s_full"), F.lit(0))
    uplift = ratio((s_disc * F.col("n_full") - s_full * F.col("n_disc")) * 100, s_full * F.col("n_disc"), 2)
    return g.select("month", "category_name",
                    F.col("n_disc").alias("discounted_lines"), F.col("n_full").alias("full_price_lines"),
                    ratio(s_disc, "n_disc", 4).alias("kg_per_discounted_line"),
                    ratio(s_full, "n_full", 4).alias("kg_per_full_price_line"),
                    F.when((F.col("n_disc") > 0) & (F.col("n_full") > 0), uplift).alias("uplift_pct"))


def item_price_elasticity(fact: DataFrame) -> DataFrame:
    """Per item, least-squares slope of ln(daily kilograms) on ln(daily mean price).

    Days are an item's trading days.  Where all days share one mean price there
    is no slope and it is NULL; mean prices come from exact sums, so equal prices
    give equal means.  Few days give a poor estimate: filter on trading_days.
    """
    days = (sales_only(fact).where(F.col("item_code").isNotNull())
            .groupBy("item_code", "sale_date")
            .agg(F.sum("quantity_sold_kg").alias("kg"), (unit_sum("unit_price_rmb_kg") / F.count("unit_price_rmb_kg")).alias("price")))
    logs = days.select("item_code", F.log("kg").alias("y"), F.log(F.col("price") / 10**6).alias("x"))
    g = logs.groupBy("item_code").agg(F.count(F.lit(1)).alias("trading_days"),
                                      F.regr_slope("y", "x").alias("slope"), F.regr_r2("y", "x").alias("r2"),
                                      (F.min("x") < F.max("x")).alias("varies"))
    return g.select("item_code", "trading_days", F.when(F.col("varies"), F.col("slope")).alias("elasticity"),
                    F.when(F.col("varies"), F.col("r2")).alias("r_squared"))


def category_margin_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Month-over-month change of gross profit per category, split into three effects.

    Over costed sales joined to the product dimension, with Q the kilograms,
    P the revenue per kilogram and C the cost per kilogram of a month, and
    the previous month with costed sales as the base (subscript 0):

    * volume effect  (Q1 - Q0) * (P0 - C0)
    * price effect   Q1 * (P1 - P0)
    * cost effect    -Q1 * (C1 - C0)

    The three add up to profit1 - profit0.  Sums are exact; the per-kilogram
    figures and effects are doubles rounded to two places.
    """
    t = costed_totals(fact, ("month_start", "category_name"), products, ("category_name",))
    q = F.col("s_qty").cast("double")
    base = t.select("month_start", "category_name", q.alias("q"),
                    (F.col("s_gross").cast("double") / q).alias("p"),
                    (F.col("s_cost_value").cast("double") / q).alias("c"),
                    (F.col("s_gross") - F.col("s_cost_value")).alias("profit"))
    w = Window.partitionBy("category_name").orderBy("month_start")
    prev = {name: F.lag(name).over(w) for name in ("q", "p", "c", "profit")}
    q1, p1, c1 = F.col("q"), F.col("p"), F.col("c")
    return base.where(F.col("q") > 0).select(
        "month_start", "category_name",
        rounded("profit", 2).alias("gross_profit"),
        rounded(prev["profit"], 2).alias("prev_gross_profit"),
        F.round((q1 - prev["q"]) * (prev["p"] - prev["c"]), 2).alias("volume_effect"),
        F.round(q1 * (p1 - prev["p"]), 2).alias("price_effect"),
        F.round(-q1 * (c1 - prev["c"]), 2).alias("cost_effect"),
    )
