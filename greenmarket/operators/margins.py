"""Margin, cost and shrinkage reports over costed sales.

Costed sales are sales whose line found a same-day wholesale cost (a zero
cost counts).  The margin percentage of a line is a markup over cost and is
NULL when the cost is 0, yet such a line still counts in profit and in the
price spread.  As in the other reports the fact is reduced per item before
the product dimension is attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.calendar import month_start
from greenmarket.functions.numeric import exact, exact_sum, ratio, rounded, share_pct
from greenmarket.operators.facts import sales_only
from greenmarket.operators.reports import through_products
from greenmarket.sources.raw import valid_date_text

def _cost_sums() -> list[Column]:
    qty, cost = exact("quantity_sold_kg"), exact("wholesale_price_rmb_kg")
    parts = {
        "n": F.count(F.lit(1)),
        "s_gross": exact_sum("gross_revenue_rmb", 4),
        "s_net": exact_sum("net_revenue_rmb", 4),
        "s_cost_value": F.sum(qty * cost),
        "s_qty": exact_sum("quantity_sold_kg"),
        "s_price": exact_sum("unit_price_rmb_kg"),
        "s_cost": exact_sum("wholesale_price_rmb_kg"),
        "s_margin": exact_sum("margin_pct", 2),
        "n_margin": F.count("margin_pct"),
    }
    return [c.alias(k) for k, c in parts.items()]


_SUMS = ("n", "s_gross", "s_net", "s_cost_value", "s_qty", "s_price", "s_cost", "s_margin", "n_margin")


def costed_totals(fact: DataFrame, keys: tuple[str, ...] = ("month_start",),
                  products: DataFrame | None = None, product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Exact sums of costed sales per ``keys`` (and product attributes, if given)."""
    rows = sales_only(fact, costed=True).withColumn("month_start", month_start("sale_date"))
    time_keys = tuple(k for k in keys if k not in product_cols)
    if products is None:
        return rows.groupBy(*time_keys).agg(*_cost_sums())
    items = rows.groupBy(*time_keys, "item_code").agg(*_cost_sums())
    joined = through_products(items, products, *product_cols)
    return joined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _margin_columns() -> list[Column]:
    return [
        ratio("s_margin", "n_margin", 2).alias("avg_margin_pct"),
        rounded(F.col("s_gross") - F.col("s_cost_value"), 2).alias("total_gross_profit"),
        rounded("s_gross", 2).alias("total_revenue"),
    ]


def margin_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Average markup, gross profit and revenue per month and category."""
    t = costed_totals(fact, ("month_start", "category_name"), products, ("category_name",))
    return t.select("month_start", "category_name", *_margin_columns())


def margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Average markup, gross profit and revenue per category over the whole period."""
    t = costed_totals(fact, ("category_name",), products, ("category_name",))
    return t.select("category_name", *_margin_columns())


def _spread_columns() -> list[Column]:
    return [
        ratio("s_price", "n", 3).alias("avg_selling_price"),
        ratio("s_cost", "n", 3).alias("avg_wholesale_price"),
        ratio(F.col("s_price") - F.col("s_cost"), "n", 3).alias("avg_spread"),
        share_pct(F.col("s_price") - F.col("s_cost"), "s_cost", 2).alias("spread_pct"),
    ]


def price_spread(fact: DataFrame) -> DataFrame:
    """Monthly average selling price against average cost (unknown items count)."""
    t = costed_totals(fact, ("month_start",))
    return t.select("month_start", *_spread_columns())


def price_spread_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly average selling price against average cost per category."""
    t = costed_totals(fact, ("month_start", "category_name"), products, ("category_name",))
    return t.select("month_start", "category_name", *_spread_columns())


def loss_adjusted_pnl(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly profit and loss per category after shrinkage."""
    t = costed_totals(fact, ("month_start", "category_name"), products, ("category_name",))
    g, n, k = F.col("s_gross"), F.col("s_net"), F.col("s_cost_value")
    return t.select(
        "month_start", "category_name",
        rounded(g, 2).alias("gross_revenue"),
        rounded(n, 2).alias("net_revenue"),
        rounded(g - n, 2).alias("shrinkage"),
        rounded(k, 2).alias("cost"),
        rounded(n - k, 2).alias("profit"),
    )


def below_cost_sales_by_item(fact: DataFrame) -> DataFrame:
    """Items sold below their same-day cost: lines, volume and money lost."""
    rows = sales_only(fact, costed=True).where(F.col("unit_price_rmb_kg") < F.col("wholesale_price_rmb_kg"))
    qty, price, cost = exact("quantity_sold_kg"), exact("unit_price_rmb_kg"), exact("wholesale_price_rmb_kg")
    g = rows.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity_sold_kg").alias("s_qty"),
        F.sum(qty * (cost - price)).alias("s_short"))
    return g.select("item_code", "lines", rounded("s_qty", 2).alias("volume_kg"),
                    rounded("s_short", 2).alias("shortfall_rmb"))


def wholesale_cost_trend(costs: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly cost level per category from the quotes themselves.

    Quotes need a valid yyyy-MM-dd date and a cost; repeated quotes all count.
    Quotes are reduced per (month, item) before the dimension is attached.
    """
    q = (costs.where(valid_date_text(F.col("price_date")) & F.col("wholesale_price_rmb_kg").isNotNull())
         .withColumn("month_start", month_start(F.col("price_date").try_cast("date"))))
    per_item = q.groupBy("month_start", "item_code").agg(
        F.count(F.lit(1)).alias("quotes"),
        exact_sum("wholesale_price_rmb_kg").alias("s_cost"))
    joined = through_products(per_item, products, "category_name")
    g = joined.groupBy("month_start", "category_name").agg(
        F.sum("quotes").alias("quotes"),
        F.count_distinct("item_code").alias("items"),
        F.sum("s_cost").alias("s_cost"))
    return g.select("month_start", "category_name", "quotes", "items",
                    ratio("s_cost", "quotes", 3).alias("avg_cost"))


def cost_coverage_by_month(fact: DataFrame) -> DataFrame:
    """Monthly share of sales lines that found a same-day cost, and of zero costs."""
    g = (sales_only(fact)
         .groupBy(month_start("sale_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("lines"),
              F.count("wholesale_price_rmb_kg").alias("costed_lines"),
              F.count_if(F.col("wholesale_price_rmb_kg") == 0).alias("zero_cost_lines")))
    return g.select("month", "lines", "costed_lines", "zero_cost_lines",
                    share_pct("costed_lines", "lines", 2).alias("coverage_pct"))
