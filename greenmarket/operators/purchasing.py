"""Costs and purchases per item: sales at the last known cost, and what to buy next week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmarket.functions.flags import txn_type
from greenmarket.functions.numeric import exact_sum, ratio, scaled, unit_sum
from greenmarket.operators.facts import dated_costs, valid_lines

SALE_COLUMNS = ("sale_date", "sale_time", "item_code", "quantity_sold_kg", "unit_price_rmb_kg")


def dated_sales(sales: DataFrame) -> DataFrame:
    """Valid lines of type sale with a parsed date, one row per line."""
    lines = valid_lines(sales).where(txn_type("sale_or_return") == "sale")
    return lines.select(F.col("sale_date").try_cast("date").alias("sale_date"), *SALE_COLUMNS[1:])


def sales_with_last_known_cost(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Every sale with the mean of its item's quotes on the latest day that has any, up to the sale's day.

    The latest quote is found once per item and trading day, so the ordered
    window holds at most a calendar's days of an item, however many lines it
    sells; the lines then join on (item, day).
    """
    lines = dated_sales(sales)
    quotes = (dated_costs(costs).where("cost_item is not null and wholesale_price_rmb_kg is not null")
              .groupBy("cost_item", "cost_date").agg(unit_sum("wholesale_price_rmb_kg").alias("s_cost"), F.count("*").alias("quotes")))
    quote = F.struct("cost_date", "s_cost", "quotes")
    sold = lines.where("item_code is not null").select("item_code", "sale_date").distinct()
    events = (sold.select("item_code", F.col("sale_date").alias("day"), F.lit(True).alias("sold"))
              .join(quotes.select(F.col("cost_item").alias("item_code"), F.col("cost_date").alias("day"), quote.alias("quote")),
                    ["item_code", "day"], "full"))
    so_far = Window.partitionBy("item_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (events.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).where("sold and quote is not null")
             .select("item_code", F.col("day").alias("sale_date"), "quote.*"))
    whole = "decimal(20,0)"
    above_cost = scaled("unit_price_rmb_kg").cast(whole) * F.col("quotes") - F.col("s_cost")
    profit = scaled("quantity_sold_kg").cast(whole) * above_cost.cast(whole)
    return lines.join(known, ["item_code", "sale_date"], "left").select(
        *SALE_COLUMNS, "cost_date",
        (F.col("s_cost").cast("double") / (F.col("quotes") * F.lit(1e6))).alias("wholesale_price_rmb_kg"),
        F.date_diff("sale_date", "cost_date").alias("cost_age_days"),
        ratio(profit, F.col("quotes") * F.lit(10**12), 4).alias("gross_profit_rmb"))


def replenishment_plan(sales: DataFrame, loss_rates: DataFrame, start: str = "2023-07-01", weeks: int = 4) -> DataFrame:
    """Kilograms to buy per item for each of the seven days from ``start`` on.

    A day's expected demand is the mean of the same weekday in the ``weeks``
    weeks before ``start``, days without sales included.  The purchase is
    what leaves that much after the item's highest loss rate; it is NULL where
    everything is lost.
    """
    first = F.lit(start).cast("date")
    ahead = F.date_diff(F.col("sale_date"), first)
    recent = dated_sales(sales).where(F.col("item_code").isNotNull() & (ahead < 0) & (ahead >= -7 * weeks))
    sold = [F.coalesce(exact_sum(F.when(F.pmod(ahead, F.lit(7)) == d, F.col("quantity_sold_kg"))).cast("double"), F.lit(0.0)) for d in range(7)]
    items = recent.groupBy("item_code").agg(F.array(*sold).alias("sold"))
    rates = loss_rates.groupBy("item_code").agg(F.max("loss_rate_pct").alias("loss_rate_pct"))
    days = items.join(rates, "item_code", "left").select(
        "item_code", F.coalesce("loss_rate_pct", F.lit(0.0)).alias("loss_rate_pct"), F.posexplode("sold").alias("day", "kg"))
    expected = F.col("kg") / weeks
    return days.select(
        "item_code", F.date_add(first, F.col("day")).alias("plan_date"), expected.alias("expected_kg"), "loss_rate_pct",
        F.when(F.col("loss_rate_pct") < 100, expected / (1 - F.col("loss_rate_pct") / 100)).alias("purchase_kg"))
