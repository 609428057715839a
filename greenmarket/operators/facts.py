"""The sales fact: one row per valid sales line, enriched.

Lines need a date and a positive quantity and price; returns with a negative
quantity therefore never reach the fact.  Each kept line is joined to the
wholesale cost quoted for the same item on the same day (text equality of
the dates) and to the product's retention factor.  Both joins are left
joins: a line without a cost or an unknown item survives with NULLs, and a
repeated lookup key multiplies the line, exactly as a relational join does.

All money and weight arithmetic is exact (see ``functions.numeric``); the
stored columns are doubles rounded half away from zero.  A line with an
infinite quantity, price or cost is kept, and what follows from that value is
infinite or NaN.

Most lines have prices and weights of at most three decimals.  Their amounts are
worked out in whole thousandths, which doubles hold exactly; decimals, which
cost many times as much, are left to the others.  Both ways give the same figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.calendar import date_key, month_start
from greenmarket.functions.flags import has_discount, txn_sign, txn_type
from greenmarket.functions.numeric import FACTOR, MEASURE, any_infinite, half_away, in_units, rounded
from greenmarket.sources.raw import valid_date_text

FACT_COLUMNS = (
    "sale_date", "sale_time", "sale_hour", "item_code", "quantity_sold_kg", "unit_price_rmb_kg",
    "gross_revenue_rmb", "txn_type", "txn_sign", "has_discount", "date_key",
    "wholesale_price_rmb_kg", "margin_per_kg", "margin_pct", "effective_qty_kg", "net_revenue_rmb",
)

# The columns from which the others follow.
CARRIED_COLUMNS = (
    "sale_date", "sale_time", "item_code", "quantity_sold_kg", "unit_price_rmb_kg", "txn_type", "has_discount",
    "wholesale_price_rmb_kg", "effective_qty_kg", "net_revenue_rmb",
)


# Amounts below this many 10^-4 units are safe to round as doubles.
_PLAIN = 5e6

# Parts to which a stream deals the lines of one item.
STREAM_PARTS = 16


def valid_lines(sales: DataFrame) -> DataFrame:
    """Lines with a date, a positive quantity and a positive price."""
    return sales.where(F.col("sale_date").isNotNull()
                       & (F.col("quantity_sold_kg") > 0)
                       & (F.col("unit_price_rmb_kg") > 0))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parsed date and transaction flags of validated lines.

    The date is parsed with ``try_cast``, Spark's fast
    date parser: checked text always parses, and filters that Catalyst
    infers across the cost join onto the raw quote dates cannot fail on
    their other formats.
    """
    return lines.select(
        F.col("sale_date").try_cast("date").alias("sale_date"),
        "sale_time",
        "item_code", "quantity_sold_kg", "unit_price_rmb_kg",
        txn_type("sale_or_return").alias("txn_type"),
        has_discount("discount_yn").alias("has_discount"),
    )


def dated_costs(costs: DataFrame) -> DataFrame:
    """Cost quotes whose date text reads yyyy-MM-dd, keyed by the parsed date.

    A sale's date text was checked to read yyyy-MM-dd, so "the quote's text
    equals the sale's text" is the same as "the quote's text has that form
    and names the same day".  Joining on (item, date) compares two numbers
    instead of a string per line; quotes in any other form match nothing,
    exactly as with the text comparison.
    """
    d = F.col("price_date")
    return (costs.where(valid_date_text(d))
            .select(F.col("item_code").alias("cost_item"), d.try_cast("date").alias("cost_date"),
                    "wholesale_price_rmb_kg"))


def gross_revenue(qty: Column, price: Column) -> Column:
    """Quantity times price, rounded to four places (unsigned: returns stay positive)."""
    amount = in_units(qty, 3) * in_units(price, 3) / F.lit(1e2)
    return F.coalesce(
        F.when(F.abs(amount) < _PLAIN, half_away(amount) / F.lit(1e4)),
        F.when(any_infinite(qty, price), qty * price).otherwise(rounded(qty.cast(MEASURE) * price.cast(MEASURE), 4)))


def line_margin(price: Column, cost: Column) -> dict[str, Column]:
    """Margin per kilogram (the whole price when there is no cost) and markup over cost.

    The markup is NULL when the cost is missing or 0.
    """
    infinite, known = any_infinite(price, cost), F.coalesce(cost, F.lit(0.0))
    p, c = price.cast(MEASURE), known.cast(MEASURE)
    over = in_units(price, 3) - in_units(known, 3)
    markup = over * F.lit(1e4) / in_units(known, 3)
    return {
        "margin_per_kg": F.coalesce(
            over / F.lit(1e3),
            F.when(infinite, price - known).otherwise(rounded(p - c, 4))),
        "margin_pct": F.when(cost > 0, F.coalesce(
            F.when(F.abs(markup) < _PLAIN, half_away(markup) / F.lit(1e2)),
            F.when(infinite, (price - cost) / cost * 100).when(c > 0, rounded((p - c) / c * 100, 2)))),
    }


def loss_adjustment(qty: Column, retention: Column, price: Column) -> dict[str, Column]:
    """Quantity and revenue after shrinkage; an item without a retention factor keeps all of it.

    Net revenue uses the unrounded effective quantity, so it is rounded once.
    """
    share = F.coalesce(retention, F.lit(1.0))
    q, k, p = qty.cast(MEASURE), share.cast(FACTOR), price.cast(MEASURE)
    infinite, kept = any_infinite(qty, retention, price), qty * share
    units = in_units(qty, 3) * in_units(share, 6)
    weight, amount = units / F.lit(1e5), units * in_units(price, 3) / F.lit(1e8)
    return {"effective_qty_kg": F.coalesce(
                F.when(F.abs(weight) < _PLAIN, half_away(weight) / F.lit(1e4)),
                F.when(any_infinite(qty, retention), kept).otherwise(rounded(q * k, 4))),
            "net_revenue_rmb": F.coalesce(
                F.when(F.abs(amount) < _PLAIN, half_away(amount) / F.lit(1e4)),
                F.when(infinite, kept * price).otherwise(rounded(q * k * p, 4)))}


def join_daily_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join of lines to the cost quoted for the same item on the same day.

    Repeated quotes multiply the line; a line without a quote keeps a NULL cost.
    """
    cost = dated_costs(costs)
    on = (lines["item_code"] == cost["cost_item"]) & (lines["sale_date"] == cost["cost_date"])
    return lines.join(cost, on, "left").drop("cost_item", "cost_date")


def join_retention(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of lines to the products' retention factors; unknown items survive.

    One item can hold a tenth of all lines.  Adaptive execution cuts its part
    of a batch join into several tasks.  It does not run for streams with
    totals, so a stream deals an item's lines by their day to
    ``STREAM_PARTS`` parts, and each part gets the factors of all products.
    """
    keep = products.select(F.col("item_code").alias("dim_item"), "retention_factor")
    on = lines["item_code"] == keep["dim_item"]
    if lines.isStreaming:
        keep = keep.withColumn("dim_part", F.explode(F.sequence(F.lit(0), F.lit(STREAM_PARTS - 1))))
        on = on & (F.pmod(F.xxhash64(lines["sale_date"]), F.lit(STREAM_PARTS)) == keep["dim_part"])
    return lines.join(keep, on, "left").drop("dim_item", "dim_part")


def fact_sales(sales: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Build the fact from loaded sales, loaded costs and the product dimension.

    Costs are joined last: they leave the lines dealt out by item and day, so
    reports that go on by item never find all lines of one item in one task.
    """
    joined = join_daily_cost(join_retention(parse_lines(valid_lines(sales)), products), costs)
    qty, price = F.col("quantity_sold_kg"), F.col("unit_price_rmb_kg")
    adjusted = loss_adjustment(qty, F.col("retention_factor"), price)
    return complete_fact(joined.select(
        *CARRIED_COLUMNS[:-2],
        adjusted["effective_qty_kg"].alias("effective_qty_kg"),
        adjusted["net_revenue_rmb"].alias("net_revenue_rmb"),
    ))


def complete_fact(rows: DataFrame) -> DataFrame:
    """The fact's columns, and any others, from rows that hold at least ``CARRIED_COLUMNS``.

    Writers that shuffle the fact carry only those columns and work out the
    rest afterwards, which halves what is moved.
    """
    qty, price = F.col("quantity_sold_kg"), F.col("unit_price_rmb_kg")
    others = [c for c in rows.columns if c not in FACT_COLUMNS]
    return rows.withColumns({
        "sale_hour": F.substring("sale_time", 1, 2).cast("int"),
        "gross_revenue_rmb": gross_revenue(qty, price),
        "txn_sign": txn_sign("txn_type"),
        "date_key": date_key("sale_date"),
        **line_margin(price, F.col("wholesale_price_rmb_kg")),
    }).select(*FACT_COLUMNS, *others)


def sales_only(fact: DataFrame, costed: bool = False) -> DataFrame:
    """Fact rows of sales (not returns); with ``costed``, only lines with a cost."""
    out = fact.where(F.col("txn_type") == "sale")
    if costed:
        out = out.where(F.col("wholesale_price_rmb_kg").isNotNull())
    return out


def with_month(fact: DataFrame, name: str = "month") -> DataFrame:
    return fact.withColumn(name, month_start("sale_date"))
