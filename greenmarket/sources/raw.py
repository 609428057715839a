"""Typed, validated loads of the raw inputs.

Each loader maps the text null tokens to NULL and tags every row with the
first check it fails.  Accepted rows are passed on unchanged; rejected rows
keep their original values and gain a ``reason`` so they can be reviewed and
reprocessed.  Both outputs are narrow transformations of one scan (no
shuffle), so a load scales with the number of input files.

Checks of a sales line, in order:

* ``bad_date``     sale_date is not a real calendar date written yyyy-MM-dd
* ``bad_time``     sale_time is not HH:mm:ss or HH:mm:ss.SSS (00-23, 00-59)
* ``nan_measure``  quantity or price is NaN (``NaN > 0`` is true in Spark and
                   would slip through the fact's filter)
* ``too_long``     a flag is longer than its declared width
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmarket.functions.flags import NULL_TOKENS, null_tokens
from greenmarket.sources.schemas import MAX_LENGTHS, RAW_SCHEMAS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?\z"

REJECT_REASONS = ("bad_date", "bad_time", "nan_measure", "too_long")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input stored as ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _too_long(table: str, cols: dict[str, Column]) -> Column:
    limits = MAX_LENGTHS[table]
    tests = [F.coalesce(F.length(cols[c]) > n, F.lit(False)) for c, n in limits.items() if c in cols]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def valid_date_text(c: Column) -> Column:
    """True when ``c`` is a real calendar date written yyyy-MM-dd."""
    return c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull()


def valid_time_text(c: Column) -> Column:
    """True when ``c`` reads HH:mm:ss or HH:mm:ss.SSS with hour 00-23 and minute, second 00-59."""
    return c.rlike(TIME_PATTERN)


# --- sales -----------------------------------------------------------------

_SALES_TEXT = ("sale_date", "sale_time", "sale_or_return", "discount_yn")


def _sales_mapped() -> dict[str, Column]:
    return {c: (null_tokens(c) if c in _SALES_TEXT else F.col(c))
            for c in ("sale_date", "sale_time", "item_code", "quantity_sold_kg", "unit_price_rmb_kg",
                      "sale_or_return", "discount_yn")}


def sales_reject_reason() -> Column:
    """The first failed check of a raw sales line, NULL when it passes.

    The checks read the raw text: a null token is never a date or a time
    and is shorter than any width limit, so testing the raw value and
    letting tokens through is the same as testing the mapped value, and it
    keeps every test a plain column read.
    """
    d, t = F.col("sale_date"), F.col("sale_time")
    date_missing = d.isNull() | d.isin(*NULL_TOKENS)
    time_missing = t.isNull() | t.isin(*NULL_TOKENS)
    return (
        F.when(~date_missing & ~valid_date_text(d), F.lit("bad_date"))
        .when(~time_missing & ~valid_time_text(t), F.lit("bad_time"))
        .when(_is_nan(F.col("quantity_sold_kg")) | _is_nan(F.col("unit_price_rmb_kg")), F.lit("nan_measure"))
        .when(_too_long("raw_sales", {c: F.col(c) for c in ("sale_or_return", "discount_yn")}), F.lit("too_long"))
    )


def load_sales(raw_sales: DataFrame) -> DataFrame:
    """Accepted sales lines, null tokens mapped, dates and times still text."""
    return (raw_sales
            .where(sales_reject_reason().isNull())
            .select(*[c.alias(n) for n, c in _sales_mapped().items()]))


def load_receipt_lines(raw_lines: DataFrame) -> DataFrame:
    """Accepted lines of numbered receipts, checked and mapped like sales lines."""
    return (raw_lines
            .where(sales_reject_reason().isNull())
            .select("receipt_id", *[c.alias(n) for n, c in _sales_mapped().items()]))


def sales_quarantine(raw_sales: DataFrame) -> DataFrame:
    """Rejected sales lines with their original values and a reason."""
    return (raw_sales
            .withColumn("reason", sales_reject_reason())
            .where(F.col("reason").isNotNull()))


# --- products --------------------------------------------------------------

def _products_reason() -> Column:
    cols = {"item_name": null_tokens("item_name"), "category_name": null_tokens("category_name")}
    return F.when(_too_long("raw_products", cols), F.lit("too_long"))


def load_products(raw_products: DataFrame) -> DataFrame:
    return (raw_products
            .where(_products_reason().isNull())
            .select("item_code", null_tokens("item_name").alias("item_name"), "category_code",
                    null_tokens("category_name").alias("category_name")))


def products_quarantine(raw_products: DataFrame) -> DataFrame:
    return raw_products.withColumn("reason", _products_reason()).where(F.col("reason").isNotNull())


# --- wholesale prices ------------------------------------------------------

def _costs_reason() -> Column:
    return (F.when(_too_long("raw_wholesale_prices", {"price_date": null_tokens("price_date")}), F.lit("too_long"))
            .when(_is_nan(F.col("wholesale_price_rmb_kg")), F.lit("nan_measure")))


def load_wholesale_prices(raw_costs: DataFrame) -> DataFrame:
    """Accepted cost quotes; price_date stays text and is matched as text."""
    return (raw_costs
            .where(_costs_reason().isNull())
            .select(null_tokens("price_date").alias("price_date"), "item_code", "wholesale_price_rmb_kg"))


def wholesale_prices_quarantine(raw_costs: DataFrame) -> DataFrame:
    return raw_costs.withColumn("reason", _costs_reason()).where(F.col("reason").isNotNull())


# --- loss rates ------------------------------------------------------------

def _loss_reason() -> Column:
    return (F.when(_too_long("raw_loss_rates", {"item_name": null_tokens("item_name")}), F.lit("too_long"))
            .when(_is_nan(F.col("loss_rate_pct")), F.lit("nan_measure")))


def load_loss_rates(raw_loss: DataFrame) -> DataFrame:
    """Accepted shrinkage rates; rates of 0, above 100 or negative are kept."""
    return (raw_loss
            .where(_loss_reason().isNull())
            .select("item_code", null_tokens("item_name").alias("item_name"), "loss_rate_pct"))


def loss_rates_quarantine(raw_loss: DataFrame) -> DataFrame:
    return raw_loss.withColumn("reason", _loss_reason()).where(F.col("reason").isNotNull())


LOADERS = {
    "raw_products": (load_products, products_quarantine),
    "raw_sales": (load_sales, sales_quarantine),
    "raw_wholesale_prices": (load_wholesale_prices, wholesale_prices_quarantine),
    "raw_loss_rates": (load_loss_rates, loss_rates_quarantine),
}
