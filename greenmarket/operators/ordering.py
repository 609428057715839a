"""Display orders of the reports.

Reports are unordered DataFrames; these helpers give them the order in
which the reports are read: ascending keys with NULL last, or a measure
descending with NULL first and the keys breaking ties.  A sort is a
range shuffle, so apply it last, on the small report, never inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ascending display keys of each report.
REPORT_KEYS = {
    "dim_product": ("category_code", "item_name"),
    "monthly_revenue": ("month",),
    "monthly_volume": ("month",),
    "price_spread": ("month_start",),
    "sales_by_weekday": ("day_num",),
    "margin_trend": ("month_start", "category_name"),
    "abc_summary": ("abc_class",),
    "abc_revenue_mix": ("abc_class",),
    "abc_by_category": ("category_name",),
    "weekday_hour_counts": ("day_num", "sale_hour"),
    "days_per_fiscal_year": ("fiscal_year",),
}

# Reports read largest first, with the measure that orders them.
REPORT_MEASURES = {
    "revenue_by_category": ("revenue_total", ("category_name", "category_slug")),
    "category_price_profile": ("revenue", ("category_name",)),
    "products_per_category": ("products", ("category_name",)),
    "abc_classification": ("total_revenue", ("revenue_rank",)),
}


def by_keys(*keys: str) -> list[Column]:
    """Ascending order with NULL last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def by_measure(measure: str, *keys: str) -> list[Column]:
    """Descending ``measure`` with NULL first; ``keys`` ascending break ties."""
    return [F.col(measure).desc_nulls_first(), *by_keys(*keys)]


def display_order(name: str) -> list[Column]:
    """The order in which a report is read, by its name."""
    if name in REPORT_KEYS:
        return by_keys(*REPORT_KEYS[name])
    measure, keys = REPORT_MEASURES[name]
    return by_measure(measure, *keys)


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*by_keys(*keys))


def sort_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    return df.orderBy(*by_measure(measure, *keys))


def in_display_order(name: str, df: DataFrame) -> DataFrame:
    """A report in the order it is read; one without such an order stays as it is."""
    return df.orderBy(*display_order(name)) if name in REPORT_KEYS or name in REPORT_MEASURES else df
