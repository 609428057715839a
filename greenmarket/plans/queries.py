"""One function per named query: ``(spark, folder) -> DataFrame``.

``folder`` holds the four raw inputs as ``<name>.parquet``.  Each function
builds the star schema lazily from them (see :class:`RetailInputs`) and
returns the query's result without computing it, except for the jobs that
must write tables or fit a model before they can answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmarket.operators import (availability, backtests, baskets, coverage, insights, margins, pareto, purchasing, quality, reports,
                                   returns, segmentation)
from greenmarket.plans import jobs
from greenmarket.plans.inputs import RetailInputs
from greenmarket.sources import raw
from greenmarket.sources.warehouse import Warehouse, scratch_folder

# --- loads and validation ------------------------------------------------------


def load_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_raw_table(Warehouse(spark), "raw_products", raw.read_raw(spark, folder, "raw_products"))


def load_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_raw_table(Warehouse(spark), "raw_sales", raw.read_raw(spark, folder, "raw_sales"))


def load_raw_wholesale_prices(spark: SparkSession, folder: str) -> DataFrame:
    name = "raw_wholesale_prices"
    return jobs.load_raw_table(Warehouse(spark), name, raw.read_raw(spark, folder, name))


def load_raw_loss_rates(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_raw_table(Warehouse(spark), "raw_loss_rates", raw.read_raw(spark, folder, "raw_loss_rates"))


def sales_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    jobs.load_raw_table(wh, "raw_sales", raw.read_raw(spark, folder, "raw_sales"))
    return wh.table("raw", "raw_sales_quarantine")


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return quality.raw_row_counts({"raw_products": i.products, "raw_sales": i.sales,
                                   "raw_wholesale_prices": i.costs, "raw_loss_rates": i.loss_rates})


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return quality.raw_null_profile({n: i.raw(n) for n in jobs.RAW_TABLES})


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sales_lines(RetailInputs(spark, folder).raw("raw_sales"))


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return quality.key_integrity_report(i.products, i.sales, i.costs, i.loss_rates, i.fact)


# --- star schema -------------------------------------------------------------


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return jobs.build_dim_product(Warehouse(spark), i.products, i.loss_rates)


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return jobs.build_fact_sales(Warehouse(spark), i.sales, i.costs, i.dim_product)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_warehouse(Warehouse(spark), folder)


def publish_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    jobs.build_warehouse(wh, folder)
    return jobs.view_row_counts(spark)


def calendar_day_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.calendar_day_count(RetailInputs(spark, folder).dim_date)


def days_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return quality.days_per_fiscal_year(RetailInputs(spark, folder).dim_date)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact once, then write eight reports from it in their readers' order."""
    i, wh = RetailInputs(spark, folder), Warehouse(spark)
    products = jobs.build_dim_product(wh, i.products, i.loss_rates)
    fact = jobs.build_fact_sales(wh, i.sales, i.costs, products)
    return jobs.export_reports(fact, products, scratch_folder(spark, "reports"))


def product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_counts(RetailInputs(spark, folder).dim_product)


def products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.products_per_category(RetailInputs(spark, folder).dim_product)


def fact_extent(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_extent(RetailInputs(spark, folder).fact)


def revenue_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revenue_sanity(RetailInputs(spark, folder).fact)


# --- sales reports -------------------------------------------------------------


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_kpis(RetailInputs(spark, folder).fact)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(RetailInputs(spark, folder).fact)


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_volume(RetailInputs(spark, folder).fact)


def same_month_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_month_yoy_growth(RetailInputs(spark, folder).fact)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return reports.revenue_by_category(i.fact, i.dim_product)


def category_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return reports.category_price_profile(i.fact, i.dim_product)


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return reports.category_monthly_growth(i.fact, i.dim_product)


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return reports.category_share_by_month(i.fact, i.dim_product)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_weekday(RetailInputs(spark, folder).fact)


def weekday_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_counts(RetailInputs(spark, folder).fact)


def weekday_hour_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_pivot(spark, reports.weekday_hour_counts(RetailInputs(spark, folder).fact))


def busiest_hours_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_hours_per_weekday(reports.weekday_hour_counts(RetailInputs(spark, folder).fact))


# --- margins and costs -----------------------------------------------------------


def margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return margins.margin_trend(i.fact, i.dim_product)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return margins.margin_by_category(i.fact, i.dim_product)


def price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return margins.price_spread(RetailInputs(spark, folder).fact)


def price_spread_by_category(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return margins.price_spread_by_category(i.fact, i.dim_product)


def loss_adjusted_pnl(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return margins.loss_adjusted_pnl(i.fact, i.dim_product)


def below_cost_sales_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return margins.below_cost_sales_by_item(RetailInputs(spark, folder).fact)


def wholesale_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return margins.wholesale_cost_trend(i.costs, i.dim_product)


def cost_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return margins.cost_coverage_by_month(RetailInputs(spark, folder).fact)


# --- returns and discounts -------------------------------------------------------


def net_returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    return returns.net_returns_summary(RetailInputs(spark, folder).fact)


def returns_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return returns.returns_by_item(RetailInputs(spark, folder).fact)


def discount_rate_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return returns.discount_rate_by_month_category(i.fact, i.dim_product)


# --- products and ABC ------------------------------------------------------------


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return pareto.product_revenue(i.fact, i.dim_product)


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.abc_classification(product_revenue(spark, folder))


def abc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.abc_summary(abc_classification(spark, folder))


def abc_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.abc_by_category(abc_classification(spark, folder))


def abc_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.abc_revenue_mix(abc_classification(spark, folder))


def abc_within_category(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.abc_within_category(product_revenue(spark, folder))


def abc_fiscal_year_migration(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return pareto.abc_fiscal_year_migration(i.fact, i.dim_product)


def top_items_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.top_items_per_category(product_revenue(spark, folder))


def delisting_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return pareto.delisting_candidates(product_features(spark, folder))


# --- demand ----------------------------------------------------------------------


# --- further analyses -------------------------------------------------------------


def shrinkage_cost_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return insights.shrinkage_cost_by_item(RetailInputs(spark, folder).fact)


def discount_uplift_by_category(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return insights.discount_uplift_by_category(i.fact, i.dim_product)


def category_margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return insights.category_margin_bridge(i.fact, i.dim_product)


def item_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return insights.item_price_elasticity(RetailInputs(spark, folder).fact)


# --- approximate summaries -------------------------------------------------------


# --- segmentation ------------------------------------------------------------------


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return segmentation.product_features(i.fact, i.dim_product)


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    z = segmentation.standardized_features(product_features(spark, folder))
    return z.select(*segmentation.KEYS, *[f"z_{c}" for c in segmentation.FEATURES])


def _segments(spark: SparkSession, folder: str) -> segmentation.Clustering:
    return segmentation.product_clusters(product_features(spark, folder))


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _segments(spark, folder).products.select(*segmentation.KEYS, "cluster", "cluster_label")


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.cluster_summary(_segments(spark, folder).products)


def product_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """The whole segmentation job; the chosen run and every start's cost are recorded in a table."""
    result = _segments(spark, folder)
    runs = spark.createDataFrame([(s, c, s == result.seed) for s, c in result.runs],
                                 "seed int, wcss double, chosen boolean")
    Warehouse(spark).write(runs, "reporting", "segmentation_runs")
    return result.products.select(*segmentation.KEYS, *segmentation.FEATURES, "cluster_label").withColumn(
        "active_days", F.col("active_days").cast("bigint"))


def ad_hoc_sql(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    """Build the warehouse from ``folder`` and run ``text`` (by default, monthly revenue by view)."""
    jobs.build_warehouse(Warehouse(spark), folder)
    return jobs.ad_hoc_sql(spark, text or "SELECT * FROM vw_monthly_revenue")


# --- baskets, purchases and coverage -------------------------------------------


def basket_size_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_size_by_weekday(RetailInputs(spark, folder).receipt_lines)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.items_bought_together(RetailInputs(spark, folder).receipt_lines)


def sales_with_last_known_cost(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return purchasing.sales_with_last_known_cost(i.sales, i.costs)


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return purchasing.replenishment_plan(i.sales, i.loss_rates)


def item_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtests.item_forecast_backtest(RetailInputs(spark, folder).sales)


def sales_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return coverage.sales_line_reconciliation(i.raw("raw_sales"), i.products, i.fact)


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return coverage.calendar_coverage(i.fact, i.dim_date)


def probable_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    return availability.probable_stockouts(RetailInputs(spark, folder).sales)


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    i = RetailInputs(spark, folder)
    return availability.category_price_index(i.fact, i.dim_product)
