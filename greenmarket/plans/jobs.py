"""Whole jobs that write tables: loads, the warehouse build, views and refreshes.

Each job writes through a :class:`~greenmarket.sources.warehouse.Warehouse`
and replaces what it writes, so running it again, or again after a failure
half way, leaves the same tables.  Returned DataFrames read the written
tables, which also cuts the lineage of everything computed before.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmarket.operators import history, margins, ordering, pareto, quality, reports, summary
from greenmarket.operators.dimensions import CALENDAR_END, CALENDAR_START, dim_date, dim_product
from greenmarket.operators.facts import CARRIED_COLUMNS, FACT_COLUMNS, complete_fact, fact_sales
from greenmarket.plans.views import REPORTING_VIEWS
from greenmarket.sources import landing, raw
from greenmarket.sources.exports import write_in_order
from greenmarket.sources.schemas import RAW_SCHEMAS
from greenmarket.sources.warehouse import Warehouse

RAW_TABLES = ("raw_products", "raw_sales", "raw_wholesale_prices", "raw_loss_rates")
# The time comes last so that one item's day can span several tasks.
FACT_ORDER = ("sale_date", "item_code", "sale_time")


def load_raw_table(warehouse: Warehouse, name: str, source: DataFrame) -> DataFrame:
    """Validate one raw input and write ``raw.<name>`` and ``raw.<name>_quarantine``.

    Both outputs are narrow transformations of the same scan; no shuffle.
    """
    load, quarantine = raw.LOADERS[name]
    warehouse.write(quarantine(source), "raw", f"{name}_quarantine")
    return warehouse.write(load(source), "raw", name)


def build_dim_product(warehouse: Warehouse, products: DataFrame, loss_rates: DataFrame) -> DataFrame:
    return warehouse.write(dim_product(products, loss_rates), "analytics", "dim_product")


def build_dim_date(warehouse: Warehouse, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    return warehouse.write(dim_date(warehouse.spark, start, end), "analytics", "dim_date")


def build_fact_sales(warehouse: Warehouse, sales: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Write the fact ordered by (sale_date, item_code, sale_time) for date-range reads.

    Range partitioning and sorting before the write make each Parquet file
    and row group cover a narrow slice of dates, so a date filter skips most
    of the table through min/max statistics.
    """
    return warehouse.write(fact_sales(sales, costs, products).select(*CARRIED_COLUMNS), "analytics", "fact_sales", sort_by=FACT_ORDER,
                           finish=complete_fact)


def build_star_schema(warehouse: Warehouse, sources: dict[str, DataFrame], start: str = CALENDAR_START,
                      end: str = CALENDAR_END) -> DataFrame:
    """From the four raw inputs to the stored raw tables, dimensions and fact.

    Returns layer, table_name and rows of each of the seven tables, and the
    rows that its load rejected (null in the analytics layer).  The counts are
    taken while the tables are written.  Every step replaces its tables, so a
    rerun leaves the same ones.
    """
    loaded = {name: load_raw_table(warehouse, name, sources[name]) for name in RAW_TABLES}
    dim = build_dim_product(warehouse, loaded["raw_products"], loaded["raw_loss_rates"])
    build_dim_date(warehouse, start, end)
    build_fact_sales(warehouse, loaded["raw_sales"], loaded["raw_wholesale_prices"], dim)
    counts = [("raw", n, warehouse.rows("raw", n), warehouse.rows("raw", f"{n}_quarantine")) for n in RAW_TABLES]
    counts += [("analytics", n, warehouse.rows("analytics", n), None) for n in ("dim_product", "dim_date", "fact_sales")]
    return warehouse.spark.createDataFrame(counts, "layer string, table_name string, rows bigint, rejected bigint")


def build_warehouse(warehouse: Warehouse, folder: str, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> DataFrame:
    """The star schema and the reporting views from ``<folder>/<name>.parquet``; one row count per table."""
    sources = {name: raw.read_raw(warehouse.spark, folder, name) for name in RAW_TABLES}
    counts = build_star_schema(warehouse, sources, start, end).drop("rejected")
    publish_reporting_views(warehouse)
    return counts


def build_warehouse_from_csv(warehouse: Warehouse, folder: str, start: str = CALENDAR_START,
                             end: str = CALENDAR_END) -> DataFrame:
    """The same build from landing files ``<folder>/<name>/*.csv``, with the rejected rows of each load.

    A malformed line in any input fails the build before that input's table
    is replaced.
    """
    sources = {name: landing.scan_csv(warehouse.spark, f"{folder}/{name}", RAW_SCHEMAS[name]) for name in RAW_TABLES}
    counts = build_star_schema(warehouse, sources, start, end)
    publish_reporting_views(warehouse)
    return counts


def publish_reporting_views(warehouse: Warehouse) -> None:
    """Store the five reporting views in the reporting layer.

    The catalog keeps their SQL, so any session can query them, and they follow
    every rebuild of the tables without being defined again.  This session also
    gets them without the layer's name.
    """
    sql = warehouse.spark.sql
    sql("CREATE DATABASE IF NOT EXISTS reporting")
    for name, text in REPORTING_VIEWS.items():
        sql(f"CREATE OR REPLACE VIEW reporting.{name} AS {text}")
        sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM reporting.{name}")


def view_row_counts(spark: SparkSession) -> DataFrame:
    """View_name and rows of each reporting view."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS rows FROM reporting.{v}" for v in REPORTING_VIEWS))


def refresh_fact_partitions(warehouse: Warehouse, batch: DataFrame, batch_id: str, costs: DataFrame,
                            products: DataFrame, name: str = "fact_sales_by_month") -> DataFrame:
    """Apply one batch of loaded sales lines to a fact stored by sale month.

    The fact is partitioned by ``load_batch`` and ``sale_month``.  A batch
    replaces all that its earlier version wrote, also in months it no longer
    has lines for, and touches no other batch.  So applying a batch again
    leaves the same rows.  Lines are dealt out by month, and large months are
    split, so a month gets few files.
    """
    lines = fact_sales(batch, costs, products).select(*CARRIED_COLUMNS, F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
    table = warehouse.path("analytics", name)
    folder = f"{table}/load_batch={quote(batch_id, safe='')}"
    complete_fact(lines.hint("rebalance", F.col("sale_month"))).write.mode("overwrite").partitionBy("sale_month").parquet(folder)
    warehouse.register("analytics", name, table, partitioned=True)
    return warehouse.table("analytics", name)


def stored_fact(warehouse: Warehouse, name: str = "fact_sales_by_month") -> DataFrame:
    """The month-partitioned fact with the fact's own columns."""
    return warehouse.table("analytics", name).select(*FACT_COLUMNS)


def update_sales_summary(warehouse: Warehouse, delivery: str, sales: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Bring the stored sums per item and day up to date with one delivery of loaded sales lines.

    Each delivery has its own partition.  A corrected delivery takes the place
    of its earlier version, also on days that it no longer has sales for, and
    a delivery that fails half way changes nothing.  Returns the summary, which
    holds an item's day once for each delivery with sales on it; the reports
    add these up.
    """
    return warehouse.replace_partition(summary.item_day_sums(fact_sales(sales, costs, products)), "analytics", "sales_by_item_day",
                                       "delivery", delivery)


def release_fact(warehouse: Warehouse, fact: DataFrame, name: str = "fact_sales") -> tuple[str, int]:
    """Write a new version of the stored fact and make it live unless sales are missing from it.

    Returns ``published`` or ``rejected``, and the number of sale months that
    have fewer rows than in the live table.  A rejected version stays on disk
    for inspection, and readers keep seeing the live one.
    """
    version = warehouse.stage(fact.select(*CARRIED_COLUMNS), "analytics", name, sort_by=FACT_ORDER, finish=complete_fact)
    short = 0
    if warehouse.exists("analytics", name):
        new = quality.rows_per_month(warehouse.spark.read.parquet(version.path))
        live = quality.rows_per_month(warehouse.table("analytics", name))
        short = quality.months_short(live, new).count()
    if not short:
        warehouse.publish("analytics", name, version)
    return ("rejected" if short else "published"), short


def update_product_history(warehouse: Warehouse, products: DataFrame, day: date, name: str = "product_history") -> DataFrame:
    """Bring the stored catalog history up to date with the loaded catalog that applies from ``day`` on.

    Applying a catalog again changes nothing, whether or not later ones have
    been applied since.  The latest catalog can be corrected by applying it
    anew; a different catalog for an earlier day is an error.
    """
    catalog = history.catalog_rows(products)
    if warehouse.exists("analytics", name):
        stored = warehouse.table("analytics", name)
        if history.changed_after(stored, day):
            if not history.lists(stored, catalog, day):
                raise ValueError(f"{name} already holds catalogs later than {day}")
            return stored
    else:
        stored = warehouse.spark.createDataFrame([], history.HISTORY_SCHEMA)
    return warehouse.write(history.with_catalog(stored, catalog, day), "analytics", name)


def export_reports(fact: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Write eight reports to ``<path>/<report>`` as CSV files in their readers' order.

    Returns report, position, period and label of every line written.
    """
    abc = pareto.abc_classification(pareto.product_revenue(fact, products))
    chosen = {
        "monthly_revenue": reports.monthly_revenue(fact),
        "revenue_by_category": reports.revenue_by_category(fact, products),
        "sales_by_weekday": reports.sales_by_weekday(fact),
        "margin_trend": margins.margin_trend(fact, products),
        "price_spread": margins.price_spread(fact),
        "abc_summary": pareto.abc_summary(abc),
        "abc_by_category": pareto.abc_by_category(abc),
        "products_per_category": quality.products_per_category(products),
    }
    lines = []
    for name, report in chosen.items():
        written = write_in_order(report, f"{path.rstrip('/')}/{name}", ordering.display_order(name))
        period, label = (next((c for c in names if c in report.columns), None)
                         for names in (("month", "month_start"), ("category_name", "day_name", "abc_class")))
        lines.append(written.select(F.lit(name).alias("report"), "position",
                                    (F.col(period) if period else F.lit(None)).cast("date").alias("period"),
                                    (F.col(label) if label else F.lit(None)).cast("string").alias("label")))
    return reduce(DataFrame.unionByName, lines)


def ad_hoc_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL over the registered tables and views; column names come back lower-cased."""
    df = spark.sql(text)
    return df.toDF(*[c.lower() for c in df.columns])
