"""The star schema of one folder of raw inputs, built lazily.

``RetailInputs(spark, folder)`` reads the four raw tables stored as
``<folder>/<name>.parquet``, applies the validated loads and exposes the
product dimension, the calendar and the sales fact as lazy DataFrames.
Nothing is computed until a report is evaluated, so Catalyst prunes the
columns a report does not need down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from greenmarket.operators.dimensions import CALENDAR_END, CALENDAR_START, dim_date, dim_product
from greenmarket.operators.facts import fact_sales
from greenmarket.sources import raw


class RetailInputs:
    def __init__(self, spark: SparkSession, folder: str,
                 calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)):
        self.spark = spark
        self.folder = folder
        self.calendar = calendar

    def raw(self, name: str) -> DataFrame:
        return raw.read_raw(self.spark, self.folder, name)

    @cached_property
    def products(self) -> DataFrame:
        return raw.load_products(self.raw("raw_products"))

    @cached_property
    def sales(self) -> DataFrame:
        return raw.load_sales(self.raw("raw_sales"))

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return raw.load_receipt_lines(self.raw("raw_receipt_lines"))

    @cached_property
    def costs(self) -> DataFrame:
        return raw.load_wholesale_prices(self.raw("raw_wholesale_prices"))

    @cached_property
    def loss_rates(self) -> DataFrame:
        return raw.load_loss_rates(self.raw("raw_loss_rates"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.products, self.loss_rates)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.sales, self.costs, self.dim_product)
