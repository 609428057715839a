"""Retail reports on a few sales each, with results worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date as D

import pytest

from greenmarket.operators import insights, margins, pareto, returns
from greenmarket.operators.dimensions import dim_product
from greenmarket.operators.facts import fact_sales
from greenmarket.sources import raw
from tests.retail_rows import frames

PRODUCTS = [(1, "Kale", 1, "Leaves"), (2, "Enoki", 2, "Mushrooms"), (3, "Napa", 1, "Leaves"), (4, "Chard", 1, "Leaves")]


@pytest.fixture(scope="module")
def built(spark):
    """The fact, products and costs of sales given as (day, item, kilograms, price[, type, discount])."""
    def build(*sales, costs=()):
        lines = [(s[0], "10:00:00", *s[1:4], *(s[4:] or ("sale", "No"))) for s in sales]
        f = frames(spark, sales=lines, products=PRODUCTS, costs=list(costs), loss=[])
        products = dim_product(raw.load_products(f["raw_products"]), raw.load_loss_rates(f["raw_loss_rates"]))
        quotes = raw.load_wholesale_prices(f["raw_wholesale_prices"])
        return fact_sales(raw.load_sales(f["raw_sales"]), quotes, products), products, quotes
    return build


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_items_change_classes_between_fiscal_years(built):
    fact, products, _ = built(
        ("2020-07-01", 1, 60.0, 1.0), ("2020-12-31", 2, 30.0, 1.0), ("2021-06-30", 3, 10.0, 1.0),
        ("2021-07-01", 2, 60.0, 1.0), ("2022-01-01", 1, 30.0, 1.0), ("2022-06-30", 4, 10.0, 1.0),
        ("2020-06-30", 4, 900.0, 1.0), ("2021-01-01", 4, 900.0, 1.0, "return", "No"))
    first, second, third = "2020-2021", "2021-2022", "2022-2023"
    assert rows(pareto.abc_fiscal_year_migration(fact, products), "fiscal_year_from", "class_from") == [
        (first, second, "A", "B", 1), (first, second, "B", "A", 1), (first, second, "C", "N", 1), (first, second, "N", "C", 1),
        (second, third, "A", "N", 1), (second, third, "B", "N", 1), (second, third, "C", "N", 1)]


def test_equal_revenues_rank_by_item_code(built):
    fact, products, _ = built(("2021-01-01", 4, 5.0, 2.0), ("2021-01-01", 3, 10.0, 1.0), ("2021-01-01", 1, 1.0, 1.0), ("2021-01-01", 2, 1.0, 1.0))
    top = pareto.top_items_per_category(pareto.product_revenue(fact, products), top=2)
    assert rows(top, "category_name", "item_rank") == [
        ("Leaves", 1, 3, "Napa", 10.0), ("Leaves", 2, 4, "Chard", 10.0), ("Mushrooms", 1, 2, "Enoki", 1.0)]


def test_returns_are_netted_against_sales(built):
    fact, _, _ = built(("2021-01-01", 1, 5.0, 2.0), ("2021-01-31", 9, 1.0, 2.0), ("2021-01-05", 1, 1.5, 2.0, "return", "No"),
                       ("2021-01-05", 1, -8.0, 2.0, "return", "No"), ("2021-02-01", 1, 1.0, 2.0, "return", "No"))
    assert rows(returns.net_returns_summary(fact), "month") == [(D(2021, 1, 1), 3, 1, 33.33, 4.5, 9.0), (D(2021, 2, 1), 1, 1, 100.0, -1.0, -2.0)]


def test_cost_level_counts_every_quote_of_known_items(built):
    _, products, costs = built(costs=[
        ("2021-01-01", 1, 1.0), ("2021-01-01", 1, 1.0), ("2021-01-31", 1, 0.0), ("2021-01-02", 3, 2.5), ("2021-02-01", 3, 4.0),
        ("2021/01/05", 1, 90.0), ("2021-01-05", 1, None), ("2021-01-05", 9, 90.0), (None, 1, 90.0)])
    assert rows(margins.wholesale_cost_trend(costs, products), "month_start") == [
        (D(2021, 1, 1), "Leaves", 4, 2, 1.125), (D(2021, 2, 1), "Leaves", 1, 1, 4.0)]


def test_uplift_compares_kilograms_per_line(built):
    fact, products, _ = built(("2021-01-01", 1, 2.0, 1.0, "sale", "Yes"), ("2021-01-02", 3, 4.0, 1.0, "sale", "Yes"), ("2021-01-03", 1, 2.0, 1.0),
                              ("2021-01-03", 2, 5.0, 1.0), ("2021-01-03", 1, 50.0, 1.0, "return", "Yes"))
    assert rows(insights.discount_uplift_by_category(fact, products), "category_name") == [
        (D(2021, 1, 1), "Leaves", 2, 1, 3.0, 2.0, 50.0), (D(2021, 1, 1), "Mushrooms", 0, 1, None, 5.0, None)]
