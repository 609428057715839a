"""Stockouts and the price index: hand-worked cases, and a direct count over the sample tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from greenmarket.operators.availability import category_price_index, probable_stockouts
from greenmarket.plans.inputs import RetailInputs


def test_stockouts_equal_a_direct_count(spark, data_dir):
    sales = RetailInputs(spark, f"{data_dir}/sf0.001").sales
    lines = defaultdict(list)
    for r in sales.collect():
        if (r.sale_date and r.sale_time and r.item_code is not None and (r.quantity_sold_kg or 0) > 0 and (r.unit_price_rmb_kg or 0) > 0
                and (r.sale_or_return or "").strip(" ").lower() == "sale"):
            lines[r.item_code].append((r.sale_date, (r.sale_time + ".000")[:12], r.quantity_sold_kg))
    expected = {}
    for item, rows in lines.items():
        days = {d for d, _, _ in rows}
        for day in days:
            last = max(t for d, t, _ in rows if d == day)
            later = [kg for _, t, kg in rows if t > last]
            if len(later) / len(days) >= 1:
                expected[item, dt.date.fromisoformat(day)] = (last, sum(kg for d, _, kg in rows if d == day), len(later) / len(days), sum(later) / len(days))
    got = {(r.item_code, r.sale_date): tuple(r)[2:] for r in probable_stockouts(sales, 1).collect()}
    assert got.keys() == expected.keys() and got
    for key, (last, *figures) in expected.items():
        assert got[key][0] == last and got[key][1:] == pytest.approx(figures)


def test_price_index_by_hand(spark):
    day = lambda m: dt.date(2021, m, 3)
    # Item 1 doubles its price in March, item 2 is only sold in January and March, and item 3 has no category.
    rows = [(1, day(1), 2.0, 5.0), (2, day(1), 1.0, 4.0), (1, day(3), 1.0, 10.0), (2, day(3), 3.0, 4.0), (1, day(4), 9.0, 10.0), (3, day(4), 1.0, 1.0), (9, day(4), 1.0, 1.0)]
    fact = spark.createDataFrame([(*r, "sale") for r in rows], "item_code long, sale_date date, quantity_sold_kg double, unit_price_rmb_kg double, txn_type string")
    products = spark.createDataFrame([(1, "Cabbage"), (2, "Cabbage"), (3, None)], "item_code long, category_name string")
    got = {(r.category_name, r.month.month): (r.matched_items, r.price_index) for r in category_price_index(fact, products).collect()}
    march = 100 * ((24 / 14) * (22 / 17)) ** 0.5
    assert got == {("Cabbage", 1): (0, 100.0), ("Cabbage", 3): (2, pytest.approx(march)), ("Cabbage", 4): (1, pytest.approx(march)), (None, 4): (0, 100.0)}
