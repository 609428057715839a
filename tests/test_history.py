"""The catalog's history against versions worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date as D

import pytest

from greenmarket.operators.history import sales_by_version
from greenmarket.operators.purchasing import dated_sales
from greenmarket.plans.jobs import update_product_history
from greenmarket.sources import raw, schemas
from greenmarket.sources.warehouse import Warehouse
from tests.retail_rows import frames

KALE, MOVED, NAMELESS = (1, "Kale", 10, "Leaves"), (1, "Kale", 20, "Roots"), (None, None, None, "Roots")
DAYS = D(2021, 1, 1), D(2021, 2, 1), D(2021, 3, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rows_of(*expected):
    return sorted(expected, key=str)


@pytest.fixture()
def apply(spark, scratch):
    store = Warehouse(spark, scratch)
    return lambda day, *products: update_product_history(store, spark.createDataFrame(products, schemas.RAW_PRODUCTS), day)


def test_versions_open_close_and_return(apply):
    assert rows(apply(DAYS[0], KALE, KALE, (1, " Kale", 10, "Leaves "), NAMELESS)) == rows_of((*KALE, DAYS[0], None), (*NAMELESS, DAYS[0], None))
    second = rows_of((*KALE, DAYS[0], D(2021, 1, 31)), (*MOVED, DAYS[1], None), (*NAMELESS, DAYS[0], None))
    assert rows(apply(DAYS[1], MOVED, NAMELESS)) == second
    third = rows_of((*KALE, DAYS[0], D(2021, 1, 31)), (*KALE, DAYS[2], None), (*MOVED, DAYS[1], D(2021, 2, 28)), (*NAMELESS, DAYS[0], None))
    assert rows(apply(DAYS[2], KALE, NAMELESS)) == third
    for day, products in zip(DAYS, ((KALE, NAMELESS), (MOVED, NAMELESS), (KALE, NAMELESS))):
        assert rows(apply(day, *products)) == third


def test_only_the_latest_catalog_can_be_corrected(apply):
    apply(DAYS[0], KALE)
    apply(DAYS[1], MOVED)
    assert rows(apply(DAYS[1], KALE, NAMELESS)) == rows_of((*KALE, DAYS[0], None), (*NAMELESS, DAYS[1], None))
    with pytest.raises(ValueError, match="later than 2021-01-01"):
        apply(DAYS[0], MOVED)
    assert rows(apply(DAYS[2])) == rows_of((*KALE, DAYS[0], D(2021, 2, 28)), (*NAMELESS, DAYS[1], D(2021, 2, 28)))


def test_sales_count_under_the_version_of_their_day(spark, apply):
    apply(DAYS[0], KALE, NAMELESS)
    versions = apply(DAYS[1], MOVED, (1, "Cale", 20, "Roots"), NAMELESS)
    sale = lambda day, item, kg=1.0, kind="sale": (day, "10:00:00", item, kg, 2.5, kind, "No")
    sales = [sale("2020-12-31", 1), sale("2021-01-01", 1), sale("2021-01-31", 1, 0.00002), sale("2021-02-01", 1, 2.0), sale("2021-01-05", None),
             sale("2021-01-05", 1, 1.0, "return"), sale("2021-01-05", 2)]
    got = sales_by_version(versions, dated_sales(raw.load_sales(frames(spark, sales=sales)["raw_sales"])))
    assert rows(got) == rows_of((*KALE, DAYS[0], D(2021, 1, 31), 2, 2.5001), (*MOVED, DAYS[1], None, 1, 5.0),
                                (1, "Cale", 20, "Roots", DAYS[1], None, 1, 5.0), (*NAMELESS, DAYS[0], None, 0, 0.0))
