"""The forecast backtest against forecasts made one item and one day at a time."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from greenmarket.operators.backtests import FORECASTS, item_forecast_backtest
from greenmarket.sources import raw

START, TURN, END = date(2020, 7, 1), date(2023, 4, 1), date(2023, 6, 30)


def plain_errors(demand: dict[date, float]) -> list[float]:
    def features(d):
        return [1.0, (d - START).days, *(float(d.isoweekday() == k) for k in range(1, 7))]

    def back(d, n):
        return demand.get(d - timedelta(n), 0.0)

    past = [START + timedelta(i) for i in range((TURN - START).days)]
    ahead = [TURN + timedelta(i) for i in range((END - TURN).days + 1)]
    fit = np.linalg.lstsq(np.array([features(d) for d in past]), np.array([demand.get(d, 0.0) for d in past]), rcond=None)[0]
    forecasts = [[back(d, 7) for d in ahead], [sum(back(d, n) for n in (7, 14, 21, 28)) / 4 for d in ahead],
                 [back(d, 364) for d in ahead], [float(np.dot(features(d), fit)) for d in ahead]]
    return [sum(abs(f - demand.get(d, 0.0)) for f, d in zip(made, ahead)) / len(ahead) for made in forecasts]


def sale(day, item, kg, kind="sale"):
    return (str(day), "09:00:00", item, kg, 2.0, kind, "No")


def test_errors_equal_forecasts_made_day_by_day(spark):
    rng = random.Random(3)
    lines = [sale(START + timedelta(rng.randrange(1095)), item, rng.randint(1, 40) / 4) for item in (1, 2) for _ in range(1500)]
    lines += [sale(START + timedelta(7 * i), 3, 5.0, " SALE ") for i in range(157)]
    lines += [sale(TURN, 4, 1.5), sale(TURN - timedelta(1), 5, 9.0), sale(TURN, 5, 9.0, "return"), sale(TURN, None, 1.0),
              sale(date(2019, 4, 1), 1, 50.0), sale(TURN, 6, float("inf"))]
    demand = defaultdict(lambda: defaultdict(float))
    for day, _, item, kg, _, kind, _ in lines:
        if kind != "return":
            demand[item][date.fromisoformat(day)] += kg
    columns = "sale_date string, sale_time string, item_code long, quantity_sold_kg double, unit_price_rmb_kg double, sale_or_return string, discount_yn string"
    got = {r.item_code: r for r in item_forecast_backtest(raw.load_sales(spark.createDataFrame(lines, columns))).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    for item in (1, 2, 3, 4):
        want = plain_errors(demand[item])
        assert [got[item][f"error_{name}"] for name in FORECASTS] == pytest.approx(want, abs=1e-9)
        assert got[item].actual_kg == pytest.approx(sum(kg for d, kg in demand[item].items() if TURN <= d <= END))
        assert got[item].best_forecast == min(zip([round(e, 6) for e in want], range(4), FORECASTS))[2]
    assert got[3].best_forecast == "last_week"
    assert got[6].actual_kg == 0.0 and got[6].best_forecast == "last_week"


def test_the_year_before_must_be_there(spark):
    with pytest.raises(ValueError):
        item_forecast_backtest(spark.createDataFrame([], "a int"), start="2022-07-01")
