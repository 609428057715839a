"""Backtests of demand forecasts per item, to choose the one that purchasing should trust."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.numeric import exact_sum
from greenmarket.operators.dimensions import CALENDAR_START
from greenmarket.operators.purchasing import dated_sales

# In the order in which equally good forecasts are preferred.
FORECASTS = ("last_week", "four_weeks", "last_year", "model")
_ITEMS_AT_ONCE = 1000


def _model_weights(origin: date, days: int, tested: int) -> np.ndarray:
    """Weights of the earlier days' demand in the trend and weekday model's forecast of each of the last ``tested`` days.

    The least-squares fit is linear in the demand and its days are the same
    for every item, so it is solved once for all.
    """
    t = np.arange(days)
    weekday = (t + origin.isoweekday()) % 7
    x = np.column_stack([np.ones(days), t / days, weekday[:, None] == np.arange(1, 7)])
    return x[-tested:] @ np.linalg.pinv(x[:-tested])


def item_forecast_backtest(sales: DataFrame, start: str = CALENDAR_START, test_start: str = "2023-04-01",
                           end: str = "2023-06-30") -> DataFrame:
    """Mean absolute error of four forecasts of each item's daily demand from ``test_start`` to ``end``.

    ``last_week`` repeats the demand of 7 days before, ``four_weeks`` the mean
    of the same weekday in the four weeks before, and ``last_year`` the demand
    of 364 days before.  ``model`` is a trend with weekday effects, fitted to
    the item's demand on all days from ``start`` until ``test_start``, which
    must lie at least 364 days apart.  Days without sales count as 0.  Items
    without sales in the tested days have no row, and an infinite quantity adds
    nothing to a sum.  ``best_forecast`` has the smallest error to six places.

    Lines are summed per item and day first, so an item reaches its task as one
    row of at most one figure per day.
    """
    origin, turn, last = (date.fromisoformat(d) for d in (start, test_start, end))
    days, tested = (last - origin).days + 1, (last - turn).days + 1
    if days - tested < 364:
        raise ValueError("test_start must be at least 364 days after start")
    weights = _model_weights(origin, days, tested)

    lines = dated_sales(sales).where(F.col("item_code").isNotNull() & F.col("sale_date").between(F.lit(origin), F.lit(last)))
    daily = (lines.groupBy("item_code", F.date_diff("sale_date", F.lit(origin)).alias("day"))
             .agg(F.coalesce(exact_sum("quantity_sold_kg").cast("double"), F.lit(0.0)).alias("kg")))
    series = daily.groupBy("item_code").agg(F.collect_list(F.struct("day", "kg")).alias("sold"))
    series = series.select("item_code", "sold.day", "sold.kg").where(F.array_max("day") >= days - tested)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ITEMS_AT_ONCE):
                items = batch.iloc[at:at + _ITEMS_AT_ONCE]
                kg = np.zeros((len(items), days))
                for row, day, sold in zip(kg, items["day"], items["kg"]):
                    row[day] = sold
                actual = kg[:, -tested:]
                weeks = [kg[:, days - tested - back:days - back] for back in (7, 14, 21, 28)]
                made = weeks[0], sum(weeks) / 4, kg[:, days - tested - 364:days - 364], kg[:, :-tested] @ weights.T
                errors = np.column_stack([np.abs(f - actual).mean(axis=1) for f in made])
                best = errors.round(6).argmin(axis=1)
                yield pd.DataFrame({"item_code": items["item_code"].to_numpy(), "actual_kg": actual.sum(axis=1),
                                    **{f"error_{name}": e for name, e in zip(FORECASTS, errors.T)},
                                    "best_forecast": np.array(FORECASTS, object)[best]})

    columns = ", ".join(f"error_{name} double" for name in FORECASTS)
    return series.mapInPandas(measured, f"item_code bigint, actual_kg double, {columns}, best_forecast string")
