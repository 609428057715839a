"""Price elasticity against a direct least-squares fit of the same daily points."""

from __future__ import annotations

import numpy as np

from greenmarket.operators.facts import sales_only
from greenmarket.operators.insights import item_price_elasticity
from greenmarket.plans.inputs import RetailInputs


def test_elasticity_matches_a_direct_fit(spark, data_dir):
    fact = RetailInputs(spark, f"{data_dir}/sf0.01").fact
    got = {r.item_code: (r.trading_days, r.elasticity) for r in item_price_elasticity(fact).collect()}
    days = (sales_only(fact).where("item_code is not null").groupBy("item_code", "sale_date")
            .agg({"quantity_sold_kg": "sum", "unit_price_rmb_kg": "avg"}).toPandas())
    days.columns = ["item_code", "sale_date", "kg", "price"]
    for code, group in days.groupby("item_code"):
        n, slope = got[code]
        assert n == len(group)
        x, y = np.log(group["price"].to_numpy()), np.log(group["kg"].to_numpy())
        if np.ptp(x) < 1e-12:
            assert slope is None
            continue
        expected = np.polyfit(x, y, 1)[0]
        assert abs(slope - expected) <= 1e-6 * max(1.0, abs(expected))


def test_margin_bridge_effects_add_up_to_the_profit_change(spark, data_dir):
    from greenmarket.plans import queries
    rows = queries.category_margin_bridge(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        if r.prev_gross_profit is None:
            assert r.volume_effect is None and r.price_effect is None
            continue
        change = r.gross_profit - r.prev_gross_profit
        assert abs(r.volume_effect + r.price_effect + r.cost_effect - change) <= 0.03
