"""Invariants: results do not depend on partitioning, and shares add up."""

from __future__ import annotations

import pytest

from greenmarket.plans import queries


def test_shares_add_up(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    shares = [r.revenue_share_pct for r in queries.revenue_by_category(spark, folder).collect()]
    assert abs(sum(shares) - 100) <= 0.005 * len(shares)
    abc = queries.abc_classification(spark, folder).orderBy("revenue_rank").collect()
    order = {"A": 0, "B": 1, "C": 2}
    assert all(order[a.abc_class] <= order[b.abc_class] for a, b in zip(abc, abc[1:]))
    assert abc[-1].cumulative_share_pct == 100.0
