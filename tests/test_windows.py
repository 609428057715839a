"""The banded running total against a brute-force running total."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from greenmarket.operators.windows import ordered_running_total


def brute_force(rows, by_group):
    """Running sum and rank per group, in (value desc, key asc) order."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if by_group else None, []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (-r[2], r[1]))
        total = sum(r[2] for r in members)
        cum = Decimal(0)
        for rank, r in enumerate(members, 1):
            cum += r[2]
            out[r[1]] = (cum, rank, total)
    return out


@pytest.mark.parametrize("steps", [1, 3, 200])
@pytest.mark.parametrize("by_group", [False, True])
def test_matches_brute_force(spark, steps, by_group):
    rng = random.Random(steps * 10 + by_group)
    # Made-up rows: a hot group with most rows, a NULL group, many tied values.
    rows = [(rng.choice(["hot"] * 6 + ["cold", None]), key, Decimal(rng.randint(0, 30)) / 4)
            for key in range(400)]
    df = spark.createDataFrame(rows, "grp string, key int, value decimal(10,2)")
    order = [F.col("value").desc(), F.col("key").asc()]
    by = ("grp",) if by_group else ()
    got = ordered_running_total(df, order, F.col("value"), by=by, steps=steps).collect()
    expected = brute_force(rows, by_group)
    assert len(got) == len(rows)
    for r in got:
        assert (r.cum, r.rank, r.total) == expected[r.key]


def test_empty_input(spark):
    df = spark.createDataFrame([], "grp string, key int, value decimal(10,2)")
    assert ordered_running_total(df, [F.col("value").desc()], F.col("value"), steps=4).count() == 0
