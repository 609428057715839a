"""Streaming jobs stopped and restarted between arrivals end where the batch queries end."""

from __future__ import annotations

import math
from collections import Counter

from greenmarket.operators.reports import weekday_hour_counts
from greenmarket.plans.inputs import RetailInputs
from greenmarket.sources import raw
from greenmarket.streaming import jobs


def arrive_in_two_parts(spark, folder, landing, start):
    lines = raw.read_raw(spark, folder, "raw_sales")
    first, second = lines.randomSplit([0.6, 0.4], seed=3)
    first.write.mode("append").parquet(landing)
    jobs.run_to_end(start())
    second.write.mode("append").parquet(landing)
    jobs.run_to_end(start())
    jobs.run_to_end(start())


def as_multiset(df):
    # NaN never equals itself, so it is compared by name.
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_fact_load_survives_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    inputs = RetailInputs(spark, folder)

    def start():
        return jobs.start_fact_load(spark, f"{scratch}/landing", inputs.costs, inputs.dim_product, f"{scratch}/fact",
                                    f"{scratch}/quarantine", f"{scratch}/checkpoint", files_per_batch=1)
    arrive_in_two_parts(spark, folder, f"{scratch}/landing", start)
    assert as_multiset(spark.read.parquet(f"{scratch}/fact")) == as_multiset(inputs.fact)
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert as_multiset(quarantined) == as_multiset(raw.sales_quarantine(inputs.raw("raw_sales")))


def test_running_counts_survive_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    inputs = RetailInputs(spark, folder)

    def start():
        return jobs.start_weekday_hour_counts(spark, f"{scratch}/landing", inputs.costs, inputs.dim_product,
                                              f"{scratch}/heatmap", f"{scratch}/checkpoint", files_per_batch=1)
    arrive_in_two_parts(spark, folder, f"{scratch}/landing", start)
    assert as_multiset(spark.read.parquet(f"{scratch}/heatmap")) == as_multiset(weekday_hour_counts(inputs.fact))


def test_watermarked_days_are_written_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    inputs = RetailInputs(spark, folder)

    def start():
        return jobs.start_watermarked_daily_revenue(spark, f"{scratch}/landing", inputs.costs, inputs.dim_product,
                                                    f"{scratch}/days", f"{scratch}/checkpoint", files_per_batch=1)
    arrive_in_two_parts(spark, folder, f"{scratch}/landing", start)
    days = [r.sale_date for r in spark.read.parquet(f"{scratch}/days").collect()]
    assert len(days) == len(set(days)) > 0
