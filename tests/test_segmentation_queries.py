"""The segmentation queries on the small tables: features carried through, labels and recorded runs."""

from __future__ import annotations

import numpy as np

from greenmarket.operators.segmentation import CLUSTER_LABELS, FEATURES, KEYS
from greenmarket.plans import queries


def test_segmentation_keeps_features_and_records_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    features = {tuple(r[k] for k in KEYS): tuple(r[c] for c in FEATURES)
                for r in queries.product_features(spark, folder).collect()}
    segments = queries.product_segmentation(spark, folder).collect()
    assert {tuple(r[k] for k in KEYS): tuple(r[c] for c in FEATURES) for r in segments} == features
    assert {r.cluster_label for r in segments} <= set(CLUSTER_LABELS.values())
    runs = spark.table("reporting.segmentation_runs").collect()
    assert len(runs) == 10 and sum(r.chosen for r in runs) == 1
    chosen = [r for r in runs if r.chosen][0]
    assert chosen.wcss == min(r.wcss for r in runs)


def test_standardized_features_are_z_scores(spark, data_dir):
    z = queries.standardized_features(spark, f"{data_dir}/sf0.001").toPandas()
    for c in FEATURES:
        values = z[f"z_{c}"].to_numpy()
        assert abs(values.mean()) < 1e-9 and abs(np.var(values) - 1) < 1e-9
