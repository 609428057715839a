"""Segmentation: z-scores, planted clusters and the centroid naming rule."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np

from greenmarket.operators.segmentation import (CLUSTER_LABELS, FEATURES, cluster_summary, product_clusters,
                                                standardized_features)

# Made-up products planted around four centres: (avg_price, volume, revenue, active days) -> expected label.
CENTRES = [
    ((10.0, 20000.0, 200000.0, 1000.0), "Star Products"),
    ((4.0, 8000.0, 32000.0, 600.0), "Low Price / High Volume"),
    ((25.0, 400.0, 10000.0, 200.0), "High Price / Low Volume"),
    ((90.0, 10.0, 900.0, 10.0), "Niche Products"),
]


def planted(spark):
    rng = random.Random(5)
    rows = []
    for c, (centre, label) in enumerate(CENTRES):
        for i in range(10):
            jitter = [v * (1 + rng.uniform(-0.02, 0.02)) for v in centre]
            rows.append((c * 100 + i, f"item {c}-{i}", "Test", round(jitter[0], 3), round(jitter[1], 2),
                         round(jitter[2], 2), int(round(jitter[3]))))
    schema = ("item_code long, item_name string, category_name string, avg_price double, total_volume double, "
              "total_revenue double, active_days long")
    return spark.createDataFrame(rows, schema)


def test_z_scores_have_mean_zero_and_unit_variance(spark):
    z = standardized_features(planted(spark)).toPandas()
    for c in FEATURES:
        assert abs(z[f"z_{c}"].mean()) < 1e-9
        assert abs(z[f"z_{c}"].var(ddof=0) - 1) < 1e-9


def test_constant_feature_gives_zero(spark):
    features = planted(spark)
    z = standardized_features(features.withColumn("active_days", features["active_days"] * 0))
    assert {r.z_active_days for r in z.collect()} == {0.0}


def test_planted_clusters_are_recovered_and_named(spark):
    result = product_clusters(planted(spark))
    got = {r.item_code: r.cluster_label for r in result.products.collect()}
    for code, label in got.items():
        assert label == CENTRES[code // 100][1]
    assert len(result.runs) == 10 and result.wcss == min(c for _, c in result.runs)


def test_every_product_is_nearest_its_own_cluster_mean(spark):
    features = planted(spark)
    result = product_clusters(features)
    z = standardized_features(features).toPandas()
    labels = {r.item_code: r.cluster for r in result.products.collect()}
    z["cluster"] = z["item_code"].map(labels)
    cols = [f"z_{c}" for c in FEATURES]
    means = z.groupby("cluster")[cols].mean()
    points = z[cols].to_numpy()
    dist = ((points[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), [list(means.index).index(c) for c in z["cluster"]]]
    assert np.all(own <= dist.min(axis=1) + 1e-12)


def test_a_fit_cut_short_goes_on_to_the_same_quality(spark):
    rng = random.Random(11)
    rows = [(i, f"item {i}", "Test", *(round(rng.uniform(1, 100), 2) for _ in range(3)), rng.randint(1, 900)) for i in range(300)]
    features = spark.createDataFrame(rows, planted(spark).schema)
    short = product_clusters(features, max_iter=1, starts=2)
    z = standardized_features(features).toPandas()
    z["cluster"] = z["item_code"].map({r.item_code: r.cluster for r in short.products.collect()})
    points = z[[f"z_{c}" for c in FEATURES]].to_numpy()
    means = np.stack([points[z["cluster"] == c].mean(axis=0) for c in range(4)])
    dist = ((points[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), z["cluster"]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert abs(own.sum() - short.wcss) < 1e-6


def test_clustering_is_repeatable(spark):
    features = planted(spark)
    first = {r.item_code: r.cluster for r in product_clusters(features).products.collect()}
    second = {r.item_code: r.cluster for r in product_clusters(features).products.collect()}
    assert first == second


def test_cluster_summary_for_a_fixed_assignment(spark):
    features = planted(spark)
    assigned = features.withColumn("cluster_label", (features["item_code"] % 4).cast("int"))
    got = {r.cluster_label: tuple(r[c] for c in FEATURES) for r in cluster_summary(assigned).collect()}
    groups = {}
    for r in features.collect():
        groups.setdefault(r.item_code % 4, []).append(r)
    for label, members in groups.items():
        # Exact mean of the stored values, rounded half to even.
        expected = tuple(float((sum(Decimal(str(m[c])) for m in members) / len(members))
                               .quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for c in FEATURES)
        assert got[label] == expected


def test_labels_cover_the_four_names():
    assert sorted(CLUSTER_LABELS.values()) == sorted(label for _, label in CENTRES)
