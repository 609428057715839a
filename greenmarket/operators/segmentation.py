"""Product segmentation: features, z-scores and k-means with named segments.

Products are described by four numbers (average price, total volume, total
revenue and active days), standardised to z-scores with the population
standard deviation, and clustered with MLlib's k-means.  Several seeded
starts are fitted and the one with the least within-cluster sum of squares
is kept.  Cluster numbers from k-means are arbitrary, so clusters are
renumbered by their centroids in unscaled units before they are named:

* highest mean revenue                          -> 3 ``Star Products``
* of the rest, highest mean price               -> 2 ``Niche Products``
* of the last two, higher mean volume           -> 0 ``Low Price / High Volume``
* the other                                     -> 1 ``High Price / Low Volume``
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmarket.functions.numeric import mean_half_even, ratio, rounded, unit_sum
from greenmarket.operators.facts import sales_only
from greenmarket.operators.reports import gross, kg, line_sums, price, sums_per_product
from greenmarket.sources.warehouse import stored_once

FEATURES = ("avg_price", "total_volume", "total_revenue", "active_days")
KEYS = ("item_code", "item_name", "category_name")

# Segment names by renumbered cluster.
CLUSTER_LABELS = {
    0: "Low Price / High Volume",
    1: "High Price / Low Volume",
    2: "Niche Products",
    3: "Star Products",
}


def product_features(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Average price (3 places), volume and revenue (2 places) and active days per product."""
    day_items = sales_only(fact).groupBy("item_code", "sale_date").agg(*line_sums())
    g = sums_per_product(day_items, products, "item_name", "category_name")
    return g.select(*KEYS, ratio(price(), "n", 3).alias("avg_price"),
                    rounded(kg(), 2).alias("total_volume"), rounded(gross(), 2).alias("total_revenue"),
                    "active_days")


def standardized_features(features: DataFrame) -> DataFrame:
    """z-scores of the four features over all products (NULL counts as 0).

    The means and population deviations come from one global aggregation
    whose single row is read back; a constant feature gets z = 0.  The
    unscaled features are kept beside the z-scores.  The features are stored
    first, so the fact is read once for both steps.
    """
    features = stored_once(features)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}
    stats = features.agg(*[F.avg(x).alias(f"m_{c}") for c, x in filled.items()],
                         *[F.stddev_pop(x).alias(f"s_{c}") for c, x in filled.items()]).first()
    cols = []
    for c, x in filled.items():
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((x - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return features.select(*KEYS, *cols, *FEATURES)


@dataclass
class Clustering:
    """The chosen k-means run and its products, with the costs of every start."""

    products: DataFrame
    seed: int | None
    wcss: float | None
    runs: list[tuple[int, float]] = field(default_factory=list)


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance ``d`` to the nearest centre and its number ``i``; ties go to the lower number."""
    def distance(centre: list[float]) -> Column:
        return sum(((F.col(f"z_{c}") - F.lit(x)) * (F.col(f"z_{c}") - F.lit(x)) for c, x in zip(FEATURES, centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))


def settled_centres(points: DataFrame, centres: list[list[float]]) -> tuple[list[list[float]], float]:
    """Move k-means centres to their points' means until they rest; returns them and the sum of squares.

    Each step is one aggregation that reads back a row per centre.  It ends
    when no point changes its centre or the sum of squares stops falling, so it
    always ends.  A centre without points stays where it is.
    """
    before, cost = None, float("inf")
    while True:
        moved = F.lit(1) if before is None else (_nearest(before).i != F.col("near.i")).cast("int")
        rows = (points.withColumn("near", _nearest(centres)).groupBy("near.i")
                .agg(F.sum("near.d").alias("cost"), F.sum(moved).alias("moved"), *[F.avg(f"z_{c}").alias(c) for c in FEATURES]).collect())
        now = sum(r.cost for r in rows)
        if not any(r.moved for r in rows) or now >= cost:
            return centres, now
        means = {r.i: [r[c] for c in FEATURES] for r in rows}
        before, cost, centres = centres, now, [means.get(i, c) for i, c in enumerate(centres)]


def _rename_by_centroid(means: list[dict]) -> dict[int, int]:
    """Map k-means cluster ids to segment numbers by the centroid rule."""
    rest = list(means)
    order = []
    if rest:
        star = max(rest, key=lambda m: (m["total_revenue"], m["cluster"]))
        order.append((star["cluster"], 3))
        rest.remove(star)
    if rest:
        niche = max(rest, key=lambda m: (m["avg_price"], m["cluster"]))
        order.append((niche["cluster"], 2))
        rest.remove(niche)
    rest.sort(key=lambda m: (-m["total_volume"], m["cluster"]))
    for m, number in zip(rest, (0, 1)):
        order.append((m["cluster"], number))
    return dict(order)


def product_clusters(features: DataFrame, k: int = 4, seed: int = 42, starts: int = 10,
                     max_iter: int = 300, partitions: int = 16, parallel_fits: int = 4) -> Clustering:
    """k-means on the z-scores, best of ``starts`` seeded fits, clusters renumbered and named.

    The input rows are hash-partitioned by product key into a fixed number
    of ``partitions`` and sorted inside each partition before
    they are cached, so the seeded fits see the same rows in the same places
    on every run and give the same answer.  Iterations run until the centres
    stop moving (``tol = 0``), so every product ends nearest to its own
    cluster's mean.  A fit that is still moving after ``max_iter`` iterations
    goes on from its last centres.  The starts are independent, so they are submitted from
    a few driver threads at once, as MLlib's own model selection does; each
    fit is a sequence of small Spark jobs, and running them side by side
    keeps the executors busy.
    """
    z = standardized_features(features)
    zcols = [f"z_{c}" for c in FEATURES]
    vectors = (VectorAssembler(inputCols=zcols, outputCol="features")
               .transform(z.repartition(partitions, *KEYS).sortWithinPartitions(*KEYS))
               .persist(StorageLevel.MEMORY_AND_DISK))
    distinct_points = vectors.select(*zcols).distinct().count()
    k_eff = min(k, distinct_points)
    empty = vectors.select(*KEYS, *FEATURES, F.lit(None).cast("int").alias("cluster"),
                           F.lit(None).cast("string").alias("cluster_label")).where(F.lit(False))
    if k_eff == 0:
        return Clustering(empty, None, None)
    if k_eff == 1:
        out = vectors.select(*KEYS, *FEATURES, F.lit(3).alias("cluster"),
                             F.lit(CLUSTER_LABELS[3]).alias("cluster_label"))
        return Clustering(out, seed, 0.0)
    def fit(s: int):
        model = KMeans(k=k_eff, seed=s, maxIter=max_iter, tol=0.0, featuresCol="features",
                       predictionCol="kmeans_cluster").fit(vectors)
        centres, cost = [c.tolist() for c in model.clusterCenters()], float(model.summary.trainingCost)
        if model.summary.numIter >= max_iter:
            centres, cost = settled_centres(vectors, centres)
        return s, cost, centres

    with ThreadPoolExecutor(max_workers=max(1, min(starts, parallel_fits))) as pool:
        fitted = list(pool.map(fit, [seed + i for i in range(starts)]))
    runs = [(s, cost) for s, cost, _ in fitted]
    best_seed, best_cost, best = min(fitted, key=lambda f: (f[1], f[0]))
    assigned = vectors.withColumn("kmeans_cluster", _nearest(best).i)
    # At most k rows come back: one mean vector per cluster.
    means = [r.asDict() for r in assigned.groupBy(F.col("kmeans_cluster").alias("cluster"))
             .agg(*[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES])
             .collect()]
    numbers = _rename_by_centroid(means)
    number_map = F.create_map(*[F.lit(x) for kv in numbers.items() for x in kv])
    label_map = F.create_map(*[F.lit(x) for kv in CLUSTER_LABELS.items() for x in kv])
    cluster = F.element_at(number_map, F.col("kmeans_cluster")).cast("int")
    out = assigned.select(*KEYS, *FEATURES, cluster.alias("cluster")).withColumn(
        "cluster_label", F.element_at(label_map, F.col("cluster")))
    return Clustering(out, best_seed, best_cost, runs)


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Mean unscaled features per segment, rounded half to even (NULL counts as 0)."""
    sums = clustered.groupBy("cluster_label").agg(F.count("*").alias("n"), *[unit_sum(F.coalesce(F.col(c), F.lit(0.0)), 3).alias(c) for c in FEATURES])
    return sums.select("cluster_label", *[mean_half_even(c, "n", 3, 2).alias(c) for c in FEATURES])
