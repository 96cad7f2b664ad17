"""Customer segments by k-means on recency, frequency and spend."""

from itertools import compress

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    max_by,
    stddev_pop,
    struct,
)

from cartledger.functions.money import as_double
from cartledger.operators.batches import latest_load_date
from cartledger.operators.curation import is_purchase
from cartledger.reports.customers import compute_customer_metrics
from cartledger.session import materialize, run_concurrently

RFM_FEATURES = ("recency_days", "frequency", "spend")
CUSTOMERS_PER_TASK = 500_000

Point = list[float]


def customer_segments(
    facts: DataFrame, segments: int = 5, starts: int = 4
) -> DataFrame:
    """Return each paying customer's RFM metrics and zero-based ``segment``.

    K-means can converge to a local optimum, so the best of ``starts`` runs is kept. The result
    does not depend on how the facts are ordered or partitioned.
    """
    purchases = facts.filter(is_purchase() & (col("price") > 0))
    customers = compute_customer_metrics(
        purchases, latest_load_date(facts)
    ).withColumns(
        {"recency_days": greatest("recency_days", lit(0)), "spend": as_double("spend")}
    )
    customers = _with_scaled_features(materialize(customers, "customer-measures"))
    distances = _squared_distances(sorted(_fit_centroids(customers, segments, starts)))
    nearest = array_position(distances, array_min(distances)) - 1
    return customers.select(
        "customer_id", *RFM_FEATURES, nearest.cast("int").alias("segment")
    )


def _fit_centroids(customers: DataFrame, segments: int, starts: int) -> list[Point]:
    sample_points = [
        row.point for row in customers.select("point").distinct().head(segments + 1)
    ]
    if len(sample_points) <= segments:
        return sample_points
    train_df = _sort_deterministically(customers).select(
        array_to_vector("point").alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(train_df)

    models = run_concurrently(customers.sparkSession, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    non_empty_centroids = compress(
        best_model.clusterCenters(), best_model.summary.clusterSizes
    )
    centroids = [centroid.tolist() for centroid in non_empty_centroids]
    # With few distinct points a cluster can be empty; reseed it with the farthest point.
    while len(centroids) < segments:
        farthest = max_by(
            "point", struct(array_min(_squared_distances(centroids)), "point")
        )
        centroids.append(customers.agg(farthest).first()[0])
    return centroids


def _sort_deterministically(customers: DataFrame) -> DataFrame:
    """Partition and sort by customer id, since k-means initialisation depends on row order."""
    num_partitions = customers.count() // CUSTOMERS_PER_TASK + 1
    return customers.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )


def _squared_distances(centroids: list[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (col("point")[axis] - coord) ** 2 for axis, coord in enumerate(centroid)
        )

    return array(*map(squared_distance, centroids)).cast("array<double>")


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add the log-transformed, standardised RFM features; a constant feature becomes 0."""
    logs = [log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(*(array(avg(log), stddev_pop(log)) for log in logs)).first()
    scaled_features = [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats, strict=True)
    ]
    return customers.withColumn("point", array(*scaled_features))
