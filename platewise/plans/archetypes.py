"""Cluster batters into approach archetypes by their swing rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    when,
)

from platewise.functions.numeric import add_up
from platewise.functions.pitch import cells_outside_zone
from platewise.operators.concurrency import run_concurrently
from platewise.workspace import materialize

SWING_RATE_COLUMNS = ("zone_rate", "chase_rate", "first_pitch_rate", "two_strike_rate")


def compute_swing_rates(bucketed: DataFrame, min_pitches: int = 100) -> DataFrame:
    """Compute each batter's swing rate in the zone, outside it, on the first pitch and with two strikes."""
    in_zone = cells_outside_zone() == 0
    situations = (
        in_zone,
        ~in_zone,
        (col("balls") == 0) & (col("strikes") == 0),
        col("strikes") == 2,
    )
    rates = (
        coalesce(avg(when(situation, col("is_swing"))), lit(0.0)).alias(name)
        for name, situation in zip(SWING_RATE_COLUMNS, situations, strict=True)
    )
    batters = bucketed.groupBy("batter").agg(count("*").alias("n_pitches"), *rates)
    return batters.filter(col("n_pitches") >= min_pitches)


def cluster_batters(
    rates: DataFrame, n_clusters: int = 4, n_starts: int = 4, seed: int = 42
) -> DataFrame:
    """Run k-means on the unscaled rates and keep the best of ``n_starts`` initializations.

    Each ``cluster`` is labelled with its lowest batter id, so labels do not depend on the seed. ``distance`` is
    the batter's Euclidean distance from the cluster centroid.
    """
    points = materialize(rates.sortWithinPartitions("batter"))
    assigned = _assign_clusters(points, n_clusters, range(seed, seed + n_starts))
    centroids = assigned.groupBy("group").agg(
        F.min("batter").alias("cluster"),
        *(avg(name).alias(f"mean_{name}") for name in SWING_RATE_COLUMNS),
    )
    distance = sqrt(
        add_up((col(name) - col(f"mean_{name}")) ** 2 for name in SWING_RATE_COLUMNS)
    )
    # Safe to broadcast: there are at most ``n_clusters`` centroids.
    return assigned.join(broadcast(centroids), "group").select(
        *rates.columns, "cluster", distance.alias("distance")
    )


def _assign_clusters(points: DataFrame, n_clusters: int, seeds: range) -> DataFrame:
    """Add each batter's cluster as ``group``. With at most ``n_clusters`` distinct points, each is its own cluster."""
    if points.select(*SWING_RATE_COLUMNS).distinct().count() <= n_clusters:
        return points.withColumn("group", array(*SWING_RATE_COLUMNS))
    vectors = points.withColumn("features", array_to_vector(array(*SWING_RATE_COLUMNS)))
    estimators = [
        KMeans(k=n_clusters, seed=seed, initSteps=5, maxIter=300, predictionCol="group")
        for seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
