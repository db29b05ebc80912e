"""Batter and pitcher ratings, fitted jointly to adjust for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from platewise.functions.numeric import per_100, weighted_mean
from platewise.operators.joins import Lookup
from platewise.schema import LABEL
from platewise.workspace import materialize

SHRINKAGE_PITCHES = 500.0


def fit_opponent_adjusted_ratings(
    rated: DataFrame,
    shrinkage: float = SHRINKAGE_PITCHES,
    tolerance: float = 2e-4,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit a ridge regression of centered regret per 100 pitches with one effect per batter and one per pitcher.

    Uses alternating least squares on a table of matchups. Stops when every rating is within ``tolerance``
    of its optimal value given the opponents' ratings.
    """
    matchup_stats = rated.groupBy("batter", "pitcher").agg(
        count("*").alias("n"), per_100(avg(LABEL)).alias("y")
    )
    matchup_stats = materialize(matchup_stats)
    matchups = matchup_stats.withColumn(
        "y", col("y") - lit(matchup_stats.agg(weighted_mean("y", "n")).first()[0])
    )

    batters = _solve_ratings(
        matchups.withColumn("opposed", lit(0.0)), "batter", shrinkage
    )
    for _ in range(max_iterations):
        pitchers = _solve_ratings(
            _join_opponent_ratings(matchups, batters, "batter"), "pitcher", shrinkage
        )
        updated_batters = _solve_ratings(
            _join_opponent_ratings(matchups, pitchers, "pitcher"), "batter", shrinkage
        )
        if _compute_max_change(batters, updated_batters) <= tolerance:
            return batters.unionByName(pitchers)
        batters = updated_batters.withColumn(
            "rating",
            col("rating") + _compute_balancing_shift(updated_batters, pitchers),
        )
    raise RuntimeError(f"The ratings did not converge in {max_iterations} sweeps")


def _join_opponent_ratings(
    matchups: DataFrame, ratings: DataFrame, role: str
) -> DataFrame:
    """Join the rating of the player in ``role`` to each matchup as ``opposed``."""
    return Lookup.stored(
        ratings.select("player_id", "rating").toDF(role, "opposed")
    ).attach(matchups, role)


def _solve_ratings(matchups: DataFrame, role: str, shrinkage: float) -> DataFrame:
    """Solve for the ratings of one role while holding the ``opposed`` ratings fixed."""
    residual_sum = F.sum(col("n") * (col("y") - col("opposed")))
    return materialize(
        matchups.groupBy(lit(role).alias("role"), col(role).alias("player_id")).agg(
            F.sum("n").alias("n_pitches"),
            weighted_mean("y", "n").alias("raw_per100"),
            (residual_sum / (F.sum("n") + shrinkage)).alias("rating"),
        )
    )


def _compute_max_change(before: DataFrame, after: DataFrame) -> float:
    changes = (
        before.unionByName(after)
        .groupBy("player_id")
        .agg((F.max("rating") - F.min("rating")).alias("change"))
    )
    return changes.agg(F.max("change")).first()[0] or 0.0


def _compute_balancing_shift(batters: DataFrame, pitchers: DataFrame) -> float:
    """Compute the offset that minimizes the ridge penalty when added to batters and subtracted from pitchers.

    The offset leaves the fitted values unchanged. Alternating updates converge very slowly in this direction,
    so it is applied in a single step.
    """
    signed_rating = when(col("role") == "pitcher", col("rating")).otherwise(
        -col("rating")
    )
    return batters.unionByName(pitchers).agg(avg(signed_rating)).first()[0]
