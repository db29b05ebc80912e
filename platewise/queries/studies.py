"""Queries for alternative action value estimates and the optimal swing/take policy."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import cleaning, forecasts, policy, shrinkage, value_studies
from platewise.plans.decisions import get_bucketed_pitches
from platewise.queries.feed import CLEAN_PITCHES_SQL, PITCH_KEY_FIELDS
from platewise.queries.values import (
    BUCKET_KEY,
    SCORED_SUBQUERY,
    REGRET,
    SUPPORTED_VALUE_AGGREGATES,
    bucketed_sql,
    scored_pitches_sql,
)
from platewise.schema import PITCH_KEY, PITCHES
from platewise.sources.tables import load


def distance_band_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate action values by distance from the strike zone."""
    return value_studies.compute_distance_band_values(
        get_bucketed_pitches(load(spark, data_dir, PITCHES))
    )


DISTANCE_BAND_VALUES_SQL = f"""
SELECT least(greatest(-3 - g_x, g_x - 2, 5 - g_z, g_z - 11, 0), 4) AS band, pitch_type, balls, strikes,
    {SUPPORTED_VALUE_AGGREGATES},
    if(n_swing >= 30 AND n_take >= 30, count(*) FILTER (NOT (swing_supported AND take_supported)), 0) AS n_rescued
FROM {SCORED_SUBQUERY} GROUP BY band, pitch_type, balls, strikes
"""


def grid_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how cell size and minimum sample size affect coverage, overall regret and per-batter regret."""
    return value_studies.compute_grid_sensitivity(
        cleaning.get_usable_pitches(load(spark, data_dir, PITCHES))
    )


_ALL_GRID_CONFIGS_SQL = " UNION ALL ".join(
    f"SELECT {grid_tenths} AS grid_tenths, {min_obs} AS min_obs, * "
    f"FROM {scored_pitches_sql(bucketed_sql('FROM clean', grid_tenths / 10), min_obs=min_obs)}"
    for grid_tenths, min_obs in product((2, 3, 5), (10, 30, 100))
)
GRID_SENSITIVITY_SQL = f"""
WITH clean AS ({CLEAN_PITCHES_SQL}), rated AS ({_ALL_GRID_CONFIGS_SQL}),
settings AS (SELECT grid_tenths, unnest([10, 30, 100]) AS min_obs FROM (SELECT unnest([2, 3, 5]) AS grid_tenths)),
batters AS (
    SELECT grid_tenths, min_obs, batter, avg(decision_delta) AS regret FROM rated GROUP BY ALL HAVING count(*) >= 1000),
agreement AS (
    SELECT here.grid_tenths, here.min_obs, nullif(corr(here.regret, usual.regret), 'NaN') AS correlation
    FROM batters here JOIN batters usual ON usual.batter = here.batter AND usual.grid_tenths = 3 AND usual.min_obs = 30
    GROUP BY ALL HAVING count(*) >= 3)
SELECT grid_tenths, min_obs, count(DISTINCT row({BUCKET_KEY})) FILTER (row_id IS NOT NULL) AS n_buckets,
    count(DISTINCT row({BUCKET_KEY})) FILTER (swing_supported) AS n_swing_supported,
    count(DISTINCT row({BUCKET_KEY})) FILTER (take_supported) AS n_take_supported,
    avg((swing_supported AND take_supported)::INT) AS coverage, 100 * avg(decision_delta) AS regret_per100,
    any_value(correlation) AS batter_correlation
FROM settings LEFT JOIN rated USING (grid_tenths, min_obs) LEFT JOIN agreement USING (grid_tenths, min_obs)
GROUP BY grid_tenths, min_obs
"""


def _leave_out_regret_sql(column: str, comparison_op: str) -> str:
    """Build SQL that computes each pitch's regret from other pitches in its bucket.

    Only pitches satisfying ``other.<column> <comparison_op> own.<column>`` contribute to the action values.
    """
    return f"""
    WITH pitch AS (SELECT * EXCLUDE (ev_swing, ev_take, decision_delta) FROM {SCORED_SUBQUERY}),
    part AS (
        SELECT {BUCKET_KEY}, {column}, count(swung) AS swings, count(taken) AS takes,
            sum(swung) AS swing_runs, sum(taken) AS take_runs
        FROM pitch GROUP BY ALL),
    evidence AS (
        SELECT {BUCKET_KEY}, own.{column}, sum(other.swings)::BIGINT AS n_swing, sum(other.takes)::BIGINT AS n_take,
            CASE WHEN n_swing >= 30 THEN sum(other.swing_runs) / n_swing END AS ev_swing,
            CASE WHEN n_take >= 30 THEN sum(other.take_runs) / n_take END AS ev_take
        FROM part own JOIN part other USING ({BUCKET_KEY}) WHERE other.{column} {comparison_op} own.{column}
        GROUP BY {BUCKET_KEY}, own.{column})
    SELECT *, {REGRET} AS decision_delta FROM pitch LEFT JOIN evidence USING ({BUCKET_KEY}, {column})"""


def leave_batter_out_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's regret using action values estimated without their own pitches."""
    return value_studies.compute_leave_batter_out_regret(
        get_bucketed_pitches(load(spark, data_dir, PITCHES), ["batter"])
    )


LEAVE_BATTER_OUT_REGRET_SQL = f"""
SELECT batter, count(*) AS n_pitches, count(decision_delta) AS n_rated, 100 * avg(decision_delta) AS regret_per100
FROM ({_leave_out_regret_sql("batter", "<>")}) GROUP BY batter
"""


def as_of_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitch's point-in-time regret using only games from earlier dates."""
    keep_columns = [*PITCH_KEY, "game_date", "batter"]
    return value_studies.as_of_regret(
        get_bucketed_pitches(load(spark, data_dir, PITCHES), keep_columns)
    )


AS_OF_REGRET_SQL = f"""
SELECT {PITCH_KEY_FIELDS}, game_date, batter, is_swing, coalesce(n_swing, 0) AS n_swing, coalesce(n_take, 0) AS n_take,
    ev_swing, ev_take, decision_delta
FROM ({_leave_out_regret_sql("game_date", "<")})
"""


def best_count_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal action per count and zone, assuming optimal play for the rest of the at-bat."""
    keep_columns = [*PITCH_KEY, "plate_x", "plate_z"]
    return policy.compute_optimal_count_policy(
        get_bucketed_pitches(load(spark, data_dir, PITCHES), keep_columns)
    )


def hierarchical_bucket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate swing and take values with standard errors per bucket, partially pooling related buckets."""
    return shrinkage.estimate_hierarchical_values(
        get_bucketed_pitches(load(spark, data_dir, PITCHES))
    )


def learned_action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest season using smooth action values learned from earlier seasons."""
    keep_columns = ["row_id", *PITCH_KEY, "game_date", "batter", "plate_x", "plate_z"]
    return forecasts.predict_action_values(
        get_bucketed_pitches(load(spark, data_dir, PITCHES), keep_columns)
    )
