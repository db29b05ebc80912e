"""Queries for loading, cleaning and auditing the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.functions.numeric import nans_to_nulls
from platewise.jobs import loading, preparation
from platewise.plans import cleaning, feed_quality, seasons, sketches
from platewise.schema import (
    FEED_LINES,
    MEASUREMENT_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    PITCHES,
)
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

# SQL fragments shared across the query modules.
PITCH_KEY_FIELDS = "game_pk, at_bat_number, pitch_number"
MEASUREMENT_FIELDS = (
    "release_speed, release_spin_rate, release_extension, plate_x, plate_z"
)
PITCH_FIELDS = ", ".join(PITCH_COLUMNS)
IN_BOUNDS = """(release_speed BETWEEN 60 AND 110 AND release_spin_rate BETWEEN 1500 AND 4000
    AND plate_x BETWEEN -2.5 AND 2.5 AND plate_z BETWEEN 0 AND 6.5)"""
IS_FIRST_OCCURRENCE = (
    f"row_number() OVER (PARTITION BY {PITCH_KEY_FIELDS} ORDER BY row_id) = 1"
)


def nan_to_null_sql(*names: str) -> str:
    """Build a ``REPLACE`` clause that converts NaN to null in the given columns."""
    return (
        "REPLACE ("
        + ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in names)
        + ")"
    )


FEED_SQL = f"(SELECT * {nan_to_null_sql(*MEASUREMENT_COLUMNS, 'delta_run_exp', 'launch_speed')} FROM pitches)"


def scan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitches from the start of the first default season through the end of the last."""
    start_date = seasons.SEASON_RANGES[0][0]
    end_date = seasons.SEASON_RANGES[-1][1]
    filtered_df = seasons.filter_date_ranges(
        load(spark, data_dir, PITCHES), [(start_date, end_date)]
    )
    return nans_to_nulls(filtered_df.select("row_id", *PITCH_COLUMNS))


SCAN_DATE_RANGE_SQL = f"""
SELECT row_id, {PITCH_FIELDS} FROM {FEED_SQL} WHERE game_date BETWEEN '2022-03-31' AND '2024-10-01'
"""


def load_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three default seasons to a single raw CSV table and return its rows."""
    loading.load_seasons(
        spark, table_path(data_dir, PITCHES), scratch_folder(spark, "seasons")
    )
    # Read from the source feed because CSV does not distinguish empty strings from nulls.
    return seasons.select_seasons(load(spark, data_dir, PITCHES)).drop("received_at")


LOAD_SEASONS_SQL = f"""
SELECT row_id, year(game_date)::INT AS season, * EXCLUDE (row_id, received_at)
FROM {FEED_SQL}
WHERE game_date BETWEEN '2022-03-31' AND '2022-10-15'
   OR game_date BETWEEN '2023-03-30' AND '2023-10-01'
   OR game_date BETWEEN '2024-03-28' AND '2024-10-01'
"""


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each default season and union the results by column name, keeping duplicates."""
    feed_df = load(spark, data_dir, PITCHES).select("row_id", *PITCH_COLUMNS)
    return seasons.union_tables(
        seasons.select_seasons(feed_df, [date_range])
        for date_range in seasons.SEASON_RANGES
    )


UNION_SEASONS_SQL = f"SELECT row_id, season, {PITCH_FIELDS} FROM ({LOAD_SEASONS_SQL})"


def ingest_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into a typed table and a quarantine table, and return each line's status."""
    result = loading.ingest_lines(
        load(spark, data_dir, FEED_LINES), scratch_folder(spark, "ingest")
    )
    status_dfs = [
        result.pitches.read(spark).withColumn("status", lit("ok")),
        result.quarantine.read(spark),
    ]
    return seasons.union_tables(status_dfs).select(
        "file_id", "line_no", "status", *PITCH_COLUMNS
    )


def backfill_game_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table from the feed in quarterly batches and summarize it by game date."""
    output_dir = scratch_folder(spark, "backfilled")
    table = loading.backfill(
        spark, table_path(data_dir, PITCHES), output_dir, feed_is_complete=True
    )
    return feed_quality.summarize_game_days(table.read())


BACKFILL_GAME_DAYS_SQL = f"""
WITH stored AS (
    SELECT *, date_trunc('quarter', received_at) AS instalment FROM pitches
    QUALIFY row_number() OVER (PARTITION BY {PITCH_KEY_FIELDS} ORDER BY instalment, row_id) = 1)
SELECT game_date, count(*) AS n_pitches, count(DISTINCT game_pk) AS n_games,
    count(DISTINCT instalment) AS n_instalments, count(*) FILTER (instalment > earliest) AS n_backfilled,
    count(*) FILTER (pitch_type IS NULL) AS n_untyped, max(row_id) AS last_row_id
FROM (SELECT *, min(instalment) OVER (PARTITION BY game_date) AS earliest FROM stored)
GROUP BY game_date
"""


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose speed, spin and location are within plausible bounds."""
    return nans_to_nulls(
        cleaning.filter_bounds(load(spark, data_dir, PITCHES)).select(
            "row_id", *PITCH_COLUMNS
        )
    )


FILTER_BOUNDS_SQL = f"SELECT row_id, {PITCH_FIELDS} FROM {FEED_SQL} WHERE {IN_BOUNDS}"


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's five measurements, imputing missing values with the pitch type's median."""
    return cleaning.impute_group_median(
        load(spark, data_dir, PITCHES).select(
            "row_id", "pitch_type", *MEASUREMENT_COLUMNS
        )
    )


_IMPUTATION_EXPRS = ", ".join(
    f"if(pitch_type IS NULL, NULL, coalesce({name}, median({name}) OVER (PARTITION BY pitch_type))) AS {name}"
    for name in MEASUREMENT_COLUMNS
)
IMPUTE_GROUP_MEDIAN_SQL = (
    f"SELECT row_id, pitch_type, {_IMPUTATION_EXPRS} FROM {FEED_SQL}"
)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by pitch key, keeping the first occurrence."""
    return nans_to_nulls(
        cleaning.deduplicate_pitches(load(spark, data_dir, PITCHES)).select(
            "row_id", *PITCH_COLUMNS
        )
    )


DEDUP_KEEP_FIRST_SQL = (
    f"SELECT row_id, {PITCH_FIELDS} FROM {FEED_SQL} QUALIFY {IS_FIRST_OCCURRENCE}"
)


def clean_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and return it."""
    table = preparation.clean(
        spark, table_path(data_dir, PITCHES), scratch_folder(spark, "cleaning")
    )
    return table.read(spark).drop("received_at")


CLEAN_PITCHES_SQL = f"""
SELECT * EXCLUDE (received_at) REPLACE ({_IMPUTATION_EXPRS}) FROM {FEED_SQL} WHERE {IN_BOUNDS} QUALIFY {IS_FIRST_OCCURRENCE}
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and batters remaining after each pipeline stage, from raw feed to leaderboard."""
    return feed_quality.compute_stage_counts(load(spark, data_dir, PITCHES))


STAGE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_PITCHES_SQL}),
batters AS (SELECT count(*) AS n FROM clean WHERE pitch_type IS NOT NULL GROUP BY batter)
SELECT 'raw' AS stage, count(*) AS n FROM pitches
UNION ALL SELECT 'in_bounds', count(*) FROM {FEED_SQL} WHERE {IN_BOUNDS}
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'features', count(pitch_type) FROM clean
UNION ALL SELECT 'batters', count(*) FROM batters
UNION ALL SELECT 'qualified_batters', count(*) FROM batters WHERE n >= 1000
"""


def rejected_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows excluded from the feature table and return their rejection reasons."""
    table = preparation.quarantine_rejects(
        spark, table_path(data_dir, PITCHES), scratch_folder(spark, "rejects")
    )
    return table.read(spark).select(
        "row_id", *PITCH_KEY, "reason", "failed_column", "kept_row_id"
    )


REJECTED_PITCHES_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN (release_speed BETWEEN 60 AND 110) IS NOT TRUE THEN 'release_speed'
        WHEN (release_spin_rate BETWEEN 1500 AND 4000) IS NOT TRUE THEN 'release_spin_rate'
        WHEN (plate_x BETWEEN -2.5 AND 2.5) IS NOT TRUE THEN 'plate_x'
        WHEN (plate_z BETWEEN 0 AND 6.5) IS NOT TRUE THEN 'plate_z' END AS failed_column,
        CASE failed_column WHEN 'release_speed' THEN release_speed WHEN 'release_spin_rate' THEN release_spin_rate
            WHEN 'plate_x' THEN plate_x ELSE plate_z END AS reading,
        min(row_id) FILTER ({IN_BOUNDS}) OVER (PARTITION BY {PITCH_KEY_FIELDS}) AS keeper
    FROM {FEED_SQL})
SELECT row_id, {PITCH_KEY_FIELDS},
    CASE WHEN reading IS NULL THEN 'missing' WHEN failed_column IS NOT NULL THEN 'out_of_bounds'
        WHEN row_id <> keeper THEN 'duplicate' WHEN pitch_type IS NULL THEN 'no_pitch_type' END AS reason,
    failed_column, CASE WHEN reason = 'duplicate' THEN keeper END AS kept_row_id
FROM checked WHERE reason IS NOT NULL
"""


def pitch_type_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact per-pitch-type medians used for imputation during cleaning."""
    return cleaning.compute_pitch_type_medians(load(spark, data_dir, PITCHES))


PITCH_TYPE_MEDIANS_SQL = f"""
SELECT pitch_type, measure, count(reading) AS n_values, count(*) - count(reading) AS n_missing,
    median(reading) AS median
FROM (SELECT pitch_type, {MEASUREMENT_FIELDS} FROM {FEED_SQL} WHERE {IN_BOUNDS} AND pitch_type IS NOT NULL)
UNPIVOT INCLUDE NULLS (reading FOR measure IN ({MEASUREMENT_FIELDS}))
GROUP BY ALL
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw measurements by season: missing values, bound violations and summary statistics."""
    return feed_quality.profile_columns(load(spark, data_dir, PITCHES))


FEED_COLUMN_PROFILE_SQL = f"""
WITH readings AS (
    FROM (SELECT year(game_date)::INT AS season, {MEASUREMENT_FIELDS} FROM {FEED_SQL})
    UNPIVOT INCLUDE NULLS (reading FOR measure IN ({MEASUREMENT_FIELDS}))),
bounds(measure, low, high) AS (VALUES
    ('release_speed', 60, 110), ('release_spin_rate', 1500, 4000), ('plate_x', -2.5, 2.5), ('plate_z', 0, 6.5))
SELECT season, measure, count(*) AS n_rows, count(*) - count(reading) AS n_missing,
    count(*) FILTER (reading < low) AS n_below, count(*) FILTER (reading > high) AS n_above,
    min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value, stddev_pop(reading) AS std_value
FROM readings LEFT JOIN bounds USING (measure)
GROUP BY ALL
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated pitches and the columns in which the duplicates differ."""
    return feed_quality.find_duplicate_conflicts(load(spark, data_dir, PITCHES))


_CONFLICT_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in feed_quality.DUPLICATE_COMPARISON_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT {PITCH_KEY_FIELDS}, count(*) AS n_copies,
    count(DISTINCT row(pitch_type, {MEASUREMENT_FIELDS}, description, delta_run_exp)) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id, concat_ws(',', {_CONFLICT_EXPRS}) AS differing
FROM {FEED_SQL} GROUP BY {PITCH_KEY_FIELDS} HAVING n_copies > 1
"""


def pitch_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find at-bats with gaps in the pitch sequence or invalid counts."""
    return feed_quality.audit_pitch_sequences(load(spark, data_dir, PITCHES))


PITCH_SEQUENCE_AUDIT_SQL = f"""
WITH checked AS (
    SELECT game_pk, at_bat_number, pitch_number <> coalesce(lag(pitch_number) OVER at_bat, 0) + 1 AS gap,
        NOT (balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2 AND outs_when_up BETWEEN 0 AND 2) AS illegal,
        balls < lag(balls) OVER at_bat OR strikes < lag(strikes) OVER at_bat AS went_back
    FROM ({DEDUP_KEEP_FIRST_SQL})
    WINDOW at_bat AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number))
SELECT game_pk, at_bat_number, count(*) AS n_pitches, count(*) FILTER (gap) AS n_gaps,
    count(*) FILTER (illegal) AS n_illegal, count(*) FILTER (went_back) AS n_backward
FROM checked GROUP BY ALL HAVING n_gaps + n_illegal + n_backward > 0
"""


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each measurement by pitch type."""
    return sketches.estimate_measurement_quantiles(load(spark, data_dir, PITCHES))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct player and pitch counts per period."""
    return preparation.summarize_cardinality(
        spark, table_path(data_dir, PITCHES), scratch_folder(spark, "sketches")
    )
