"""Queries for each stage of the swing/take value pipeline, from clean pitches to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions import pitch
from platewise.jobs import preparation
from platewise.plans import cleaning, decisions
from platewise.queries.expectancy import RUN_EXPECTANCY_DELTA_SQL
from platewise.queries.feed import (
    CLEAN_PITCHES_SQL,
    FEED_SQL,
    IN_BOUNDS,
    PITCH_KEY_FIELDS,
)
from platewise.schema import (
    BUCKET_COLUMNS,
    FEATURES,
    LABEL,
    PITCH_KEY,
    PITCHES,
    RUN_EXPECTANCY,
)
from platewise.sources.tables import load, write_table
from platewise.workspace import materialize, scratch_folder

# SQL fragments shared by several queries.
BUCKET_KEY = "g_x, g_z, pitch_type, balls, strikes"
IS_SWING = """coalesce(description IN ('swinging_strike', 'swinging_strike_blocked', 'foul', 'foul_tip',
    'hit_into_play', 'hit_into_play_score'), false)::INT"""
SUPPORTED_VALUE_AGGREGATES = """
    count(*) AS n_rows,
    count(delta_run_exp) FILTER (is_swing = 1) AS n_swing, count(delta_run_exp) FILTER (is_swing = 0) AS n_take,
    CASE WHEN n_swing >= 30 THEN avg(delta_run_exp) FILTER (is_swing = 1) END AS ev_swing,
    CASE WHEN n_take >= 30 THEN avg(delta_run_exp) FILTER (is_swing = 0) END AS ev_take"""
REGRET = """CASE WHEN ev_swing + ev_take IS NOT NULL
    THEN if(is_swing = 1, ev_swing, ev_take) - greatest(ev_swing, ev_take) END"""


def bucketed_sql(pitches_sql: str, cell_size: float = 0.3) -> str:
    """Build SQL that adds the swing flag and grid cell, dropping rows with a null ``pitch_type``."""
    return f"""(
    SELECT *, {IS_SWING} AS is_swing,
        floor(plate_x / {cell_size}e0)::INT AS g_x, floor(plate_z / {cell_size}e0)::INT AS g_z
    FROM ({pitches_sql}) WHERE pitch_type IS NOT NULL)"""


def scored_pitches_sql(
    source_sql: str,
    value_column: str = "delta_run_exp",
    min_obs: int = 30,
    evidence: str = "true",
) -> str:
    """Build SQL that adds action values and regret to bucketed rows.

    The values are estimated only from rows matching the ``evidence`` predicate.
    """
    return f"""(
    SELECT *, own_swing IS NOT NULL AS swing_supported, own_take IS NOT NULL AS take_supported,
        coalesce(own_swing, avg(own_swing) FILTER ({evidence}) OVER ()) AS ev_swing,
        coalesce(own_take, avg(own_take) FILTER ({evidence}) OVER ()) AS ev_take,
        {REGRET} AS decision_delta
    FROM (
        SELECT *, CASE WHEN count(swung) OVER bucket >= {min_obs} THEN avg(swung) OVER bucket END AS own_swing,
            CASE WHEN count(taken) OVER bucket >= {min_obs} THEN avg(taken) OVER bucket END AS own_take
        FROM (SELECT *, CASE WHEN {evidence} AND is_swing = 1 THEN {value_column} END AS swung,
                CASE WHEN {evidence} AND is_swing = 0 THEN {value_column} END AS taken FROM {source_sql})
        WINDOW bucket AS (PARTITION BY {BUCKET_KEY})))"""


BUCKETED_SUBQUERY = bucketed_sql(CLEAN_PITCHES_SQL)
SCORED_SUBQUERY = scored_pitches_sql(BUCKETED_SUBQUERY)


def _load_bucketed_pitches(
    spark: SparkSession, data_dir: str, *keep_columns: str
) -> DataFrame:
    return decisions.get_bucketed_pitches(load(spark, data_dir, PITCHES), keep_columns)


def drop_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that have both plate coordinates."""
    located_pitches = decisions.drop_missing_location(load(spark, data_dir, PITCHES))
    return located_pitches.select("row_id", *PITCH_KEY, "plate_x", "plate_z")


DROP_MISSING_LOCATION_SQL = f"""
SELECT row_id, {PITCH_KEY_FIELDS}, plate_x, plate_z FROM {FEED_SQL} WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL
"""


def flag_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swing flag for each feed record."""
    return load(spark, data_dir, PITCHES).select(
        "row_id", "description", pitch.swing_flag().alias("is_swing")
    )


FLAG_SWING_SQL = f"SELECT row_id, description, {IS_SWING} AS is_swing FROM pitches"


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cell of each feed record that passes the range checks."""
    in_bounds_pitches = cleaning.filter_bounds(load(spark, data_dir, PITCHES))
    return decisions.assign_buckets(in_bounds_pitches).select(
        "row_id", "plate_x", "plate_z", "g_x", "g_z"
    )


GRID_CELL_SQL = f"""
SELECT row_id, plate_x, plate_z, floor(plate_x / 0.3e0)::INT AS g_x, floor(plate_z / 0.3e0)::INT AS g_z
FROM {FEED_SQL} WHERE {IN_BOUNDS}
"""


def choose_run_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean pitch's run value, using a single source for the whole table."""
    raw_pitches = load(spark, data_dir, PITCHES)
    deduplicated = cleaning.deduplicate_pitches(cleaning.filter_bounds(raw_pitches))
    clean_pitches = materialize(
        deduplicated.select("row_id", *PITCH_KEY, "delta_run_exp")
    )
    return decisions.with_run_value(
        clean_pitches, load(spark, data_dir, RUN_EXPECTANCY), raw_pitches
    ).select("row_id", "delta_re")


_WITH_RUN_VALUE = f"""
SELECT clean.*, deltas.delta_re AS state_value,
    if(count(delta_run_exp) OVER () > 0, delta_run_exp, state_value) AS run_value
FROM ({CLEAN_PITCHES_SQL}) clean JOIN ({RUN_EXPECTANCY_DELTA_SQL}) deltas USING ({PITCH_KEY_FIELDS})
"""
CHOOSE_RUN_VALUE_SQL = f"SELECT row_id, run_value AS delta_re FROM ({_WITH_RUN_VALUE})"


def bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean run value of swings and takes per bucket, regardless of sample size."""
    bucket_means = decisions.compute_bucket_values(
        _load_bucketed_pitches(spark, data_dir), min_obs=1
    )
    return bucket_means.withColumnsRenamed(
        {"ev_swing": "mean_swing", "ev_take": "mean_take"}
    )


BUCKET_STATS_SQL = f"""
SELECT {BUCKET_KEY}, count(*) AS n_rows, count(swung) AS n_swing, count(taken) AS n_take,
    avg(swung) AS mean_swing, avg(taken) AS mean_take
FROM {SCORED_SUBQUERY} GROUP BY ALL
"""


def bucket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swing and take values per bucket, null where an action has too few observations."""
    return decisions.compute_bucket_values(_load_bucketed_pitches(spark, data_dir))


BUCKET_VALUES_SQL = f"SELECT {BUCKET_KEY}, {SUPPORTED_VALUE_AGGREGATES} FROM {BUCKETED_SUBQUERY} GROUP BY {BUCKET_KEY}"


def supported_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets with enough observations for at least one action."""
    return decisions.filter_supported_buckets(bucket_values(spark, data_dir))


SUPPORTED_BUCKETS_SQL = (
    f"SELECT * FROM ({BUCKET_VALUES_SQL}) WHERE n_swing >= 30 OR n_take >= 30"
)


def attach_bucket_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pitch to its bucket's action values, null where an action has too few observations."""
    bucketed = materialize(_load_bucketed_pitches(spark, data_dir, "row_id"))
    return (
        decisions.ActionValues.estimate(bucketed)
        .attach(bucketed)
        .select("row_id", *BUCKET_COLUMNS, "ev_swing", "ev_take")
    )


ATTACH_BUCKET_EV_SQL = f"SELECT row_id, {BUCKET_KEY}, own_swing AS ev_swing, own_take AS ev_take FROM {SCORED_SUBQUERY}"


def fill_sparse_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's action values, imputing the league mean where an action has too few observations."""
    scored = decisions.pitch_regret(load(spark, data_dir, PITCHES), ["row_id"])
    return scored.select(
        "row_id", "swing_supported", "take_supported", "ev_swing", "ev_take"
    )


FILL_SPARSE_EV_SQL = f"SELECT row_id, swing_supported, take_supported, ev_swing, ev_take FROM {SCORED_SUBQUERY}"


def decision_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swing flag and decision regret for each pitch."""
    return decisions.pitch_regret(load(spark, data_dir, PITCHES), ["row_id"]).select(
        "row_id", "is_swing", LABEL
    )


DECISION_REGRET_SQL = f"SELECT row_id, is_swing, decision_delta FROM {SCORED_SUBQUERY}"


def pitch_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch with its key, date, batter, pitcher, action values and regret."""
    return decisions.pitch_regret(load(spark, data_dir, PITCHES))


PITCH_REGRET_SQL = f"""
SELECT row_id, {PITCH_KEY_FIELDS}, game_date, batter, pitcher, stand, p_throws, plate_x, plate_z, {BUCKET_KEY}, is_swing,
    delta_run_exp, swing_supported, take_supported, ev_swing, ev_take, decision_delta
FROM {SCORED_SUBQUERY}
"""


def _write_features(
    spark: SparkSession,
    data_dir: str,
    raw_pitches: DataFrame,
    file_format: str = "parquet",
) -> DataFrame:
    features = decisions.build_features_from_raw(
        raw_pitches, load(spark, data_dir, RUN_EXPECTANCY)
    )
    return write_table(
        features, scratch_folder(spark, "features"), preparation.FEATURES, file_format
    ).read(spark)


def decision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return it."""
    return _write_features(spark, data_dir, load(spark, data_dir, PITCHES))


_FEATURE_FIELDS = ", ".join(FEATURES.columns)
DECISION_FEATURES_SQL = f"SELECT {_FEATURE_FIELDS} FROM {scored_pitches_sql(bucketed_sql(_WITH_RUN_VALUE), 'run_value')}"


def decision_features_base_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, deriving run values from base-out run expectancy only."""
    return _write_features(
        spark, data_dir, load(spark, data_dir, PITCHES).drop("delta_run_exp")
    )


DECISION_FEATURES_BASE_OUT_SQL = f"""
SELECT {_FEATURE_FIELDS} FROM {scored_pitches_sql(bucketed_sql(_WITH_RUN_VALUE), "state_value")}
"""


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature columns for each pitch with plate coordinates, without writing the table."""
    return decisions.build_features_from_raw(
        load(spark, data_dir, PITCHES), load(spark, data_dir, RUN_EXPECTANCY)
    )


PROJECT_FEATURES_SQL = DECISION_FEATURES_SQL


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV with a header, then read it back."""
    return _write_features(spark, data_dir, load(spark, data_dir, PITCHES), "csv")


WRITE_CSV_SQL = DECISION_FEATURES_SQL
