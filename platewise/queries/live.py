"""Queries that build the live tables by replaying a data directory's rows as a stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.functions.pitch import season
from platewise.model.ensemble import TreeModel
from platewise.operators.joins import Lookup
from platewise.plans.decisions import ActionValues, get_bucketed_pitches
from platewise.plans.seasons import get_latest_season
from platewise.queries.batters import NAMES_SQL, registered_names
from platewise.queries.expectancy import HALF_INNING_WINDOW, STATE_EXPR
from platewise.queries.feed import (
    FEED_SQL,
    IN_BOUNDS,
    IS_FIRST_OCCURRENCE,
    PITCH_KEY_FIELDS,
    PITCH_FIELDS,
)
from platewise.queries.revised import LATEST_REVISIONS_SQL
from platewise.queries.standings import PREDICTED_SQL
from platewise.queries.values import (
    BUCKET_VALUES_SQL,
    BUCKETED_SUBQUERY,
    scored_pitches_sql,
)
from platewise.schema import FEATURES, MODEL_INPUTS, PITCH_COLUMNS, PITCHES, REVISIONS
from platewise.sources.tables import load, table_path
from platewise.streaming import aggregates, pitches
from platewise.streaming.runner import replay, replay_table
from platewise.workspace import materialize, scratch_folder


def _replay_pitches(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = PITCH_COLUMNS
) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, PITCHES), PITCHES, ["row_id", *columns]
    )


def stream_clean_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the streaming feed, imputing missing values with the feature table's medians."""
    pitch_stream = _replay_pitches(spark, data_dir)
    output_dir = scratch_folder(spark, "live")
    pitches.maintain_clean_pitches(
        pitch_stream, load(spark, data_dir, FEATURES), output_dir
    ).awaitTermination()
    return pitches.read_clean_pitches(spark, output_dir)


STREAM_CLEAN_PITCHES_SQL = f"""
WITH winners AS (SELECT row_id, {PITCH_FIELDS} FROM {FEED_SQL} WHERE {IN_BOUNDS} QUALIFY {IS_FIRST_OCCURRENCE}),
history AS (
    SELECT pitch_type, median(release_extension) AS usual
    FROM labeled_pitches WHERE NOT isnan(release_extension) GROUP BY ALL)
SELECT winners.* REPLACE (coalesce(release_extension, usual) AS release_extension),
    winners.release_extension IS NULL AND usual IS NOT NULL AS extension_filled
FROM winners LEFT JOIN history USING (pitch_type) WHERE pitch_type IS NOT NULL
"""


def stream_bucket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streaming feed and return the final bucket values."""
    pitch_stream = _replay_pitches(spark, data_dir, pitches.VALUE_COLUMNS)
    output_dir = scratch_folder(spark, "live")
    pitches.maintain_bucket_values(pitch_stream, output_dir).awaitTermination()
    return pitches.read_bucket_values(spark, output_dir)


STREAM_BUCKET_VALUES_SQL = BUCKET_VALUES_SQL


def stream_game_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the latest season, score it with action values from prior seasons and report by game and batter."""
    raw_df = load(spark, data_dir, PITCHES)
    output_dir = scratch_folder(spark, "live")
    bucketed_df = materialize(get_bucketed_pitches(raw_df, ["game_date"]))
    latest_season = get_latest_season(bucketed_df)
    action_values = ActionValues.estimate(
        bucketed_df.filter(season() < lit(latest_season))
    )
    # Replay whole games so that deduplication also sees duplicates dated in another year.
    games_lookup = Lookup.computed(
        raw_df.filter(season() == lit(latest_season)).select("game_pk").distinct()
    )
    columns = ["row_id", *pitches.VALUE_COLUMNS, "game_date", "batter"]
    pitch_stream = replay(
        games_lookup.attach(raw_df, "game_pk", "left_semi").select(*columns)
    )
    pitches.maintain_game_feedback(
        pitch_stream, action_values, latest_season, output_dir
    ).awaitTermination()
    return pitches.read_game_feedback(spark, output_dir)


_WITH_HISTORY_FLAG_SQL = f"(SELECT *, year(game_date) < max(year(game_date)) OVER () AS is_history FROM {BUCKETED_SUBQUERY})"
STREAM_GAME_FEEDBACK_SQL = f"""
SELECT game_pk, batter, count(*) AS n_pitches, -sum(decision_delta) AS runs_lost,
    first(at_bat_number ORDER BY regret, at_bat_number, pitch_number) FILTER (regret < 0) AS worst_at_bat,
    first(pitch_number ORDER BY regret, at_bat_number, pitch_number) FILTER (regret < 0) AS worst_pitch
FROM (SELECT *, round(decision_delta, 9) AS regret FROM {scored_pitches_sql(_WITH_HISTORY_FLAG_SQL, evidence="is_history")})
WHERE NOT is_history GROUP BY game_pk, batter
"""


def stream_half_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each half-inning's runs and state sequence from the streaming feed."""
    pitch_stream = _replay_pitches(spark, data_dir, pitches.STATE_COLUMNS)
    output_dir = scratch_folder(spark, "live")
    pitches.maintain_half_innings(pitch_stream, output_dir).awaitTermination()
    return pitches.read_half_innings(spark, output_dir)


STREAM_HALF_INNINGS_SQL = f"""
WITH once AS (
    SELECT *, {STATE_EXPR} AS state FROM pitches
    QUALIFY row_number() OVER (PARTITION BY {PITCH_KEY_FIELDS}, inning, inning_topbot ORDER BY row_id) = 1)
SELECT game_pk, inning, inning_topbot, count(*) AS n_pitches, count(DISTINCT at_bat_number) AS n_at_bats,
    max(post_bat_score) - min(bat_score) AS runs,
    string_agg(state, '>' ORDER BY at_bat_number, pitch_number) FILTER (state IS DISTINCT FROM state_before)
    AS state_path
FROM (SELECT *, lag(state) OVER ({HALF_INNING_WINDOW}) AS state_before FROM once)
GROUP BY ALL
"""


def stream_batter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streaming feature rows with the saved model and return the live standings."""
    output_dir = scratch_folder(spark, "live")
    feature_stream = replay_table(
        spark, table_path(data_dir, FEATURES), FEATURES, ["batter", *MODEL_INPUTS]
    )
    model = TreeModel.load(spark, data_dir)
    names_df = materialize(registered_names(spark, data_dir))
    aggregates.maintain_standings(
        feature_stream, model, names_df, output_dir
    ).awaitTermination()
    return aggregates.read_standings(spark, output_dir)


STREAM_BATTER_SCORES_SQL = f"""
WITH batters AS (
    SELECT batter, batter_name, count(*) AS n_pitches, avg(100 * prediction) AS per100,
        per100 - any_value(everyone) AS advantage_per100, batter_name IS NOT NULL AND n_pitches >= 1000 AS ranked
    FROM (SELECT *, avg(100 * prediction) OVER () AS everyone FROM {PREDICTED_SQL}) LEFT JOIN {NAMES_SQL} USING (batter)
    GROUP BY batter, batter_name)
SELECT * EXCLUDE (ranked),
    CASE WHEN ranked THEN row_number() OVER (PARTITION BY ranked ORDER BY per100 DESC, batter) END AS place
FROM batters
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed records that are invalid, late or missing a pitch type in sliding 24-hour windows."""
    pitch_stream = _replay_pitches(spark, data_dir, aggregates.HEALTH_COLUMNS)
    output_dir = scratch_folder(spark, "live")
    aggregates.maintain_feed_health(pitch_stream, output_dir).awaitTermination()
    return aggregates.read_feed_health(spark, output_dir)


STREAM_FEED_HEALTH_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(earlier_by) AS window_start, count(*) AS n_rows,
    count(*) FILTER ({IN_BOUNDS} IS NOT TRUE) AS n_invalid, count(*) FILTER (pitch_type IS NULL) AS n_untyped,
    count(*) FILTER (delay >= 2) AS n_late, max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - game_date AS delay, unnest([0, 6, 12, 18]) AS earlier_by FROM {FEED_SQL})
GROUP BY ALL
"""


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each pitch from a change stream with duplicate and out-of-order events."""
    output_dir = scratch_folder(spark, "live")
    change_stream = replay_table(
        spark, table_path(data_dir, REVISIONS), REVISIONS, list(REVISIONS.columns)
    )
    aggregates.maintain_latest_revisions(change_stream, output_dir).awaitTermination()
    return aggregates.read_latest_revisions(spark, output_dir)


STREAM_APPLY_REVISIONS_SQL = f"""
SELECT {PITCH_FIELDS}, revision_id, change_kind = 'delete' AS deleted, n_revisions FROM {LATEST_REVISIONS_SQL}
"""
