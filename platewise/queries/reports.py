"""Scouting and trend reports on the regret of batters' observed swing decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import preparation
from platewise.plans import (
    archetypes,
    comparables,
    decisions,
    forecasts,
    ratings,
    scouting,
    trends,
)
from platewise.queries.feed import FEED_SQL, IS_FIRST_OCCURRENCE, PITCH_KEY_FIELDS
from platewise.queries.values import BUCKET_KEY, SCORED_SUBQUERY
from platewise.schema import PITCH_KEY, PITCHES, CHRONOLOGICAL_ORDER
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

_REGRETS_SQL = f"""(
    SELECT *, floor(plate_x)::INT AS zone_x, floor(plate_z)::INT AS zone_z, year(game_date)::INT AS season
    FROM {SCORED_SUBQUERY} WHERE decision_delta IS NOT NULL)"""
_CAREER_WINDOW = f"PARTITION BY batter ORDER BY game_date, {PITCH_KEY_FIELDS}"


def _load_rated_pitches(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return decisions.get_rated_pitches(load(spark, data_dir, PITCHES), extra_columns)


def batter_loss_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five count and zone combinations where each batter loses the most runs."""
    return scouting.find_loss_hotspots(
        _load_rated_pitches(spark, data_dir, "batter", "plate_x", "plate_z")
    )


BATTER_LOSS_HOTSPOTS_SQL = f"""
WITH spots AS (
    SELECT batter, balls, strikes, zone_x, zone_z, count(*) AS n_pitches,
        count(*) FILTER (is_swing = 1 AND decision_delta < 0) AS n_bad_swings,
        count(*) FILTER (is_swing = 0 AND decision_delta < 0) AS n_bad_takes, -sum(decision_delta) AS runs_lost
    FROM {_REGRETS_SQL} GROUP BY ALL)
SELECT batter,
    row_number() OVER (PARTITION BY batter ORDER BY round(runs_lost, 9) DESC, balls, strikes, zone_x, zone_z)::INT
    AS place,
    * EXCLUDE (batter)
FROM spots WHERE n_bad_swings + n_bad_takes > 0 QUALIFY place <= 5
"""


def attack_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch types and zones that induce each batter's worst decisions, by pitcher handedness."""
    return scouting.build_attack_plan(
        _load_rated_pitches(spark, data_dir, "batter", "p_throws", "plate_x", "plate_z")
    )


ATTACK_PLAN_SQL = f"""
WITH faced AS (
    SELECT batter, p_throws, pitch_type, zone_x, zone_z, count(*) AS n_pitches,
        100 * avg(decision_delta) AS regret_per100, 100 * any_value(everyone) AS league_per100
    FROM (SELECT *, avg(decision_delta) OVER (PARTITION BY p_throws, pitch_type, zone_x, zone_z) AS everyone
          FROM {_REGRETS_SQL})
    GROUP BY ALL)
SELECT batter, p_throws,
    row_number() OVER (PARTITION BY batter, p_throws ORDER BY round(regret_per100, 9), pitch_type, zone_x, zone_z)::INT
    AS place, * EXCLUDE (batter, p_throws)
FROM faced WHERE n_pitches >= 30 AND regret_per100 < 0 QUALIFY place <= 3
"""


def pitcher_induced_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute induced regret by pitcher and pitch type, controlling for location and count."""
    return scouting.compute_induced_regret(
        _load_rated_pitches(spark, data_dir, "pitcher")
    )


PITCHER_INDUCED_REGRET_SQL = f"""
SELECT pitcher, pitch_type, count(*) AS n_pitches, count(*) / any_value(thrown) AS usage,
    100 * avg(decision_delta) AS regret_per100, 100 * avg(usual) AS usual_per100,
    usual_per100 - regret_per100 AS induced_per100
FROM (SELECT *, avg(decision_delta) OVER (PARTITION BY {BUCKET_KEY}) AS usual,
        count(*) OVER (PARTITION BY pitcher) AS thrown FROM {_REGRETS_SQL})
GROUP BY pitcher, pitch_type
"""


def sequencing_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute induced regret for each pair of previous and current pitch types."""
    return scouting.compute_sequencing_effects(
        _load_rated_pitches(spark, data_dir, *PITCH_KEY)
    )


SEQUENCING_EFFECTS_SQL = f"""
WITH pitch AS (SELECT *, avg(decision_delta) OVER (PARTITION BY {BUCKET_KEY}) AS usual FROM {_REGRETS_SQL}),
setup AS (SELECT game_pk, at_bat_number, pitch_number + 1 AS pitch_number, pitch_type AS previous_type FROM pitch)
SELECT previous_type, pitch_type, count(*) AS n_pitches, avg(is_swing) AS swing_rate,
    100 * avg(decision_delta) AS regret_per100, 100 * avg(usual) - regret_per100 AS induced_per100
FROM pitch LEFT JOIN setup USING ({PITCH_KEY_FIELDS}) GROUP BY previous_type, pitch_type
"""


def batter_aggression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's runs lost from swinging too often and too rarely."""
    return scouting.compute_aggression(_load_rated_pitches(spark, data_dir, "batter"))


BATTER_AGGRESSION_SQL = f"""
SELECT batter, count(*) AS n_pitches, avg(is_swing) AS swing_rate, avg(usual) AS league_swing_rate,
    avg((ev_swing > ev_take)::INT) AS best_swing_rate, -100 * avg(is_swing * decision_delta) AS swing_loss_per100,
    -100 * avg((1 - is_swing) * decision_delta) AS take_loss_per100
FROM (SELECT *, avg(is_swing) OVER (PARTITION BY {BUCKET_KEY}) AS usual FROM {_REGRETS_SQL})
GROUP BY batter
"""


def power_vs_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank batters by power (median exit velocity) and by plate discipline (mean regret)."""
    return scouting.power_vs_discipline(
        _load_rated_pitches(spark, data_dir, "batter", "description", "launch_speed")
    )


POWER_VS_DISCIPLINE_SQL = f"""
WITH batters AS (
    SELECT batter, count(*) AS n_pitches,
        count(launch_speed) FILTER (description IN ('hit_into_play', 'hit_into_play_score')) AS n_batted,
        median(launch_speed) FILTER (description IN ('hit_into_play', 'hit_into_play_score')) AS power,
        100 * avg(decision_delta) AS regret_per100,
        100 * avg(delta_run_exp - if(is_swing = 1, ev_swing, ev_take)) AS outcome_per100
    FROM {_REGRETS_SQL} GROUP BY batter HAVING n_pitches >= 1000 AND n_batted > 0)
SELECT *, rank() OVER (ORDER BY round(power, 9) DESC) AS power_rank,
    rank() OVER (ORDER BY round(regret_per100, 9) DESC) AS discipline_rank, discipline_rank - power_rank AS rank_gap
FROM batters
"""


def swing_take_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of swinging over taking, and league runs lost, by batter side, count and location."""
    return scouting.build_swing_take_map(_load_rated_pitches(spark, data_dir, "stand"))


SWING_TAKE_MAP_SQL = f"""
SELECT stand, balls, strikes, g_x, g_z, count(*) AS n_pitches,
    count(*) FILTER (swing_supported AND take_supported) AS n_supported, avg(is_swing) AS swing_rate,
    avg(ev_swing - ev_take) AS swing_edge, -sum(decision_delta) AS runs_lost
FROM {_REGRETS_SQL} GROUP BY ALL
"""


def regret_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regret over a cube of season, team, batter side and pitcher handedness."""
    extra_columns = (
        "batter",
        "game_date",
        "stand",
        "p_throws",
        "inning_topbot",
        "home_team",
        "away_team",
    )
    return scouting.compute_regret_splits(
        _load_rated_pitches(spark, data_dir, *extra_columns)
    )


REGRET_SPLITS_SQL = f"""
SELECT season, team, stand, p_throws, count(*) AS n_pitches, count(DISTINCT batter) AS n_batters,
    avg(is_swing) AS swing_rate, -sum(decision_delta) AS runs_lost, 100 * avg(decision_delta) AS regret_per100
FROM (SELECT *, if(inning_topbot = 'Top', away_team, home_team) AS team FROM {_REGRETS_SQL})
GROUP BY CUBE (season, team, stand, p_throws) HAVING n_pitches > 0
"""


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's advantage by season and its year-over-year change."""
    return trends.compute_season_over_season(
        _load_rated_pitches(spark, data_dir, "batter", "game_date")
    )


SEASON_OVER_SEASON_SQL = f"""
WITH seasons AS (
    SELECT batter, season, count(*) AS n_pitches, 100 * (avg(decision_delta) - any_value(everyone)) AS advantage_per100
    FROM (SELECT *, avg(decision_delta) OVER (PARTITION BY season) AS everyone FROM {_REGRETS_SQL}) GROUP BY ALL)
SELECT this_year.*, last_year.n_pitches AS previous_pitches, last_year.advantage_per100 AS previous_per100,
    this_year.advantage_per100 - last_year.advantage_per100 AS change_per100
FROM seasons this_year
LEFT JOIN seasons last_year ON last_year.batter = this_year.batter AND last_year.season = this_year.season - 1
"""


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's 200-pitch rolling and cumulative mean regret at every pitch."""
    return trends.rolling_form(
        _load_rated_pitches(spark, data_dir, "batter", *CHRONOLOGICAL_ORDER)
    )


ROLLING_FORM_SQL = f"""
SELECT {PITCH_KEY_FIELDS}, batter, game_date, row_number() OVER ({_CAREER_WINDOW}) AS seq,
    CASE WHEN seq >= 200 THEN 100 * avg(decision_delta) OVER ({_CAREER_WINDOW} ROWS 199 PRECEDING) END AS form_per100,
    100 * avg(decision_delta) OVER ({_CAREER_WINDOW}) AS career_per100
FROM {_REGRETS_SQL}
"""


def metric_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-half reliability by minimum sample size to show when regret stabilizes."""
    return trends.compute_split_half_reliability(
        _load_rated_pitches(spark, data_dir, "batter", *CHRONOLOGICAL_ORDER)
    )


METRIC_RELIABILITY_SQL = f"""
WITH batters AS (
    SELECT count(*) AS n, avg(decision_delta) FILTER (seq % 2 = 1) AS odd_mean,
        avg(decision_delta) FILTER (seq % 2 = 0) AS even_mean
    FROM (SELECT *, row_number() OVER ({_CAREER_WINDOW}) AS seq FROM {_REGRETS_SQL}) GROUP BY batter)
SELECT min_pitches, count(n) AS n_batters, avg(n) AS mean_pitches,
    CASE WHEN n_batters >= 3 THEN nullif(corr(odd_mean, even_mean), 'NaN') END AS half_correlation
FROM (VALUES (100), (250), (500), (1000)) thresholds(min_pitches) LEFT JOIN batters ON n >= min_pitches
GROUP BY min_pitches
"""


def bootstrap_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each qualified batter's regret."""
    return trends.bootstrap_regret(
        _load_rated_pitches(spark, data_dir, "row_id", "batter")
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit batter and pitcher ratings jointly, shrinking small-sample estimates toward the league mean."""
    return ratings.fit_opponent_adjusted_ratings(
        _load_rated_pitches(spark, data_dir, "batter", "pitcher")
    )


def batter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four archetypes by their swing rates."""
    bucketed_df = decisions.get_bucketed_pitches(
        load(spark, data_dir, PITCHES), ["batter"]
    )
    return archetypes.cluster_batters(archetypes.compute_swing_rates(bucketed_df))


def at_bat_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary table with each at-bat's decision sequence and runs lost."""
    output_dir = scratch_folder(spark, "at_bats")
    return preparation.build_at_bats(
        spark, table_path(data_dir, PITCHES), output_dir
    ).read(spark)


AT_BAT_LEDGER_SQL = f"""
WITH once AS (
    SELECT *, CASE is_swing WHEN 1 THEN 'S' WHEN 0 THEN 'T' ELSE '?' END AS letter
    FROM (FROM {FEED_SQL} QUALIFY {IS_FIRST_OCCURRENCE})
    LEFT JOIN (SELECT {PITCH_KEY_FIELDS}, is_swing, decision_delta FROM {_REGRETS_SQL}) USING ({PITCH_KEY_FIELDS}))
SELECT game_pk, at_bat_number, last(game_date ORDER BY pitch_number) AS game_date,
    last(batter ORDER BY pitch_number) AS batter, last(pitcher ORDER BY pitch_number) AS pitcher,
    count(*) AS n_pitches, count(decision_delta) AS n_rated,
    string_agg(if(decision_delta < -1e-9, lower(letter), letter), '' ORDER BY pitch_number) AS choices,
    -sum(decision_delta) AS runs_lost, last(play_result ORDER BY pitch_number) AS play_result,
    sum(post_bat_score - bat_score)::BIGINT AS runs, sum(delta_run_exp) AS run_value
FROM once GROUP BY game_pk, at_bat_number
"""


def comparable_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bad decision to the five most similar pitches where a batter chose the opposite action."""
    return comparables.find_comparable_pitches(load(spark, data_dir, PITCHES))


def forecast_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each batter's advantage from prior seasons and return it with the latest season's actual value."""
    return forecasts.forecast_advantages(load(spark, data_dir, PITCHES))


def swing_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the swing probability of each pitch in the latest season, for a typical batter and the actual batter."""
    return forecasts.predict_swing_probabilities(load(spark, data_dir, PITCHES))
