"""Per-game summaries aggregated from pitch-level data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lower,
    max_by,
    sort_array,
    struct,
    when,
)

from platewise.functions.numeric import regret_to_loss, nan_to_null, ranking_value
from platewise.operators.sequences import with_next_value
from platewise.plans.cleaning import deduplicate_pitches
from platewise.plans.decisions import is_mistake, get_rated_pitches
from platewise.schema import AT_BAT_KEY, HALF_INNING_KEY, LABEL, PITCH_KEY

REPORT_KEY = ("game_pk", "batter")


def build_batter_reports(rated: DataFrame) -> DataFrame:
    """Return each batter's runs lost and costliest pitch per game, breaking ties by earliest pitch."""
    regret = ranking_value(LABEL)
    worst_pitch = F.min(
        when(regret < 0, struct(regret, "at_bat_number", "pitch_number"))
    )
    return rated.groupBy(*REPORT_KEY).agg(
        count("*").alias("n_pitches"),
        regret_to_loss(F.sum(LABEL)).alias("runs_lost"),
        worst_pitch["at_bat_number"].alias("worst_at_bat"),
        worst_pitch["pitch_number"].alias("worst_pitch"),
    )


def summarize_at_bats(raw: DataFrame) -> DataFrame:
    """Return one row per at-bat with its players, swing decisions, runs lost and result.

    ``choices`` has one character per pitch, in order: S for a swing, T for a take (lowercase if it was the worse
    action) and ? for an unrated pitch. The batter, pitcher and result come from the last available pitch.
    """
    rated = get_rated_pitches(raw, PITCH_KEY).select(*PITCH_KEY, "is_swing", LABEL)
    pitches = deduplicate_pitches(raw, for_join=True).join(
        rated, list(PITCH_KEY), "left"
    )
    action_code = (
        when(col("is_swing") == 1, "S").when(col("is_swing") == 0, "T").otherwise("?")
    )
    choice = struct(
        "pitch_number",
        when(is_mistake(), lower(action_code)).otherwise(action_code).alias("letter"),
    )
    last_pitch = max_by(
        struct("game_date", "batter", "pitcher", "play_result"), "pitch_number"
    )
    return pitches.groupBy(*AT_BAT_KEY).agg(
        *(last_pitch[name].alias(name) for name in ("game_date", "batter", "pitcher")),
        count("*").alias("n_pitches"),
        count(LABEL).alias("n_rated"),
        array_join(sort_array(collect_list(choice))["letter"], "").alias("choices"),
        regret_to_loss(F.sum(LABEL)).alias("runs_lost"),
        last_pitch["play_result"].alias("play_result"),
        F.sum(col("post_bat_score").cast("bigint") - col("bat_score")).alias("runs"),
        F.sum(nan_to_null("delta_run_exp")).alias("run_value"),
    )


def summarize_half_innings(pitches: DataFrame) -> DataFrame:
    """Return each half-inning's counts, runs and state path, collecting only the pitches that end a ``state``."""
    order_columns = ["at_bat_number", "pitch_number"]
    pitch_states = pitches.withColumn("now", struct("at_bat_number", "state"))

    def differs_from_next(name: str) -> Column:
        return ~col(name).eqNullSafe(col(f"next.{name}"))

    path_steps = collect_list(
        when(differs_from_next("state"), struct(*order_columns, "state"))
    )
    return (
        with_next_value(pitch_states, HALF_INNING_KEY, order_columns, "now", "next")
        .groupBy(*HALF_INNING_KEY)
        .agg(
            count("*").alias("n_pitches"),
            count_if(differs_from_next("at_bat_number")).alias("n_at_bats"),
            (F.max("post_bat_score") - F.min("bat_score")).alias("runs"),
            array_join(sort_array(path_steps)["state"], ">").alias("state_path"),
        )
    )
