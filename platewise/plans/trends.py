"""Trends in batter regret over time, and the reliability of the metric.

The input is ``decisions.get_rated_pitches`` with ``batter`` and, for order-dependent reports, the date and pitch key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    stddev,
    struct,
    when,
)

from platewise.functions.numeric import correlation, per_100, weighted_mean
from platewise.functions.pitch import season
from platewise.operators.joins import Lookup
from platewise.operators.resampling import resampled_means
from platewise.operators.sequences import with_moving_means, with_row_number
from platewise.plans.rankings import MIN_PITCHES
from platewise.schema import LABEL, PITCH_KEY, CHRONOLOGICAL_ORDER
from platewise.workspace import materialize

FORM_WINDOW = 200
RELIABILITY_THRESHOLDS = (100, 250, 500, 1000)


def compute_season_over_season(rated: DataFrame) -> DataFrame:
    """Compute each batter's advantage over the season's league average, and its year-over-year change."""
    by_season = rated.groupBy("batter", season().alias("season"))
    season_stats = materialize(
        by_season.agg(count("*").alias("n_pitches"), avg(LABEL).alias("regret"))
    )
    league_lookup = Lookup.computed(
        season_stats.groupBy("season").agg(
            weighted_mean("regret", "n_pitches").alias("league")
        )
    )
    previous_season_window = (
        Window.partitionBy("batter").orderBy("season").rangeBetween(-1, -1)
    )
    return (
        league_lookup.attach(season_stats, "season")
        .select(
            "batter",
            "season",
            "n_pitches",
            per_100(col("regret") - col("league")).alias("advantage_per100"),
        )
        .withColumn("previous_pitches", F.max("n_pitches").over(previous_season_window))
        .withColumn(
            "previous_per100", F.max("advantage_per100").over(previous_season_window)
        )
        .withColumn("change_per100", col("advantage_per100") - col("previous_per100"))
    )


def rolling_form(rated: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Compute the batter's regret per 100 at every pitch, over the last ``window_size`` pitches and cumulatively."""
    pitches = rated.select("batter", *CHRONOLOGICAL_ORDER, LABEL)
    game_order = CHRONOLOGICAL_ORDER[:2]
    pitch_order = CHRONOLOGICAL_ORDER[2:]
    return with_moving_means(
        pitches, ["batter"], game_order, pitch_order, LABEL, window_size
    ).select(
        *PITCH_KEY,
        "batter",
        "game_date",
        col("position").alias("seq"),
        per_100("trailing_mean").alias("form_per100"),
        per_100("running_mean").alias("career_per100"),
    )


def compute_split_half_reliability(
    rated: DataFrame, thresholds: Sequence[int] = RELIABILITY_THRESHOLDS
) -> DataFrame:
    """Correlate batters' mean regret on odd- and even-numbered pitches, for each minimum sample size."""
    numbered = with_row_number(
        rated.select("batter", *CHRONOLOGICAL_ORDER, LABEL),
        ["batter"],
        CHRONOLOGICAL_ORDER,
        "seq",
    )
    is_odd = col("seq") % 2 == 1
    batter_stats = numbered.groupBy("batter").agg(
        count("*").alias("n"),
        avg(when(is_odd, col(LABEL))).alias("odd"),
        avg(when(~is_odd, col(LABEL))).alias("even"),
    )

    def build_summary(min_pitches: int) -> Column:
        is_qualified = col("n") >= min_pitches
        return struct(
            lit(min_pitches).alias("min_pitches"),
            count_if(is_qualified).alias("n_batters"),
            avg(when(is_qualified, col("n"))).alias("mean_pitches"),
            correlation(when(is_qualified, col("odd")), col("even")).alias(
                "half_correlation"
            ),
        )

    return batter_stats.agg(
        array(*map(build_summary, thresholds)).alias("summaries")
    ).select(inline("summaries"))


def bootstrap_regret(
    rated: DataFrame,
    min_pitches: int = MIN_PITCHES,
    n_resamples: int = 400,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a standard error and 95% interval for each qualified batter's regret. Also requires ``row_id``."""
    pitches = rated.select("batter", "row_id", per_100(LABEL).alias("regret"))
    batter_stats = materialize(
        pitches.groupBy("batter")
        .agg(count("*").alias("n_pitches"), avg("regret").alias("regret_per100"))
        .filter(col("n_pitches") >= min_pitches)
    )
    qualified_pitches = Lookup.stored(batter_stats.select("batter")).attach(
        pitches, "batter", "left_semi"
    )
    intervals = (
        resampled_means(
            qualified_pitches, "batter", "regret", "row_id", n_resamples, seed
        )
        .groupBy("batter")
        .agg(
            stddev("mean").alias("std_error"),
            percentile("mean", 0.025).alias("low"),
            percentile("mean", 0.975).alias("high"),
        )
    )
    return batter_stats.join(intervals, "batter")
