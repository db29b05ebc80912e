"""Count profiles: predicted decision value per 100 pitches in each ball-strike count, compared with the league."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from platewise.functions.numeric import per_100, round_half_even, weighted_mean
from platewise.functions.pitch import count_label, count_slot
from platewise.operators.joins import Lookup
from platewise.schema import COUNT_COLUMNS
from platewise.workspace import materialize


def count_label_columns() -> list[Column]:
    """Return columns for the count, its label and its position on the profile axis."""
    return [
        *map(col, COUNT_COLUMNS),
        count_label().alias("count_label"),
        count_slot().alias("count_slot"),
    ]


def _comparison_columns() -> list[Column]:
    player, league = col("player"), col("league")
    return [player, league, round_half_even(player - league).alias("diff")]


def aggregate_batters_by_count(predicted: DataFrame) -> DataFrame:
    """Compute ``n_pitches`` and the mean value (``player``) per batter and count."""
    by_count = predicted.groupBy("batter", *COUNT_COLUMNS)
    return by_count.agg(
        count("*").alias("n_pitches"), avg(per_100("prediction")).alias("player")
    )


def _roll_up_to_league(batter_counts: DataFrame) -> DataFrame:
    return batter_counts.groupBy(*COUNT_COLUMNS).agg(
        F.sum("n_pitches").alias("n_pitches"),
        count("*").alias("n_batters"),
        weighted_mean("player", "n_pitches").alias("league"),
    )


def aggregate_league_by_count(predicted: DataFrame) -> DataFrame:
    """Compute the league's pitch total, batter total and mean value per count."""
    return _roll_up_to_league(aggregate_batters_by_count(predicted)).select(
        *count_label_columns(), "n_pitches", "n_batters", "league"
    )


def compare_to_league(predicted: DataFrame) -> DataFrame:
    """Compare each batter with the league mean in every count they faced. The league mean includes the batter."""
    batter_counts = materialize(aggregate_batters_by_count(predicted))
    league = Lookup.computed(
        _roll_up_to_league(batter_counts).select(*COUNT_COLUMNS, "league")
    )
    return league.attach(batter_counts, COUNT_COLUMNS).select(
        "batter", *COUNT_COLUMNS, "n_pitches", *_comparison_columns()
    )


def build_all_profiles(predicted: DataFrame, names: DataFrame) -> DataFrame:
    """Left join names to the result of :func:`compare_to_league`, keeping batters without a name."""
    comparison = compare_to_league(predicted)
    return comparison.join(names, "batter", "left").select(
        "batter", "batter_name", *comparison.columns[1:]
    )


def build_batter_profile(predicted: DataFrame, batter: int) -> DataFrame:
    """Compare one batter with the league. Both means use a single aggregation, so pitches are scored only once."""
    value = per_100("prediction")
    return (
        predicted.groupBy(*COUNT_COLUMNS)
        .agg(
            avg(when(col("batter") == batter, value)).alias("player"),
            avg(value).alias("league"),
        )
        .filter(col("player").isNotNull())
        .select(
            lit(batter).cast("bigint").alias("batter"),
            *count_label_columns(),
            *_comparison_columns(),
        )
    )
