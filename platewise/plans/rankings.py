"""Decision advantage: a batter's runs per 100 pitches above the league mean. Higher is better.

The per-pitch value can be a model's prediction or the observed regret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from platewise.functions.numeric import per_100, ranking_value, round_half_even
from platewise.operators.joins import Lookup
from platewise.operators.sequences import with_row_number
from platewise.workspace import materialize

MIN_PITCHES = 1000
LEADERBOARD_SIZE = 10
ADVANTAGE_COLUMN = "decision_adv_per100"
LEADERBOARD_COLUMNS = ("batter", "batter_name", ADVANTAGE_COLUMN)


@dataclass(frozen=True)
class LeagueBaseline:
    """The league mean used to center scores. Includes batters who are not eligible for ranking."""

    value: str
    n_pitches: int
    mean_per100: float | None

    @classmethod
    def measure(
        cls, pitches: DataFrame, value_column: str = "prediction"
    ) -> LeagueBaseline:
        return cls(
            value_column, *pitches.agg(count("*"), avg(per_100(value_column))).first()
        )

    def center(self, pitches: DataFrame) -> DataFrame:
        """Add ``per100`` and ``score``, its difference from the league mean rounded to two decimal places."""
        per100 = per_100(self.value)
        return pitches.withColumns(
            {"per100": per100, "score": round_half_even(per100 - lit(self.mean_per100))}
        )


def center_on_league(pitches: DataFrame, value_column: str = "prediction") -> DataFrame:
    """Score each pitch relative to the mean of the input. This scans ``pitches`` twice."""
    return LeagueBaseline.measure(pitches, value_column).center(pitches)


def qualified_batters(pitches: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Return the batters who faced at least ``min_pitches`` pitches."""
    return (
        pitches.groupBy("batter")
        .agg(count("*").alias("n_pitches"))
        .filter(col("n_pitches") >= min_pitches)
    )


def filter_qualified(pitches: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Keep only the pitches faced by qualified batters."""
    qualified = Lookup.computed(
        qualified_batters(pitches, min_pitches).select("batter")
    )
    return qualified.attach(pitches, "batter", "left_semi")


def compute_batter_advantages(
    scored: DataFrame, names: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each batter's name, pitch count, any ``extra_aggs`` and mean score.

    Names are joined after aggregation rather than at the pitch level.
    """
    mean_score = avg("score").alias(ADVANTAGE_COLUMN)
    batters = scored.groupBy("batter").agg(
        count("*").alias("n_pitches"), *extra_aggs, mean_score
    )
    return batters.join(names, "batter", "left").select(
        "batter", "batter_name", *batters.columns[1:]
    )


def is_rank_eligible(min_pitches: int = MIN_PITCHES) -> Column:
    """Return whether a batter has a name and enough pitches to be ranked."""
    return col("batter_name").isNotNull() & (col("n_pitches") >= min_pitches)


def ranking_order(metric: Column | None = None) -> list[Column]:
    """Return sort keys: ``metric`` descending (default: advantage, ignoring floating-point noise), then batter ID."""
    return [
        (ranking_value(ADVANTAGE_COLUMN) if metric is None else metric).desc(),
        col("batter").asc(),
    ]


def top_batters(ranked: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` batters, best first."""
    return ranked.orderBy(*ranking_order()).limit(n)


def bottom_batters(ranked: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the bottom ``n`` batters, worst last."""
    return (
        ranked.orderBy(ranking_value(ADVANTAGE_COLUMN), desc("batter"))
        .limit(n)
        .orderBy(*ranking_order())
    )


def _rank_batters(
    batters: DataFrame, min_pitches: int, metric: Column | None = None
) -> DataFrame:
    """Return the eligible batters with their rank (``place``) and the total number ranked (``n_ranked``)."""
    return with_row_number(
        batters.filter(is_rank_eligible(min_pitches)),
        [],
        ranking_order(metric),
        "place",
        size="n_ranked",
    )


def with_ranks(
    batters: DataFrame, min_pitches: int = MIN_PITCHES, metric: Column | None = None
) -> DataFrame:
    """Add each batter's rank as ``place``, null for ineligible batters."""
    batters = materialize(batters)
    ranked = _rank_batters(batters, min_pitches, metric).drop("n_ranked")
    return ranked.unionByName(
        batters.filter(~is_rank_eligible(min_pitches)), allowMissingColumns=True
    )


def build_league_rankings(
    batters: DataFrame, min_pitches: int = MIN_PITCHES
) -> DataFrame:
    """Return the eligible batters in rank order, with the percentage ranked below each as ``percentile``."""
    percentile = 100.0 * (col("n_ranked") - col("place")) / col("n_ranked")
    ranked = _rank_batters(batters, min_pitches)
    return ranked.withColumn("percentile", percentile).drop("n_ranked").orderBy("place")


def with_leaderboard_flags(
    batters: DataFrame, min_pitches: int = MIN_PITCHES, length: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the eligible batters with ``place`` and the ``in_top`` and ``in_bottom`` flags. Both can be true."""
    rank = col("place")
    flags = {"in_top": rank <= length, "in_bottom": rank > col("n_ranked") - length}
    return _rank_batters(batters, min_pitches).withColumns(flags).drop("n_ranked")


def boards(
    batters: DataFrame, min_pitches: int = MIN_PITCHES, length: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the ``top`` and ``bottom`` leaderboards."""
    return build_leaderboard_rows(with_leaderboard_flags(batters, min_pitches, length))


def build_leaderboard_rows(ranked: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_leaderboard_flags` into one row per leaderboard entry."""
    leaderboards = array(when(col("in_top"), "top"), when(col("in_bottom"), "bottom"))
    return ranked.select(
        explode(array_compact(leaderboards)).alias("board"),
        "place",
        *LEADERBOARD_COLUMNS,
    )
