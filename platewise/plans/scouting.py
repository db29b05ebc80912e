"""Reports for coaches, pitching staffs and front offices, built on ``decisions.get_rated_pitches``.

Each report lists the pitch columns it requires in addition to the bucket, action, value and regret columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from platewise.functions.numeric import (
    regret_to_loss,
    per_100,
    ranking_value,
    weighted_mean,
)
from platewise.functions.pitch import (
    BATTED_BALL_DESCRIPTIONS,
    batting_team,
    chosen_value,
    season,
    square_foot_zone,
)
from platewise.operators.dedup import top_n_per_group
from platewise.operators.joins import Lookup
from platewise.operators.quantiles import exact_medians, ranked_values
from platewise.plans.decisions import ACTIONS, when_action
from platewise.plans.rankings import MIN_PITCHES
from platewise.schema import AT_BAT_KEY, BUCKET_COLUMNS, COUNT_COLUMNS, LABEL, PITCH_KEY
from platewise.workspace import materialize

ZONE_COLUMNS = ("zone_x", "zone_z")


def _n_pitches() -> Column:
    return count("*").alias("n_pitches")


def _regret_per100() -> Column:
    return per_100(avg(LABEL)).alias("regret_per100")


def _with_bucket_mean(
    rated: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add the per-bucket mean of ``value_column`` with a lookup join; a window would sort entire skewed buckets."""
    return Lookup.computed(
        rated.groupBy(*BUCKET_COLUMNS).agg(avg(value_column).alias(output_column))
    ).attach(rated, BUCKET_COLUMNS)


def find_loss_hotspots(rated: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` combinations of count and zone where each batter lost the most runs.

    Requires ``batter``, ``plate_x`` and ``plate_z``.
    """
    mistake_counts = (
        count_if(when_action(action, LABEL) < 0).alias(f"n_bad_{action}s")
        for action in ACTIONS
    )
    zone_losses = (
        rated.withColumns(square_foot_zone())
        .groupBy("batter", *COUNT_COLUMNS, *ZONE_COLUMNS)
        .agg(
            _n_pitches(),
            *mistake_counts,
            regret_to_loss(F.sum(LABEL)).alias("runs_lost"),
        )
        .filter(col("runs_lost") > 0)
    )
    top_losses = top_n_per_group(
        zone_losses,
        ["batter"],
        [ranking_value("runs_lost").desc(), *COUNT_COLUMNS, *ZONE_COLUMNS],
        n,
    )
    return top_losses.select("batter", "place", *zone_losses.columns[1:])


def build_attack_plan(rated: DataFrame, n: int = 3, min_pitches: int = 30) -> DataFrame:
    """Return the ``n`` combinations of pitch type and zone with the worst regret per batter and pitcher hand.

    Requires ``batter``, ``p_throws``, ``plate_x`` and ``plate_z``.
    """
    group_columns = ["p_throws", "pitch_type", *ZONE_COLUMNS]
    batter_stats = materialize(
        rated.withColumns(square_foot_zone())
        .groupBy("batter", *group_columns)
        .agg(_n_pitches(), _regret_per100())
    )
    league_means = batter_stats.groupBy(*group_columns).agg(
        weighted_mean("regret_per100", "n_pitches").alias("league_per100")
    )
    weaknesses = batter_stats.filter(
        (col("n_pitches") >= min_pitches) & (col("regret_per100") < 0)
    )
    return (
        top_n_per_group(
            weaknesses,
            ["batter", "p_throws"],
            [ranking_value("regret_per100"), "pitch_type", *ZONE_COLUMNS],
            n,
        )
        .transform(Lookup.computed(league_means).attach, group_columns)
        .select(
            "batter",
            "p_throws",
            "place",
            "pitch_type",
            *ZONE_COLUMNS,
            "n_pitches",
            "regret_per100",
            "league_per100",
        )
    )


def compute_induced_regret(rated: DataFrame) -> DataFrame:
    """Compute the regret induced beyond the bucket means, per pitcher and pitch type. Requires ``pitcher``."""
    arsenal_stats = (
        _with_bucket_mean(rated, LABEL, "usual")
        .groupBy("pitcher", "pitch_type")
        .agg(
            _n_pitches(), _regret_per100(), per_100(avg("usual")).alias("usual_per100")
        )
    )
    return arsenal_stats.select(
        "pitcher",
        "pitch_type",
        "n_pitches",
        (
            col("n_pitches") / F.sum("n_pitches").over(Window.partitionBy("pitcher"))
        ).alias("usage"),
        "regret_per100",
        "usual_per100",
        (col("usual_per100") - col("regret_per100")).alias("induced_per100"),
    )


def compute_sequencing_effects(rated: DataFrame) -> DataFrame:
    """Compute the regret induced beyond the bucket means, per pair of consecutive pitch types.

    Requires the pitch key. ``previous_type`` is null when the previous pitch is missing, as on a first pitch.
    """
    next_pitch_number = (col("pitch_number").cast("bigint") + 1).alias("pitch_number")
    previous_pitches = rated.select(
        *AT_BAT_KEY, next_pitch_number, col("pitch_type").alias("previous_type")
    )
    return (
        _with_bucket_mean(rated, LABEL, "usual")
        .join(previous_pitches.hint("merge"), list(PITCH_KEY), "left")
        .groupBy("previous_type", "pitch_type")
        .agg(
            _n_pitches(),
            avg("is_swing").alias("swing_rate"),
            _regret_per100(),
            per_100(avg(col("usual") - col(LABEL))).alias("induced_per100"),
        )
    )


def compute_aggression(rated: DataFrame) -> DataFrame:
    """Compute actual, league and optimal swing rates and the loss per action for each batter. Requires ``batter``."""

    def loss_per100(action: str) -> Column:
        return regret_to_loss(
            per_100(avg(coalesce(when_action(action, LABEL), lit(0.0))))
        )

    return (
        _with_bucket_mean(rated, "is_swing", "usual")
        .groupBy("batter")
        .agg(
            _n_pitches(),
            avg("is_swing").alias("swing_rate"),
            avg("usual").alias("league_swing_rate"),
            avg((col("ev_swing") > col("ev_take")).cast("int")).alias(
                "best_swing_rate"
            ),
            *(loss_per100(action).alias(f"{action}_loss_per100") for action in ACTIONS),
        )
    )


def power_vs_discipline(rated: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Rank batters by median launch speed and by regret; a large ``rank_gap`` means high power but poor discipline.

    Requires ``batter``, ``description`` and ``launch_speed``.
    """
    batted_balls = rated.filter(col("description").isin(*BATTED_BALL_DESCRIPTIONS))
    median_speeds = exact_medians(batted_balls, ["batter"], "launch_speed").toDF(
        "batter", "n_batted", "power"
    )
    outcome_residual = per_100(avg(col("delta_run_exp") - chosen_value())).alias(
        "outcome_per100"
    )
    batter_stats = materialize(
        rated.groupBy("batter")
        .agg(_n_pitches(), _regret_per100(), outcome_residual)
        .filter(col("n_pitches") >= min_pitches)
        .join(median_speeds, "batter")
        .select(
            "batter",
            "n_pitches",
            "n_batted",
            "power",
            "regret_per100",
            "outcome_per100",
        )
    )
    ranked = batter_stats
    for rank_column, value_column in {
        "power_rank": "power",
        "discipline_rank": "regret_per100",
    }.items():
        descending_key = -ranking_value(value_column)
        ranks = ranked_values(
            batter_stats.select(descending_key.alias("_key")), [], "_key"
        )
        lookup = Lookup.computed(
            ranks.select("_key", col("first_rank").alias(rank_column))
        )
        ranked = lookup.attach(ranked.withColumn("_key", descending_key), "_key").drop(
            "_key"
        )
    return ranked.withColumn("rank_gap", col("discipline_rank") - col("power_rank"))


def build_swing_take_map(rated: DataFrame) -> DataFrame:
    """Compute the swing-minus-take value and runs lost per batter side, count and grid cell. Requires ``stand``."""
    return rated.groupBy("stand", *COUNT_COLUMNS, "g_x", "g_z").agg(
        _n_pitches(),
        count_if(col("swing_supported") & col("take_supported")).alias("n_supported"),
        avg("is_swing").alias("swing_rate"),
        avg(col("ev_swing") - col("ev_take")).alias("swing_edge"),
        regret_to_loss(F.sum(LABEL)).alias("runs_lost"),
    )


def compute_regret_splits(rated: DataFrame) -> DataFrame:
    """Aggregate regret for every combination of season, team, batter side and pitcher hand; null means "all".

    Requires ``batter``, ``game_date``, ``stand``, ``p_throws``, ``inning_topbot`` and both teams. The cube
    expands its input sixteenfold, so pitches are pre-aggregated to one row per batter and split.
    """
    split_columns = ("season", "team", "stand", "p_throws")
    batter_totals = (
        rated.withColumns({"season": season(), "team": batting_team()})
        .groupBy(*split_columns, "batter")
        .agg(
            count("*").alias("n"),
            F.sum("is_swing").alias("swings"),
            F.sum(LABEL).alias("regret"),
        )
    )
    return batter_totals.cube(*split_columns).agg(
        F.sum("n").alias("n_pitches"),
        count_distinct("batter").alias("n_batters"),
        (F.sum("swings") / F.sum("n")).alias("swing_rate"),
        regret_to_loss(F.sum("regret")).alias("runs_lost"),
        per_100(F.sum("regret") / F.sum("n")).alias("regret_per100"),
    )
