"""Tests for reports on small inputs with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from platewise.operators.sizing import create_small_dataframe
from platewise.plans import (
    decisions,
    drift,
    games,
    revisions,
    scouting,
    trends,
    value_studies,
)
from platewise.schema import FEATURES, MODEL_NODES, REVISIONS
from tests.rows import NAN, frame, pitch, revision

SWING = {"description": "hit_into_play"}
IN_2022 = {"game_date": date(2022, 6, 1)}
SLIDER_AWAY = {"pitch_type": "SL", "plate_x": 1.6, "pitch_number": 2}

# A swing gains 0.2 runs on the fastball and loses 0.4 on the slider that follows it in each at-bat.
# Batter 1 always swings. Batter 2 takes both pitches in 2022 and makes the optimal decision on both in 2023.
FEED = [
    pitch(1, batter=1, delta_run_exp=0.3, launch_speed=100.0, **SWING, **IN_2022),
    pitch(
        2,
        batter=1,
        delta_run_exp=-0.3,
        launch_speed=110.0,
        at_bat_number=1,
        **SLIDER_AWAY,
        **SWING,
        **IN_2022,
    ),
    pitch(3, batter=1, delta_run_exp=0.0, **SWING),
    pitch(4, batter=1, delta_run_exp=-0.3, at_bat_number=3, **SLIDER_AWAY, **SWING),
    pitch(5, batter=2, pitcher=51, delta_run_exp=-0.1, **IN_2022),
    pitch(
        6,
        batter=2,
        pitcher=51,
        delta_run_exp=0.1,
        at_bat_number=5,
        **SLIDER_AWAY,
        **IN_2022,
    ),
    pitch(7, batter=2, delta_run_exp=0.0, launch_speed=80.0, **SWING),
    pitch(8, batter=2, delta_run_exp=0.1, at_bat_number=7, **SLIDER_AWAY),
]


@pytest.fixture(scope="module")
def rated(spark):
    extra_columns = (
        "description",
        "launch_speed",
        "inning_topbot",
        "home_team",
        "away_team",
    )
    return decisions.pitch_regret(
        frame(spark, FEED),
        [*decisions.PITCH_CONTEXT_COLUMNS, *extra_columns],
        min_obs=1,
    )


def assert_rows(df, columns: str, *expected: tuple) -> None:
    actual = sorted(
        map(tuple, df.select(*columns.split()).collect()), key=lambda row: str(row[:2])
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_loss_hotspots(rated):
    columns = "batter place zone_x n_pitches n_bad_swings n_bad_takes runs_lost"
    assert_rows(
        scouting.find_loss_hotspots(rated),
        columns,
        (1, 1, 1, 2, 2, 0, 0.8),
        (2, 1, 0, 2, 0, 1, 0.2),
    )


def test_attack_plan(rated):
    plan_df = scouting.build_attack_plan(rated, min_pitches=2)
    assert_rows(
        plan_df,
        "batter pitch_type regret_per100 league_per100",
        (1, "SL", -40, -20),
        (2, "FF", -10, -5),
    )


def test_induced_regret(rated):
    assert_rows(
        scouting.compute_induced_regret(rated),
        "pitcher pitch_type usage regret_per100 induced_per100",
        (50, "FF", 0.5, 0, -5),
        (50, "SL", 0.5, -80 / 3, 20 / 3),
        (51, "FF", 0.5, -20, 15),
        (51, "SL", 0.5, 0, -20),
    )


def test_sequencing_effects(rated):
    # Filter out the first fastball so the slider in that at-bat has no previous pitch.
    effects_df = scouting.compute_sequencing_effects(rated.where("row_id > 1")).where(
        "pitch_type = 'SL'"
    )
    columns = "previous_type n_pitches swing_rate regret_per100 induced_per100"
    assert_rows(
        effects_df, columns, ("FF", 3, 1 / 3, -40 / 3, -20 / 3), (None, 1, 1, -40, 20)
    )


def test_aggression(rated):
    columns = "batter swing_rate league_swing_rate best_swing_rate swing_loss_per100 take_loss_per100"
    assert_rows(
        scouting.compute_aggression(rated),
        columns,
        (1, 1, 0.625, 0.5, 20, 0),
        (2, 0.25, 0.625, 0.5, 0, 5),
    )


def test_power_vs_discipline(rated):
    columns = "batter n_batted power regret_per100 outcome_per100 rank_gap"
    assert_rows(
        scouting.power_vs_discipline(rated, 4),
        columns,
        (1, 2, 105, -20, 2.5, 1),
        (2, 1, 80, -5, -2.5, -1),
    )


def test_swing_take_map(rated):
    columns = "g_x n_supported swing_rate swing_edge runs_lost"
    assert_rows(
        scouting.build_swing_take_map(rated),
        columns,
        (0, 4, 0.75, 0.2, 0.2),
        (5, 4, 0.5, -0.4, 0.8),
    )


def test_regret_splits(rated):
    splits_df = scouting.compute_regret_splits(rated).where(
        "team = 'A' AND stand IS NULL AND p_throws IS NULL"
    )
    columns = "season n_pitches n_batters swing_rate runs_lost"
    assert_rows(
        splits_df,
        columns,
        (2022, 4, 2, 0.5, 0.6),
        (2023, 4, 2, 0.75, 0.4),
        (None, 8, 2, 0.625, 1.0),
    )


def test_season_over_season(rated):
    # The league loses 15 runs per 100 pitches in 2022 and 10 in 2023.
    expected = [
        (1, 2022, -5, None),
        (1, 2023, -10, -5),
        (2, 2022, 5, None),
        (2, 2023, 10, 5),
    ]
    assert_rows(
        trends.compute_season_over_season(rated),
        "batter season advantage_per100 change_per100",
        *expected,
    )


def test_split_half_reliability(spark):
    regrets_by_batter = {1: [-1, -1], 2: [-2, -3], 3: [-3, -2, -3, -2]}
    regrets = [
        (batter, float(regret))
        for batter, values in regrets_by_batter.items()
        for regret in values
    ]
    df = frame(
        spark,
        (
            pitch(n, batter=batter, delta_run_exp=regret)
            for n, (batter, regret) in enumerate(regrets)
        ),
    )
    reliability_df = trends.compute_split_half_reliability(
        df.withColumnRenamed("delta_run_exp", "decision_delta"), [2, 3]
    )
    assert_rows(
        reliability_df,
        "min_pitches n_batters mean_pitches half_correlation",
        (2, 3, 8 / 3, 0.5),
        (3, 1, 4, None),
    )


def test_input_drift(spark):
    training = [
        pitch(n, release_speed=80.0 + n, pitch_type="FF" if n < 4 else "SL")
        for n in (1, 2, 3, 4)
    ]
    current = [
        pitch(1, release_speed=82.0),
        pitch(2, pitch_type="KN"),
        pitch(3),
        pitch(4),
    ]
    drift_df = drift.compute_input_drift(
        frame(spark, current), frame(spark, training, FEATURES), n_bins=2
    )
    nonzero_drift_df = drift_df.where("distance > 0")
    assert_rows(
        nonzero_drift_df,
        "source_column distance n_unseen",
        ("pitch_type", 0.25, 1),
        ("release_speed", 0.25, 0),
    )


def test_distance_band_values(spark):
    out_of_zone = [
        pitch(1, plate_x=2.4, delta_run_exp=-0.3, **SWING),
        pitch(2, plate_x=-2.4, delta_run_exp=0.1),
    ]
    bands_df = value_studies.compute_distance_band_values(
        decisions.get_bucketed_pitches(frame(spark, [*out_of_zone, pitch(3)])), 1
    )
    assert_rows(
        bands_df,
        "band n_rows ev_swing ev_take n_rescued",
        (0, 1, None, 0, 0),
        (4, 2, -0.3, 0.1, 2),
    )


def test_grid_sensitivity(spark):
    # A 0.5 ft grid puts all three pitches in one bucket; a 0.2 ft grid puts the second swing in its own.
    rows = [
        pitch(1),
        pitch(2, delta_run_exp=0.3, **SWING),
        pitch(3, plate_x=0.3, delta_run_exp=-0.9, **SWING),
    ]
    sensitivity_df = value_studies.compute_grid_sensitivity(
        frame(spark, rows), [2, 5], [1, 2], baseline=(5, 1)
    )
    expected = [
        (2, 1, 2, 2 / 3, -40),
        (2, 2, 2, 0, None),
        (5, 1, 1, 1, -20),
        (5, 2, 1, 0, None),
    ]
    assert_rows(
        sensitivity_df,
        "grid_tenths min_obs n_buckets coverage regret_per100",
        *expected,
    )


def _supported_bucket(n: int) -> list[dict]:
    """Return ``n`` swings by batter 1 worth -0.1 runs each and ``n`` takes by batter 2 worth 0 runs."""
    return [
        pitch(i, delta_run_exp=-0.1, **SWING) if i % 2 else pitch(i, batter=2)
        for i in range(100, 100 + 2 * n)
    ]


def test_at_bat_summary(spark):
    at_bat = [
        pitch(
            4,
            at_bat_number=1,
            pitch_number=3,
            pitch_type=None,
            batter=9,
            post_bat_score=2,
            delta_run_exp=NAN,
        ),
        pitch(
            1,
            at_bat_number=1,
            pitch_number=2,
            release_speed=0.0,
            delta_run_exp=0.7,
            play_result="stale",
        ),
        pitch(2, at_bat_number=1, pitch_number=2, delta_run_exp=-0.1, **SWING),
        pitch(3, at_bat_number=1),
    ]
    summary_df = games.summarize_at_bats(
        frame(spark, at_bat + _supported_bucket(30))
    ).where("at_bat_number = 1")
    columns = "batter n_pitches n_rated choices runs_lost play_result runs run_value"
    assert_rows(summary_df, columns, (9, 3, 2, "Ts?", 0.1, None, 2, 0.7))


def test_revision_impact(spark):
    # One revised swing raises the mean swing value from -0.1 to 0.2, which makes the unrevised takes suboptimal.
    changes = [revision(1, 101, day=1, delta_run_exp=299.9, **SWING)] * 2 + [
        revision(2, 7, day=1, kind="delete")
    ]
    names_df = create_small_dataframe(
        spark, [(1, "one"), (2, "two")], {"batter": "bigint", "batter_name": "string"}
    )
    impact_df = revisions.compute_revision_impact(
        frame(spark, _supported_bucket(1000)),
        frame(spark, changes, REVISIONS),
        names_df,
    )
    columns = "batter n_revised adv_before adv_after adv_change places_gained"
    assert_rows(impact_df, columns, (1, 1, -5, 10, 15, 1), (2, 0, 5, -10, -15, -1))
