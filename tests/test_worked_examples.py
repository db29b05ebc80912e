"""Small, hand-calculated test cases that define the semantics shared by the queries and their SQL equivalents."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, when

from platewise.operators.sizing import create_small_dataframe
from platewise.plans import (
    cleaning,
    decisions,
    feed_quality,
    players,
    rankings,
    seasons,
    value_studies,
)
from platewise.schema import (
    LABEL,
    MEASUREMENT_COLUMNS,
    PITCH_KEY,
    PLAYERS,
    RUN_EXPECTANCY,
)
from tests.rows import NAN, frame, collect_as_dict, pitch, records


@pytest.fixture
def dirty(spark):
    return frame(
        spark,
        [
            pitch(1, release_speed=60.0, release_extension=6.0),
            pitch(2, at_bat_number=1, release_speed=110.0, release_extension=7.0),
            pitch(3, release_extension=NAN),
            pitch(4, release_speed=59.9, release_extension=9.0),
            pitch(5, release_speed=None, plate_x=9.0),
            pitch(6, pitch_type=None),
            pitch(7, pitch_type="KN", release_extension=None),
            pitch(8, at_bat_number=4, release_extension=None),
            pitch(9, at_bat_number=6, release_extension=None),
        ],
    )


def test_cleaning_filters_by_bounds_then_imputes_then_deduplicates(dirty):
    clean_df = cleaning.clean_pitches(dirty)
    assert collect_as_dict(clean_df, "row_id", "release_extension") == {
        1: 6.0,
        3: 6.5,
        6: None,
        7: None,
        8: 6.5,
    }
    assert collect_as_dict(clean_df, "row_id", *MEASUREMENT_COLUMNS)[6] == (None,) * 5
    assert clean_df.columns == dirty.columns


def test_each_rejected_row_has_one_reason(dirty):
    assert collect_as_dict(
        feed_quality.rejected_pitches(dirty),
        "row_id",
        "reason",
        "failed_column",
        "kept_row_id",
    ) == {
        2: ("duplicate", None, 1),
        4: ("out_of_bounds", "release_speed", None),
        5: ("missing", "release_speed", None),
        6: ("no_pitch_type", None, None),
        9: ("duplicate", None, 6),
    }


def test_stage_counts_are_non_increasing_and_zero_for_empty_input(dirty):
    expected = {
        "raw": 9,
        "in_bounds": 7,
        "clean": 5,
        "features": 4,
        "batters": 1,
        "qualified_batters": 0,
    }
    assert (
        collect_as_dict(feed_quality.compute_stage_counts(dirty), "stage", "n")
        == expected
    )
    assert collect_as_dict(
        feed_quality.compute_stage_counts(dirty.limit(0)), "stage", "n"
    ) == dict.fromkeys(expected, 0)


def test_date_ranges_are_inclusive_and_tables_union_by_name(spark):
    daily_df = frame(
        spark, (pitch(day, game_date=date(2023, 6, day)) for day in range(1, 7))
    )
    selected_df = seasons.select_seasons(
        daily_df, [("2023-06-02", "2023-06-03"), (date(2023, 6, 6), date(2023, 6, 9))]
    )
    assert collect_as_dict(selected_df, "row_id", "season") == {
        2: 2023,
        3: 2023,
        6: 2023,
    }
    union_df = seasons.union_tables(
        [
            daily_df.select("balls", "row_id").limit(1),
            daily_df.select("row_id").limit(1),
        ]
    )
    assert sorted(map(tuple, union_df.collect()), key=str) == [(0, 1), (None, 1)]


def buckets(spark, **run_values: tuple[list, list]):
    """Build a feed with one bucket per pitch type from its (swing, take) run values."""
    ids = count(1)
    return frame(
        spark,
        [
            pitch(
                next(ids),
                pitch_type=pitch_type,
                description=description,
                delta_run_exp=value,
            )
            for pitch_type, actions in run_values.items()
            for description, values in zip(("foul", "ball"), actions, strict=True)
            for value in values
        ],
    )


def test_fallback_weights_supported_buckets_by_total_pitch_count(spark):
    feed_df = buckets(
        spark,
        A=([0.25, 0.75], [-0.25, -0.25]),
        B=([-0.5, -0.5], [1.0]),
        C=([9.0, NAN], [0.5, 0.5]),
    )
    regret_rows = records(decisions.pitch_regret(feed_df, min_obs=2))
    assert {
        (row["pitch_type"], row["is_swing"]): row[LABEL] for row in regret_rows
    } == pytest.approx(
        {
            ("A", 1): 0,
            ("A", 0): -0.75,
            ("B", 1): -0.625,
            ("B", 0): 0,
            ("C", 1): -3 / 7,
            ("C", 0): 0,
        }
    )


def test_all_regrets_are_null_when_an_action_has_no_supported_bucket(spark):
    regret_df = decisions.pitch_regret(
        buckets(spark, B=([-0.5, -0.5], [1.0])), min_obs=2
    )
    assert collect_as_dict(regret_df, "row_id", LABEL) == {1: None, 2: None, 3: None}


@pytest.fixture
def expectancy(spark):
    return create_small_dataframe(
        spark,
        [("000", 0, 0.375), ("100", 0, 0.5625), ("000", 2, 0.125)],
        RUN_EXPECTANCY.columns,
    )


def half_inning(**first_pitch_overrides) -> list[dict]:
    rows = [
        pitch(1),
        pitch(2, release_speed=0.0),
        pitch(3, on_1b=9, description="foul"),
        pitch(4, outs_when_up=2),
    ]
    return [
        row
        | {"delta_run_exp": None}
        | (first_pitch_overrides if row["row_id"] == 1 else {})
        for row in rows
    ]


@pytest.mark.parametrize("column", ["absent", "all missing"])
def test_run_value_of_dropped_pitch_is_not_attributed_to_adjacent_pitch(
    spark, expectancy, column
):
    raw_df = frame(spark, half_inning(delta_run_exp=NAN))
    raw_df = raw_df.drop("delta_run_exp") if column == "absent" else raw_df
    run_values_df = decisions.with_run_value(
        cleaning.clean_pitches(raw_df), expectancy, raw_df
    )
    assert collect_as_dict(run_values_df, "row_id", "delta_re") == {
        1: 0.0,
        3: -0.4375,
        4: -0.125,
    }


def test_single_feed_run_value_disables_expectancy_fallback_for_all_rows(
    spark, expectancy
):
    run_values_df = decisions.with_run_value(
        frame(spark, half_inning(delta_run_exp=0.5)), expectancy
    )
    assert collect_as_dict(run_values_df, "row_id", "delta_re") == {
        1: 0.5,
        2: None,
        3: None,
        4: None,
    }


def test_leave_batter_out_regret_excludes_own_run_values(spark):
    other_batter_rows = [
        pitch(1, batter=2, description="foul", delta_run_exp=0.1),
        pitch(2, batter=2, delta_run_exp=0.3),
    ]
    feed_df = frame(
        spark, [*other_batter_rows, pitch(3, description="foul", delta_run_exp=1e12)]
    )
    regret_df = value_studies.compute_leave_batter_out_regret(
        decisions.get_bucketed_pitches(feed_df, ["batter"]), min_obs=1
    )
    expected = {1: (1, pytest.approx(-20, abs=1e-12)), 2: (0, None)}
    assert collect_as_dict(regret_df, "batter", "n_rated", "regret_per100") == expected


def test_as_of_values_use_strictly_earlier_days(spark):
    observations = [
        (1, "foul", 0.1),
        (1, "ball", 0.3),
        (2, "foul", 5.0),
        (2, "foul", 5.0),
    ]
    rows = [
        pitch(
            row_id,
            game_date=date(2023, 6, day),
            description=description,
            delta_run_exp=value,
        )
        for row_id, (day, description, value) in enumerate(observations)
    ]
    bucketed_df = decisions.get_bucketed_pitches(
        frame(spark, rows), [*PITCH_KEY, "game_date", "batter"]
    )
    regrets = collect_as_dict(
        value_studies.as_of_regret(bucketed_df, min_obs=1), "at_bat_number", LABEL
    )
    assert regrets == {0: None, 1: None, 2: pytest.approx(-0.2), 3: pytest.approx(-0.2)}


def test_unnamed_and_unqualified_batters_count_in_baseline_but_not_leaderboards(spark):
    predictions = {
        1: [-0.01, -0.0201],
        2: [-0.03, -0.03],
        3: [-0.05, -0.04],
        4: [-0.02, -0.02],
        5: [-0.0999],
    }
    rows = [
        (batter, value) for batter, values in predictions.items() for value in values
    ]
    predictions_df = create_small_dataframe(
        spark, rows, {"batter": "bigint", "prediction": "double"}
    )
    register_df = create_small_dataframe(
        spark,
        [(batter, "first", "last") for batter in (1, 1, 2, 3, 5)],
        PLAYERS.columns,
    )

    baseline = rankings.LeagueBaseline.measure(predictions_df)
    batters_df = rankings.compute_batter_advantages(
        baseline.center(predictions_df), players.get_registered_names(register_df)
    )
    leaderboards = records(
        rankings.boards(batters_df, min_pitches=2, length=2), "board", "place"
    )
    assert baseline.mean_per100 == pytest.approx(-32 / 9)
    assert [(row["board"], row["batter"]) for row in leaderboards] == [
        ("bottom", 2),
        ("bottom", 3),
        ("top", 1),
        ("top", 2),
    ]
    assert [row[rankings.ADVANTAGE_COLUMN] for row in leaderboards] == pytest.approx(
        [0.56, -0.94, 2.055, 0.56]
    )


def test_floating_point_error_does_not_break_ranking_ties(spark):
    columns = {
        "batter": "bigint",
        "batter_name": "string",
        "n_pitches": "bigint",
        rankings.ADVANTAGE_COLUMN: "double",
    }
    batters_df = create_small_dataframe(
        spark,
        [(2, "b", 1000, 0.1 + 0.2), (1, "a", 1000, 0.3), (3, "c", 999, 9.0)],
        columns,
    )
    assert collect_as_dict(rankings.with_ranks(batters_df), "batter", "place") == {
        1: 1,
        2: 2,
        3: None,
    }


class TestNames:
    @pytest.fixture
    def register(self, spark):
        # The names are synthetic test data.
        return create_small_dataframe(
            spark,
            [(1, "josé", "núñez"), (2, "José", "Núñez"), (3, "never", "batted")],
            PLAYERS.columns,
        )

    @pytest.fixture
    def pitches(self, spark):
        return frame(
            spark, [pitch(5, batter=1), pitch(6, batter=1), pitch(4, batter=2)]
        )

    def test_ambiguous_name_resolves_to_first_batter_in_file_order(
        self, pitches, register
    ):
        assert (
            players.resolve_batter(
                "JOSÉ NÚÑEZ", pitches, players.get_registered_names(register)
            )
            == 2
        )

    @pytest.mark.parametrize("name", ["jose nunez", "josé núñez ", "never batted"])
    def test_unknown_batter_error_includes_name(self, pitches, register, name):
        with pytest.raises(players.UnknownBatterError, match=name):
            players.resolve_batter(
                name, pitches, players.get_registered_names(register)
            )

    def test_skips_register_when_any_batter_name_is_present(self, pitches, register):
        named_df = pitches.withColumn(
            "batter_name", when(col("row_id") == 5, "own name")
        )
        assert collect_as_dict(
            players.get_batter_names(named_df, None), "batter", "batter_name"
        ) == {1: "own name"}
        assert players.attach_names(named_df, register) is named_df

    def test_requires_register_when_all_batter_names_are_null(self, pitches, register):
        unnamed_df = pitches.withColumn("batter_name", lit(None).cast("string"))
        assert (
            collect_as_dict(
                players.attach_names(unnamed_df, register), "row_id", "batter_name"
            )[4]
            == "José Núñez"
        )
        with pytest.raises(ValueError, match="register"):
            players.get_batter_names(unnamed_df, None)
