from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col

from platewise.functions import names, numeric
from platewise.functions import pitch as fn
from platewise.operators.sizing import create_small_dataframe
from tests.rows import NAN, frame, collect_as_dict, pitch


def evaluate(spark, expression, rows: list[dict]) -> list:
    df = frame(spark, (pitch(row_id, **row) for row_id, row in enumerate(rows)))
    return [
        value
        for _, value in sorted(
            collect_as_dict(
                df.withColumn("value", expression), "row_id", "value"
            ).items()
        )
    ]


def test_bounds_are_inclusive_and_reject_missing_values(spark):
    speeds = [60.0, 110.0, 59.9, 110.1, None, NAN, math.inf]
    in_bounds = evaluate(
        spark, fn.within_bounds(), [{"release_speed": speed} for speed in speeds]
    )
    assert in_bounds == [True, True, False, False, False, False, False]


def test_swing_flag_requires_exact_description_match(spark):
    descriptions = [*fn.SWING_DESCRIPTIONS, "ball", "foul_bunt", "Foul", "foul ", None]
    assert (
        evaluate(
            spark, fn.swing_flag(), [{"description": text} for text in descriptions]
        )
        == [1] * 6 + [0] * 5
    )


def test_grid_cell_floors_after_double_precision_division(spark):
    rows = [{"plate_x": x} for x in (-2.1, -0.01, 0.0, 0.3, 2.5)]
    assert evaluate(spark, fn.grid_cell("plate_x"), rows) == [-8, -1, 0, 1, 8]


def test_null_and_zero_runner_ids_are_treated_as_empty_bases(spark):
    rows = [{"on_1b": 7, "on_2b": 0, "on_3b": 9, "outs_when_up": 2}, {"on_2b": 7}, {}]
    assert evaluate(spark, fn.base_out_state(), rows) == ["101_2", "010_0", "000_0"]


def test_unlisted_counts_default_to_last_slot(spark):
    counts = [(0, 0), (1, 2), (3, 2), (2, 0), (3, 0), (0, 2), (4, 1)]
    slots = evaluate(
        spark,
        fn.count_slot(),
        [{"balls": balls, "strikes": strikes} for balls, strikes in counts],
    )
    assert slots == [0, 5, 8, 9, 9, 9, 9]


def test_rounds_half_to_even_after_double_precision_scaling(spark):
    rows = [{"plate_x": value} for value in (1.015, 0.125, 0.375, -0.001)]
    results = evaluate(spark, numeric.round_half_even("plate_x"), rows)
    assert results == [1.01, 0.12, 0.38, 0.0]
    assert math.copysign(1, results[-1]) == 1


def test_name_formats_preserve_accents_and_require_first_and_last_name(spark):
    people_df = create_small_dataframe(
        spark,
        [("Élan", "De Čoo"), (None, "x")],
        {"name_first": "string", "name_last": "string"},
    )
    name = names.full_name()
    actual = people_df.select(
        name, names.name_key(name), names.name_slug(name)
    ).collect()
    assert list(map(tuple, actual)) == [
        ("Élan De Čoo", "élan de čoo", "Élan_De_Čoo"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (None, 0)], pytest.approx(1.0)),
        ([(1, 2), (2, 4), (3, None)], None),
        ([(1, 5), (2, 5), (3, 5)], None),
        ([], None),
    ],
)
def test_correlation_is_null_for_too_few_pairs_or_zero_variance(spark, pairs, expected):
    df = create_small_dataframe(spark, pairs, {"x": "double", "y": "double"})
    assert df.agg(numeric.correlation(col("x"), col("y"))).first()[0] == expected
