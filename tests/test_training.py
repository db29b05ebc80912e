"""Tests for model training: feature encoding, folds, boosting against reference calculations, and holdout accuracy."""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from platewise.model.encoding import Inputs, fit_encoding
from platewise.plans import forecasts
from platewise.plans.decisions import get_bucketed_pitches
from platewise.queries import fitting
from platewise.schema import FEATURES, LABEL
from tests.brute_force import assign_folds_greedily
from tests.comparison import run_sql
from tests.leagues import random_features
from tests.rows import NAN, frame, collect_as_dict, pitch, records, write

ROWS = random_features(seed=21, n=2500)
EXAMPLES = pd.DataFrame(ROWS).dropna(subset=LABEL)
EXAMPLES["fold"] = EXAMPLES["batter"].map(
    assign_folds_greedily(Counter(EXAMPLES["batter"]), 5)
)


@pytest.fixture(scope="module")
def features(spark):
    return frame(spark, ROWS, FEATURES)


def test_encoding_uses_population_stddev_and_sorted_categories(spark):
    rows = [
        pitch(1, plate_x=1.0, release_extension=None, pitch_type="b"),
        pitch(2, plate_x=5.0, release_extension=NAN, pitch_type="Z "),
        pitch(3, plate_x=NAN, release_extension=None, pitch_type="b"),
    ]
    fitted = fit_encoding(
        frame(spark, rows),
        Inputs(("plate_x", "plate_z", "release_extension"), ("pitch_type",)),
    )
    assert [tuple(row.values()) for row in records(fitted.describe(spark), "slot")] == [
        (0, "num__plate_x", 2, 3.0, 2.0),
        (1, "num__plate_z", 3, 2.5, 1.0),
        (2, "num__release_extension", 0, 0.0, 1.0),
        (3, "cat__pitch_type_Z ", 1, 0.0, 1.0),
        (4, "cat__pitch_type_b", 2, 0.0, 1.0),
    ]
    vectors_df = frame(
        spark, [rows[0], pitch(4, plate_x=7.0, pitch_type="new")]
    ).select(fitted.encoding.vector())
    np.testing.assert_equal(
        [row[0].toArray() for row in vectors_df.collect()],
        [[-1, 0, NAN, 0, 1], [2, 0, 6, 0, 0]],
    )


def test_group_kfold_counts_only_labeled_rows(spark, small_dir):
    labeled_batters = run_sql(
        "SELECT batter FROM labeled_pitches WHERE NOT isnan(decision_delta)", small_dir
    )["batter"]
    group_sizes = Counter(labeled_batters.to_pylist())
    expected = assign_folds_greedily(group_sizes, 5)
    fold_sizes = Counter(expected[batter] for batter in group_sizes.elements())
    actual = collect_as_dict(
        fitting.group_kfold(spark, small_dir), "batter", "n_rows", "fold", "fold_rows"
    )
    assert actual == {
        batter: (group_sizes[batter], fold, fold_sizes[fold])
        for batter, fold in expected.items()
    }


def test_input_column_is_complete_only_without_missing_values(spark):
    df = frame(
        spark, [pitch(1, plate_x=NAN, pitch_type=None, stand="L"), pitch(2, stand="R")]
    )
    inputs = Inputs(("plate_x", "plate_z"), ("pitch_type", "stand"))
    assert list(filter(fit_encoding(df, inputs).is_complete, inputs.columns)) == [
        "plate_z",
        "stand",
    ]


def _predict_from_readable_nodes(nodes: dict, tree: int, row: dict) -> float:
    node = nodes[tree, 0]
    while node["feature"]:
        kind, name = node["feature"].split("__")
        value = (
            row[name]
            if kind == "num"
            else float(row[name.rpartition("_")[0]] == name.rpartition("_")[2])
        )
        goes_left = (
            node["missing_left"]
            if value is None or math.isnan(value)
            else value <= node["threshold"]
        )
        node = nodes[tree, node["left_node" if goes_left else "right_node"]]
    return node["leaf_value"]


def _two_season_feed(n_rows: int = 3000) -> list[dict]:
    """Generate a synthetic two-season feed in which release speed predicts pitch type.

    Swings have the higher mean run value inside the zone, and takes outside it.
    """
    rng, rows = Random(8), []
    for row_id in range(n_rows):
        pitch_type, speed = rng.choice([("FF", 96), ("FF", 96), ("SL", 86), ("CU", 76)])
        plate_x = rng.uniform(-2, 2)
        is_swing = rng.random() < 0.5
        row = pitch(
            row_id,
            pitch_type=pitch_type,
            release_speed=rng.gauss(speed, 2),
            plate_x=plate_x,
        )
        row |= {
            "game_date": date(2022 + row_id % 2, 6, 1),
            "description": "foul" if is_swing else "ball",
        }
        rows.append(
            row
            | {
                "delta_run_exp": rng.gauss(
                    0.1 if is_swing == (abs(plate_x) < 1) else -0.1, 0.05
                )
            }
        )
    return rows


def test_pitch_types_are_inferred_from_measurements_not_existing_labels(spark):
    unlabeled = pitch(
        9000,
        pitch_type=None,
        release_speed=76.0,
        release_extension=NAN,
        game_date=date(2022, 6, 1),
    )
    mislabeled = pitch(9001, pitch_type="CU", release_speed=97.0)
    predictions = forecasts.infer_pitch_types(
        frame(spark, [*_two_season_feed(), unlabeled, mislabeled]), n_trees=5
    ).toPandas()
    predictions = predictions.set_index("at_bat_number")
    assert len(predictions) == 1502
    assert list(predictions.loc[[9000, 9001], "predicted_type"]) == ["CU", "FF"]
    assert (predictions["predicted_type"] == predictions["pitch_type"]).mean() > 0.95
    assert predictions["confidence"].between(1 / 3, 1).all()


def test_training_accepts_single_pitch_type_but_rejects_single_season(spark):
    rows = [pitch(1, game_date=date(2022, 6, 1)), pitch(2, pitch_type=None)]
    assert collect_as_dict(
        forecasts.infer_pitch_types(frame(spark, rows)),
        "at_bat_number",
        "predicted_type",
    ) == {2: "FF"}
    with pytest.raises(ValueError, match="no labeled rows"):
        forecasts.infer_pitch_types(frame(spark, rows[:1]))
