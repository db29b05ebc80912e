"""Tests for model predictions and SHAP values against a brute-force tree traversal."""

from __future__ import annotations

import csv
import math
import shutil

import numpy as np
import pandas as pd
import pytest
from platewise.model.ensemble import TreeModel
from platewise.queries import fitting, inspection
from platewise.schema import FEATURES, MODEL_NODES
from platewise.sources.tables import load
from tests.brute_force import BruteForceModel
from tests.comparison import assert_same_rows
from tests.leagues import random_features, random_model
from tests.rows import frame, collect_as_dict, pitch, write

ROWS = sorted(random_features(seed=11, n=60), key=lambda row: row["row_id"])
WITH_EXTREME_ROW = [pitch(-1, pitch_type=None, plate_x=math.inf), *ROWS]
MODEL = random_model(seed=12, depths=[0, 2, 5, 6])


@pytest.fixture
def features(spark):
    return frame(spark, ROWS, FEATURES)


@pytest.fixture(scope="module")
def shap() -> pd.DataFrame:
    """Return reference SHAP values with one row per pitch and one column per feature slot."""
    reference = BruteForceModel(MODEL)
    return pd.DataFrame(
        [reference.shap(row) for row in ROWS], index=[row["row_id"] for row in ROWS]
    )


@pytest.mark.parametrize("depths", [[0], [1], [6] * 3, [10, 0, 8], [2] * 300])
def test_predictions_match_brute_force_traversal(spark, depths):
    model = random_model(seed=len(depths), depths=depths)
    reference = BruteForceModel(model)
    actual = collect_as_dict(
        model.predict(frame(spark, WITH_EXTREME_ROW, FEATURES)), "row_id", "prediction"
    )
    assert actual == pytest.approx(
        {row["row_id"]: reference.predict(row) for row in WITH_EXTREME_ROW}, abs=1e-13
    )


def test_saved_model_shap_values_sum_to_predictions(spark, tiny_dir):
    predictions_df = TreeModel.load(spark, tiny_dir).predict(
        load(spark, tiny_dir, FEATURES)
    )
    shap_df = inspection.tree_shap(spark, tiny_dir)
    assert_same_rows(
        shap_df.select("row_id", "prediction"),
        predictions_df.select("row_id", "prediction"),
        1e-13,
    )


def test_save_overwrites_existing_model_and_round_trips(spark, tmp_path):
    random_model(seed=1, depths=[6] * 5).save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, MODEL.save(spark, str(tmp_path)))
    assert loaded.encoding == MODEL.encoding
    pd.testing.assert_frame_equal(loaded.nodes, MODEL.nodes)
    assert (
        "cat__stand_L"
        in pd.read_parquet(tmp_path / "model_slots.parquet")["feature"].tolist()
    )


def test_load_rejects_partially_saved_model(spark, tmp_path):
    for version, table in (
        ("old", "model_nodes.parquet"),
        ("new", "model_slots.parquet"),
    ):
        MODEL.save(spark, str(tmp_path / version))
        shutil.copytree(tmp_path / version / table, tmp_path / "mixed" / table)
    with pytest.raises(ValueError, match="half-saved"):
        TreeModel.load(spark, str(tmp_path / "mixed"))


def test_feature_rankings_match_saved_model_explanation(spark, tiny_dir):
    explanation = inspection.explain_model(spark, tiny_dir).toPandas()
    for query, rank_column in (
        (fitting.top_features, "gain_rank"),
        (inspection.shap_summary, "shap_rank"),
    ):
        ranked_features = explanation.dropna(subset=rank_column).sort_values(
            rank_column
        )["feature"]
        assert query(spark, tiny_dir).toArrow()["feature"].to_pylist() == list(
            ranked_features
        )
    assert len(ranked_features) == 20 < len(explanation)
