"""Tests for forecasts against a holdout season and comparable pitches against a brute-force search."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from platewise.operators.neighbours import nearest_neighbours
from platewise.plans import comparables, forecasts
from platewise.queries import reports
from platewise.queries.values import SCORED_SUBQUERY
from tests.comparison import assert_same_rows, run_sql
from tests.rows import frame, pitch, records


def _synthetic_league(holdout_seed: int = 0) -> list[dict]:
    """Generate three seasons where each swing costs a run and swing probability rises with strikes and batter ID."""
    rows = []
    for year in (2021, 2022, 2023):
        rng = Random(year + holdout_seed * (year == 2023))
        for batter in [*range(30)] * 40:
            strikes = rng.choice([0, 2])
            is_swing = rng.random() < 0.05 + batter / 100 + 0.3 * strikes
            outcome = {
                "description": "foul" if is_swing else "ball",
                "delta_run_exp": -1.0 * is_swing,
            }
            rows.append(
                pitch(
                    len(rows),
                    batter=batter,
                    game_date=date(year, 6, 1),
                    strikes=strikes,
                    **outcome,
                )
            )
    return rows


def test_forecasts_beat_historical_baseline_without_holdout_leakage(spark):
    retired = pitch(9000, batter=77, game_date=date(2021, 6, 1))
    rookie = pitch(9001, batter=88)
    result, reseeded_result = (
        forecasts.forecast_advantages(
            frame(spark, [*_synthetic_league(seed), retired, rookie])
        ).toArrow()
        for seed in (0, 50)
    )
    assert_same_rows(
        result.drop_columns("actual_per100"),
        reseeded_result.drop_columns("actual_per100"),
    )
    batters = result.to_pandas().set_index("batter")
    assert set(batters.index) == {*range(30), 77} and batters.loc[77, "n_actual"] == 0
    forecast_mse, baseline_mse = (
        batters[["forecast_per100", "past_per100"]]
        .sub(batters["actual_per100"], axis=0)
        .pow(2)
        .mean()
    )
    assert (
        forecast_mse < baseline_mse
        and batters["forecast_per100"].drop(77).corr(batters["past_per100"]) > 0.99
    )
    assert records(forecasts.forecast_advantages(frame(spark, [rookie]))) == []


def test_nearest_neighbours_handles_dense_clusters_ties_and_few_candidates(
    spark, at_scale
):
    rng = np.random.default_rng(0)
    points = pd.DataFrame(rng.normal(size=(3000, 2)), columns=["x", "y"]).assign(
        id=range(3000), group=0
    )
    points.loc[:999, ["x", "y"]] = 0.5
    points.loc[2700:, "group"] = [1] * 9 + [2, 2, 2, 2, 3, 3] * 48 + [1] * 3
    is_query = (points["id"] % 3 == 0) | (points["group"] == 2)
    queries = points[is_query]
    candidates = points[~is_query]
    input_dfs = (spark.createDataFrame(pdf) for pdf in (queries, candidates))
    actual = nearest_neighbours(
        *input_dfs, ["group"], ["x", "y"], 10, block_candidates=64
    ).toPandas()

    pairs = queries.merge(candidates, on="group", suffixes=("", "_match"))
    pairs["true"] = np.hypot(
        pairs["x"] - pairs["x_match"], pairs["y"] - pairs["y_match"]
    )
    expected = pairs.sort_values(["id", "true"]).groupby("id").head(10)
    actual = actual.sort_values(["id", "place"])
    assert (
        list(actual["id"]) == list(expected["id"])
        and not actual.duplicated(["id", "match_id"]).any()
    )
    assert np.isclose(actual["distance"], expected["true"]).mean() > 0.99


def test_comparable_pitches_closely_match_brute_force_search(spark, small_dir):
    rated = (
        run_sql(f"FROM {SCORED_SUBQUERY}", small_dir).to_pandas().set_index("row_id")
    )
    features = rated[list(comparables.SIMILARITY_INPUTS.numeric)]
    scaled = features / features.std(ddof=0)
    expected = {}
    for _, group in rated.groupby(
        ["pitch_type", "stand", "p_throws", "balls", "strikes"]
    ):
        for action, mistakes in group[group["decision_delta"] < -1e-9].groupby(
            "is_swing"
        ):
            candidates = group[group["is_swing"] != action]
            diffs = (
                scaled.loc[mistakes.index].values[:, None]
                - scaled.loc[candidates.index].values
            )
            expected |= zip(
                mistakes.index,
                np.sort(np.linalg.norm(diffs, axis=2))[:, :5],
                strict=True,
            )

    actual = (
        reports.comparable_pitches(spark, small_dir)
        .toPandas()
        .sort_values(["row_id", "place"])
    )
    expected_distances = np.concatenate(
        [expected[row_id] for row_id in sorted(expected)]
    )
    assert np.isclose(actual["distance"], expected_distances).mean() > 0.995
    diffs = (
        scaled.loc[actual["row_id"]].values - scaled.loc[actual["match_row_id"]].values
    )
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(diffs, axis=1), atol=1e-12
    )
    np.testing.assert_array_equal(
        actual["match_run_value"], rated.loc[actual["match_row_id"], "delta_run_exp"]
    )
