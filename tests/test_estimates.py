"""Validate iterative, sketch-based and resampled estimates against their defining equations and error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from platewise.operators.sizing import create_small_dataframe
from platewise.plans import archetypes, policy, ratings, shrinkage
from platewise.plans.decisions import get_bucketed_pitches
from platewise.plans.sketches import DISTINCT_COUNT_KEYS
from platewise.queries import expectancy, feed, reports, studies, values
from platewise.schema import (
    AT_BAT_KEY,
    BUCKET_COLUMNS,
    LABEL,
    MEASUREMENT_COLUMNS,
    PITCH_KEY,
    PITCHES,
)
from platewise.sources.tables import load
from tests.comparison import assert_same_rows, run_sql
from tests.rows import records


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def regrets(data_dir) -> pd.DataFrame:
    return run_sql(values.PITCH_REGRET_SQL, data_dir).to_pandas()


def test_quantile_estimates_are_within_rank_error(spark, data_dir):
    pitches_pdf = run_sql("FROM pitches", data_dir).to_pandas()
    measurements = {
        (pitch_type, column): np.sort(group[column].dropna())
        for (pitch_type, group), column in product(
            pitches_pdf.groupby("pitch_type"), MEASUREMENT_COLUMNS
        )
    }
    estimates = records(feed.approx_measurement_quantiles(spark, data_dir))
    assert len(estimates) == 5 * sum(
        len(sorted_values) > 0 for sorted_values in measurements.values()
    )
    for row in estimates:
        sorted_values = measurements[row["pitch_type"], row["measure"]]
        ranks = np.flatnonzero(sorted_values == row["estimate"]) + 1
        assert row["n_values"] == len(sorted_values)
        assert (
            np.abs(ranks - row["percent"] / 100 * len(sorted_values)).min()
            <= 0.001 * len(sorted_values) + 1
        )


def test_distinct_counts_from_stored_sketches_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT period, count(*) AS n_rows, count(DISTINCT batter) AS batters, count(DISTINCT pitcher) AS pitchers,
            count(DISTINCT (batter, pitcher)) AS matchups,
            count(DISTINCT (game_pk, at_bat_number, pitch_number)) AS pitch_keys
        FROM (SELECT *, unnest([strftime(game_date, '%Y-%m'), strftime(game_date, '%Y'), 'all']) AS period FROM pitches)
        GROUP BY period ORDER BY period""",
        data_dir,
    ).to_pylist()
    estimated = records(feed.approx_feed_cardinality(spark, data_dir), "period")
    assert estimated == [
        row | {key: pytest.approx(row[key], rel=0.03) for key in DISTINCT_COUNT_KEYS}
        for row in exact
    ]


def test_markov_values_satisfy_bellman_equations(spark, awkward_dir):
    states_pdf = (
        expectancy.markov_run_expectancy(spark, awkward_dir)
        .toPandas()
        .set_index("state")
        .sort_index()
    )
    transitions_pdf = run_sql(
        f"""SELECT pre_state, post_state, post_bat_score - bat_score AS runs FROM ({expectancy.NEXT_STATE_SQL})
        JOIN (FROM pitches QUALIFY {feed.IS_FIRST_OCCURRENCE}) USING ({feed.PITCH_KEY_FIELDS})""",
        awkward_dir,
    ).to_pandas()
    for column, reward in (("run_exp", transitions_pdf["runs"]), ("pitches_left", 1)):
        expected = (
            (reward + transitions_pdf["post_state"].map(states_pdf[column]).fillna(0))
            .groupby(transitions_pdf["pre_state"])
            .mean()
        )
        assert states_pdf[column].to_dict() == pytest.approx(
            expected.to_dict(), rel=1e-10
        )
    assert (
        states_pdf["n_pitches"].to_dict()
        == transitions_pdf.groupby("pre_state").size().to_dict()
    )
    assert (
        states_pdf["n_last"].to_dict()
        == transitions_pdf["post_state"]
        .isna()
        .groupby(transitions_pdf["pre_state"])
        .sum()
        .to_dict()
    )


def _reference_policy(
    pitches_pdf: pd.DataFrame, n_iterations: int
) -> dict[tuple, tuple]:
    transitions = defaultdict(lambda: defaultdict(list))
    for _, at_bat in pitches_pdf.sort_values("pitch_number").groupby(list(AT_BAT_KEY)):
        rows = list(at_bat.itertuples())
        for row, next_row in zip(rows, [*rows[1:], None], strict=True):
            if not math.isnan(row.delta_run_exp):
                cell = (
                    row.balls,
                    row.strikes,
                    math.floor(row.plate_x),
                    math.floor(row.plate_z),
                )
                next_count = next_row and (next_row.balls, next_row.strikes)
                transitions[cell][row.is_swing].append((row.delta_run_exp, next_count))
    count_values, q_values = {}, {}
    for _ in range(n_iterations):
        best_values = defaultdict(list)
        for cell, actions in transitions.items():
            q_values[cell] = {
                action: fmean(
                    reward + count_values.get(next_state, 0)
                    for reward, next_state in outcomes
                )
                for action, outcomes in actions.items()
            }
            best_values[cell[:2]] += [max(q_values[cell].values())] * sum(
                map(len, actions.values())
            )
        count_values = {
            count: fmean(pitch_values) for count, pitch_values in best_values.items()
        }
    return {
        cell: (by_action.get(1), by_action.get(0), count_values[cell[:2]])
        for cell, by_action in q_values.items()
    }


@pytest.mark.parametrize("sweeps", [1, 2, policy.N_ITERATIONS])
def test_policy_matches_per_pitch_value_iteration(spark, awkward_dir, sweeps):
    expected = _reference_policy(
        run_sql(values.PITCH_REGRET_SQL, awkward_dir).to_pandas(), sweeps
    )
    bucketed_df = get_bucketed_pitches(
        load(spark, awkward_dir, PITCHES), [*PITCH_KEY, "plate_x", "plate_z"]
    )
    actual = records(policy.compute_optimal_count_policy(bucketed_df, sweeps))
    assert len(actual) == len(expected)
    for row in actual:
        swing_value, take_value, count_value = expected[
            row["balls"], row["strikes"], row["zone_x"], row["zone_z"]
        ]
        assert (
            row["swing_value"],
            row["take_value"],
            row["count_value"],
        ) == pytest.approx((swing_value, take_value, count_value))
        assert (row["best_action"] == "swing") == (
            take_value is None
            or (swing_value is not None and swing_value - take_value > 1e-9)
        )


def _solve_ridge(pitches_pdf: pd.DataFrame) -> dict[tuple, float]:
    design_matrix = pd.concat(
        {
            role: pd.get_dummies(pitches_pdf[role], dtype=float)
            for role in ("batter", "pitcher")
        },
        axis=1,
    )
    x = design_matrix.to_numpy()
    y = 100 * (pitches_pdf[LABEL] - pitches_pdf[LABEL].mean()).to_numpy()
    return dict(
        zip(
            design_matrix.columns,
            np.linalg.solve(x.T @ x + 500 * np.eye(x.shape[1]), x.T @ y),
            strict=True,
        )
    )


def test_opponent_adjusted_ratings_match_ridge_solution(spark, data_dir, regrets):
    actual = records(reports.opponent_adjusted_ratings(spark, data_dir))
    expected = pytest.approx(_solve_ridge(regrets), abs=1e-3)
    assert {
        (row["role"], row["player_id"]): row["rating"] for row in actual
    } == expected


def test_opponent_adjusted_ratings_converge_for_disconnected_leagues(spark, at_scale):
    matchups = [(1, 1, -0.01)] * 900 + [(2, 1, -0.02)] * 300 + [(3, 2, -0.03)] * 600
    pitches_pdf = pd.DataFrame(matchups, columns=["batter", "pitcher", LABEL])
    actual = records(
        ratings.fit_opponent_adjusted_ratings(spark.createDataFrame(pitches_pdf))
    )
    expected = pytest.approx(_solve_ridge(pitches_pdf), abs=1e-3)
    assert {
        (row["role"], row["player_id"]): row["rating"] for row in actual
    } == expected


def test_bootstrap_intervals_match_standard_error_and_are_deterministic(
    spark, data_dir, regrets
):
    intervals = reports.bootstrap_advantage(spark, data_dir).toArrow()
    qualified_regrets = {
        batter: 100 * group[LABEL]
        for batter, group in regrets.groupby("batter")
        if len(group) >= 1000
    }
    assert sorted(intervals["batter"].to_pylist()) == sorted(qualified_regrets)
    for row in intervals.to_pylist():
        sample = qualified_regrets[row["batter"]]
        std_error = sample.std(ddof=0) / math.sqrt(len(sample))
        assert (row["n_pitches"], row["regret_per100"]) == (
            len(sample),
            pytest.approx(sample.mean()),
        )
        assert row["std_error"] == pytest.approx(std_error, rel=0.2)
        assert [row["low"], row["high"]] == pytest.approx(
            sample.mean() + np.array([-1.96, 1.96]) * std_error, abs=0.7 * std_error
        )
    assert_same_rows(reports.bootstrap_advantage(spark, data_dir), intervals)


def test_archetype_clustering_converges_on_swing_rates(spark, data_dir, regrets):
    batters_pdf = (
        reports.batter_archetypes(spark, data_dir)
        .toPandas()
        .set_index("batter")
        .sort_index()
    )
    in_zone = regrets["g_x"].between(-3, 2) & regrets["g_z"].between(5, 11)
    situation_masks = (
        in_zone,
        ~in_zone,
        (regrets["balls"] == 0) & (regrets["strikes"] == 0),
        regrets["strikes"] == 2,
    )
    rates_pdf = pd.concat(
        [
            regrets[mask].groupby("batter")["is_swing"].mean()
            for mask in situation_masks
        ],
        axis=1,
    ).fillna(0)
    points = batters_pdf[list(archetypes.SWING_RATE_COLUMNS)]
    np.testing.assert_allclose(
        points, rates_pdf.sort_index()[regrets.groupby("batter").size() >= 100]
    )

    centroids = points.groupby(batters_pdf["cluster"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [
        members.index.min() for _, members in batters_pdf.groupby("cluster")
    ]
    assert len(centroids) == 4
    np.testing.assert_allclose(
        batters_pdf["distance"], distances.min(axis=1), atol=1e-4
    )
    assert (batters_pdf["distance"] ** 2).sum() < 0.6 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_points", [0, 1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, n_points):
    rows = [
        (10 * point + copy, *[0.1**point] * 4)
        for point, copy in product(range(n_points), range(3))
    ]
    rates_df = create_small_dataframe(
        spark,
        rows,
        {"batter": "bigint"} | dict.fromkeys(archetypes.SWING_RATE_COLUMNS, "double"),
    )
    assert len(
        {row["cluster"] for row in records(archetypes.cluster_batters(rates_df))}
    ) == min(n_points, 4)


def _true_value(pdf: pd.DataFrame, is_swing) -> pd.Series:
    """Return ground-truth run values from a smooth synthetic surface."""
    swing_value = (
        0.1
        - 0.01 * (pdf["g_x"] ** 2 + pdf["g_z"] ** 2)
        - 0.05 * (pdf["pitch_type"] == "SL")
    )
    return (
        np.where(is_swing, swing_value, 0.02 * pdf["g_x"].abs()) + 0.04 * pdf["balls"]
    )


def test_shrinkage_recovers_smooth_surface_with_calibrated_standard_errors(spark):
    rng, n = np.random.default_rng(0), 12_000
    pitches_pdf = pd.DataFrame(
        {axis: np.rint(rng.normal(0, 2, n)).clip(-4, 4) for axis in ("g_x", "g_z")},
        dtype=int,
    )
    pitches_pdf = pitches_pdf.assign(
        pitch_type=rng.choice(["FF", "SI", "SL"], n),
        balls=rng.integers(4, size=n),
        strikes=0,
        is_swing=rng.integers(2, size=n),
    )
    pitches_pdf["delta_run_exp"] = _true_value(
        pitches_pdf, pitches_pdf["is_swing"]
    ) + rng.normal(0, 0.2, n)
    result_pdf = shrinkage.estimate_hierarchical_values(
        spark.createDataFrame(pitches_pdf)
    ).toPandas()

    assert len(result_pdf) == len(pitches_pdf.groupby(list(BUCKET_COLUMNS)))
    for action, is_swing in (("swing", True), ("take", False)):
        true_values = _true_value(result_pdf, is_swing)
        std_errors = result_pdf[f"se_{action}"]
        abs_errors = (result_pdf[f"ev_{action}"] - true_values).abs()
        assert abs_errors.notna().all()
        assert (
            abs_errors.mean()
            < 0.3 * (result_pdf[f"raw_{action}"] - true_values).abs().mean()
        )
        assert (abs_errors < 1.96 * std_errors).mean() > 0.85
        assert std_errors.mean() < 3 * abs_errors.mean()
        assert (
            std_errors[result_pdf[f"n_{action}"] == 0].mean()
            > std_errors[result_pdf[f"n_{action}"] >= 10].mean()
        )


def test_every_bucket_has_swing_and_take_estimates_on_edge_case_data(
    spark, awkward_dir
):
    result_df = studies.hierarchical_bucket_values(spark, awkward_dir)
    columns = [*BUCKET_COLUMNS, "n_rows", "n_swing", "n_take"]
    assert_same_rows(
        result_df.select(*columns),
        run_sql(values.BUCKET_VALUES_SQL, awkward_dir).select(columns),
    )
    assert np.isfinite(
        result_df.select("ev_swing", "ev_take", "se_swing", "se_take").toPandas()
    ).all(axis=None)
