"""Tests that every query with a reference SQL implementation returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from platewise import queries
from tests.comparison import assert_same_rows, run_sql


def _discover_queries_with_sql() -> dict[str, tuple]:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            if getattr(query, "__module__", None) == module.__name__ and hasattr(
                module, f"{name.upper()}_SQL"
            ):
                queries_by_name[name] = query, getattr(module, f"{name.upper()}_SQL")
    return queries_by_name


QUERIES = _discover_queries_with_sql()

# One query from each family, to be compared on realistic data as well.
CORE_QUERIES = (
    "clean_pitches",
    "decision_features",
    "decision_features_base_out",
    "leaderboard",
    "player_profile",
    "observed_ranking",
    "rolling_form",
    "merge_revisions",
    "stream_bucket_values",
)

# The queries whose plans change most when tables are large.
SIZE_DEPENDENT_QUERIES = (
    "clean_pitches",
    "rejected_pitches",
    "pitch_regret",
    "run_expectancy_delta",
    "as_of_regret",
    "rolling_form",
    "power_vs_discipline",
    "model_calibration",
    "batter_ranking",
    "resolve_batters",
    "refresh_bucket_values",
)


def _assert_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES[name]
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    _assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_plans(spark, awkward_dir, at_scale, name):
    _assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_matches_sql_on_realistic_data(spark, small_dir, name):
    _assert_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize(
    "name", ["sort_batters", "top_batters", "bottom_batters", "batter_ranking"]
)
def test_ranking_order_matches_sql(spark, small_dir, name):
    query, sql = QUERIES[name]
    assert (
        query(spark, small_dir).toArrow()["batter"].to_pylist()
        == run_sql(sql, small_dir)["batter"].to_pylist()
    )
