"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from platewise.jobs import loading
from platewise.plans import seasons
from platewise.queries import (
    expectancy,
    feed,
    inspection,
    reports,
    standings,
    studies,
    values,
)
from tests.rows import pitch, write


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_range_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, tiny_dir, plan_of
):
    plan = plan_of(values.bucket_values(spark, tiny_dir))
    assert "GreaterThanOrEqual(release_speed,60.0)" in plan
    assert "play_text" not in plan
    assert "batter" not in plan
    assert plan.count("FileScan") == 1


def test_all_season_ranges_share_one_filtered_scan(spark, tiny_dir, plan_of):
    plan = plan_of(feed.load_seasons(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[Or\(.*game_date,2024-10-01", plan)


def test_backfilled_table_is_partition_pruned_by_season(spark, tmp_path, plan_of):
    table = loading.backfill(
        spark,
        write(tmp_path, [pitch(1)]),
        str(tmp_path / "table"),
        feed_is_complete=True,
    )
    plan = plan_of(
        seasons.filter_date_ranges(table.read(), [("2023-05-01", "2023-07-01")])
    )
    assert re.search(r"PartitionFilters: \[[^]]*season#\d+ = 2023", plan)


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(feed.dedup_keep_first(spark, tiny_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_bucket_table_is_broadcast_without_shuffling_pitches(
    spark, tiny_dir, plan_of
):
    plan = plan_of(values.pitch_regret(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_bucket_table_over_broadcast_limit_uses_salted_join(
    spark, tiny_dir, plan_of, at_scale
):
    plan = plan_of(values.pitch_regret(spark, tiny_dir))
    assert re.search(r"SortMergeJoin \[g_x.*_salt", plan)
    assert "BroadcastHashJoin [g_x" not in plan


def test_head_rows_pushes_down_row_id_filter(spark, small_dir, plan_of):
    assert "LessThanOrEqual(row_id," in plan_of(inspection.head_rows(spark, small_dir))


def test_top_batters_avoids_global_sort(spark, tiny_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(standings.top_batters(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        expectancy.run_expectancy_delta,
        studies.as_of_regret,
        studies.grid_sensitivity,
        standings.observed_ranking,
        reports.rolling_form,
        reports.attack_plan,
        reports.power_vs_discipline,
    ],
)
def test_relational_queries_avoid_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan_of, at_scale, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        standings.league_by_count,
        inspection.tree_shap,
        inspection.shap_summary,
        inspection.what_if_counts,
        inspection.model_error_slices,
        inspection.permutation_importance,
    ],
)
def test_plan_has_single_python_udf_evaluation(spark, tiny_dir, plan_of, query):
    assert plan_of(query(spark, tiny_dir)).count("ArrowEvalPython") == 1
