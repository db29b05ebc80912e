"""Tests that query results are unchanged when recomputed after executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from platewise.queries import inspection, reports, standings
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query",
    [reports.rolling_form, standings.batter_ranking, inspection.permutation_importance],
)
def test_results_are_recomputed_from_shared_storage(
    spark, awkward_dir, at_scale, query
):
    result_df = query(spark, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
