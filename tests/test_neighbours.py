"""Tests for nearest-neighbour search: correctness across tile boundaries and shuffle volume."""

from __future__ import annotations

import numpy as np
import pandas as pd

from platewise.operators.neighbours import nearest_neighbours

AXES = ["w", "x", "y", "z"]


def _points(n: int) -> pd.DataFrame:
    return pd.DataFrame(
        np.random.default_rng(3).normal(size=(n, 4)), columns=AXES
    ).assign(id=range(n), group=0)


def test_tiled_search_is_exact_with_duplicates_outliers_and_few_candidates(spark):
    points = _points(1500)
    points.loc[:300, AXES] = 0.25
    points.loc[301:310, AXES] *= 1000
    points.loc[1200:, "group"] = 1
    is_query = (points["id"] % 3 == 0) | (points["id"] > 1204)
    queries = points[is_query]
    candidates = points[~is_query]
    input_dfs = (spark.createDataFrame(pdf) for pdf in (queries, candidates))
    actual = nearest_neighbours(
        *input_dfs, ["group"], AXES, 5, block_candidates=16, tile_rows=100
    ).toPandas()

    pairs = queries.merge(
        candidates.add_prefix("match_"), left_on="group", right_on="match_group"
    )
    pairs["true"] = np.sqrt(
        sum((pairs[axis] - pairs[f"match_{axis}"]) ** 2 for axis in AXES)
    )
    expected = pairs.sort_values(["id", "true"]).groupby("id").head(5)
    actual = actual.merge(pairs[["id", "match_id", "true"]], how="left").sort_values(
        ["id", "place"]
    )
    assert (
        list(actual["id"]) == list(expected["id"])
        and not actual.duplicated(["id", "match_id"]).any()
    )
    np.testing.assert_allclose(actual["distance"], expected["true"])
    np.testing.assert_allclose(actual["distance"], actual["true"])


def _total_shuffle_bytes(spark) -> int:
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_candidate_replication_in_shuffle_is_bounded(spark):
    points = _points(20_000)
    input_dfs = [spark.createDataFrame(pdf) for pdf in (points[:100], points[100:])]
    bytes_before = _total_shuffle_bytes(spark)
    assert len(nearest_neighbours(*input_dfs, ["group"], AXES, 5).collect()) == 500
    assert _total_shuffle_bytes(spark) - bytes_before < 3 * points.memory_usage().sum()
