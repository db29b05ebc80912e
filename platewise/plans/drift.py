"""Measure feature drift between the pitches being scored and the model's training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from platewise.functions.numeric import add_up, nan_to_null
from platewise.functions.pitch import season
from platewise.operators.quantiles import exact_cuts
from platewise.operators.sizing import collect_bounded
from platewise.plans.cleaning import unpivot_measurements, drop_missing_pitch_type
from platewise.schema import MEASUREMENT_COLUMNS, MODEL_INPUTS


def compute_input_drift(
    clean: DataFrame, training: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the total variation distance (0 to 1) from the training data for each season and model input.

    Measurements are binned at the training data's exact quantiles, other inputs by value. ``n_unseen``
    counts the pitches in bins that have no training rows.
    """
    bin_edges = _compute_bin_edges(training, n_bins)
    current = _compute_bin_proportions(
        drop_missing_pitch_type(clean).withColumn("season", season()),
        ["season"],
        bin_edges,
    )
    expected = (
        _compute_bin_proportions(training, [], bin_edges)
        .drop("count")
        .toDF("trained_column", "trained_bin", "expected")
    )
    join_condition = (col("source_column") == col("trained_column")) & col(
        "bin"
    ).eqNullSafe(col("trained_bin"))
    # Both distributions sum to one, so half their L1 distance equals the sum of the positive differences.
    positive_diff = greatest(col("share") - coalesce("expected", lit(0.0)), lit(0.0))
    return (
        current.join(expected, join_condition, "left")
        .groupBy("season", "source_column")
        .agg(
            F.sum("count").alias("n_rows"),
            least(F.sum(positive_diff), lit(1.0)).alias("distance"),
            F.sum(when(col("expected").isNull(), col("count")).otherwise(0)).alias(
                "n_unseen"
            ),
        )
    )


def _compute_bin_edges(training: DataFrame, n_bins: int) -> dict[str, list[float]]:
    bin_edges = exact_cuts(
        unpivot_measurements(training, []), ["measure"], "reading", n_bins
    )
    rows = collect_bounded(
        bin_edges, len(MEASUREMENT_COLUMNS) * n_bins, "quantile cuts"
    ).to_pylist()
    return {
        name: [row["reading"] for row in rows if row["measure"] == name]
        for name in MEASUREMENT_COLUMNS
    }


def _compute_bin_proportions(
    pitches: DataFrame,
    group_cols: Sequence[str],
    bin_edges: Mapping[str, Sequence[float]],
) -> DataFrame:
    def assign_bin(name: str) -> Column:
        if name not in bin_edges:
            return col(name)
        bin_index = add_up((col(name) > edge).cast("int") for edge in bin_edges[name])
        return when(nan_to_null(name).isNotNull(), bin_index)

    binned = pitches.select(
        *group_cols,
        *(assign_bin(name).cast("string").alias(name) for name in MODEL_INPUTS),
    )
    counts = (
        binned.unpivot(list(group_cols), None, "source_column", "bin")
        .groupBy(*group_cols, "source_column", "bin")
        .count()
    )
    return counts.withColumn(
        "share",
        col("count")
        / F.sum("count").over(Window.partitionBy(*group_cols, "source_column")),
    )
