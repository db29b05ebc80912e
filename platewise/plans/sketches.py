"""Low-cost approximate statistics for the feed, using fixed-size sketches that merge across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from platewise.functions.numeric import nan_to_null
from platewise.plans.cleaning import drop_missing_pitch_type
from platewise.schema import MEASUREMENT_COLUMNS, PITCH_KEY

PERCENTILES = (1, 25, 50, 75, 99)

# Key columns for each distinct-count metric.
DISTINCT_COUNT_KEYS = {
    "batters": ("batter",),
    "pitchers": ("pitcher",),
    "matchups": ("batter", "pitcher"),
    "pitch_keys": PITCH_KEY,
}


def estimate_measurement_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of each measurement per pitch type, with a rank error of at most ``n_values / accuracy``."""

    def build_summary(column: str) -> Column:
        measurement = nan_to_null(column)
        estimates = percentile_approx(
            measurement, [percentile / 100 for percentile in percentiles], accuracy
        )
        return struct(
            lit(column).alias("measure"),
            count(measurement).alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )

    return (
        drop_missing_pitch_type(raw)
        .groupBy("pitch_type")
        .agg(array(*map(build_summary, MEASUREMENT_COLUMNS)).alias("summaries"))
        .select("pitch_type", inline("summaries"))
        .select("*", explode("estimates").alias("percent", "estimate"))
        .select("pitch_type", "measure", "percent", "n_values", "estimate")
    )


def build_monthly_sketches(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of each metric per ``month``; precision 14 gives about 1% error."""
    sketches = (
        hll_sketch_agg(xxhash64(*columns), precision).alias(metric)
        for metric, columns in DISTINCT_COUNT_KEYS.items()
    )
    return raw.groupBy(trunc("game_date", "month").alias("month")).agg(
        count("*").alias("n_rows"), *sketches
    )


def estimate_cardinality_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts by merging the output of :func:`build_monthly_sketches`."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
        for metric in DISTINCT_COUNT_KEYS
    )
    by_period = sketches.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)
