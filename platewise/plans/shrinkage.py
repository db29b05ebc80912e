"""Empirical Bayes value estimates and standard errors for every bucket, including sparse ones.

Each bucket starts at its action's league mean. Progressively smaller pools of related buckets then adjust it by
their mean residual, shrunk by the estimated share of signal in that residual. A well-sampled bucket ends near its
own mean, while an empty one is estimated from its neighbours in location, pitch type and count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from platewise.functions.numeric import weighted_mean
from platewise.operators.joins import Lookup
from platewise.plans.decisions import ACTIONS, when_action
from platewise.schema import BUCKET_COLUMNS, COUNT_COLUMNS
from platewise.workspace import materialize

# Pitch types grouped by similar movement. An unlisted type forms its own family.
PITCH_FAMILIES = {
    "fastball": ("FA", "FC", "FF", "FT", "SI"),
    "breaking": ("CS", "CU", "KC", "SL", "ST", "SV"),
    "offspeed": ("CH", "EP", "FO", "FS", "KN", "SC"),
}

# Prior weight, in pitches, of an action's overall variance when estimating its per-count variance.
_VARIANCE_PRIOR = 30
_MIN_VARIANCE = 1e-12


class PoolingLevel(NamedTuple):
    """A grouping of buckets that share ``columns`` and, if ``nearby``, lie in the same or an adjacent grid cell."""

    columns: tuple[str, ...]
    nearby: bool = False


POOLING_LEVELS = (
    PoolingLevel(COUNT_COLUMNS),
    PoolingLevel((), nearby=True),
    PoolingLevel(("g_x", "g_z")),
    PoolingLevel(COUNT_COLUMNS, nearby=True),
    PoolingLevel(("family",), nearby=True),
    PoolingLevel(("g_x", "g_z", *COUNT_COLUMNS)),
    PoolingLevel(BUCKET_COLUMNS),
)


def estimate_hierarchical_values(
    bucketed: DataFrame, levels: Sequence[PoolingLevel] = POOLING_LEVELS
) -> DataFrame:
    """Compute ``n``, the sample mean ``raw``, the estimate ``ev`` and its standard error ``se`` per bucket and action.

    The pitches are scanned once; later steps use the bucket aggregates. An action with no run values in any
    bucket gets no estimates.
    """
    estimates = _initialize_estimates(_compute_action_stats(bucketed))
    for level in levels:
        estimates = _refine_estimates(estimates, level)

    def pivot_by_action(prefix: str, value: Column) -> list[Column]:
        return [
            F.max(when(col("action") == action, value)).alias(f"{prefix}_{action}")
            for action in ACTIONS
        ]

    return estimates.groupBy(*BUCKET_COLUMNS, "n_rows").agg(
        *pivot_by_action("n", col("n")),
        *pivot_by_action("raw", col("mean")),
        *pivot_by_action("ev", col("estimate")),
        *pivot_by_action("se", sqrt("uncertainty")),
    )


def _compute_action_stats(bucketed: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of run values, with one row per bucket and action."""

    def build_moments(action: str) -> Column:
        run_value = when_action(action, "delta_run_exp")
        return struct(
            lit(action).alias("action"),
            count(run_value).alias("n"),
            avg(run_value).alias("mean"),
            var_pop(run_value).alias("variance"),
        )

    family_cases = (
        when(col("pitch_type").isin(*pitch_types), family)
        for family, pitch_types in PITCH_FAMILIES.items()
    )
    return materialize(
        bucketed.groupBy(*BUCKET_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            array(*map(build_moments, ACTIONS)).alias("actions"),
        )
        .select(
            *BUCKET_COLUMNS,
            coalesce(*family_cases, "pitch_type").alias("family"),
            "n_rows",
            inline("actions"),
        )
    )


def _initialize_estimates(bucket_stats: DataFrame) -> DataFrame:
    """Initialize each bucket to its action's mean and add the ``precision`` of its sample mean (n / noise variance)."""
    n = col("n")
    league_mean = weighted_mean("mean", "n")
    total_variance = (
        weighted_mean(col("variance") + col("mean") ** 2, n) - league_mean**2
    )
    nonempty_buckets = bucket_stats.filter(n > 0)
    action_stats = nonempty_buckets.groupBy("action").agg(
        league_mean.alias("estimate"),
        greatest(total_variance, lit(_MIN_VARIANCE)).alias("total_variance"),
        F.sum(n).alias("n_action"),
    )
    count_stats = bucket_stats.groupBy("action", *COUNT_COLUMNS).agg(
        coalesce(F.sum(n * col("variance")), lit(0.0)).alias("squares"),
        F.sum(greatest(n - 1, lit(0))).alias("freedom"),
    )
    noise_variance = (col("squares") + _VARIANCE_PRIOR * col("total_variance")) / (
        col("freedom") + _VARIANCE_PRIOR
    )
    prior_variance = col("total_variance") / col("n_action")
    priors = count_stats.join(action_stats, "action").select(
        "action",
        *COUNT_COLUMNS,
        "estimate",
        noise_variance.alias("noise"),
        prior_variance.alias("uncertainty"),
    )
    initial_estimates = Lookup.computed(priors).attach(
        bucket_stats, ["action", *COUNT_COLUMNS], "left"
    )
    return initial_estimates.withColumn("precision", n / col("noise")).drop(
        "variance", "noise"
    )


def _refine_estimates(estimates: DataFrame, level: PoolingLevel) -> DataFrame:
    """Add the pool's shrunken mean residual to each estimate and update its variance, ``uncertainty``."""
    pool_key = ["action", *level.columns, *(("g_x", "g_z") if level.nearby else ())]
    residuals = materialize(
        _compute_pooled_residuals(estimates, pool_key, level.nearby)
    )

    shrinkage = 1 / (1 + col("signal") * coalesce("pool_precision", lit(0.0)))
    updates = {
        "estimate": col("estimate") + (1 - shrinkage) * coalesce("residual", lit(0.0)),
        "uncertainty": shrinkage**2 * (col("uncertainty") + col("undetected"))
        + shrinkage * col("signal"),
    }
    # Safe to broadcast: there is only one row per action.
    signal_variances = broadcast(_estimate_signal_variance(residuals))
    pooled = (
        Lookup.stored(residuals)
        .attach(estimates, pool_key, "left")
        .join(signal_variances, "action", "left")
    )
    return materialize(pooled.withColumns(updates).select(*estimates.columns))


def _estimate_signal_variance(residuals: DataFrame) -> DataFrame:
    """Estimate, per action, the variance of the pooled residuals in excess of sampling noise.

    ``undetected`` is the standard error of that estimate. Including it keeps intervals conservative on sparse data.
    """
    noise_variance = 1 / col("pool_precision")
    # Use the square root because full precision weights would let a few large pools dominate.
    weight = sqrt("pool_precision")
    return residuals.groupBy("action").agg(
        greatest(
            weighted_mean(col("residual") ** 2 - noise_variance, weight), lit(0.0)
        ).alias("signal"),
        (sqrt(2 * F.sum((weight * noise_variance) ** 2)) / F.sum(weight)).alias(
            "undetected"
        ),
    )


def _compute_pooled_residuals(
    estimates: DataFrame, pool_key: Sequence[str], include_adjacent: bool
) -> DataFrame:
    """Compute each pool's precision-weighted mean residual, halving a cell's weight per grid step from the center."""
    steps = (-1, 0, 1) if include_adjacent else (0,)
    offsets = (
        struct(
            lit(dx).alias("dx"),
            lit(dz).alias("dz"),
            lit(0.5 ** (abs(dx) + abs(dz))).alias("closeness"),
        )
        for dx in steps
        for dz in steps
    )
    weight = col("closeness") * col("precision")
    return (
        estimates.filter(col("n") > 0)
        .select("*", inline(array(*offsets)))
        .withColumns({"g_x": col("g_x") + col("dx"), "g_z": col("g_z") + col("dz")})
        .groupBy(*pool_key)
        .agg(
            weighted_mean(col("mean") - col("estimate"), weight).alias("residual"),
            (F.sum(weight) ** 2 / F.sum(weight * col("closeness"))).alias(
                "pool_precision"
            ),
        )
    )
