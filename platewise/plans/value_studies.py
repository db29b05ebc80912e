"""Alternative estimators of bucket values, used to test how sensitive the ratings are to the default method."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from platewise.functions.numeric import (
    correlation,
    to_exact_decimal,
    per_100,
    weighted_mean,
)
from platewise.functions.pitch import cells_outside_zone, decision_regret
from platewise.operators.joins import Lookup
from platewise.operators.sizing import create_small_dataframe
from platewise.plans.decisions import (
    ACTIONS,
    MIN_OBSERVATIONS,
    TOTAL_COLUMNS,
    VALUE_COLUMNS,
    action_total_aggs,
    fallback_value_aggs,
    assign_buckets,
    merge_total_aggs,
    with_fallbacks,
    with_supported_values,
)
from platewise.plans.rankings import MIN_PITCHES
from platewise.schema import BUCKET_COLUMNS, COUNT_COLUMNS, LABEL, PITCH_KEY
from platewise.workspace import materialize

OUTERMOST_BAND = 4
_SETTING_COLUMNS = ["grid_tenths", "min_obs"]


def _n_swings() -> Column:
    return F.sum("is_swing").alias("swings")


def _total_regret() -> Column:
    """Return the total regret of ``n_rows`` pitches with the same expected values, of which ``swings`` were swung at."""
    n_takes = col("n_rows") - col("swings")
    best_value = greatest("ev_swing", "ev_take")
    return col("swings") * (col("ev_swing") - best_value) + n_takes * (
        col("ev_take") - best_value
    )


def compute_distance_band_values(
    bucketed: DataFrame, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Pool values by distance band around the zone, and count the pitches that no longer need the fallback."""
    band_key = ["band", "pitch_type", *COUNT_COLUMNS]
    both_supported = least("n_swing", "n_take") >= min_obs
    band_totals = (
        bucketed.groupBy(*BUCKET_COLUMNS)
        .agg(*action_total_aggs())
        .withColumn("band", least(cells_outside_zone(), lit(OUTERMOST_BAND)))
        .groupBy(*band_key)
        .agg(
            *merge_total_aggs(),
            F.sum(when(both_supported, 0).otherwise(col("n_rows"))).alias("n_thin"),
        )
    )
    n_newly_supported = when(both_supported, col("n_thin")).otherwise(0)
    return with_supported_values(band_totals, min_obs).select(
        *band_key, *VALUE_COLUMNS, n_newly_supported.alias("n_rescued")
    )


def compute_leave_batter_out_regret(
    bucketed: DataFrame, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each batter's regret using leave-one-out values: the bucket totals minus the batter's own."""
    batter_totals = materialize(
        bucketed.groupBy("batter", *BUCKET_COLUMNS).agg(
            *action_total_aggs(to_exact_decimal("delta_run_exp")), _n_swings()
        )
    )
    action_columns = [name for name in TOTAL_COLUMNS if name != "n_rows"]
    league_totals = batter_totals.groupBy(*BUCKET_COLUMNS).agg(
        *(F.sum(name).alias(f"league_{name}") for name in action_columns)
    )
    leave_out_exprs = {
        name: col(f"league_{name}") - col(name) for name in action_columns
    }
    leave_out_totals = (
        Lookup.computed(league_totals)
        .attach(batter_totals, BUCKET_COLUMNS)
        .withColumns(leave_out_exprs)
    )
    n_rated = F.sum(when(col("regret").isNotNull(), col("n_rows")).otherwise(0))
    return (
        with_supported_values(leave_out_totals, min_obs)
        .withColumn("regret", _total_regret())
        .groupBy("batter")
        .agg(
            F.sum("n_rows").alias("n_pitches"),
            n_rated.alias("n_rated"),
            per_100(try_divide(F.sum("regret"), n_rated)).alias("regret_per100"),
        )
    )


def as_of_regret(bucketed: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Compute point-in-time regret for each pitch, using only data from earlier days.

    Running totals are computed over one row per bucket and day, so the number of days bounds the window size
    even for skewed buckets.
    """
    pitches = materialize(bucketed)
    bucket_day_key = [*BUCKET_COLUMNS, "game_date"]
    prior_days_window = (
        Window.partitionBy(*BUCKET_COLUMNS)
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        pitches.groupBy(*bucket_day_key)
        .agg(*action_total_aggs())
        .withColumns(
            {
                name: coalesce(F.sum(name).over(prior_days_window), lit(0))
                for name in TOTAL_COLUMNS
            }
        )
        .drop("n_rows")
    )
    return (
        Lookup.computed(with_supported_values(prior_totals, min_obs))
        .attach(pitches, bucket_day_key)
        .select(
            *PITCH_KEY,
            "game_date",
            "batter",
            "is_swing",
            "n_swing",
            "n_take",
            "ev_swing",
            "ev_take",
        )
        .withColumn(LABEL, decision_regret())
    )


def compute_grid_sensitivity(
    usable_pitches: DataFrame,
    grid_tenths: Sequence[int] = (2, 3, 5),
    thresholds: Sequence[int] = (10, 30, 100),
    baseline: tuple[int, int] = (3, MIN_OBSERVATIONS),
    min_pitches: int = MIN_PITCHES,
) -> DataFrame:
    """Compute coverage, regret and agreement with the ``baseline`` setting for each cell size and support threshold.

    All settings share two passes over the pitches: one to aggregate by bucket and one to aggregate by batter.
    """
    pitches = materialize(
        usable_pitches.select(
            "batter",
            "plate_x",
            "plate_z",
            "pitch_type",
            *COUNT_COLUMNS,
            "description",
            "delta_run_exp",
        )
    )
    pitches_by_grid = pitches.withColumn("grid_tenths", explode(lit(list(grid_tenths))))
    bucketed = assign_buckets(pitches_by_grid, col("grid_tenths") / 10)
    values = _compute_values_per_setting(bucketed, thresholds)

    both_supported = col("swing_supported") & col("take_supported")
    summaries = values.groupBy(*_SETTING_COLUMNS).agg(
        count("*").alias("n_buckets"),
        *(
            count_if(f"{action}_supported").alias(f"n_{action}_supported")
            for action in ACTIONS
        ),
        weighted_mean(both_supported.cast("int"), "n_rows").alias("coverage"),
        per_100(F.sum(_total_regret()) / F.sum("n_rows")).alias("regret_per100"),
    )
    settings = create_small_dataframe(
        usable_pitches.sparkSession,
        product(grid_tenths, thresholds),
        dict.fromkeys(_SETTING_COLUMNS, "int"),
    )
    return (
        settings.join(summaries, _SETTING_COLUMNS, "left")
        .fillna(0, ["n_buckets", "n_swing_supported", "n_take_supported"])
        .join(
            _compute_baseline_agreement(bucketed, values, baseline, min_pitches),
            _SETTING_COLUMNS,
            "left",
        )
    )


def _compute_values_per_setting(
    bucketed: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute bucket values for every grid size and threshold, filling in each setting's fallback values."""
    totals = materialize(
        bucketed.groupBy("grid_tenths", *BUCKET_COLUMNS).agg(
            *action_total_aggs(), _n_swings()
        )
    )
    values = with_supported_values(
        totals.withColumn("min_obs", explode(lit(list(thresholds)))), col("min_obs")
    )
    fallbacks = Lookup.computed(
        values.groupBy(*_SETTING_COLUMNS).agg(*fallback_value_aggs())
    )
    return with_fallbacks(
        fallbacks.attach(values, _SETTING_COLUMNS),
        {action: col(action) for action in ACTIONS},
    )


def _compute_baseline_agreement(
    bucketed: DataFrame, values: DataFrame, baseline: tuple[int, int], min_pitches: int
) -> DataFrame:
    lookup = Lookup.stored(
        values.select(*_SETTING_COLUMNS, *BUCKET_COLUMNS, "ev_swing", "ev_take")
    )
    is_baseline = (col("grid_tenths") == baseline[0]) & (col("min_obs") == baseline[1])
    return (
        lookup.attach(bucketed, ["grid_tenths", *BUCKET_COLUMNS])
        .groupBy("batter", *_SETTING_COLUMNS)
        .agg(count("*").alias("n_pitches"), avg(decision_regret()).alias("regret"))
        .filter(col("n_pitches") >= min_pitches)
        .withColumn(
            "usual",
            F.max(when(is_baseline, col("regret"))).over(Window.partitionBy("batter")),
        )
        .groupBy(*_SETTING_COLUMNS)
        .agg(correlation(col("regret"), col("usual")).alias("batter_correlation"))
    )
