"""Estimate the expected value of swinging and taking, and the regret of each decision.

Pitches are grouped into *buckets* by location cell, pitch type and count. An action's expected value (EV)
in a bucket is its mean run value there, provided the bucket *supports* it with enough observations. A
pitch's regret, ``decision_delta``, is the EV of the chosen action minus the higher of the two EVs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from platewise.functions.numeric import (
    RANKING_PLACES,
    as_column,
    nan_to_null,
    nans_to_nulls,
    weighted_mean,
)
from platewise.functions.pitch import CELL_SIZE, decision_regret, grid_cell, swing_flag
from platewise.operators.joins import Lookup
from platewise.plans.cleaning import (
    clean_pitches,
    filter_bounds,
    deduplicate_pitches,
    drop_missing_pitch_type,
)
from platewise.plans.run_expectancy import expectancy_deltas
from platewise.schema import (
    BUCKET_COLUMNS,
    COUNT_COLUMNS,
    FEATURES,
    LABEL,
    PITCH_KEY,
    SITUATION_COLUMNS,
)
from platewise.workspace import materialize

MIN_OBSERVATIONS = 30

# Maps each action to its ``is_swing`` flag.
ACTIONS = {"swing": 1, "take": 0}
TOTAL_COLUMNS = ("n_rows", "n_swing", "n_take", "sum_swing", "sum_take")
VALUE_COLUMNS = ("n_rows", "n_swing", "n_take", "ev_swing", "ev_take")

# Default passthrough columns for ``pitch_regret``.
PITCH_CONTEXT_COLUMNS = (
    "row_id",
    *PITCH_KEY,
    "game_date",
    "batter",
    "pitcher",
    "stand",
    "p_throws",
    "plate_x",
    "plate_z",
)
# Columns that determine a pitch's bucket, action and run value.
_VALUE_SOURCE_COLUMNS = (
    *PITCH_KEY,
    "plate_x",
    "plate_z",
    "pitch_type",
    *COUNT_COLUMNS,
    "description",
    "delta_run_exp",
)


def drop_missing_location(pitches: DataFrame) -> DataFrame:
    """Drop pitches that are missing either plate coordinate."""
    return pitches.dropna(subset=["plate_x", "plate_z"])


def assign_buckets(
    pitches: DataFrame, cell_size: Column | float = CELL_SIZE
) -> DataFrame:
    """Add the action flag (``is_swing``) and the location cell (``g_x``, ``g_z``)."""
    return pitches.withColumns(
        {
            "is_swing": swing_flag(),
            "g_x": grid_cell("plate_x", cell_size),
            "g_z": grid_cell("plate_z", cell_size),
        }
    )


def when_action(action: str, value: Column | str) -> Column:
    """Return ``value`` where the batter chose ``action``, and null otherwise."""
    return when(col("is_swing") == ACTIONS[action], as_column(value))


def action_total_aggs(run_value: Column | str = "delta_run_exp") -> list[Column]:
    """Return the aggregate expressions for ``TOTAL_COLUMNS``. Unlike means, these are additive across groups."""
    return [
        count("*").alias("n_rows"),
        *(
            count(when_action(action, run_value)).alias(f"n_{action}")
            for action in ACTIONS
        ),
        *(
            coalesce(F.sum(when_action(action, run_value)), lit(0)).alias(
                f"sum_{action}"
            )
            for action in ACTIONS
        ),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum ``TOTAL_COLUMNS`` across groups."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def with_supported_values(
    totals: DataFrame, min_obs: Column | int = MIN_OBSERVATIONS
) -> DataFrame:
    """Replace the sums with ``ev_swing`` and ``ev_take``, each null if its observation count is below ``min_obs``."""

    def compute_ev(action: str) -> Column:
        n = col(f"n_{action}")
        return when(n >= min_obs, try_divide(col(f"sum_{action}").cast("double"), n))

    return totals.withColumns(
        {f"ev_{action}": compute_ev(action) for action in ACTIONS}
    ).drop("sum_swing", "sum_take")


def compute_bucket_values(
    bucketed: DataFrame,
    run_value: str = "delta_run_exp",
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Aggregate to one row per bucket with its counts and supported EVs."""
    return with_supported_values(
        bucketed.groupBy(*BUCKET_COLUMNS).agg(*action_total_aggs(run_value)), min_obs
    )


def filter_supported_buckets(values: DataFrame) -> DataFrame:
    """Keep buckets that have an EV for at least one action."""
    return values.filter(coalesce("ev_swing", "ev_take").isNotNull())


def fallback_value_aggs() -> list[Column]:
    """Return one aggregate per action: the mean of its supported EVs, weighted by each bucket's total pitch count."""
    return [weighted_mean(f"ev_{action}", "n_rows").alias(action) for action in ACTIONS]


def with_fallbacks(df: DataFrame, fallbacks: Mapping[str, Column]) -> DataFrame:
    """Fill null EVs from ``fallbacks``, and flag the EVs that were already present in ``<action>_supported``."""
    supported_flags = {
        f"{action}_supported": col(f"ev_{action}").isNotNull() for action in ACTIONS
    }
    filled_evs = {
        f"ev_{action}": coalesce(f"ev_{action}", fallbacks[action])
        for action in ACTIONS
    }
    return df.withColumns(supported_flags).withColumns(filled_evs)


@dataclass(frozen=True)
class ActionValues:
    """Per-bucket and fallback EVs estimated from one set of pitches, used to rate that set or any other."""

    by_bucket: Lookup
    fallbacks: Mapping[str, float | None]

    @classmethod
    def estimate(
        cls,
        bucketed: DataFrame,
        run_value: str = "delta_run_exp",
        min_obs: int = MIN_OBSERVATIONS,
    ) -> ActionValues:
        supported = materialize(
            filter_supported_buckets(
                compute_bucket_values(bucketed, run_value, min_obs)
            )
        )
        fallbacks = supported.agg(*fallback_value_aggs()).first().asDict()
        return cls(
            Lookup.stored(supported.select(*BUCKET_COLUMNS, "ev_swing", "ev_take")),
            fallbacks,
        )

    def attach(self, bucketed: DataFrame) -> DataFrame:
        """Left join each bucket's ``ev_swing`` and ``ev_take``, leaving unsupported EVs null."""
        return self.by_bucket.attach(bucketed, BUCKET_COLUMNS, "left")

    def rate(self, bucketed: DataFrame) -> DataFrame:
        """Add both EVs with fallbacks applied, their support flags and the regret."""
        fallbacks = {action: lit(value) for action, value in self.fallbacks.items()}
        return with_fallbacks(self.attach(bucketed), fallbacks).withColumn(
            LABEL, decision_regret()
        )


def get_bucketed_pitches(
    raw: DataFrame, keep: Sequence[str] = (), cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return a raw feed's usable pitches with the ``keep`` columns, bucket, action and the feed's run value."""
    # Bucket before deduplicating to shuffle a flag and two small integers instead of text and coordinates.
    bucketed = deduplicate_pitches(assign_buckets(filter_bounds(raw), cell_size))
    return nans_to_nulls(drop_missing_pitch_type(bucketed)).select(
        *keep, *BUCKET_COLUMNS, "is_swing", "delta_run_exp"
    )


def pitch_regret(
    raw: DataFrame,
    keep: Sequence[str] = PITCH_CONTEXT_COLUMNS,
    cell_size: float = CELL_SIZE,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Compute the regret of every usable pitch in a raw feed, using EVs estimated from the same feed.

    The deduplicated rows are checkpointed, so the result is cheap to reuse; fewer ``keep`` columns
    make that checkpoint smaller.
    """
    bucketed = materialize(get_bucketed_pitches(raw, keep, cell_size))
    rated = ActionValues.estimate(bucketed, min_obs=min_obs).rate(bucketed)
    return rated.select(
        *bucketed.columns,
        "swing_supported",
        "take_supported",
        "ev_swing",
        "ev_take",
        LABEL,
    )


def get_rated_pitches(
    raw: DataFrame, keep: Sequence[str] = PITCH_CONTEXT_COLUMNS
) -> DataFrame:
    """Return the rows of :func:`pitch_regret` with a non-null regret, as input to the scouting and trend reports."""
    return pitch_regret(raw, keep).filter(col(LABEL).isNotNull())


def is_mistake() -> Column:
    """Return whether the batter chose the lower-EV action, with a tolerance for floating-point error."""
    return col(LABEL) < -(10.0**-RANKING_PLACES)


def has_feed_run_values(clean: DataFrame) -> bool:
    """Return whether the feed provides a run value for any pitch."""
    return (
        "delta_run_exp" in clean.columns
        and not clean.dropna(subset="delta_run_exp").isEmpty()
    )


def with_run_value(
    clean: DataFrame, expectancy: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Add ``delta_re``: the feed's run value, or if no pitch has one, the change in run expectancy.

    The two are on different scales, so one is used for the whole table. Prefer computing the deltas from
    ``raw``, which still has the pitches that cleaning dropped.
    """
    if has_feed_run_values(clean):
        return clean.withColumn("delta_re", nan_to_null("delta_run_exp"))
    deltas = expectancy_deltas(clean if raw is None else raw, expectancy)
    return materialize(
        clean.join(deltas.select(*PITCH_KEY, "delta_re"), list(PITCH_KEY), "left")
    )


def select_feature_sources(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns of the clean table that :func:`decision_features` reads."""
    required_cols = {
        "row_id",
        *PITCH_KEY,
        *SITUATION_COLUMNS,
        "description",
        "delta_run_exp",
        *keep,
    }
    return clean.select(*(name for name in clean.columns if name in required_cols))


def decision_features(
    clean: DataFrame,
    expectancy: DataFrame,
    raw: DataFrame | None = None,
    keep: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Build the feature table: situation, action, regret and ``keep`` columns for each pitch with a location.

    ``clean`` is scanned twice and should be materialized; otherwise use :func:`build_features_from_raw`.
    """
    pitches = select_feature_sources(clean, keep)
    if "delta_re" in keep:
        pitches = run_values = with_run_value(pitches, expectancy, raw)
    else:
        # Run values are only needed to estimate bucket EVs, so prune the other columns before joining.
        value_sources = pitches.select(
            *(name for name in pitches.columns if name in _VALUE_SOURCE_COLUMNS)
        )
        run_values = with_run_value(value_sources, expectancy, raw)
    run_values, pitches = (
        assign_buckets(drop_missing_location(df), cell_size)
        for df in (run_values, pitches)
    )
    return project_features(
        ActionValues.estimate(run_values, "delta_re", min_obs).rate(pitches), keep
    )


def build_features_from_raw(
    raw: DataFrame, expectancy: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean a raw feed and build its feature table without materializing the full clean table."""
    clean = select_feature_sources(clean_pitches(raw), keep)
    # If the feed has no run values, only the EV source columns are checkpointed, after derived run values are joined.
    return decision_features(
        materialize(clean) if "delta_run_exp" in raw.columns else clean,
        expectancy,
        raw,
        keep,
    )


def project_features(rated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the feature table's columns in schema order, followed by ``keep``."""
    return rated.select(*FEATURES.columns, *keep)
