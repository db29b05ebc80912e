"""Data quality checks on the raw feed, used to audit the rows that cleaning removes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from platewise.functions.numeric import nan_to_null, nans_to_nulls
from platewise.functions.pitch import (
    MAX_LEGAL_VALUES,
    VALID_BOUNDS,
    Bounds,
    season,
    within_bounds,
)
from platewise.operators.joins import Lookup
from platewise.operators.sequences import with_next_value
from platewise.plans.cleaning import filter_bounds, deduplicate_pitches
from platewise.plans.rankings import MIN_PITCHES
from platewise.schema import AT_BAT_KEY, COUNT_COLUMNS, MEASUREMENT_COLUMNS, PITCH_KEY

DUPLICATE_COMPARISON_COLUMNS = (
    "pitch_type",
    *MEASUREMENT_COLUMNS,
    "description",
    "delta_run_exp",
)


def compute_stage_counts(
    raw: DataFrame, bounds: Bounds = VALID_BOUNDS, min_pitches: int = MIN_PITCHES
) -> DataFrame:
    """Count the rows, then batters, remaining after each stage of the leaderboard pipeline, in a single scan."""
    valid_row_id = when(within_bounds(bounds), col("row_id"))
    batter_if_typed = when(col("pitch_type").isNotNull(), col("batter"))
    pitches = raw.groupBy(*PITCH_KEY).agg(
        F.count("*").alias("raw"),
        F.count(valid_row_id).alias("in_bounds"),
        min_by(batter_if_typed, valid_row_id).alias("batter"),
    )
    # Pitches that produce no feature row are grouped under a null batter.
    batters = pitches.groupBy("batter").agg(
        F.sum("raw").alias("raw"),
        F.sum("in_bounds").alias("in_bounds"),
        count_if(col("in_bounds") > 0).alias("clean"),
    )
    n_feature_rows = when(col("batter").isNotNull(), col("clean"))
    stages = {
        "raw": F.sum("raw"),
        "in_bounds": F.sum("in_bounds"),
        "clean": F.sum("clean"),
        "features": F.sum(n_feature_rows),
        "batters": F.count("batter"),
        "qualified_batters": count_if(n_feature_rows >= min_pitches),
    }
    totals = batters.agg(
        *(coalesce(count, lit(0)).alias(stage) for stage, count in stages.items())
    )
    return totals.unpivot([], list(stages), "stage", "n")


def rejected_pitches(raw: DataFrame, bounds: Bounds = VALID_BOUNDS) -> DataFrame:
    """Return the rows excluded from the feature table, with ``reason``, ``failed_column`` and ``kept_row_id``."""
    retained_row_ids = (
        filter_bounds(raw, bounds)
        .groupBy(*PITCH_KEY)
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
        .drop("n_copies")
    )

    def reject_when(
        condition: Column, reason: str, column: str | None = None
    ) -> Column:
        return when(
            condition,
            struct(
                lit(reason).alias("reason"), lit(column).cast("string").alias("column")
            ),
        )

    rules = []
    for name, limits in bounds.items():
        rules.append(reject_when(nan_to_null(name).isNull(), "missing", name))
        rules.append(reject_when(~col(name).between(*limits), "out_of_bounds", name))
    rules.append(reject_when(col("row_id") != col("kept_row_id"), "duplicate"))
    rules.append(reject_when(col("pitch_type").isNull(), "no_pitch_type"))

    checked = (
        Lookup.computed(retained_row_ids)
        .attach(raw, PITCH_KEY, "left")
        .withColumn("_verdict", coalesce(*rules))
    )
    return checked.filter(col("_verdict").isNotNull()).select(
        *(f"`{name}`" for name in raw.columns),
        "_verdict.reason",
        col("_verdict.column").alias("failed_column"),
        when(col("_verdict.reason") == "duplicate", col("kept_row_id")).alias(
            "kept_row_id"
        ),
    )


def profile_columns(raw: DataFrame, bounds: Bounds = VALID_BOUNDS) -> DataFrame:
    """Profile each raw measurement by season: missing values, out-of-bounds counts and summary statistics."""

    def build_profile(name: str) -> Column:
        value = nan_to_null(name)
        low, high = bounds.get(name, (float("-inf"), float("inf")))
        return struct(
            lit(name).alias("measure"),
            F.count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            count_if(value < low).alias("n_below"),
            count_if(value > high).alias("n_above"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
        )

    seasons = raw.groupBy(season().alias("season")).agg(
        array(*map(build_profile, MEASUREMENT_COLUMNS)).alias("profiles")
    )
    return seasons.select("season", inline("profiles"))


def find_duplicate_conflicts(
    raw: DataFrame, compare_columns: Sequence[str] = DUPLICATE_COMPARISON_COLUMNS
) -> DataFrame:
    """Return each duplicated pitch key with the columns whose values differ between its rows."""
    duplicate_keys = (
        raw.groupBy(*PITCH_KEY).count().filter(col("count") > 1).select(*PITCH_KEY)
    )
    duplicates = nans_to_nulls(
        Lookup.computed(duplicate_keys).attach(raw, PITCH_KEY, "left_semi")
    )
    versions = duplicates.groupBy(*PITCH_KEY, *compare_columns).agg(
        F.count("*").alias("n"),
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return versions.groupBy(*PITCH_KEY).agg(
        F.sum("n").alias("n_copies"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
        concat_ws(
            ",", *(when(has_conflict(name), name) for name in compare_columns)
        ).alias("differing"),
    )


def audit_pitch_sequences(raw: DataFrame) -> DataFrame:
    """Find at-bats with missing pitches, or with illegal or decreasing counts."""
    pitches = deduplicate_pitches(raw).select(
        *PITCH_KEY,
        *MAX_LEGAL_VALUES,
        struct("pitch_number", *COUNT_COLUMNS).alias("this"),
    )
    has_gap = col("next.pitch_number") != col("pitch_number").cast("bigint") + 1
    has_leading_gap = F.min("pitch_number") != 1
    is_legal = within_bounds(
        {name: (0, max_value) for name, max_value in MAX_LEGAL_VALUES.items()}
    )
    count_decreases = (col("next.balls") < col("balls")) | (
        col("next.strikes") < col("strikes")
    )
    return (
        with_next_value(pitches, AT_BAT_KEY, ["pitch_number"], "this", "next")
        .groupBy(*AT_BAT_KEY)
        .agg(
            F.count("*").alias("n_pitches"),
            (count_if(has_gap) + has_leading_gap.cast("int")).alias("n_gaps"),
            count_if(~is_legal).alias("n_illegal"),
            count_if(count_decreases).alias("n_backward"),
        )
        .filter(greatest("n_gaps", "n_illegal", "n_backward") > 0)
    )


def summarize_game_days(backfilled: DataFrame) -> DataFrame:
    """Summarize a backfilled table by game date, including how many rows arrived after the date's first batch."""
    batches = backfilled.groupBy("game_date", "instalment").agg(
        F.count("*").alias("n"),
        count_if(col("pitch_type").isNull()).alias("n_untyped"),
        F.max("row_id").alias("last_row_id"),
    )
    days = batches.groupBy("game_date").agg(
        F.sum("n").alias("n_pitches"),
        F.count("*").alias("n_instalments"),
        (F.sum("n") - min_by("n", "instalment")).alias("n_backfilled"),
        F.sum("n_untyped").alias("n_untyped"),
        F.max("last_row_id").alias("last_row_id"),
    )
    game_counts = backfilled.groupBy("game_date").agg(
        count_distinct("game_pk").alias("n_games")
    )
    return days.join(game_counts, "game_date").select(
        "game_date", "n_pitches", "n_games", *days.columns[2:]
    )
