"""Clean raw records into one row per pitch with range checks, median imputation and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from platewise.functions.numeric import nan_to_null, nans_to_nulls
from platewise.functions.pitch import VALID_BOUNDS, Bounds, within_bounds
from platewise.operators.dedup import drop_rare_copies, keep_first
from platewise.operators.joins import Lookup
from platewise.operators.quantiles import exact_medians
from platewise.schema import MEASUREMENT_COLUMNS, PITCH_KEY


def filter_bounds(pitches: DataFrame, bounds: Bounds = VALID_BOUNDS) -> DataFrame:
    """Keep rows where every measurement in ``bounds`` is present and in range."""
    return pitches.filter(within_bounds(bounds))


def deduplicate_pitches(pitches: DataFrame, for_join: bool = False) -> DataFrame:
    """Keep the first record of each pitch, in file order.

    In a large feed, pitches without duplicates are not shuffled. ``for_join`` shuffles all rows by pitch key instead,
    which a join on that key would have to do anyway.
    """
    return (keep_first if for_join else drop_rare_copies)(
        pitches, PITCH_KEY, ["row_id"]
    )


def drop_missing_pitch_type(pitches: DataFrame) -> DataFrame:
    """Drop rows with a null pitch type."""
    return pitches.filter(col("pitch_type").isNotNull())


def unpivot_measurements(
    pitches: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Unpivot to one row per pitch and ``measure``, with a null ``reading`` for missing values."""
    long_form = pitches.unpivot(list(id_cols), list(measures), "measure", "reading")
    return long_form.withColumn("reading", nan_to_null("reading"))


def build_median_lookup(
    pitches: DataFrame,
    measures: Sequence[str] = MEASUREMENT_COLUMNS,
    group_col: str = "pitch_type",
) -> Lookup:
    """Build a lookup with one row per group and an exact ``median_<measure>`` for each measure."""
    with_group_key = pitches.filter(col(group_col).isNotNull())
    medians = exact_medians(
        unpivot_measurements(with_group_key, [group_col], measures),
        [group_col, "measure"],
        "reading",
    )
    pivot_aggs = (
        F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
        for name in measures
    )
    return Lookup.computed(medians.groupBy(group_col).agg(*pivot_aggs))


def fill_with_medians(
    pitches: DataFrame,
    medians: Lookup,
    measures: Sequence[str] = MEASUREMENT_COLUMNS,
    group_col: str = "pitch_type",
) -> DataFrame:
    """Impute missing measurements using the result of :func:`build_median_lookup`.

    Measurements are only meaningful within a group, so they are all set to null when the group key is null.
    """

    def impute_column(name: str) -> Column:
        fallback = (
            [f"median_{name}"] if f"median_{name}" in medians.rows.columns else []
        )
        return when(col(group_col).isNotNull(), coalesce(nan_to_null(name), *fallback))

    joined = medians.attach(pitches, group_col, "left").withColumns(
        {name: impute_column(name) for name in measures}
    )
    return joined.select(*(f"`{name}`" for name in pitches.columns))


def impute_group_median(
    pitches: DataFrame,
    measures: Sequence[str] = MEASUREMENT_COLUMNS,
    group_col: str = "pitch_type",
) -> DataFrame:
    """Impute missing measurements with group medians computed from the same DataFrame."""
    return fill_with_medians(
        pitches, build_median_lookup(pitches, measures, group_col), measures, group_col
    )


def clean_pitches(raw: DataFrame, bounds: Bounds = VALID_BOUNDS) -> DataFrame:
    """Build the clean table, preserving every input column.

    Range checks run first, so a later duplicate can replace an invalid first record. Medians are computed before
    deduplication, and only for unbounded measurements, since the others can no longer be missing.
    """
    valid = filter_bounds(raw, bounds)
    impute_cols = [
        name for name in MEASUREMENT_COLUMNS if name not in bounds
    ] or MEASUREMENT_COLUMNS
    return nans_to_nulls(
        fill_with_medians(
            deduplicate_pitches(valid), build_median_lookup(valid, impute_cols)
        )
    )


def get_usable_pitches(raw: DataFrame, bounds: Bounds = VALID_BOUNDS) -> DataFrame:
    """Return valid, deduplicated rows that have a pitch type, for analyses that do not need imputation."""
    return nans_to_nulls(
        drop_missing_pitch_type(deduplicate_pitches(filter_bounds(raw, bounds)))
    )


def compute_pitch_type_medians(
    raw: DataFrame, bounds: Bounds = VALID_BOUNDS
) -> DataFrame:
    """Compute the medians used for imputation, with counts of observed and missing values."""
    valid = drop_missing_pitch_type(filter_bounds(raw, bounds))
    medians = exact_medians(
        unpivot_measurements(valid, ["pitch_type"]),
        ["pitch_type", "measure"],
        "reading",
    )
    group_sizes = (
        valid.groupBy("pitch_type")
        .count()
        .withColumn("measure", explode(lit(list(MEASUREMENT_COLUMNS))))
    )
    n_values = coalesce("n_values", lit(0))
    return group_sizes.join(medians, ["pitch_type", "measure"], "left").select(
        "pitch_type",
        "measure",
        n_values.alias("n_values"),
        (col("count") - n_values).alias("n_missing"),
        "median",
    )
