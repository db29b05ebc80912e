"""Streaming queries that deduplicate pitches, keeping the record with the lowest ``row_id``.

That record may arrive weeks after a duplicate, so deduplication state must cover every pitch ever seen. The
state is stored in a table rather than in the executors' state store, and each batch reads only the affected games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from platewise import files
from platewise.functions.numeric import nans_to_nulls
from platewise.functions.pitch import VALID_BOUNDS, base_out_state, season
from platewise.jobs.corrections import pitch_table, refresh_bucket_totals, totals_table
from platewise.operators.dedup import keep_first
from platewise.operators.joins import Lookup
from platewise.plans import games
from platewise.plans.cleaning import (
    fill_with_medians,
    filter_bounds,
    build_median_lookup,
    drop_missing_pitch_type,
)
from platewise.plans.decisions import (
    ActionValues,
    assign_buckets,
    with_supported_values,
)
from platewise.plans.revisions import build_changed_key_filter
from platewise.schema import (
    BUCKET_COLUMNS,
    COUNT_COLUMNS,
    HALF_INNING_KEY,
    PITCH_COLUMNS,
    PITCH_KEY,
)
from platewise.sources.versioned import KeyFilter, VersionedTable
from platewise.streaming.runner import start
from platewise.workspace import materialize

_PITCH_POSITION_COLUMNS = (*HALF_INNING_KEY, "at_bat_number", "pitch_number")

# Feed columns, in addition to ``row_id``, required for bucket values and half-inning summaries respectively.
VALUE_COLUMNS = (
    *PITCH_KEY,
    "pitch_type",
    *VALID_BOUNDS,
    *COUNT_COLUMNS,
    "description",
    "delta_run_exp",
)
STATE_COLUMNS = (
    *_PITCH_POSITION_COLUMNS,
    "on_1b",
    "on_2b",
    "on_3b",
    "outs_when_up",
    "bat_score",
    "post_bat_score",
)


def _upsert_first_occurrences(
    table: VersionedTable, batch_df: DataFrame, version: int
) -> None:
    """Upsert the pitches in a batch that are new or have a lower ``row_id`` than the existing record."""
    versions = table.versions()
    if version in versions:
        return
    incoming_df = keep_first(batch_df, table.key, ["row_id"])
    if versions:
        incoming_df = materialize(incoming_df)
        existing_df = table.read(
            only=build_changed_key_filter(incoming_df, table.key)
        ).select(*table.key, col("row_id").alias("held_row_id"))
        is_first = col("held_row_id").isNull() | (col("row_id") < col("held_row_id"))
        # Few incoming keys already exist, so the lookup is small and the batch rarely needs a second shuffle.
        incoming_df = (
            Lookup.computed(existing_df)
            .attach(incoming_df, table.key, "left")
            .filter(is_first)
        )
    table.upsert(incoming_df.select(*batch_df.columns), version)


def _changed_groups_filter(
    table: VersionedTable, version: int, group_columns: Sequence[str]
) -> KeyFilter:
    """Build a filter that selects all rows of the groups with a pitch changed in ``version``."""
    return build_changed_key_filter(
        materialize(table.changes(version).select(*group_columns).distinct()),
        group_columns,
    )


def maintain_clean_pitches(
    feed: DataFrame, history: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a cleaned pitch table, imputing missing release extensions with medians from a static ``history``."""
    impute_columns = ["release_extension"]
    medians = build_median_lookup(history, impute_columns)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        imputed_df = fill_with_medians(
            batch_df.withColumn("was_missing", isnull("release_extension")),
            medians,
            impute_columns,
        )
        flagged_df = imputed_df.withColumn(
            "extension_filled", col("was_missing") & isnotnull("release_extension")
        )
        _upsert_first_occurrences(
            pitch_table(batch_df.sparkSession, folder),
            flagged_df.drop("was_missing"),
            version,
        )

    return start(
        nans_to_nulls(filter_bounds(feed).select("row_id", *PITCH_COLUMNS)),
        folder,
        process_batch,
        interval,
    )


def read_clean_pitches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned pitches. Records without a pitch type are stored for deduplication but filtered out here."""
    return drop_missing_pitch_type(pitch_table(spark, folder).read())


def maintain_bucket_values(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain swing and take values per bucket, retracting superseded records from the bucket totals."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        _upsert_first_occurrences(
            pitch_table(batch_df.sparkSession, folder), batch_df, version
        )
        refresh_bucket_totals(batch_df.sparkSession, folder)

    return start(
        filter_bounds(feed).select("row_id", *VALUE_COLUMNS),
        folder,
        process_batch,
        interval,
    )


def read_bucket_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bucket values as of the last committed batch."""
    return with_supported_values(totals_table(spark, folder).read())


def _report_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(folder, "reports"), games.REPORT_KEY)


def maintain_game_feedback(
    feed: DataFrame,
    values: ActionValues,
    year: int,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a report per game and batter for season ``year``, scoring pitches against fixed ``values``."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        pitches = pitch_table(batch_df.sparkSession, folder)
        reports = _report_table(batch_df.sparkSession, folder)
        _upsert_first_occurrences(pitches, batch_df, version)
        changed_games_filter = _changed_groups_filter(pitches, version, ["game_pk"])
        game_pitches_df = drop_missing_pitch_type(
            pitches.read(only=changed_games_filter)
        ).filter(season() == lit(year))
        updates_df = games.build_batter_reports(values.rate(game_pitches_df))
        if reports.versions():
            # If all of a report's pitches were superseded, overwrite it with nulls as a tombstone.
            existing_keys_df = reports.read(only=changed_games_filter).select(
                *reports.key
            )
            updates_df = updates_df.join(existing_keys_df, list(reports.key), "full")
        reports.upsert(updates_df, version)

    columns = ("row_id", *PITCH_KEY, "game_date", "batter", *BUCKET_COLUMNS, "is_swing")
    return start(
        assign_buckets(filter_bounds(feed)).select(*columns),
        folder,
        process_batch,
        interval,
    )


def read_game_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current reports, excluding tombstones."""
    return _report_table(spark, folder).read().dropna(subset="n_pitches")


def _half_inning_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, files.join_path(folder, "half_innings"), HALF_INNING_KEY
    )


def maintain_half_innings(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a summary per half-inning, recomputing it whenever one of its pitches changes."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        pitches = VersionedTable(
            batch_df.sparkSession,
            files.join_path(folder, "pitches"),
            _PITCH_POSITION_COLUMNS,
        )
        _upsert_first_occurrences(pitches, batch_df, version)
        affected_df = pitches.read(
            only=_changed_groups_filter(pitches, version, HALF_INNING_KEY)
        )
        _half_inning_table(batch_df.sparkSession, folder).upsert(
            games.summarize_half_innings(affected_df), version
        )

    states_df = feed.select(
        "row_id",
        *_PITCH_POSITION_COLUMNS,
        "bat_score",
        "post_bat_score",
        base_out_state().alias("state"),
    )
    return start(states_df, folder, process_batch, interval)


def read_half_innings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current half-inning summaries."""
    return _half_inning_table(spark, folder).read()
