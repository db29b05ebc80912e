"""Stateful streaming aggregations. Spark manages the state, and each micro-batch upserts the updated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from platewise import files
from platewise.functions.numeric import nans_to_nulls, per_100, weighted_mean
from platewise.functions.pitch import VALID_BOUNDS, within_bounds
from platewise.model.ensemble import TreeModel
from platewise.plans.rankings import MIN_PITCHES, with_ranks
from platewise.plans.revisions import VERSION_COLUMNS, is_delete
from platewise.schema import PITCH_COLUMNS, PITCH_KEY
from platewise.sources.versioned import VersionedTable
from platewise.streaming.runner import start_stateful_stream
from platewise.workspace import materialize

LATE_AFTER_DAYS = 2

# Input columns required by the feed health monitor.
HEALTH_COLUMNS = ("received_at", "game_date", "pitch_type", *VALID_BOUNDS)


def _standings_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(folder, "standings"), ["batter"])


def maintain_standings(
    features: DataFrame,
    model: TreeModel,
    names: DataFrame,
    folder: str,
    min_pitches: int = MIN_PITCHES,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming pitches and overwrite the standings, since every batch changes the league mean."""
    spark = features.sparkSession
    averages_table = VersionedTable(
        spark, files.join_path(folder, "averages"), ["batter"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        averages_table.upsert(batch_df, version)
        batters_df = materialize(averages_table.read())
        league_mean = batters_df.agg(weighted_mean("per100", "n_pitches")).first()[0]
        standings_df = batters_df.join(names, "batter", "left").select(
            "batter",
            "batter_name",
            "n_pitches",
            "per100",
            (col("per100") - lit(league_mean)).alias("advantage_per100"),
        )
        _standings_table(spark, folder).replace(
            with_ranks(standings_df, min_pitches, col("per100")), version
        )

    by_batter = model.predict(features).groupBy("batter")
    averages_df = by_batter.agg(
        count("*").alias("n_pitches"), avg(per_100("prediction")).alias("per100")
    )
    return start_stateful_stream(averages_df, folder, process_batch, interval)


def read_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the standings as of the last committed batch."""
    return _standings_table(spark, folder).read()


def _health_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(folder, "windows"), ["window_start"])


def maintain_feed_health(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count records that are invalid, late or missing a pitch type in 24-hour windows sliding every 6 hours.

    No watermark is set: state grows by only four rows a day, which does not justify dropping late records.
    """
    delay_days = datediff(col("received_at").cast("date"), "game_date")
    metrics_df = feed.groupBy(
        window("received_at", "24 hours", "6 hours")["start"].alias("window_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(~within_bounds()).alias("n_invalid"),
        count_if(col("pitch_type").isNull()).alias("n_untyped"),
        count_if(delay_days >= LATE_AFTER_DAYS).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return start_stateful_stream(
        metrics_df, folder, _health_table(feed.sparkSession, folder).upsert, interval
    )


def read_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed health metrics for each window."""
    return _health_table(spark, folder).read()


def _revision_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(folder, "latest_revisions"), PITCH_KEY)


def maintain_latest_revisions(
    revisions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest revision per pitch. Deletes are kept as tombstones so older upserts cannot undo them."""
    payload_columns = [name for name in PITCH_COLUMNS if name not in PITCH_KEY]
    latest_revision = max_by(
        struct(*payload_columns, "revision_id", is_delete().alias("deleted")),
        struct(*VERSION_COLUMNS),
    )
    latest_df = (
        nans_to_nulls(revisions)
        .dropDuplicates(["revision_id"])
        .groupBy(*PITCH_KEY)
        .agg(latest_revision.alias("winner"), count("*").alias("n_revisions"))
        .select(*PITCH_KEY, "winner.*", "n_revisions")
    )
    return start_stateful_stream(
        latest_df,
        folder,
        _revision_table(revisions.sparkSession, folder).upsert,
        interval,
    )


def read_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest revision of every revised pitch, including tombstones."""
    return _revision_table(spark, folder).read()
