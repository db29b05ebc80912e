"""Jobs that ingest pitches from the feed and its exports into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year, zeroifnull

from platewise.functions.pitch import season
from platewise.operators.joins import Lookup
from platewise.plans.cleaning import deduplicate_pitches
from platewise.plans.seasons import (
    SEASON_RANGES,
    DateRange,
    union_tables,
    select_seasons,
    with_season,
)
from platewise.schema import PITCH_COLUMNS, PITCH_KEY, PITCHES, Table
from platewise.sources.feed_csv import parse_feed_lines, read_feed_lines
from platewise.sources.tables import (
    WrittenTable,
    is_csv_path,
    read_table,
    nullify_missing_values,
    write_table,
)
from platewise.sources.versioned import VersionedTable
from platewise.workspace import materialize, staging_folder

log = logging.getLogger(__name__)


def _union_pitch_tables(
    spark: SparkSession, paths: str | Sequence[str], marks_in_prose: bool = False
) -> DataFrame:
    """Read the pitch tables at ``paths`` and union them by column name. Only ``game_date`` is required.

    Tables without ``row_id`` are assigned ids in file order, table by table, starting above the highest existing id.
    """
    table_spec = replace(PITCHES, optional=tuple(PITCHES.columns)).requiring(
        ["game_date"]
    )
    dfs_with_ids, dfs_without_ids = [], []
    for path in map(str, [paths] if isinstance(paths, (str, PathLike)) else paths):
        df = read_table(spark, path, table_spec)
        if marks_in_prose and is_csv_path(spark, path):
            df = nullify_missing_values(df, set(table_spec.prose) & set(df.columns))
        has_row_id = (
            "row_id" in read_table(spark, path, Table(table_spec.name, {})).columns
        )
        (dfs_with_ids if has_row_id else dfs_without_ids).append(df)
    for df in dfs_without_ids:
        max_id = (
            union_tables(dfs_with_ids).agg(zeroifnull(F.max("row_id"))).first()[0]
            if dfs_with_ids
            else 0
        )
        dfs_with_ids.append(df.withColumn("row_id", col("row_id") + max_id))
    return union_tables(dfs_with_ids)


def load_seasons(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    out_dir: str,
    ranges: Sequence[DateRange] = SEASON_RANGES,
) -> WrittenTable:
    """Write the pitches in the given date ranges to the CSV table ``raw``, uncleaned and with all columns.

    The feed can consist of several tables with different schemas, such as one per season.
    """
    return write_table(
        select_seasons(_union_pitch_tables(spark, feed_paths), ranges),
        out_dir,
        "raw",
        "csv",
    )


def append_exports(
    spark: SparkSession, export_paths: Sequence[str], out_dir: str
) -> WrittenTable:
    """Union CSV and Parquet exports by column name into the table ``raw``, preserving all rows and columns.

    Exports use missing-value markers in every column, so ``NA``, ``NaN`` and ``null`` in CSV exports are read as
    null even in free-text columns.
    """
    return write_table(
        with_season(_union_pitch_tables(spark, export_paths, marks_in_prose=True)),
        out_dir,
        "raw",
    )


class IngestResult(NamedTuple):
    """Output tables of an ingestion run: parsed pitches and quarantined lines."""

    pitches: WrittenTable
    quarantine: WrittenTable


def ingest_exports(spark: SparkSession, exports_dir: str, out_dir: str) -> IngestResult:
    """Read a folder of CSV exports with differing headers into the tables ``ingested`` and ``quarantine``."""
    return ingest_lines(read_feed_lines(spark, exports_dir), out_dir)


def ingest_lines(lines: DataFrame, out_dir: str) -> IngestResult:
    """Ingest exports that are already loaded as a DataFrame of lines. See :func:`ingest_exports`."""
    parsed = materialize(parse_feed_lines(lines))
    is_ok = col("status") == "ok"
    return IngestResult(
        write_table(
            parsed.filter(is_ok).drop("line_text", "status"), out_dir, "ingested"
        ),
        write_table(parsed.filter(~is_ok).drop(*PITCH_COLUMNS), out_dir, "quarantine"),
    )


def _delivery_quarter() -> Column:
    """Return the calendar quarter of ``received_at``, such as 20243 for Q3 2024."""
    received_date = col("received_at").cast("date")
    return year(received_date) * 10 + F.quarter(received_date)


def backfill(
    spark: SparkSession,
    feed_path: str,
    table_dir: str,
    through: int | None = None,
    feed_is_complete: bool = False,
) -> VersionedTable:
    """Backfill a table partitioned by season from the feed, in quarterly batches by ``received_at``.

    Each batch appends only new pitches and is committed on completion, so a rerun resumes at the first
    uncommitted batch. A committed quarter is never reprocessed, so either pass the last closed quarter as
    ``through``, such as 20243, or set ``feed_is_complete``.
    """
    if through is None and not feed_is_complete:
        raise ValueError(
            "Name the last closed quarter as through, or declare the feed complete"
        )
    table = VersionedTable(spark, table_dir, PITCH_KEY, partition_by=["season"])
    feed = read_table(spark, feed_path, PITCHES.requiring(["game_date", "received_at"]))
    pending = feed.withColumns({"season": season(), "instalment": _delivery_quarter()})
    # Write an empty version 0 to establish the schema before any batch is loaded.
    table.append(pending.limit(0), version=0)
    pending = pending.filter(~col("instalment").isin(table.versions()))
    if through is not None:
        pending = pending.filter(col("instalment") <= through)

    # Stage the pending rows partitioned by quarter to avoid a full scan of the feed for every batch.
    with staging_folder(spark, "backfill") as staging_dir:
        pending.write.mode("append").partitionBy("instalment").parquet(staging_dir)
        staged = spark.read.schema(pending.schema).parquet(staging_dir)
        games = materialize(staged.select("instalment", "game_pk").distinct())
        game_ranges = (
            games.groupBy("instalment")
            .agg(F.min("game_pk"), F.max("game_pk"))
            .collect()
        )
        for quarter, min_game_pk, max_game_pk in sorted(game_ranges):
            in_batch = col("instalment") == quarter
            batch = deduplicate_pitches(staged.filter(in_batch), for_join=True)
            # One late-arriving pitch widens the range to every later game, so also semi-join on the batch's games.
            candidates = table.read().filter(
                col("game_pk").between(min_game_pk, max_game_pk)
            )
            existing = Lookup.stored(games.filter(in_batch).select("game_pk")).attach(
                candidates, "game_pk", "left_semi"
            )
            new_pitches = batch.join(existing, list(PITCH_KEY), "left_anti").select(
                *pending.columns
            )
            table.append(
                new_pitches.sortWithinPartitions("season", "game_date"), quarter
            )
            log.info("Loaded instalment %d", quarter)
    return table
