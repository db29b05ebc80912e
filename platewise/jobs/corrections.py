"""Jobs that apply feed corrections to the stored pitch table and keep its bucket totals in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise import files
from platewise.plans import revisions
from platewise.schema import (
    BUCKET_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    PITCHES,
    REVISIONS,
)
from platewise.sources.tables import read_table
from platewise.sources.versioned import VersionedTable
from platewise.workspace import materialize


def pitch_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the store's pitch table."""
    return VersionedTable(spark, files.join_path(store_dir, "pitches"), PITCH_KEY)


def totals_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the store's bucket totals table. Version n aggregates version n of the pitch table."""
    return VersionedTable(
        spark, files.join_path(store_dir, "bucket_totals"), BUCKET_COLUMNS
    )


def create_store(spark: SparkSession, raw_path: str, store_dir: str) -> None:
    """Initialize a store with the first record of each pitch. Do nothing if it is already initialized."""
    pitches = pitch_table(spark, store_dir)
    if not pitches.versions():
        pitches.replace(
            revisions.build_initial_snapshot(
                read_table(spark, raw_path, PITCHES.requiring(PITCH_COLUMNS))
            ),
            version=0,
        )


def merge_revisions(
    spark: SparkSession, revisions_path: str, store_dir: str
) -> DataFrame:
    """Merge updates, inserts and deletes into a store as one new version and return its current pitches.

    Only changed rows are written. The merge is idempotent: already merged revisions do not create a new version.
    """
    pitches = pitch_table(spark, store_dir)
    latest = materialize(
        revisions.latest_revisions(read_table(spark, revisions_path, REVISIONS))
    )
    changes = materialize(
        revisions.get_rows_to_upsert(
            pitches.read(only=revisions.build_changed_key_filter(latest)), latest
        )
    )
    if not changes.isEmpty():
        pitches.upsert(changes, pitches.versions()[-1] + 1)
    return revisions.live(pitches.read()).select(
        *PITCH_COLUMNS, "origin", "revision_id"
    )


def refresh_bucket_totals(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Incrementally refresh a store's bucket totals from the pitches that changed.

    Each pitch table version is applied once, by subtracting the rows it replaced and adding its new rows.
    Totals are fully rebuilt if a version needed for the incremental refresh has expired.
    """
    pitches = pitch_table(spark, store_dir)
    totals = totals_table(spark, store_dir)
    retained_versions = pitches.versions()
    last_applied = max(totals.versions(), default=None)
    if last_applied is None or not set(
        range(last_applied, retained_versions[-1])
    ) <= set(retained_versions):
        totals.replace(
            revisions.bucket_totals(pitches.read()),
            last_applied := retained_versions[-1],
        )
    for version in range(last_applied + 1, retained_versions[-1] + 1):
        added = pitches.changes(version)
        removed = pitches.read(
            as_of=version - 1, only=revisions.build_changed_key_filter(added)
        )
        totals.replace(revisions.update_totals(totals.read(), removed, added), version)
    return totals
