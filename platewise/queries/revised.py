"""Queries that apply revisions to the pitch feed and measure their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import corrections
from platewise.plans import revisions
from platewise.queries.batters import registered_names
from platewise.queries.feed import (
    DEDUP_KEEP_FIRST_SQL,
    IN_BOUNDS,
    PITCH_KEY_FIELDS,
    PITCH_FIELDS,
    nan_to_null_sql,
)
from platewise.queries.standings import observed_ranking_sql
from platewise.queries.values import (
    BUCKET_KEY,
    SUPPORTED_VALUE_AGGREGATES,
    bucketed_sql,
    scored_pitches_sql,
)
from platewise.schema import MEASUREMENT_COLUMNS, PITCHES, REVISIONS
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

LATEST_REVISIONS_SQL = f"""(
    SELECT * {nan_to_null_sql(*MEASUREMENT_COLUMNS, "delta_run_exp")},
        count(DISTINCT revision_id) OVER (PARTITION BY {PITCH_KEY_FIELDS}) AS n_revisions
    FROM pitch_revisions
    QUALIFY row_number() OVER (PARTITION BY {PITCH_KEY_FIELDS} ORDER BY revised_at DESC, revision_id DESC) = 1)"""


def _create_store(spark: SparkSession, data_dir: str) -> str:
    store_dir = scratch_folder(spark, "store")
    corrections.create_store(spark, table_path(data_dir, PITCHES), store_dir)
    return store_dir


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new store, merge the revisions into it and return the resulting pitches."""
    return corrections.merge_revisions(
        spark, table_path(data_dir, REVISIONS), _create_store(spark, data_dir)
    )


MERGE_REVISIONS_SQL = f"""
WITH target AS ({DEDUP_KEEP_FIRST_SQL}), latest AS {LATEST_REVISIONS_SQL}
SELECT {PITCH_FIELDS}, 'feed' AS origin, NULL::BIGINT AS revision_id FROM target ANTI JOIN latest USING ({PITCH_KEY_FIELDS})
UNION ALL
SELECT {PITCH_FIELDS}, if(row_id IS NULL, 'inserted', 'updated'), revision_id
FROM latest LEFT JOIN (SELECT {PITCH_KEY_FIELDS}, row_id FROM target) USING ({PITCH_KEY_FIELDS}) WHERE change_kind <> 'delete'
"""


def refresh_bucket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's bucket totals, refresh them incrementally from the revisions and compare both versions."""
    store_dir = _create_store(spark, data_dir)
    totals_before = corrections.refresh_bucket_totals(spark, store_dir).read()
    corrections.merge_revisions(spark, table_path(data_dir, REVISIONS), store_dir)
    return revisions.compare_totals(
        totals_before, corrections.refresh_bucket_totals(spark, store_dir).read()
    )


REFRESH_BUCKET_VALUES_SQL = f"""
WITH earlier AS (
    SELECT {BUCKET_KEY}, count(*) AS n FROM {bucketed_sql(DEDUP_KEEP_FIRST_SQL)} WHERE {IN_BOUNDS} GROUP BY ALL),
rebuilt AS (
    SELECT {BUCKET_KEY}, {SUPPORTED_VALUE_AGGREGATES} FROM {bucketed_sql(MERGE_REVISIONS_SQL)}
    WHERE {IN_BOUNDS} GROUP BY {BUCKET_KEY})
SELECT {BUCKET_KEY}, coalesce(n, 0) AS rows_before, coalesce(n_rows, 0) AS n_rows, coalesce(n_swing, 0) AS n_swing,
    coalesce(n_take, 0) AS n_take, ev_swing, ev_take
FROM earlier FULL JOIN rebuilt USING ({BUCKET_KEY})
"""


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's decision advantage and rank before and after the revisions."""
    raw_pitches = load(spark, data_dir, PITCHES)
    pitch_revisions = load(spark, data_dir, REVISIONS)
    return revisions.compute_revision_impact(
        raw_pitches, pitch_revisions, registered_names(spark, data_dir)
    )


_BEFORE, _AFTER = (
    observed_ranking_sql(
        scored_pitches_sql(bucketed_sql(f"FROM {cte} WHERE {IN_BOUNDS}"))
    )
    for cte in ("delivered", "merged")
)
REVISION_IMPACT_SQL = f"""
WITH delivered AS ({DEDUP_KEEP_FIRST_SQL}), merged AS ({MERGE_REVISIONS_SQL}),
owners AS (SELECT {PITCH_KEY_FIELDS}, batter FROM delivered UNION SELECT {PITCH_KEY_FIELDS}, batter FROM merged),
revised AS (SELECT batter, count(*) AS n FROM owners SEMI JOIN pitch_revisions USING ({PITCH_KEY_FIELDS}) GROUP BY batter)
SELECT batter, coalesce(b.batter_name, a.batter_name) AS batter_name, coalesce(n, 0) AS n_revised,
    coalesce(b.n_pitches, 0) AS n_before, coalesce(a.n_pitches, 0) AS n_after,
    b.decision_adv_per100 AS adv_before, a.decision_adv_per100 AS adv_after, adv_after - adv_before AS adv_change,
    b.place AS place_before, a.place AS place_after, place_before - place_after AS places_gained
FROM ({_BEFORE}) b FULL JOIN ({_AFTER}) a USING (batter) LEFT JOIN revised USING (batter)
"""
