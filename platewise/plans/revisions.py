"""Revisions to previously ingested pitches and their effect on the bucket totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from platewise.functions.numeric import to_exact_decimal, nan_to_null, nans_to_nulls
from platewise.functions.pitch import VALID_BOUNDS
from platewise.operators.concurrency import run_concurrently
from platewise.operators.dedup import keep_first
from platewise.operators.sizing import fits_broadcast
from platewise.plans.cleaning import (
    filter_bounds,
    deduplicate_pitches,
    drop_missing_pitch_type,
)
from platewise.plans.decisions import (
    TOTAL_COLUMNS,
    VALUE_COLUMNS,
    ActionValues,
    action_total_aggs,
    assign_buckets,
    merge_total_aggs,
    with_supported_values,
)
from platewise.plans.rankings import (
    ADVANTAGE_COLUMN,
    compute_batter_advantages,
    center_on_league,
    with_ranks,
)
from platewise.schema import (
    BUCKET_COLUMNS,
    COUNT_COLUMNS,
    LABEL,
    PITCH_COLUMNS,
    PITCH_KEY,
)
from platewise.workspace import materialize

VERSION_COLUMNS = ("revised_at", "revision_id")

# Each stored pitch records its last applied revision, and deleted pitches are kept as tombstones,
# so duplicate or stale revisions can be detected.
STORED_COLUMNS = (*PITCH_COLUMNS, "origin", *VERSION_COLUMNS, "deleted")


def is_delete() -> Column:
    """Return whether a revision is a delete. Any other change kind is an upsert."""
    return col("change_kind") == "delete"


def build_initial_snapshot(raw: DataFrame) -> DataFrame:
    """Deduplicate the feed to the first row per pitch and convert it to the stored table's schema."""
    metadata_columns = {
        "origin": lit("feed"),
        "revised_at": lit(None).cast("timestamp_ntz"),
        "revision_id": lit(None).cast("bigint"),
        "deleted": lit(False),
    }
    return (
        nans_to_nulls(deduplicate_pitches(raw))
        .withColumns(metadata_columns)
        .select(*STORED_COLUMNS)
    )


def live(stored: DataFrame) -> DataFrame:
    """Filter out tombstones if the table has a ``deleted`` column."""
    return (
        stored.filter(~col("deleted")).drop("deleted")
        if "deleted" in stored.columns
        else stored
    )


def build_changed_key_filter(
    changes: DataFrame, join_key: Sequence[str] = PITCH_KEY
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps the stored rows matching ``changes`` on ``join_key``.

    The ``game_pk`` range is pushed down to the scan to skip files outside it. If the keys are too large to
    broadcast but their game IDs are not, those are broadcast first so only rows of affected games are shuffled.
    """
    min_game_pk, max_game_pk = changes.agg(F.min("game_pk"), F.max("game_pk")).first()
    keys = changes.select(*join_key)
    if fits_broadcast(keys):
        key_filters = [broadcast(keys)]
    else:
        games = materialize(keys.select("game_pk").distinct())
        key_filters = [broadcast(games), keys] if fits_broadcast(games) else [keys]

    def filter_changed_rows(stored: DataFrame) -> DataFrame:
        stored = stored.filter(
            col("game_pk").between(lit(min_game_pk), lit(max_game_pk))
        )
        for key_filter in key_filters:
            stored = stored.join(key_filter, key_filter.columns, "left_semi")
        return stored

    return filter_changed_rows


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each pitch, breaking ties by highest ``revision_id``."""
    return nans_to_nulls(
        keep_first(revisions, PITCH_KEY, [desc(name) for name in VERSION_COLUMNS])
    )


def get_rows_to_upsert(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the :func:`latest_revisions` rows to upsert, skipping those already applied or superseded."""
    in_feed = col("origin") != "inserted"
    current = stored.select(
        *PITCH_KEY, struct(*VERSION_COLUMNS).alias("applied"), in_feed.alias("in_feed")
    )
    is_newer = col("applied.revision_id").isNull() | (
        struct(*VERSION_COLUMNS) > col("applied")
    )
    return (
        latest.join(current, list(PITCH_KEY), "left")
        .filter(is_newer)
        .withColumns(
            {
                "origin": when(col("in_feed"), "updated").otherwise("inserted"),
                "deleted": is_delete(),
            }
        )
        .select(*STORED_COLUMNS)
    )


def bucket_totals(stored: DataFrame) -> DataFrame:
    """Aggregate stored pitches into bucket totals. Sums use decimals so that retractions are exact."""
    bucketed = assign_buckets(drop_missing_pitch_type(filter_bounds(live(stored))))
    return bucketed.groupBy(*BUCKET_COLUMNS).agg(
        *action_total_aggs(to_exact_decimal(nan_to_null("delta_run_exp")))
    )


def update_totals(totals: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Incrementally update bucket totals for ``removed`` and ``added`` pitches, dropping empty buckets."""
    retracted = bucket_totals(removed).withColumns(
        {name: -col(name) for name in TOTAL_COLUMNS}
    )
    partial_totals = totals.unionByName(retracted).unionByName(bucket_totals(added))
    return (
        partial_totals.groupBy(*BUCKET_COLUMNS)
        .agg(*merge_total_aggs())
        .filter(col("n_rows") > 0)
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the current values and previous row count (``rows_before``) of every bucket in either input."""
    previous_counts = before.select(*BUCKET_COLUMNS, col("n_rows").alias("rows_before"))
    comparison = with_supported_values(after).join(
        previous_counts, list(BUCKET_COLUMNS), "full"
    )
    return comparison.fillna(0, ["rows_before", "n_rows", "n_swing", "n_take"]).select(
        *BUCKET_COLUMNS, "rows_before", *VALUE_COLUMNS
    )


def _compute_standings(pitches: DataFrame, names: DataFrame, side: str) -> DataFrame:
    """Rank batters by observed regret, using only these deduplicated pitches for action values and the league mean."""
    bucketed = assign_buckets(drop_missing_pitch_type(filter_bounds(pitches)))
    rated = ActionValues.estimate(bucketed).rate(bucketed).dropna(subset=LABEL)
    ranked = with_ranks(
        compute_batter_advantages(center_on_league(rated, LABEL), names)
    )
    return ranked.withColumnsRenamed(
        {
            "n_pitches": f"n_{side}",
            ADVANTAGE_COLUMN: f"adv_{side}",
            "place": f"place_{side}",
        }
    )


def compute_revision_impact(
    raw: DataFrame, revisions: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each batter's advantage and rank before and after a revision batch, and their revised pitch count.

    Revisions also change bucket values and the league mean, so they can affect batters with no revised pitches.
    """
    payload = struct(
        "batter",
        "pitch_type",
        *VALID_BOUNDS,
        *COUNT_COLUMNS,
        "description",
        "delta_run_exp",
    )
    original = nans_to_nulls(deduplicate_pitches(raw, for_join=True)).select(
        *PITCH_KEY, payload.alias("before")
    )
    revised = latest_revisions(revisions).select(
        *PITCH_KEY, "change_kind", payload.alias("revised")
    )
    is_revised = col("change_kind").isNotNull()
    after = when(~is_revised, col("before")).when(~is_delete(), col("revised"))
    joined = original.join(revised, list(PITCH_KEY), "full")
    versions = materialize(
        joined.select("before", after.alias("after"), is_revised.alias("is_revised"))
    )

    tasks = [
        partial(_compute_standings, versions.select(f"{side}.*"), names, side)
        for side in ("before", "after")
    ]
    standings_before, standings_after = run_concurrently(raw.sparkSession, tasks)
    affected_batters = explode(
        array_distinct(array("before.batter", "after.batter"))
    ).alias("batter")
    revised_counts = (
        versions.filter("is_revised").select(affected_batters).groupBy("batter").count()
    )
    return (
        standings_before.join(
            standings_after.withColumnRenamed("batter_name", "later_name"),
            "batter",
            "full",
        )
        .join(revised_counts, "batter", "left")
        .select(
            "batter",
            coalesce("batter_name", "later_name").alias("batter_name"),
            zeroifnull("count").alias("n_revised"),
            *(zeroifnull(name).alias(name) for name in ("n_before", "n_after")),
            "adv_before",
            "adv_after",
            (col("adv_after") - col("adv_before")).alias("adv_change"),
            "place_before",
            "place_after",
            (col("place_before") - col("place_after")).alias("places_gained"),
        )
    )
