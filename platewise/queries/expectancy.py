"""Base-out states and run expectancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from platewise.functions import pitch
from platewise.jobs import preparation
from platewise.plans import run_expectancy
from platewise.queries.feed import IS_FIRST_OCCURRENCE, PITCH_KEY_FIELDS
from platewise.schema import PITCHES, RUN_EXPECTANCY
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

# SQL fragments shared by several queries.
BASE_STATE_EXPR = " || ".join(
    f"(coalesce({base}, 0) <> 0)::INT" for base in ("on_1b", "on_2b", "on_3b")
)
STATE_EXPR = f"{BASE_STATE_EXPR} || '_' || outs_when_up"
HALF_INNING_WINDOW = (
    "PARTITION BY game_pk, inning, inning_topbot ORDER BY at_bat_number, pitch_number"
)
_DEDUPLICATED_SQL = f"(SELECT * FROM pitches QUALIFY {IS_FIRST_OCCURRENCE})"
_RUN_EXPECTANCY_LOOKUP_SQL = (
    "(SELECT base_state || '_' || outs AS state, run_exp FROM run_expectancy)"
)
_REMAINING_RUNS_SQL = f"""(
    SELECT *, {BASE_STATE_EXPR} AS base_state, outs_when_up AS outs,
        max(post_bat_score) OVER (PARTITION BY game_pk, inning, inning_topbot) - bat_score AS remaining
    FROM {_DEDUPLICATED_SQL})"""


def base_out_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-out state of every row in the raw feed."""
    return load(spark, data_dir, PITCHES).select(
        "row_id", pitch.base_out_state().alias("state")
    )


BASE_OUT_STATE_SQL = f"SELECT row_id, {STATE_EXPR} AS state FROM pitches"


def scan_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored run expectancy and feed row count per state; ``run_exp`` is null for states not in the table."""
    state_counts = (
        base_out_state(spark, data_dir).groupBy("state").agg(count("*").alias("n_rows"))
    )
    lookup = run_expectancy.expectancy_by_state(load(spark, data_dir, RUN_EXPECTANCY))
    return lookup.join(state_counts, "state", "full").fillna({"n_rows": 0})


SCAN_RUN_EXPECTANCY_SQL = f"""
SELECT state, run_exp, count(row_id) AS n_rows
FROM {_RUN_EXPECTANCY_LOOKUP_SQL} FULL JOIN ({BASE_OUT_STATE_SQL}) USING (state) GROUP BY ALL
"""


def next_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-out state before and after every pitch."""
    return run_expectancy.with_states(load(spark, data_dir, PITCHES))


NEXT_STATE_SQL = f"""
SELECT {PITCH_KEY_FIELDS}, {STATE_EXPR} AS pre_state, lead(pre_state) OVER ({HALF_INNING_WINDOW}) AS post_state FROM {_DEDUPLICATED_SQL}
"""


def run_expectancy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in run expectancy for every pitch."""
    return run_expectancy.expectancy_deltas(
        load(spark, data_dir, PITCHES), load(spark, data_dir, RUN_EXPECTANCY)
    )


RUN_EXPECTANCY_DELTA_SQL = f"""
SELECT states.*, pre.run_exp AS re_before, CASE WHEN post_state IS NULL THEN 0 ELSE post.run_exp END AS re_after,
    re_after - re_before AS delta_re
FROM ({NEXT_STATE_SQL}) states
LEFT JOIN {_RUN_EXPECTANCY_LOOKUP_SQL} pre ON pre.state = pre_state
LEFT JOIN {_RUN_EXPECTANCY_LOOKUP_SQL} post ON post.state = post_state
"""


def run_expectancy_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a base-out table estimated from the feed, and compare it with the stored one."""
    paths = table_path(data_dir, PITCHES), table_path(data_dir, RUN_EXPECTANCY)
    return preparation.estimate_run_expectancy(
        spark, *paths, scratch_folder(spark, "expectancy")
    )


RUN_EXPECTANCY_24_SQL = f"""
WITH openings AS (
    FROM {_REMAINING_RUNS_SQL} QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number) = 1)
SELECT base_state, outs, count(remaining) AS n_at_bats, avg(remaining) AS run_exp,
    avg((remaining > 0)::INT) AS score_chance, any_value(run_expectancy.run_exp) AS stored_run_exp
FROM run_expectancy LEFT JOIN openings USING (base_state, outs)
GROUP BY base_state, outs
"""


def run_expectancy_288(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed run expectancy by base state, outs and count."""
    return run_expectancy.estimate_with_counts(load(spark, data_dir, PITCHES))


RUN_EXPECTANCY_288_SQL = f"""
WITH states AS (
    SELECT lpad(bin(i % 8), 3, '0') AS base_state, (i // 8 % 3)::INT AS outs, (i // 24 % 4)::INT AS balls,
        (i // 96)::INT AS strikes
    FROM range(288) numbers(i)),
seen AS (FROM states LEFT JOIN {_REMAINING_RUNS_SQL} USING (base_state, outs, balls, strikes)),
parents AS (SELECT base_state, outs, avg(remaining) AS parent_run_exp FROM seen GROUP BY ALL)
SELECT base_state, outs, balls, strikes, count(remaining) AS n_pitches, avg(remaining) AS raw_run_exp, parent_run_exp,
    (coalesce(sum(remaining), 0) + 30 * parent_run_exp) / (n_pitches + 30) AS run_exp
FROM seen JOIN parents USING (base_state, outs)
GROUP BY base_state, outs, balls, strikes, parent_run_exp
"""


def markov_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run expectancy from a Markov chain of pitch-to-pitch state transitions."""
    return run_expectancy.markov_expectancy(load(spark, data_dir, PITCHES))
