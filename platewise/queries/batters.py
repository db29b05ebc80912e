"""Queries for batter names, pitch counts and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import players, rankings
from platewise.schema import FEATURES, NAME_REQUESTS, PLAYERS
from platewise.sources.tables import load

# Default batter for single-player queries.
FEATURED_BATTER = "Zévrin Quolmándo"

NAMES_SQL = """(
    SELECT DISTINCT key_mlbam AS batter, name_first || ' ' || name_last AS batter_name
    FROM players WHERE batter_name IS NOT NULL)"""
_BATTERS_BY_NAME_SQL = f"""(
    SELECT lower(batter_name) AS name_key, arg_min(batter, row_id) AS batter, count(DISTINCT batter) AS n_matches
    FROM labeled_pitches JOIN {NAMES_SQL} USING (batter) GROUP BY name_key)"""


def registered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered players who have both a first and a last name."""
    return players.get_registered_names(load(spark, data_dir, PLAYERS))


def name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered name with its lookup key and filename slug."""
    return registered_names(spark, data_dir).select(
        "batter", *players.name_variant_columns()
    )


NAME_FORMS_SQL = f"SELECT *, lower(batter_name) AS name_key, replace(batter_name, ' ', '_') AS name_slug FROM {NAMES_SQL}"


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the batter's name onto every feature row."""
    features_with_names = players.attach_names(
        load(spark, data_dir, FEATURES), load(spark, data_dir, PLAYERS)
    )
    return features_with_names.select("row_id", "batter", "batter_name")


ATTACH_NAMES_SQL = f"SELECT row_id, batter, batter_name FROM labeled_pitches LEFT JOIN {NAMES_SQL} USING (batter)"


def distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct batters in the feature table."""
    return load(spark, data_dir, FEATURES).select("batter").distinct()


DISTINCT_BATTERS_SQL = "SELECT DISTINCT batter FROM labeled_pitches"


def qualified_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batters who meet the minimum pitch count for ranking."""
    return rankings.qualified_batters(load(spark, data_dir, FEATURES))


QUALIFIED_BATTERS_SQL = """
SELECT batter, count(*) AS n_pitches FROM labeled_pitches GROUP BY batter HAVING n_pitches >= 1000
"""


def keep_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feature rows to qualified batters."""
    return rankings.filter_qualified(load(spark, data_dir, FEATURES)).select(
        "row_id", "batter", "is_swing"
    )


KEEP_QUALIFIED_SQL = """
SELECT row_id, batter, is_swing FROM labeled_pitches QUALIFY count(*) OVER (PARTITION BY batter) >= 1000
"""


def batter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batter with their name variants, pitch count and qualification flag."""
    return players.build_batter_directory(
        load(spark, data_dir, FEATURES), registered_names(spark, data_dir)
    )


BATTER_DIRECTORY_SQL = f"""
SELECT batter, batter_name, name_key, name_slug, count(*) AS n_pitches, count(*) >= 1000 AS qualified
FROM labeled_pitches LEFT JOIN ({NAME_FORMS_SQL}) USING (batter) GROUP BY ALL
"""


def resolve_batter(
    spark: SparkSession, data_dir: str, name: str = FEATURED_BATTER
) -> DataFrame:
    """Resolve a name to a batter ID and match count, raising an error if the name is unknown."""
    return players.find_batter(
        name, load(spark, data_dir, FEATURES), registered_names(spark, data_dir)
    )


RESOLVE_BATTER_SQL = (
    f"SELECT * FROM {_BATTERS_BY_NAME_SQL} WHERE name_key = lower('{FEATURED_BATTER}')"
)


def resolve_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested name to a batter ID, flagging unknown and ambiguous names."""
    requests = load(spark, data_dir, NAME_REQUESTS)
    pitches = load(spark, data_dir, FEATURES)
    return players.resolve_batters(requests, pitches, registered_names(spark, data_dir))


RESOLVE_BATTERS_SQL = f"""
SELECT request_id, requested_name, batter, coalesce(n_matches, 0) AS n_matches,
    CASE WHEN n_matches > 1 THEN 'namesakes' WHEN n_matches = 1 THEN 'found' ELSE 'unknown' END AS status
FROM name_requests LEFT JOIN {_BATTERS_BY_NAME_SQL} ON name_key = lower(requested_name)
"""
