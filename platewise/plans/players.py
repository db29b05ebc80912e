"""Batter name enrichment and lookup by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from platewise.functions.names import full_name, name_key, name_slug
from platewise.operators.joins import Lookup
from platewise.plans.rankings import MIN_PITCHES
from platewise.workspace import materialize


class UnknownBatterError(ValueError):
    """Raised when no batter matches the requested name."""


def get_registered_names(players: DataFrame) -> DataFrame:
    """Return one ``batter`` and ``batter_name`` row for each player with a full name in the register."""
    return _deduplicate_names(
        players.select(
            col("key_mlbam").alias("batter"), full_name().alias("batter_name")
        )
    )


def _deduplicate_names(names: DataFrame) -> DataFrame:
    return (
        names.dropna(subset="batter_name")
        .groupBy("batter")
        .agg(F.min("batter_name").alias("batter_name"))
    )


def has_batter_names(pitches: DataFrame) -> bool:
    """Return whether any row already has a ``batter_name``, in which case the register is not needed."""
    return (
        "batter_name" in pitches.columns
        and not pitches.dropna(subset="batter_name").isEmpty()
    )


def get_batter_names(pitches: DataFrame, players: DataFrame | None) -> DataFrame:
    """Return one name per batter from ``pitches``, falling back to the register if it has no names."""
    if has_batter_names(pitches):
        return _deduplicate_names(pitches.select("batter", "batter_name").distinct())
    if players is None:
        raise ValueError(
            "The pitches carry no batter_name, so a player register is needed"
        )
    return get_registered_names(players)


def attach_names(pitches: DataFrame, players: DataFrame) -> DataFrame:
    """Left join ``batter_name`` from the register, null if unmatched, unless ``pitches`` already has names."""
    if has_batter_names(pitches):
        return pitches
    return Lookup.computed(get_registered_names(players)).attach(
        pitches.drop("batter_name"), "batter", "left"
    )


def name_variant_columns() -> list[Column]:
    """Return columns for ``batter_name``, its lookup key and its filename slug."""
    name = col("batter_name")
    return [name, name_key(name).alias("name_key"), name_slug(name).alias("name_slug")]


def build_batter_directory(
    pitches: DataFrame, names: DataFrame, min_pitches: int = MIN_PITCHES
) -> DataFrame:
    """Return every batter with their name variants, pitch count and whether they qualify for ranking."""
    batters = pitches.groupBy("batter").agg(count("*").alias("n_pitches"))
    is_qualified = (col("n_pitches") >= min_pitches).alias("qualified")
    return batters.join(names, "batter", "left").select(
        "batter", *name_variant_columns(), "n_pitches", is_qualified
    )


def _group_batters_by_name(pitches: DataFrame, names: DataFrame) -> DataFrame:
    """Return the number of batters per ``name_key`` and the one with the lowest ``row_id``."""
    first_row_ids = pitches.groupBy("batter").agg(F.min("row_id").alias("first_row_id"))
    return (
        first_row_ids.join(names, "batter")
        .groupBy(name_key("batter_name").alias("name_key"))
        .agg(
            min_by("batter", "first_row_id").alias("batter"),
            count("*").alias("n_matches"),
        )
    )


def resolve_batters(
    requests: DataFrame, pitches: DataFrame, names: DataFrame
) -> DataFrame:
    """Match each ``requested_name`` to a batter, flagging unknown and ambiguous names."""
    n_matches = coalesce("n_matches", lit(0))
    status = (
        when(n_matches == 0, "unknown")
        .when(n_matches == 1, "found")
        .otherwise("namesakes")
    )
    keyed_requests = requests.withColumn("name_key", name_key("requested_name"))
    matched = Lookup.computed(_group_batters_by_name(pitches, names)).attach(
        keyed_requests, "name_key", "left"
    )
    return matched.select(
        *requests.columns,
        "batter",
        n_matches.alias("n_matches"),
        status.alias("status"),
    )


def find_batter(name: str, pitches: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row for the first case-insensitive name match in file order, or raise ``UnknownBatterError``."""
    match = materialize(
        _group_batters_by_name(
            pitches, names.filter(name_key("batter_name") == name_key(lit(name)))
        )
    )
    if match.isEmpty():
        raise UnknownBatterError(f"No batter is named '{name}'")
    return match


def resolve_batter(name: str, pitches: DataFrame, names: DataFrame) -> int:
    """Return the ID of the batter matched by :func:`find_batter`."""
    return find_batter(name, pitches, names).first()["batter"]
