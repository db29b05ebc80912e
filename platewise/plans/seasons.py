"""Selecting seasons from the pitch feed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platewise.functions.numeric import nans_to_nulls
from platewise.functions.pitch import season

DateRange = tuple[str | date, str | date]

# First and last day of the seasons that are loaded by default.
SEASON_RANGES: tuple[DateRange, ...] = (
    ("2022-03-31", "2022-10-15"),
    ("2023-03-30", "2023-10-01"),
    ("2024-03-28", "2024-10-01"),
)


def filter_date_ranges(pitches: DataFrame, ranges: Sequence[DateRange]) -> DataFrame:
    """Filter pitches to the given inclusive date ranges in a single scan.

    A table partitioned by ``season`` is pruned to the matching years and the null partition.
    """
    parsed_ranges = [
        [date.fromisoformat(str(day)) for day in bounds] for bounds in ranges
    ]
    if "season" in pitches.columns:
        years = {
            year
            for start, end in parsed_ranges
            for year in range(start.year, end.year + 1)
        }
        pitches = pitches.filter(col("season").isin(years) | col("season").isNull())
    return pitches.filter(
        reduce(
            or_,
            (col("game_date").between(*bounds) for bounds in parsed_ranges),
            lit(False),
        )
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_season(pitches: DataFrame) -> DataFrame:
    """Add the ``season`` column and replace NaN with null, without any other cleaning."""
    other_columns = [
        f"`{name}`" for name in pitches.columns if name not in ("row_id", "season")
    ]
    return nans_to_nulls(pitches).select(
        "row_id", season().alias("season"), *other_columns
    )


def select_seasons(
    pitches: DataFrame, ranges: Sequence[DateRange] = SEASON_RANGES
) -> DataFrame:
    """Filter pitches to the date ranges and apply :func:`with_season`."""
    return with_season(filter_date_ranges(pitches, ranges))


def get_latest_season(pitches: DataFrame) -> int | None:
    """Return the year of the latest game, or None if there are no rows."""
    return pitches.agg(F.year(F.max("game_date"))).first()[0]
