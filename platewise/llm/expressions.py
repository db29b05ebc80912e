"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    inline,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from platewise.schema import to_ddl


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    # Splitting on a single literal character avoids the regex engine, and most separators are already spaces.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def window_starts(items: Column, width: int) -> Column:
    """Return the 0-based start index of every full sliding window of ``width`` items."""
    return when(size(items) >= width, sequence(lit(0), size(items) - width)).otherwise(
        array()
    )


def window_at(items: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` consecutive items starting at index ``start``."""
    return [items[start], *(items[start + offset] for offset in range(1, width))]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from local rows as a query plan literal, evaluated entirely in the JVM."""
    encoded = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    decoded = from_json(lit(encoded), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(inline(decoded))
