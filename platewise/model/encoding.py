"""Encode pitch columns as model features: standardize numeric columns and one-hot encode categorical ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from platewise.functions.numeric import nan_to_null
from platewise.operators.sizing import collect_bounded, create_small_dataframe
from platewise.schema import CATEGORICAL_INPUTS, MODEL_SLOTS, NUMERIC_INPUTS

NUMERIC, CATEGORICAL = "num", "cat"
MAX_SLOTS = 10_000


class Inputs(NamedTuple):
    """A model's input columns."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


# The default model excludes the action (is_swing), so it scores the situations a batter gets into.
SITUATION = Inputs(NUMERIC_INPUTS, CATEGORICAL_INPUTS)
SITUATION_AND_ACTION = Inputs((*NUMERIC_INPUTS, "is_swing"), CATEGORICAL_INPUTS)


@dataclass(frozen=True)
class Slot:
    """A single feature: a standardized numeric value or the one-hot indicator for a category."""

    slot: int
    kind: str
    source_column: str
    category: str = ""
    center: float = 0.0
    spread: float = 1.0

    @property
    def feature(self) -> str:
        suffix = f"_{self.category}" if self.kind == CATEGORICAL else ""
        return f"{self.kind}__{self.source_column}{suffix}"

    def value(self, source: Column | None = None) -> Column:
        """Return the encoded feature. Missing numeric values encode as null and missing categories as 0."""
        source = col(self.source_column) if source is None else source
        if self.kind == CATEGORICAL:
            return source.eqNullSafe(self.category).cast("double")
        return (nan_to_null(source.cast("double")) - self.center) / self.spread


@dataclass(frozen=True)
class Encoding:
    """A model's features in slot order."""

    slots: tuple[Slot, ...]

    @classmethod
    def from_frame(cls, slots: DataFrame) -> Encoding:
        rows = collect_bounded(
            slots.select(*MODEL_SLOTS.columns), MAX_SLOTS, "model features"
        ).to_pylist()
        return cls(
            tuple(sorted({Slot(**row) for row in rows}, key=lambda slot: slot.slot))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the slots as a DataFrame, including each slot's ``feature`` name."""
        rows = ((*astuple(slot), slot.feature) for slot in self.slots)
        return create_small_dataframe(
            spark, rows, {**MODEL_SLOTS.columns, "feature": "string"}
        )

    def by_input(self) -> dict[str, list[Slot]]:
        """Group the slots by input column."""
        grouped: dict[str, list[Slot]] = {}
        for slot in self.slots:
            grouped.setdefault(slot.source_column, []).append(slot)
        return grouped

    def compact(self, name: str, source: Column | None = None) -> Column:
        """Encode an input as one number: its standardized value or its category's slot index (null if unmatched)."""
        source = col(name) if source is None else source
        slots = self.by_input().get(name)
        if not slots:
            return lit(None)
        if slots[0].kind == NUMERIC:
            return slots[0].value(source)
        return coalesce(*(when(source == slot.category, slot.slot) for slot in slots))

    def compact_columns(self, inputs: Inputs = SITUATION) -> list[Column]:
        """Return the compact design matrix: ``z_<name>`` per numeric input, ``<name>_slot`` per categorical input."""
        return [
            *(
                self.compact(name).cast("double").alias(f"z_{name}")
                for name in inputs.numeric
            ),
            *(
                self.compact(name).cast("bigint").alias(f"{name}_slot")
                for name in inputs.categorical
            ),
        ]

    def vector(self, fill_value: float = float("nan")) -> Column:
        """Assemble all features into an ML vector in slot order, replacing missing values with ``fill_value``."""
        return array_to_vector(
            array(*(coalesce(slot.value(), lit(fill_value)) for slot in self.slots))
        )

    def has_unseen_category(self, inputs: Inputs = SITUATION) -> Column:
        """Flag rows containing a category with no matching slot. Such categories are encoded as all zeros."""
        return array_contains(
            array(*(self.compact(name).isNull() for name in inputs.categorical)), True
        )


class FittedEncoding(NamedTuple):
    """An encoding with its fit statistics: the total row count and the number of rows with a value for each slot."""

    encoding: Encoding
    n_rows: int
    n_values: tuple[int, ...]

    def is_complete(self, name: str) -> bool:
        """Return whether an input has a non-missing encoded value in every training row."""
        slots = self.encoding.by_input()[name]
        has_valid_scaling = all(
            math.isfinite(slot.center + slot.spread) and slot.spread > 0
            for slot in slots
        )
        return (
            has_valid_scaling
            and sum(self.n_values[slot.slot] for slot in slots) == self.n_rows
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fit statistics, with one row per feature."""
        rows = (
            (slot.slot, slot.feature, n_values, slot.center, slot.spread)
            for slot, n_values in zip(self.encoding.slots, self.n_values, strict=True)
        )
        schema = {
            "slot": "bigint",
            "feature": "string",
            "n_values": "bigint",
            "center": "double",
            "spread": "double",
        }
        return create_small_dataframe(spark, rows, schema)


def fit_encoding(pitches: DataFrame, inputs: Inputs = SITUATION) -> FittedEncoding:
    """Fit numeric means and population standard deviations, and collect category levels in code point order.

    Uses aggregates because MLlib's scaler divides by the sample standard deviation and rejects missing values.
    """
    n_rows, *numeric_stats = pitches.agg(
        F.count("*"), *map(_scaling_stats, inputs.numeric)
    ).first()
    slots, n_values = [], []
    for name, stats in zip(inputs.numeric, numeric_stats, strict=True):
        slots.append(
            Slot(
                len(slots),
                NUMERIC,
                name,
                center=stats["center"],
                spread=stats["spread"],
            )
        )
        n_values.append(stats["n_values"])
    for name, level, count in _collect_category_levels(pitches, inputs.categorical):
        slots.append(Slot(len(slots), CATEGORICAL, name, category=level))
        n_values.append(count)
    return FittedEncoding(Encoding(tuple(slots)), n_rows, tuple(n_values))


def _scaling_stats(name: str) -> Column:
    # Skip non-finite values: a single one would break standardization for every row. Spark orders NaN above infinity.
    finite_value = when(
        F.abs(col(name).cast("double")) < float("inf"), col(name).cast("double")
    )
    return struct(
        F.count(finite_value).alias("n_values"),
        coalesce(avg(finite_value), lit(0.0)).alias("center"),
        when(F.min(finite_value) < F.max(finite_value), stddev_pop(finite_value))
        .otherwise(1.0)
        .alias("spread"),
    ).alias(name)


def _collect_category_levels(
    pitches: DataFrame, names: Sequence[str]
) -> list[tuple[str, str, int]]:
    if not names:
        return []
    counts = (
        pitches.unpivot([], list(names), "name", "level")
        .dropna()
        .groupBy("name", "level")
        .count()
    )
    rows = [
        tuple(row.values())
        for row in collect_bounded(counts, MAX_SLOTS, "category levels").to_pylist()
    ]
    return sorted(rows, key=lambda row: (names.index(row[0]), row[1]))
