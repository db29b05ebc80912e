"""Numeric helpers shared by the rating calculations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    nanvl,
    rint,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Floating-point sums depend on summation order. Rankings round to this many decimal places so that
# floating-point error cannot break a tie.
RANKING_PLACES = 9
_EPSILON = 1e-12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. The feed uses both for missing numbers, but Spark's aggregates only skip null."""
    return nanvl(value, lit(None).cast("double"))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(f"`{name}`") for name in double_columns})


def add_up(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions, or 0 if there are none."""
    return reduce(add, terms, lit(0))


def per_100(runs_per_pitch: Column | str) -> Column:
    """Scale runs per pitch to runs per 100 pitches."""
    return as_column(runs_per_pitch) * 100


def regret_to_loss(regret: Column | str) -> Column:
    """Negate regret to get a non-negative loss, without producing negative zero."""
    return lit(0.0) - as_column(regret)


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy. ``bround`` uses the decimal representation instead, and differs on values such as 1.015.
    """
    scale = float(10**places)
    return rint(as_column(value) * scale) / scale + 0.0


def ranking_value(value: Column | str) -> Column:
    """Round off floating-point summation error so the value can be used as a sort key."""
    return F.round(value, RANKING_PLACES)


def to_exact_decimal(value: Column | str) -> Column:
    """Cast a run value to decimal so it can later be subtracted from a total without rounding error."""
    return as_column(value).cast("decimal(38,15)")


def correlation(left: Column, right: Column) -> Column:
    """Aggregate to the Pearson correlation, or null with fewer than three non-null pairs or a constant column."""
    both_non_null = left.isNotNull() & right.isNotNull()
    x = when(both_non_null, left)
    y = when(both_non_null, right)
    is_defined = (
        (count(x) >= 3)
        & (F.max(x) - F.min(x) > _EPSILON)
        & (F.max(y) - F.min(y) > _EPSILON)
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def root_mean_square(error: Column | str) -> Column:
    """Aggregate a column to its root mean square."""
    return sqrt(avg(F.pow(error, 2)))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to the weighted mean of the non-null values, or null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
