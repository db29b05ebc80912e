"""Column expressions for formatting and normalizing player names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace


def full_name(
    first: Column | str = "name_first", last: Column | str = "name_last"
) -> Column:
    """Concatenate first and last name with a space. The result is null if either is null."""
    return concat(first, lit(" "), last)


def name_key(name: Column | str) -> Column:
    """Lowercase a name for case-insensitive matching. Accents and whitespace are preserved."""
    return lower(name)


def name_slug(name: Column | str) -> Column:
    """Replace spaces with underscores for use in file names."""
    return replace(name, lit(" "), lit("_"))
