"""Parser for CSV feed exports with varying column order and malformed lines.

Spark's CSV reader applies one header to a whole directory and does not report why a line is malformed. This
module joins each file's header to its lines instead, so even a single large file is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    get,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

from platewise.operators.joins import Lookup
from platewise.operators.sequences import with_row_number
from platewise.operators.sizing import spread
from platewise.schema import PITCH_COLUMNS, PITCH_KEY
from platewise.sources.file_order import with_file_order
from platewise.sources.tables import MISSING_MARKS

# Possessive quantifiers keep long fields from exhausting the regex engine's stack.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_NUMBER = r"^[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_PLAIN_INTEGER = r"^[+-]?\d++(?:\.0*+)?\z"
_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def read_feed_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a directory of exports as numbered lines, each with its ``file_path`` and a ``row_id`` in file order."""
    scan = spark.read.text(str(export_dir)).withColumn(
        "file_path", col("_metadata.file_path")
    )
    lines = with_file_order(scan, "row_id")
    first_row_ids = lines.groupBy("file_path").agg(F.min("row_id").alias("_start"))
    file_lookup = Lookup.computed(
        with_row_number(first_row_ids, [], ["_start"], "file_id")
    )
    return file_lookup.attach(lines, "file_path").select(
        "file_id",
        (col("row_id") - col("_start") + 1).alias("line_no"),
        col("value").alias("line_text"),
        "file_path",
        "row_id",
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed pitch columns and a validation ``status``, skipping blank lines and headers.

    The status is ``field_count``, ``bad_value``, ``missing_key`` or ``ok``, whichever applies first. The pitch
    columns are null unless the status is ``ok``.
    """
    line = col("line_text")
    records = (
        Lookup.computed(_parse_headers(lines))
        .attach(spread(lines.filter(line != "")), "file_id")
        .filter(~line.eqNullSafe(col("_header")))
        .withColumn("_fields", _split_fields(line))
        .withColumn("_texts", transform("_positions", _field_at))
    )
    raw_values = {
        name: col("_texts")[index] for index, name in enumerate(PITCH_COLUMNS)
    }
    typed_values = {
        name: _cast_field(raw_values[name], data_type)
        for name, data_type in PITCH_COLUMNS.items()
    }
    cast_checks = array(
        *(
            raw_values[name].isNull() | value.isNotNull()
            for name, value in typed_values.items()
        )
    )
    # Sharing a projection with ``forall`` keeps the parsers out of whole-stage code generation, which would put
    # them all in one method too large for the JVM to compile.
    parsed = records.withColumns(
        {**typed_values, "_all_fit": forall(cast_checks, lambda is_valid: is_valid)}
    )

    field_count_matches = coalesce(
        array_size("_fields") == col("_n_fields"), lit(False)
    )
    status = (
        when(~field_count_matches, "field_count")
        .when(~col("_all_fit"), "bad_value")
        .when(array_contains(array(*map(isnull, PITCH_KEY)), True), "missing_key")
        .otherwise("ok")
    )
    validated_columns = (
        when(col("status") == "ok", col(name)).alias(name) for name in PITCH_COLUMNS
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *validated_columns
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, field count and the index of each pitch column (-1 if absent)."""
    positions = transform(
        lit(list(PITCH_COLUMNS)), lambda name: array_position("_names", name) - 1
    )
    return (
        lines.groupBy("file_id")
        .agg(min_by("line_text", "line_no").alias("_header"))
        .withColumn("_names", _split_fields(col("_header")))
        .select(
            "file_id",
            "_header",
            array_size("_names").alias("_n_fields"),
            positions.cast("array<int>").alias("_positions"),
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, returning null if it has an unclosed quote."""
    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:{_FIELD},)*+\z"), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, f'^"({_QUOTED_TEXT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _field_at(position: Column) -> Column:
    field = get("_fields", position)
    return when(~field.isin(*MISSING_MARKS), field)


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is missing or invalid for that type."""
    if data_type in ("int", "bigint"):
        return _parse_integer(text).try_cast(data_type)
    return (
        _parse_finite_number(text)
        if data_type == "double"
        else _parse_date(text) if data_type == "date" else text
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def _parse_date(text: Column) -> Column:
    return when(text.rlike(_DATE), text.try_cast("date"))


def _parse_integer(text: Column) -> Column:
    """Parse an integer such as ``12``, ``12.0`` or ``1.2e1``.

    Fractional values are detected from the digit string because casting would round them.
    """
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    n_digits = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    decimal_shift = when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    return (
        when(
            text.rlike(_PLAIN_INTEGER), substring_index(text, ".", 1).try_cast("bigint")
        )
        .when(text.isNull() | ~text.rlike(_NUMBER), None)
        .when(n_digits == 0, 0)
        .when(
            n_digits - length(integer_part) <= decimal_shift,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )
