"""Read and write Parquet and CSV tables, matching columns to the declared schema by name."""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_replace, when

from platewise import files
from platewise.functions.numeric import nan_to_null
from platewise.operators.sizing import collect_bounded, configure_partition_sizes
from platewise.schema import Table
from platewise.sources.file_order import with_file_order

log = logging.getLogger(__name__)

MULTI_LINE_SETTING = "spark.platewise.csvMultiLine"
FILE_FORMATS = ("parquet", "csv")
MAX_REPORT_ROWS = 100_000
# Multiline CSV files are not splittable, so cap each file at a size that a single task can read.
MAX_CSV_FILE_ROWS = 500_000
# Strings that represent null in exported data.
MISSING_MARKS = ("", "NA", "NaN", "null")

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class WrittenTable:
    """The output path, schema and row count of a written table."""

    path: str
    layout: Table
    n_rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.layout)


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of a table in a data directory."""
    return files.join_path(data_dir, f"{table.name}.parquet")


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory."""
    return read_table(spark, table_path(data_dir, table), table)


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet or CSV file or directory using the schema of ``table``.

    Declared columns are cast to their declared types and other columns pass through. A missing required column
    or a CSV record with the wrong number of fields raises an error. Multiline parsing is enabled if the file has a
    free-text (``prose``) column or the session sets ``MULTI_LINE_SETTING``; each such file is then read by one task.
    Also tunes the session's partition sizes for the table with :func:`configure_partition_sizes`.
    """
    path = str(path)
    configure_partition_sizes(spark, path)
    df = (
        _scan_csv(spark, path, table.prose)
        if is_csv_path(spark, path)
        else spark.read.parquet(path)
    )
    source_types = dict(df.dtypes)
    if missing := [name for name in table.required if name not in source_types]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    if "row_id" in table.columns and "row_id" not in source_types:
        df = with_file_order(df, "row_id")
    casts = {
        name: (
            _cast_csv_field(col(f"`{name}`"), dtype)
            if source_types[name] == "string"
            else col(f"`{name}`").try_cast(dtype)
        )
        for name, dtype in table.columns.items()
        if source_types.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory contains CSV rather than Parquet data."""
    if path.endswith(".parquet"):
        return False
    return path.endswith((".csv", ".csv.gz")) or files.glob_exists(
        spark, files.join_path(path, "*.csv*")
    )


def _scan_csv(spark: SparkSession, path: str, prose: Sequence[str]) -> DataFrame:
    """Read all columns as strings. Fail on mismatched headers instead of matching columns by position."""
    # Disable column pruning so the parser detects records with the wrong number of fields.
    reader = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST", columnPruning=False
    )
    df = reader.csv(path)
    if spark.conf.get(MULTI_LINE_SETTING, "false") == "true" or set(prose) & set(
        df.columns
    ):
        # An explicit lineSep preserves CR inside quotes. Windows files use CRLF between records and LF within fields.
        df = reader.csv(path, multiLine=True, lineSep="\n")
        if df.columns[-1].endswith("\r"):
            df = reader.csv(path, lineSep="\r\n")
    return nullify_missing_values(
        df, [name for name in df.columns if name not in prose]
    )


def nullify_missing_values(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace ``MISSING_MARKS`` values with null in the given string columns."""
    columns = {name: col(f"`{name}`") for name in names}
    return df.withColumns(
        {
            name: when(~column.isin(*MISSING_MARKS), column)
            for name, column in columns.items()
        }
    )


def _cast_csv_field(text: Column, kind: str) -> Column:
    """Cast a CSV field to ``kind``, returning null for invalid values. Integer IDs may be formatted as ``123.0``."""
    if kind in ("int", "bigint"):
        return (
            when(text.contains("."), regexp_replace(text, r"\.0*$", ""))
            .otherwise(text)
            .try_cast(kind)
        )
    return nan_to_null(text.try_cast(kind)) if kind == "double" else text.try_cast(kind)


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> WrittenTable:
    """Overwrite the table ``name`` in ``folder``, counting rows during the write."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    path = files.join_path(folder, name)
    if files.reads_from(df, path):
        raise ValueError(f"Writing {path} would destroy the job's own input")
    observation = Observation()
    writer = df.observe(observation, count("*").alias("n_rows")).write.mode("overwrite")
    if file_format == "csv":
        writer.options(
            **CSV_DIALECT,
            timestampNTZFormat=CSV_TIMESTAMP,
            maxRecordsPerFile=MAX_CSV_FILE_ROWS,
        )
        writer.csv(path, lineSep="\n")
    else:
        writer.parquet(path)
    # Nulls are written as empty fields, so treat all string columns as free text to read them back unchanged.
    schema = Table(
        name,
        dict(df.dtypes),
        prose=tuple(column for column, dtype in df.dtypes if dtype == "string"),
    )
    result = WrittenTable(path, schema, observation.get["n_rows"])
    log.info("Wrote %d rows to %s", result.n_rows, path)
    return result


def write_report(df: DataFrame, folder: str, name: str) -> str:
    """Write a small, ordered DataFrame to a single human-readable UTF-8 file, ``<name>.csv``."""
    rows = collect_bounded(df, MAX_REPORT_ROWS, "rows in a report")
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, df.columns, lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows.to_pylist())
    path = files.join_path(folder, f"{name}.csv")
    files.write_text(df.sparkSession, path, buffer.getvalue())
    log.info("Wrote %d rows to %s", rows.num_rows, path)
    return path
