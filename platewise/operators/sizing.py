"""Size-based helpers for broadcasting, collecting and repartitioning DataFrames."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from platewise import files
from platewise.functions.numeric import add_up
from platewise.schema import to_ddl

BROADCAST_LIMIT_SETTING = "spark.platewise.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = str(32 * 1024 * 1024)
TASK_BYTES_SETTING = "spark.platewise.taskInputBytes"
DEFAULT_TASK_BYTES = str(16 * 1024 * 1024)
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_DEFAULT_ADVISORY_PARTITION_BYTES = "64m"
# Row-based shuffle data compresses far less than columnar files.
_SHUFFLE_EXPANSION_FACTOR = 4
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the total uncompressed size of a DataFrame's rows."""
    fields = df.schema.fields
    variable_bytes = add_up(
        coalesce(octet_length(df[field.name].cast("string")), lit(0))
        for field in fields
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return coalesce(
        F.sum(variable_bytes + _BYTES_PER_FIELD * (len(fields) + 1)), lit(0)
    )


def measure_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's uncompressed size with a scan instead of relying on optimizer estimates."""
    return df.agg(total_bytes(df)).first()[0]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's measured size is within the session's broadcast limit."""
    return measure_bytes(df) <= broadcast_limit(df.sparkSession)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a result of bounded size, such as a model. Raise instead of truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that its plan needs no Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def configure_partition_sizes(spark: SparkSession, path: str) -> None:
    """Tune scan and shuffle partitioning so that larger tables get more tasks instead of larger ones.

    A pitch expands to about 15 times its on-disk size when sorted, so Spark's default split size causes spills.
    Split sizes are only ever lowered and partition counts only raised; adaptive query execution coalesces small
    partitions up to the split size. Does nothing if the table fits in one task.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    n_tasks = math.ceil(files.total_size(spark, path) / task_bytes)
    if n_tasks <= 1:
        return
    if task_bytes < _parse_byte_size(spark.conf.get(_SPLIT_BYTES)):
        spark.conf.set(_SPLIT_BYTES, task_bytes)
    if task_bytes < _parse_byte_size(
        spark.conf.get(_ADVISORY_PARTITION_BYTES, _DEFAULT_ADVISORY_PARTITION_BYTES)
    ):
        spark.conf.set(_ADVISORY_PARTITION_BYTES, task_bytes)
    n_partitions = _SHUFFLE_EXPANSION_FACTOR * n_tasks
    if n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS, n_partitions)


def reads_large_files(df: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's input files exceeds the per-task input size."""
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    return any(
        total > task_bytes
        for total in accumulate(files.size(spark, uri) for uri in df.inputFiles())
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to split. Use before expensive per-row work."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    too_small = (
        0 < len(input_files) < cores
        and sum(files.size(spark, uri) for uri in input_files)
        < cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(cores) if too_small else df
