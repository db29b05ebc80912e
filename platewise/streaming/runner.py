"""Streaming sources and the ``foreachBatch`` sink shared by all streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise import files
from platewise.operators.sizing import configure_partition_sizes
from platewise.schema import Table, to_ddl
from platewise.sources.tables import read_table
from platewise.workspace import materialize, scratch_folder

BatchWriter = Callable[[DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    configure_partition_sizes(spark, folder)
    reader = spark.readStream.schema(to_ddl(table.columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def _count_files(spark: SparkSession, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in files.list_names(spark, folder))


def replay(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame unchanged as a stream of ``n_batches`` micro-batches, for backfills or testing."""
    spark = df.sparkSession
    landing_dir = files.join_path(scratch_folder(spark, "replay"), "landing")
    rows_per_file = math.ceil(
        df.count() / (n_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    files_per_batch = math.ceil(_count_files(spark, landing_dir) / n_batches)
    return read_landing_stream(
        spark, landing_dir, Table("landing", dict(df.dtypes)), files_per_batch
    )


def replay_table(
    spark: SparkSession,
    path: str,
    table: Table,
    columns: Sequence[str],
    n_batches: int = 3,
) -> DataFrame:
    """Stream the selected columns of a stored table, as :func:`replay` does.

    A directory of at least ``n_batches`` Parquet files with the declared column types is read in place.
    """
    n_files = _count_files(spark, path)
    declared_types = {name: table.columns[name] for name in columns}
    if (
        n_files >= n_batches
        and declared_types.items() <= dict(spark.read.parquet(path).dtypes).items()
    ):
        return read_landing_stream(
            spark,
            path,
            Table(table.name, declared_types),
            math.ceil(n_files / n_batches),
        )
    return replay(read_table(spark, path, table).select(*columns), n_batches)


def start(
    stream_df: DataFrame, folder: str, process_batch: BatchWriter, interval: str | None
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``process_batch``, using the batch ID as the table version.

    Checkpoints are stored under ``folder``. On restart, Spark retries the last batch with the same ID,
    which versioned tables skip if it is already committed. Without a trigger ``interval`` such as
    ``"1 minute"``, the query stops after processing all available data.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", files.join_path(folder, "_progress"))
        .trigger(**trigger)
        .start()
    )


def start_stateful_stream(
    stream_df: DataFrame, folder: str, process_batch: BatchWriter, interval: str | None
) -> StreamingQuery:
    """Start a stateful query with :func:`start`, materializing each batch.

    A stateful batch must be computed exactly once, even if ``process_batch`` reads it repeatedly or not at all.
    """
    return start(
        stream_df,
        folder,
        lambda batch_df, batch_id: process_batch(materialize(batch_df), batch_id),
        interval,
    )
