"""Binary file output from tasks to shared storage, with a manifest of the committed files.

Tasks can be retried or run speculatively, so a file is renamed to its final name, which includes a content checksum,
only after it is fully written. Readers rely on the manifest, which Spark commits for only one attempt per task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from platewise import files

MANIFEST = "manifest.parquet"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme where Arrow expects s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def publish_file(
    folder_uri: str, sequence: int, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Stream a task's output to a file in the folder and return its name. Names sort by partition, then ``sequence``.

    The temporary file is deleted if the write fails.
    """
    file_system, folder = _resolve_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    checksum = 0
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
                checksum = zlib.crc32(chunk, checksum)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    name = (
        f"{TaskContext.get().partitionId():08d}-{sequence:06d}-{checksum:08x}{suffix}"
    )
    file_system.move(temp_path, f"{folder}/{name}")
    return name


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Write the manifest (one row with a ``name`` per file), triggering the publish job. Fails if it already exists."""
    manifest.write.parquet(files.join_path(folder, MANIFEST))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add the ``uri`` of each file."""
    manifest = spark.read.parquet(files.join_path(folder, MANIFEST))
    return manifest.withColumn(
        "uri", concat(lit(files.join_path(files.uri(spark, folder), "")), "name")
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Range-partition a file listing by ``uri`` into as many partitions as there are files."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "uri")
