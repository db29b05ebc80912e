"""Checkpoints and temporary directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from contextlib import AbstractContextManager
from pathlib import Path
from threading import Lock
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from platewise import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*])?")
_setup_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlsplit(configured_dir).path not in current_dir
        ):
            checkpoint_dir = configured_dir or _create_local_temp_folder(spark)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return files.create_temporary_folder(
        spark, Path(tempfile.gettempdir()).as_uri(), "platewise"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    return files.create_temporary_folder(spark, shared_folder(spark), label)


def staging_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty directory on shared storage and deletes it on exit."""
    return files.short_lived_folder(spark, shared_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. All columns are stored, so drop unused ones first."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
