"""Tests that the task count scales with table size while task size stays bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from platewise.plans.cleaning import deduplicate_pitches
from platewise.schema import PITCHES
from platewise.sources.tables import read_table
from platewise.streaming.runner import read_landing_stream, start
from tests.rows import pitch, write

ROWS_PER_FILE = 200


@pytest.fixture
def session(spark):
    """Return a session that defaults to a single partition and targets about one file of input per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 100)
    session.conf.set("spark.platewise.taskInputBytes", 15_000)
    return session


def _write_feed_files(folder, n_files: int) -> str:
    for index in range(n_files):
        write(
            folder,
            map(pitch, range(index * ROWS_PER_FILE, (index + 1) * ROWS_PER_FILE)),
            name=str(index),
        )
    return str(folder)


def _count_rows_per_partition(rows: DataFrame) -> list[int]:
    return list(
        rows.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )


@pytest.mark.parametrize("n_files", [4, 16])
def test_scan_and_deduplication_partition_sizes_stay_bounded(
    session, tmp_path, n_files
):
    feed_df = read_table(session, _write_feed_files(tmp_path, n_files), PITCHES)
    for sizes in map(
        _count_rows_per_partition, (feed_df, deduplicate_pitches(feed_df))
    ):
        assert sum(sizes) == n_files * ROWS_PER_FILE and max(sizes) < 2 * ROWS_PER_FILE


@pytest.mark.parametrize("n_files", [4, 16])
def test_aqe_does_not_coalesce_shuffle_into_oversized_partitions(
    session, tmp_path, n_files
):
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    sizes = _count_rows_per_partition(
        deduplicate_pitches(
            read_table(session, _write_feed_files(tmp_path, n_files), PITCHES)
        )
    )
    assert sum(sizes) == n_files * ROWS_PER_FILE and max(sizes) < 4 * ROWS_PER_FILE


def test_micro_batch_is_partitioned_like_batch_read(session, tmp_path):
    sizes = []
    stream = read_landing_stream(
        session, _write_feed_files(tmp_path / "landing", 4), PITCHES
    )
    start(
        stream,
        str(tmp_path / "live"),
        lambda batch, _: sizes.extend(_count_rows_per_partition(batch)),
        None,
    ).awaitTermination()
    assert sizes == [ROWS_PER_FILE] * 4


def test_preserves_session_settings_that_already_give_smaller_partitions(
    session, tmp_path
):
    settings = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "50",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    read_table(session, _write_feed_files(tmp_path, 4), PITCHES)
    assert {name: session.conf.get(name) for name in settings} == settings
