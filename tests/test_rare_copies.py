"""Tests that deduplicating a large feed shuffles only duplicate pitches without changing the results."""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platewise.jobs import corrections
from platewise.operators.dedup import keep_first
from platewise.plans import cleaning, decisions
from platewise.schema import PITCH_KEY, PITCHES, RUN_EXPECTANCY
from platewise.sources.tables import read_table, write_table
from tests.comparison import assert_same_rows
from tests.rows import frame, pitch, write

N_PITCHES = 2000
TEXT_BYTES = 2000
# A full shuffle would write every pitch's text payload and exceed this limit.
MAX_SHUFFLE_BYTES = N_PITCHES * TEXT_BYTES / 5


@pytest.fixture
def session(spark):
    """Return a session configured to treat a feed of a few megabytes as large."""
    session = spark.newSession()
    session.conf.set("spark.platewise.taskInputBytes", 1_000_000)
    return session


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    """Write a feed with every 50th pitch duplicated in a second file and return its path."""
    feed_dir = tmp_path_factory.mktemp("league") / "pitches.parquet"
    rng = random.Random(0)

    def make_row(row_id: int, at_bat: int) -> dict:
        # Fill `stand` with random text so shuffle compression cannot hide the payload size.
        stand = rng.randbytes(TEXT_BYTES // 2).hex()
        description = ("ball", "foul")[at_bat % 2]
        game_context = {
            "game_pk": at_bat // 50,
            "at_bat_number": at_bat % 50,
            "outs_when_up": at_bat % 3,
        }
        return pitch(row_id, stand=stand, description=description, **game_context)

    write(feed_dir, (make_row(n, n) for n in range(N_PITCHES)), name="first")
    write(
        feed_dir,
        (make_row(N_PITCHES + n, n) for n in range(0, N_PITCHES, 50)),
        name="again",
    )
    return str(feed_dir)


@pytest.fixture
def expectancy(session):
    return frame(
        session,
        [{"base_state": "000", "outs": n, "run_exp": 0.5**n} for n in range(3)],
        RUN_EXPECTANCY,
    )


def _measure_shuffle_bytes(spark: SparkSession, job: Callable[[], int]) -> int:
    """Run a job that counts distinct pitches and return its shuffle bytes, polling the files before Spark deletes them."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future, finished = pool.submit(job), False
        while not finished:
            finished = wait([future], timeout=0.05).done
            for path in list_shuffle_files() - existing_files - file_sizes.keys():
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    assert future.result() == N_PITCHES and file_sizes
    return sum(file_sizes.values())


@pytest.mark.parametrize("broadcast_limit", [-1, 32, 3200, 32_000_000])
def test_deduplication_keeps_first_row_at_any_broadcast_limit(
    session, tmp_path, broadcast_limit
):
    session.conf.set("spark.platewise.taskInputBytes", 15_000)
    session.conf.set("spark.platewise.broadcastLimitBytes", broadcast_limit)
    at_bats = [*range(600), *range(0, 600, 7), *[5] * 300, None, None]
    random.Random(0).shuffle(at_bats)
    rows = [
        pitch(row_id, at_bat_number=at_bat) for row_id, at_bat in enumerate(at_bats)
    ]
    rows += [pitch(5000), pitch(5000), pitch(5001, game_pk=None)]
    for file_index in range(3):
        write(tmp_path, rows[file_index::3], name=str(file_index))
    raw_df = read_table(session, str(tmp_path), PITCHES)
    expected = keep_first(raw_df, PITCH_KEY, ["row_id"]).toArrow()
    assert expected.num_rows == 603
    assert_same_rows(cleaning.deduplicate_pitches(raw_df), expected)


def test_deduplication_preserves_feed_without_duplicates(session, feed):
    raw_df = read_table(session, f"{feed}/first.parquet", PITCHES)
    assert_same_rows(cleaning.deduplicate_pitches(raw_df), raw_df.toArrow())


def test_feature_csv_export_avoids_full_shuffle(session, feed, expectancy, tmp_path):
    def job() -> int:
        features_df = decisions.build_features_from_raw(
            read_table(session, feed, PITCHES), expectancy
        )
        return write_table(features_df, str(tmp_path), "features", "csv").n_rows

    assert _measure_shuffle_bytes(session, job) < MAX_SHUFFLE_BYTES


def test_run_expectancy_join_does_not_shuffle_full_rows(
    session, feed, expectancy, tmp_path
):
    def job() -> int:
        features_df = decisions.build_features_from_raw(
            read_table(session, feed, PITCHES).drop("delta_run_exp"), expectancy
        )
        return write_table(features_df, str(tmp_path), "features").n_rows

    assert _measure_shuffle_bytes(session, job) < MAX_SHUFFLE_BYTES


def test_keeping_delta_re_does_not_change_other_features(session, feed, expectancy):
    raw_df = read_table(session, feed, PITCHES).drop("delta_run_exp")
    with_delta_re = decisions.build_features_from_raw(
        raw_df, expectancy, keep=["delta_re"]
    ).toArrow()
    assert (
        with_delta_re["delta_re"].null_count == 0
        and min(with_delta_re["decision_delta"].to_pylist()) < 0
    )
    assert_same_rows(
        decisions.build_features_from_raw(raw_df, expectancy),
        with_delta_re.drop_columns("delta_re"),
    )


def test_rating_shuffles_only_duplicate_pitches(session, feed):
    raw_df = read_table(session, feed, PITCHES)
    assert (
        _measure_shuffle_bytes(
            session, lambda: decisions.get_rated_pitches(raw_df).count()
        )
        < MAX_SHUFFLE_BYTES
    )


def test_create_store_shuffles_only_duplicate_pitches(session, feed, tmp_path):
    def job() -> int:
        corrections.create_store(session, feed, str(tmp_path))
        return corrections.pitch_table(session, str(tmp_path)).read().count()

    assert _measure_shuffle_bytes(session, job) < MAX_SHUFFLE_BYTES


def test_deduplication_does_not_shuffle_unique_pitches(session, feed):
    raw_df = read_table(session, feed, PITCHES)
    assert (
        _measure_shuffle_bytes(
            session, lambda: cleaning.deduplicate_pitches(raw_df).toArrow().num_rows
        )
        < MAX_SHUFFLE_BYTES
    )
