"""Tests for streaming tables with restarts, late-arriving rows and retried batches.

Their results on whole feeds are compared with SQL in ``test_sql_equivalence``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from platewise import files
from platewise.operators.sizing import create_small_dataframe
from platewise.plans.decisions import ActionValues, get_bucketed_pitches
from platewise.schema import FEATURES, PITCHES, REVISIONS, Table
from platewise.streaming import aggregates, pitches, runner
from tests.brute_force import BruteForceModel
from tests.leagues import random_model
from tests.rows import NAN, frame, collect_as_dict, pitch, records, revision, write


@dataclass
class StreamHarness:
    """Writes one input file at a time and restarts the streaming query for each."""

    spark: SparkSession
    root: Path
    table: Table
    maintain: Callable
    deliveries: int = 0

    @property
    def folder(self) -> str:
        return str(self.root / "live")

    def run(self) -> None:
        stream = runner.read_landing_stream(
            self.spark, self.root / "landing", self.table
        )
        self.maintain(stream, folder=self.folder).awaitTermination()

    def deliver(self, *rows: dict, crash: bool = False) -> None:
        """Write ``rows`` to the landing folder and run the stream.

        With ``crash``, the query fails right after its first write, so Spark retries the batch on restart.
        """
        self.deliveries += 1
        write(
            self.root / "landing", rows, self.table, name=f"delivery{self.deliveries}"
        )
        if crash:
            create_marker = files.create_marker

            def create_marker_then_fail(*args):
                create_marker(*args)
                raise RuntimeError("stopped")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(files, "create_marker", create_marker_then_fail)
                self.run()
        self.run()


def test_replay_emits_all_rows_in_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream = runner.replay(frame(spark, map(pitch, range(50))))
    runner.start(
        stream, str(tmp_path), lambda batch, _: batch_sizes.append(batch.count()), None
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == 50


def test_replay_table_reads_source_files_in_place(spark, tmp_path):
    paths = {write(tmp_path / "feed", [pitch(n)], name=f"day{n}") for n in range(6)}
    batches = []
    stream = runner.replay_table(
        spark, str(tmp_path / "feed"), PITCHES, ["row_id"]
    ).select("_metadata.file_path")
    runner.start(
        stream, str(tmp_path), lambda batch, _: batches.append(batch.collect()), None
    ).awaitTermination()
    assert len(batches) == 3
    assert {row[0].removeprefix("file:") for batch in batches for row in batch} == paths


def test_deduplication_keeps_lowest_valid_row_id_even_if_it_arrives_late(
    spark, tmp_path
):
    history_df = frame(
        spark,
        [pitch(1, release_extension=6.0), pitch(2, release_extension=7.0)],
        FEATURES,
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        PITCHES,
        partial(pitches.maintain_clean_pitches, history=history_df),
    )

    def read_current_pitches() -> dict:
        clean_df = pitches.read_clean_pitches(spark, harness.folder)
        return collect_as_dict(
            clean_df, "row_id", "release_extension", "extension_filled"
        )

    without_history = pitch(40, pitch_type="KN", release_extension=None)
    harness.deliver(
        pitch(10, release_extension=NAN), pitch(20), pitch(30), without_history
    )
    assert read_current_pitches() == {
        10: (6.5, True),
        20: (6.0, False),
        30: (6.0, False),
        40: (None, False),
    }

    invalid = pitch(1, at_bat_number=10, plate_x=9.0)
    untyped = pitch(3, at_bat_number=30, pitch_type=None)
    harness.deliver(
        invalid,
        pitch(2, at_bat_number=20),
        untyped,
        pitch(41, at_bat_number=40),
        crash=True,
    )
    assert read_current_pitches() == {
        10: (6.5, True),
        2: (6.0, False),
        40: (None, False),
    }


def test_superseded_duplicate_is_retracted_from_its_bucket(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PITCHES, pitches.maintain_bucket_values)
    harness.deliver(
        *(pitch(row_id, delta_run_exp=0.25) for row_id in range(100, 129)),
        pitch(200, pitch_type="SL"),
    )
    assert collect_as_dict(
        pitches.read_bucket_values(spark, harness.folder), "pitch_type", "ev_take"
    ) == {"FF": None, "SL": None}

    harness.deliver(pitch(1, at_bat_number=200, delta_run_exp=0.25), crash=True)
    buckets_df = pitches.read_bucket_values(spark, harness.folder)
    assert collect_as_dict(buckets_df, "pitch_type", "n_rows", "ev_take") == {
        "FF": (30, 0.25)
    }


def test_late_rows_update_or_delete_game_feedback(spark, tmp_path):
    history_df = frame(
        spark,
        [pitch(1, description="foul", delta_run_exp=0.5), pitch(2, delta_run_exp=0.25)],
    )
    values = ActionValues.estimate(get_bucketed_pitches(history_df), min_obs=1)
    harness = StreamHarness(
        spark,
        tmp_path,
        PITCHES,
        partial(pitches.maintain_game_feedback, values=values, year=2023),
    )

    def read_current_feedback() -> dict:
        feedback_df = pitches.read_game_feedback(spark, harness.folder)
        return collect_as_dict(
            feedback_df, "batter", "n_pitches", "runs_lost", "worst_at_bat"
        )

    harness.deliver(
        pitch(20),
        pitch(30, batter=2),
        pitch(40, batter=3, game_pk=2, description="foul"),
    )
    assert read_current_feedback() == {
        1: (1, 0.25, 20),
        2: (1, 0.25, 30),
        3: (1, 0.0, None),
    }

    harness.deliver(
        pitch(10, pitch_type="unseen"),
        pitch(3, at_bat_number=30, description="foul"),
        crash=True,
    )
    assert read_current_feedback() == {1: (3, 0.5, 10), 3: (1, 0.0, None)}


def test_late_pitch_is_inserted_into_half_inning_in_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PITCHES, pitches.maintain_half_innings)
    harness.deliver(
        pitch(1),
        pitch(3),
        pitch(4, outs_when_up=1, post_bat_score=2),
        pitch(9, inning=2),
    )
    assert (
        collect_as_dict(
            pitches.read_half_innings(spark, harness.folder), "inning", "state_path"
        )[1]
        == "000_0>000_1"
    )

    harness.deliver(pitch(2, on_1b=7), pitch(50, at_bat_number=1, on_3b=7), crash=True)
    summaries = collect_as_dict(
        pitches.read_half_innings(spark, harness.folder),
        "inning",
        "n_pitches",
        "runs",
        "state_path",
    )
    assert summaries == {1: (4, 2, "000_0>100_0>000_0>000_1"), 2: (1, 0, "000_0")}


def test_standings_update_when_league_baseline_changes(spark, tmp_path):
    model = random_model(seed=2, depths=[3], slots=(5,))
    names_df = create_small_dataframe(
        spark, [(1, "named")], {"batter": "bigint", "batter_name": "string"}
    )
    maintain = partial(
        aggregates.maintain_standings, model=model, names=names_df, min_pitches=2
    )
    harness = StreamHarness(spark, tmp_path, FEATURES, maintain)

    def read_current_standings() -> dict:
        standings_df = aggregates.read_standings(spark, harness.folder)
        return collect_as_dict(
            standings_df, "batter", "n_pitches", "advantage_per100", "place"
        )

    harness.deliver(pitch(1))
    assert read_current_standings() == {1: (1, 0.0, None)}

    harness.deliver(pitch(2), pitch(3, batter=2, balls=3), crash=True)
    gap = 100 * (
        BruteForceModel(model).predict(pitch(1))
        - BruteForceModel(model).predict(pitch(3, balls=3))
    )
    assert gap != 0
    assert read_current_standings() == {
        1: (2, pytest.approx(gap / 3), 1),
        2: (1, pytest.approx(-2 * gap / 3), None),
    }


def test_health_windows_include_late_rows_in_non_utc_time_zone(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    harness = StreamHarness(spark, tmp_path, PITCHES, aggregates.maintain_feed_health)
    harness.deliver(
        pitch(1, received_at=datetime(2023, 6, 2, 18)),
        pitch(2, received_at=datetime(2024, 6, 1)),
    )
    harness.deliver(
        pitch(
            3, received_at=datetime(2023, 6, 3), game_date=date(2023, 6, 1), plate_x=NAN
        ),
        crash=True,
    )

    windows = records(
        aggregates.read_feed_health(spark, harness.folder), "window_start"
    )
    assert len(windows) == 9
    assert [tuple(window.values()) for window in windows[:5]] == [
        (datetime(2023, 6, 2, 0), 1, 0, 0, 0, 1),
        *((datetime(2023, 6, 2, hour), 2, 1, 0, 1, 2) for hour in (6, 12, 18)),
        (datetime(2023, 6, 3, 0), 1, 1, 0, 1, 2),
    ]


def test_only_newer_revision_restores_deleted_pitch(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, REVISIONS, aggregates.maintain_latest_revisions
    )
    deletes = revision(1, 1, day=5, kind="delete"), revision(2, 2, day=5, kind="delete")
    harness.deliver(*deletes)
    harness.deliver(*deletes, revision(9, 1, day=4), revision(3, 2, day=5), crash=True)
    latest_df = aggregates.read_latest_revisions(spark, harness.folder)
    expected = {1: (1, True, 2), 2: (3, False, 2)}
    assert (
        collect_as_dict(
            latest_df, "at_bat_number", "revision_id", "deleted", "n_revisions"
        )
        == expected
    )


def test_streaming_standings_do_not_treat_tiny_differences_as_ties(spark, tmp_path):
    model = random_model(seed=2, depths=[3], slots=(5,))
    model.nodes["leaf_value"] *= 1e-12
    worse, better = sorted(
        (0, 3), key=lambda balls: BruteForceModel(model).predict(pitch(1, balls=balls))
    )
    names_df = create_small_dataframe(
        spark, [(1, "one"), (2, "two")], {"batter": "bigint", "batter_name": "string"}
    )
    maintain = partial(
        aggregates.maintain_standings, model=model, names=names_df, min_pitches=1
    )
    harness = StreamHarness(spark, tmp_path, FEATURES, maintain)
    harness.deliver(pitch(1, batter=1, balls=worse), pitch(2, batter=2, balls=better))
    assert collect_as_dict(
        aggregates.read_standings(spark, harness.folder), "batter", "place"
    ) == {2: 1, 1: 2}
