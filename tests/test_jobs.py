"""Tests for job outputs and recovery from interrupted runs."""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from platewise import cli, files
from platewise.jobs import corrections, loading
from platewise.plans import revisions
from platewise.plans.players import UnknownBatterError
from platewise.queries import batters, feed, values
from platewise.schema import FEATURES, PITCHES, PLAYERS, REVISIONS, RUN_EXPECTANCY
from platewise.sources.tables import (
    MissingColumnsError,
    load,
    read_table,
    table_path,
    write_table,
)
from tests.rows import frame, collect_as_dict, pitch, records, revision, write


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopped_at(marker: str) -> Iterator[None]:
    """Interrupt the enclosed job just before it creates a marker whose path ends with ``marker``, and expect the error."""
    create_marker = files.create_marker

    def create_marker_or_fail(spark, path, text=""):
        if path.endswith(marker):
            raise SimulatedInterruption
        create_marker(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "create_marker", create_marker_or_fail)
        yield


def read_report(path: Path) -> list[dict]:
    return list(csv.DictReader(path.read_text(encoding="utf-8").splitlines()))


def test_interrupted_backfill_resumes_at_first_uncommitted_batch(spark, tmp_path):
    q2_end = datetime(2023, 6, 30, 23, 59)
    q3_start = datetime(2023, 7, 1)
    next_q1_start = datetime(2024, 1, 1)
    rows = [
        pitch(5, at_bat_number=1, received_at=q2_end),
        pitch(1, at_bat_number=1, received_at=q3_start),
        pitch(2, received_at=q3_start),
        pitch(3, received_at=next_q1_start, game_date=date(2024, 1, 1)),
    ]
    feed_path = write(tmp_path, rows)
    table_dir = tmp_path / "table"
    with stopped_at("20233.append"):
        loading.backfill(spark, feed_path, str(table_dir), feed_is_complete=True)
    first_batch_files = set(table_dir.glob("append/*=20232/season=2023/*.parquet"))

    assert loading.backfill(
        spark, feed_path, str(table_dir), through=20234
    ).versions() == [0, 20232, 20233]
    for _ in range(2):
        table = loading.backfill(
            spark, feed_path, str(table_dir), feed_is_complete=True
        )
        assert collect_as_dict(table.read(), "row_id", "instalment") == {
            5: 20232,
            2: 20233,
            3: 20241,
        }
    assert first_batch_files and all(path.exists() for path in first_batch_files)


def test_backfill_skips_quarter_until_it_is_closed(spark, tmp_path):
    rows = [pitch(n, received_at=datetime(2023, 7, n)) for n in (1, 2)]
    table_dir = str(tmp_path / "table")
    with pytest.raises(ValueError, match="last closed quarter"):
        loading.backfill(spark, write(tmp_path, rows[:1]), table_dir)
    assert (
        loading.backfill(spark, write(tmp_path, rows[:1]), table_dir, through=20232)
        .read()
        .count()
        == 0
    )
    assert (
        loading.backfill(spark, write(tmp_path, rows), table_dir, through=20233)
        .read()
        .count()
        == 2
    )


def test_late_arriving_pitch_is_deduplicated_against_its_own_game_only(
    spark, tmp_path, monkeypatch
):
    q2_time = datetime(2023, 6, 1)
    q3_time = datetime(2023, 7, 1)
    rows = [pitch(game, game_pk=game, received_at=q2_time) for game in range(1, 30)]
    rows += [
        pitch(30, game_pk=1, at_bat_number=1, received_at=q3_time),
        pitch(31, game_pk=1, received_at=q3_time),
    ]
    rows += [
        pitch(32, game_pk=40, received_at=q3_time),
        pitch(33, game_pk=None, received_at=q3_time),
    ]
    dataframe_cls = type(spark.range(0))
    right_side_counts = []
    original_join = dataframe_cls.join

    def counting_join(left, right, on, how):
        if how == "left_anti":
            right_side_counts.append(right.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", counting_join)
    table = loading.backfill(
        spark, write(tmp_path, rows), str(tmp_path / "table"), feed_is_complete=True
    )
    expected = dict.fromkeys(range(1, 30), 20232) | dict.fromkeys([31, 32, 33], 20233)
    assert collect_as_dict(table.read(), "row_id", "instalment") == expected
    assert right_side_counts == [0, 1]


def test_load_seasons_handles_files_with_different_schemas(spark, tmp_path):
    pitches_2022 = pd.DataFrame(
        [
            pitch(n, game_date=date(2022, 6, n), pitch_type=None, season=None)
            for n in (1, 2)
        ]
    )
    pitches_2022.drop(columns=["row_id", "delta_run_exp"]).to_csv(
        tmp_path / "2022.csv", index=False, na_rep="NA"
    )
    pitches_2023 = pd.DataFrame(
        [pitch(3, delta_run_exp=0.5, season=2023, spin_axis="010")]
    ).drop(columns="row_id")
    pitches_2023[pitches_2023.columns[::-1]].to_csv(tmp_path / "2023.csv", index=False)

    raw_table = loading.load_seasons(
        spark, [tmp_path / "2022.csv", tmp_path / "2023.csv"], str(tmp_path / "out")
    )
    assert collect_as_dict(
        raw_table.read(spark),
        "row_id",
        "season",
        "pitch_type",
        "delta_run_exp",
        "spin_axis",
    ) == {
        1: (2022, None, None, None),
        2: (2022, None, None, None),
        3: (2023, "FF", 0.5, "010"),
    }


def test_resolve_batter_raises_on_unknown_name(spark, awkward_dir):
    with pytest.raises(UnknownBatterError):
        batters.resolve_batter(spark, awkward_dir, "never batted")


class TestCorrections:
    @pytest.fixture
    def store(self, spark, tmp_path) -> str:
        rows = [
            pitch(1, delta_run_exp=0.1),
            pitch(2, delta_run_exp=1e9),
            pitch(3, release_speed=0.0),
        ]
        corrections.create_store(spark, write(tmp_path, rows), str(tmp_path / "store"))
        return str(tmp_path / "store")

    @staticmethod
    def merge(spark, store: str, *rows: dict) -> dict:
        path = write(
            Path(store).parent,
            rows,
            REVISIONS,
            name=f"revisions{rows[0]['revision_id']}",
        )
        return collect_as_dict(
            corrections.merge_revisions(spark, path, store),
            "at_bat_number",
            "origin",
            "revision_id",
        )

    def test_merge_ignores_duplicate_and_stale_revisions(self, spark, store):
        batch = [
            revision(11, 1, day=5),
            revision(10, 1, day=5, kind="delete"),
            revision(12, 2, day=5, kind="delete"),
        ]
        batch.append(revision(13, 9, day=5))
        expected = {1: ("updated", 11), 3: ("feed", None), 9: ("inserted", 13)}
        assert self.merge(spark, store, *batch) == expected
        assert self.merge(spark, store, *batch) == expected
        assert self.merge(spark, store, revision(99, 2, day=4)) == expected
        assert corrections.pitch_table(spark, store).versions() == [0, 1]

        after_upsert = self.merge(
            spark, store, revision(20, 2, day=6), revision(21, 9, day=6)
        )
        assert after_upsert == expected | {2: ("updated", 20), 9: ("inserted", 21)}

    @pytest.mark.parametrize(
        "broadcast_limit",
        ["1000", "40", "0"],
        ids=["keys fit", "games fit", "nothing fits"],
    )
    def test_changed_key_filter_matches_rows_at_any_broadcast_limit(
        self, spark, configure, broadcast_limit
    ):
        configure("spark.platewise.broadcastLimitBytes", broadcast_limit)
        stored_df = frame(
            spark, (pitch(row_id, game_pk=row_id // 2) for row_id in range(10))
        )
        changed_df = stored_df.transform(
            revisions.build_changed_key_filter(
                frame(spark, [pitch(2, game_pk=1), pitch(7, game_pk=3)])
            )
        )
        assert collect_as_dict(changed_df, "row_id", "game_pk") == {2: 1, 7: 3}

    def test_interrupted_merge_leaves_table_unchanged(self, spark, store):
        with stopped_at("1.upsert"):
            self.merge(spark, store, revision(1, 1, day=1, kind="delete"))
        assert revisions.live(corrections.pitch_table(spark, store).read()).count() == 3
        assert set(self.merge(spark, store, revision(1, 1, day=1, kind="delete"))) == {
            2,
            3,
        }

    def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
        self, spark, store
    ):
        corrections.refresh_bucket_totals(spark, store)
        self.merge(
            spark, store, revision(1, 2, day=1, plate_x=2.0), revision(2, 3, day=1)
        )
        self.merge(spark, store, revision(3, 2, day=2, kind="delete"))
        rebuilt = records(
            revisions.bucket_totals(corrections.pitch_table(spark, store).read())
        )
        for _ in range(2):
            assert (
                records(corrections.refresh_bucket_totals(spark, store).read())
                == rebuilt
            )
        assert [(row["n_rows"], float(row["sum_take"])) for row in rebuilt] == [
            (2, 0.1)
        ]


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    feed_path = table_path(awkward_dir, PITCHES)
    features_path = table_path(awkward_dir, FEATURES)
    cli.main(
        [
            "load-seasons",
            "--feed-path",
            feed_path,
            "--out-dir",
            out_dir,
            "--range",
            "2023-01-01",
            "2023-12-31",
        ]
    )
    cli.main(
        [
            "fit",
            "--features-path",
            features_path,
            "--model-dir",
            out_dir,
            "--n-trees",
            "2",
            "--learning-rate",
            "0.5",
        ]
    )
    assert {
        row["season"] for row in records(read_table(spark, tmp_path / "raw", PITCHES))
    } == {2023}
    assert set(pd.read_parquet(tmp_path / "readable_nodes")["tree"]) == {0, 1}
