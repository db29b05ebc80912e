from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from platewise import files, workspace
from platewise.operators.sizing import create_small_dataframe, spread
from platewise.schema import PITCHES, RUN_EXPECTANCY, Table
from platewise.sources import tables, versioned
from platewise.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.rows import frame, collect_as_dict, pitch, records

SMALL_COLUMNS = {
    "row_id": "bigint",
    "runner": "bigint",
    "speed": "double",
    "note": "string",
}
SMALL_TABLE = Table("small", SMALL_COLUMNS, optional=("row_id",), prose=("note",))
TABLE_WITHOUT_FREE_TEXT = Table("small", SMALL_COLUMNS, optional=("row_id",))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # The play descriptions are synthetic test data.
    texts = [
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "NA",
        "#ñ",
        "x" * 20_000,
    ]
    df = frame(
        spark,
        (
            pitch(n, play_text=text, description="foul ")
            for n, text in enumerate([*texts, None])
        ),
    )
    written = tables.write_table(df, str(tmp_path), "raw", "csv")
    assert written.n_rows == len(texts) + 1
    assert_same_rows(tables.read_table(spark, written.path, PITCHES), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_matches_columns_by_name_and_preserves_unknown_columns(
    spark, tmp_path, line_end
):
    lines = [
        "speed,extra,note,runner",
        "91.5,007,a,9007199254740993.0",
        "NA,,NA,",
        "NaN,x,,12.5",
        "",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    assert records(
        tables.read_table(spark, tmp_path / "in.csv", SMALL_TABLE), "row_id"
    ) == [
        {
            "row_id": 1,
            "speed": 91.5,
            "extra": "007",
            "note": "a",
            "runner": 9007199254740993,
        },
        {"row_id": 2, "speed": None, "extra": None, "note": "NA", "runner": None},
        {"row_id": 3, "speed": None, "extra": "x", "note": None, "runner": None},
    ]


def test_crlf_csv_supports_multiline_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'note,speed,runner\r\n"two\nlines",1,2\r\nplain,3,4\r\n'
    )
    df = tables.read_table(spark, tmp_path / "in.csv", SMALL_TABLE)
    assert collect_as_dict(df, "runner", "note") == {2: "two\nlines", 4: "plain"}


def test_row_ids_follow_file_order_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    for name, runners in (("a", range(1, 41)), ("b", range(41, 401))):
        (tmp_path / f"{name}.csv").write_text(
            "runner,speed,note\n" + "".join(f"{n},1,x\n" for n in runners)
        )
    df = tables.read_table(spark, tmp_path, TABLE_WITHOUT_FREE_TEXT)
    assert collect_as_dict(df, "row_id", "runner") == {n: n for n in range(1, 401)}


def test_null_markers_are_parsed_as_null_outside_free_text_columns(spark, tmp_path):
    markers = ["NA", "NaN", "null", "", '""', " NA", "na"]
    (tmp_path / "in.csv").write_text(
        "runner,speed,note,extra\n"
        + "".join(f"1,2,{marker},{marker}\n" for marker in markers)
    )
    rows = records(
        tables.read_table(spark, tmp_path, TABLE_WITHOUT_FREE_TEXT), "row_id"
    )
    assert (
        [row["note"] for row in rows]
        == [row["extra"] for row in rows]
        == [None] * 5 + [" NA", "na"]
    )


@pytest.mark.parametrize("layout", [SMALL_TABLE, TABLE_WITHOUT_FREE_TEXT])
@pytest.mark.parametrize("broken", ["9,1", "9,1,2,x,surplus"])
def test_malformed_csv_row_fails_despite_column_pruning(
    spark, tmp_path, layout, broken
):
    (tmp_path / "in.csv").write_text(f"row_id,runner,speed,note\n1,1,2,x\n{broken}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        tables.read_table(spark, tmp_path, layout).select("runner").collect()


def test_csv_files_are_splittable_unless_multiline(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CSV_FILE_ROWS", 100)
    df = create_small_dataframe(
        spark, ((n, n, 1.0, "x") for n in range(250)), SMALL_COLUMNS
    ).coalesce(1)
    path = tables.write_table(df, str(tmp_path), "out", "csv").path
    configure("spark.sql.files.maxPartitionBytes", "300")
    partition_counts = []
    for multi_line in ("true", "false"):
        configure(tables.MULTI_LINE_SETTING, multi_line)
        partition_counts.append(
            tables.read_table(spark, path, TABLE_WITHOUT_FREE_TEXT)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    assert partition_counts[0] == 3 < partition_counts[1]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("runner,speed,note\n1,2,x\n")
    (tmp_path / "b.csv").write_text("speed,runner,note\n2,1,x\n")
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_table(spark, tmp_path, SMALL_TABLE).collect()


def test_base_states_keep_their_leading_zeros(spark, tmp_path):
    (tmp_path / "states.csv").write_text("base_state,outs,run_exp\n001,2,0.25\n")
    df = tables.read_table(spark, tmp_path / "states.csv", RUN_EXPECTANCY)
    assert records(df) == [{"base_state": "001", "outs": 2, "run_exp": 0.25}]


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("runner\n1\n")
    with pytest.raises(tables.MissingColumnsError, match="speed, note"):
        tables.read_table(spark, tmp_path / "in.csv", SMALL_TABLE)


@pytest.mark.parametrize("file_format", tables.FILE_FORMATS)
def test_write_overwrites_table_and_preserves_sibling_files(
    spark, tmp_path, file_format
):
    (tmp_path / "notes.txt").write_text("keep")
    tables.write_table(
        frame(spark, [pitch(1), pitch(2)]), str(tmp_path), "out", file_format
    )
    written = tables.write_table(frame(spark, []), str(tmp_path), "out", file_format)
    assert written.n_rows == written.read(spark).count() == 0
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_rejects_overwriting_its_own_input(spark, tmp_path):
    folder = str(tmp_path / "año 2023")
    written = tables.write_table(frame(spark, [pitch(1)]), folder, "clean_old")
    tables.write_table(spread(written.read(spark)), folder, "clean")
    with pytest.raises(ValueError, match="own input"):
        tables.write_table(written.read(spark), folder, "clean_old")
    assert written.read(spark).count() == 1


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    folder = workspace.scratch_folder(spark, "work")
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in folder
    assert folder != workspace.scratch_folder(spark, "work")


def test_staging_folder_is_deleted_on_exit_and_scratch_folder_is_kept(spark):
    scratch_path = workspace.scratch_folder(spark, "work")
    with workspace.staging_folder(spark, "work") as staging_path:
        files.write_text(spark, files.join_path(staging_path, "note"), "x")
    assert (files.exists(spark, staging_path), files.exists(spark, scratch_path)) == (
        False,
        True,
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(session)


def test_create_marker_fails_if_marker_exists(spark, tmp_path):
    files.create_marker(spark, str(tmp_path / "done"), "ñ")
    with pytest.raises(FileExistsError):
        files.create_marker(spark, str(tmp_path / "done"), "other")
    assert files.read_text(spark, str(tmp_path / "done")) == "ñ"


class TestVersionedTable:
    @staticmethod
    def rows(spark, **values):
        return create_small_dataframe(
            spark, values.items(), {"key": "string", "value": "int"}
        )

    def test_reads_latest_values_and_supports_time_travel(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(self.rows(spark, a=0, b=0), 0)
        table.upsert(self.rows(spark, b=1, c=1), 1)
        table.append(self.rows(spark, d=2), 2)
        table.upsert(self.rows(spark, c=10), 10)
        assert collect_as_dict(table.read(), "key", "value") == {
            "a": 0,
            "b": 1,
            "c": 10,
            "d": 2,
        }
        assert collect_as_dict(table.read(as_of=1), "key", "value") == {
            "a": 0,
            "b": 1,
            "c": 1,
        }
        filtered_df = table.read(only=lambda df: df.filter(col("key").isin("a", "c")))
        assert collect_as_dict(filtered_df, "key", "value") == {"a": 0, "c": 10}

    def test_rewriting_committed_version_is_noop(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.upsert(self.rows(spark, a=0), 0)
        table.upsert(self.rows(spark, a=9), 0)
        assert collect_as_dict(table.read(), "key", "value") == {"a": 0}

    def test_uncommitted_version_is_ignored_and_can_be_retried(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(self.rows(spark, a=0), 0)
        self.rows(spark, a=9, stray=9).write.parquet(
            str(tmp_path / "upsert" / "table_version=1")
        )
        assert collect_as_dict(table.read(), "key", "value") == {"a": 0}
        table.upsert(self.rows(spark, a=1), 1)
        assert collect_as_dict(table.read(), "key", "value") == {"a": 1}

    def test_snapshots_limit_files_scanned(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
        for version, key in enumerate("abca"):
            table.upsert(self.rows(spark, **{key: version}), version)
        assert collect_as_dict(table.read(), "key", "value") == {"a": 3, "b": 1, "c": 2}
        assert {Path(uri).parent.name for uri in table.read().inputFiles()} == {
            "table_version=2",
            "table_version=3",
        }
        assert collect_as_dict(table.changes(2), "key", "value") == {"c": 2}

    def test_repeated_upserts_reuse_unchanged_files_and_keep_storage_bounded(
        self, spark, tmp_path
    ):
        folder = tmp_path / "año 1"
        table = VersionedTable(
            spark, str(folder), ["key"], snapshot_every=4, retained_snapshots=2
        )
        table.replace(
            self.rows(spark, a=0, b=0, y=0, z=0).repartitionByRange(2, "key"), 0
        )
        unchanged_file, rewritten_file = sorted(folder.glob("snapshot/*/*.parquet"))
        for version in range(1, 35):
            table.upsert(self.rows(spark, **{"xz"[version % 2]: version}), version)
            assert (
                len(list(folder.rglob("*.parquet"))) <= 11
                and len(table.versions()) <= 8
            )
        assert collect_as_dict(table.read(), "key", "value") == {
            "a": 0,
            "b": 0,
            "x": 34,
            "y": 0,
            "z": 33,
        }
        assert collect_as_dict(table.read(as_of=31), "key", "value") == {
            "a": 0,
            "b": 0,
            "x": 30,
            "y": 0,
            "z": 31,
        }
        assert unchanged_file.exists() and not rewritten_file.exists()

    def test_retention_preserves_versions_committed_by_earlier_process(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), ["key"], retained_snapshots=1)
        table.replace(self.rows(spark, a=0), 0)
        versioned._process_commits.clear()
        for version in (1, 2):
            table.replace(self.rows(spark, a=version), version)
        assert table.versions() == [0, 2]
        with pytest.raises(FileNotFoundError):
            table.read(as_of=1)

    def test_empty_partitioned_version_preserves_columns(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"], partition_by=["value"])
        table.append(self.rows(spark, a=1).filter(lit(False)), 0)
        assert table.read().columns == ["key", "value"]
        assert table.read().isEmpty()
