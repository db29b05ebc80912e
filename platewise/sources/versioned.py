"""Versioned Parquet tables with atomic, idempotent writes for incremental jobs.

Each write goes to its own directory and becomes visible only once its commit marker exists. Readers never see
an interrupted write, and retrying a committed write is a no-op. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from platewise import files
from platewise.operators.dedup import keep_first
from platewise.workspace import materialize

KeyFilter = Callable[[DataFrame], DataFrame]

_SNAPSHOT = "snapshot"
_UPSERT = "upsert"
_APPEND = "append"
_VERSION, _FILE = "table_version", "table_file"
_COMMIT_MARKER_DIR = "_finished"


class _Commit(NamedTuple):
    version: int
    kind: str

    @property
    def marker(self) -> str:
        return files.join_path(_COMMIT_MARKER_DIR, f"{self.version}.{self.kind}")

    @property
    def folder(self) -> str:
        return files.join_path(self.kind, f"{_VERSION}={self.version}")


# Commits created by this process and not yet deleted, keyed by table path.
_process_commits: dict[str, set[_Commit]] = defaultdict(set)


@dataclass(frozen=True)
class VersionedTable:
    """A keyed merge-on-read table whose update cost scales with the amount of changed data.

    Reads merge upserts into the latest snapshot. Every ``snapshot_every`` upserts, compaction creates a new
    snapshot, rewriting only the files that contain a changed key and inheriting the rest. Versions older than the
    last ``retained_snapshots`` snapshots are then expired, but only if this process wrote them.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    snapshot_every: int = 32
    retained_snapshots: int = 3

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({commit.version for commit in self._writes()})

    def read(
        self, as_of: int | None = None, only: KeyFilter = lambda rows: rows
    ) -> DataFrame:
        """Read the latest version of the table, or version ``as_of`` if given.

        ``only`` filters rows by key. It is applied before versions are merged, so excluded rows
        are not shuffled.
        """
        commits = self._in_effect(as_of)
        if not commits or as_of not in (None, commits[-1].version):
            raise FileNotFoundError(f"{self.path} has no such finished version")
        return self._reconcile(commits, only)

    def _reconcile(
        self, commits: Sequence[_Commit], only: KeyFilter = lambda rows: rows
    ) -> DataFrame:
        base_commits = [commit for commit in commits if commit.kind != _UPSERT]
        upsert_commits = [commit for commit in commits if commit.kind == _UPSERT]
        if not upsert_commits:
            return only(self._scan(base_commits)).drop(_VERSION)

        changes_df = only(self._scan(upsert_commits))
        merged_df = (
            keep_first(changes_df, self.key, [desc(_VERSION)])
            if len(upsert_commits) > 1
            else changes_df
        )
        if base_commits:
            merged_df = merged_df.unionByName(
                only(self._scan(base_commits)).join(
                    changes_df.select(*self.key), list(self.key), "left_anti"
                )
            )
        return merged_df.drop(_VERSION)

    def changes(self, version: int) -> DataFrame:
        """Return the input rows that were committed as ``version``."""
        commits = [commit for commit in self._writes() if commit.version == version]
        original_commit = min(commits, key=lambda commit: commit.kind == _SNAPSHOT)
        return self._scan([original_commit]).drop(_VERSION)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, _Commit(version, _SNAPSHOT))
        self._expire()

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._commit(rows, _Commit(version, _APPEND))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self._commit(rows, _Commit(version, _UPSERT))
        if (
            sum(commit.kind == _UPSERT for commit in self._in_effect(version))
            >= self.snapshot_every
        ):
            self._compact(version)
            self._expire()

    def _compact(self, version: int) -> None:
        snapshot, *later_commits = commits = self._in_effect(version)
        if snapshot.kind != _SNAPSHOT:
            self._commit(
                self._reconcile(commits).sort(*self.key), _Commit(version, _SNAPSHOT)
            )
            return
        changes_df = materialize(self._reconcile(later_commits))
        snapshot_df = self._scan([snapshot])
        with_file_df = snapshot_df.withColumn(_FILE, col("_metadata.file_name"))
        key_field = changes_df.schema[self.key[0]]
        key_bounds = changes_df.agg(
            F.min(key_field.name).cast("string"), F.max(key_field.name).cast("string")
        ).first()
        in_range_df = with_file_df.filter(
            col(key_field.name).between(
                *(lit(bound).cast(key_field.dataType) for bound in key_bounds)
            )
        )
        # Safe to collect: at most one row per file already listed by the scan.
        stale_files = {
            row[0]
            for row in in_range_df.join(changes_df, list(self.key), "left_semi")
            .select(_FILE)
            .distinct()
            .collect()
        }
        unchanged_df = with_file_df.filter(col(_FILE).isin(stale_files)).join(
            changes_df, list(self.key), "left_anti"
        )
        paths = (
            unquote(uri[uri.rindex(f"{_SNAPSHOT}/{_VERSION}=") :])
            for uri in snapshot_df.inputFiles()
        )
        inherited_files = [
            path for path in paths if path.rpartition("/")[2] not in stale_files
        ]
        compacted_df = changes_df.unionByName(unchanged_df.drop(_FILE, _VERSION)).sort(
            *self.key
        )
        self._commit(compacted_df, _Commit(version, _SNAPSHOT), inherited_files)

    def _expire(self) -> None:
        retained = [commit for commit in self._writes() if commit.kind == _SNAPSHOT][
            -self.retained_snapshots :
        ]
        if len(retained) < self.retained_snapshots:
            return
        # Keep every file that a retained snapshot inherits, along with its partition directory if it has one.
        referenced_paths = {
            "/".join(path.split("/")[:3])
            for commit in retained
            for path in self._details(commit)["inherited"]
        }
        for commit in sorted(
            commit
            for commit in _process_commits[self.path]
            if commit.version < retained[0].version
        ):
            names = files.list_names(
                self.spark, files.join_path(self.path, commit.folder)
            )
            entries = {files.join_path(commit.folder, name) for name in names}
            for expired_path in (
                commit.marker,
                *(
                    entries - referenced_paths
                    if entries & referenced_paths
                    else [commit.folder]
                ),
            ):
                files.delete_if_exists(
                    self.spark, files.join_path(self.path, expired_path)
                )
            if not entries & referenced_paths:
                _process_commits[self.path].remove(commit)

    def _writes(self) -> list[_Commit]:
        names = files.list_names(
            self.spark, files.join_path(self.path, _COMMIT_MARKER_DIR)
        )
        markers = (name.split(".") for name in names if not name.startswith("."))
        return sorted(_Commit(int(version), kind) for version, kind in markers)

    def _in_effect(self, as_of: int | None) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits, up to version ``as_of``."""
        commits = [
            commit
            for commit in self._writes()
            if as_of is None or commit.version <= as_of
        ]
        snapshots = [commit for commit in commits if commit.kind == _SNAPSHOT]
        if not snapshots:
            return commits
        return [
            snapshots[-1],
            *(commit for commit in commits if commit.version > snapshots[-1].version),
        ]

    def _details(self, commit: _Commit) -> dict:
        """Read a commit's metadata: its schema and the files ``inherited`` from earlier snapshots."""
        return {
            "inherited": [],
            **json.loads(
                files.read_text(self.spark, files.join_path(self.path, commit.marker))
            ),
        }

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows of the given commits, including a version column."""
        scans = []
        for kind in sorted({commit.kind for commit in commits}):
            commits_of_kind = [commit for commit in commits if commit.kind == kind]
            metadata = self._details(commits_of_kind[-1])
            schema = StructType.fromJson(metadata).add(_VERSION, "long")
            reader = self.spark.read.schema(schema).option(
                "basePath", files.join_path(self.path, kind)
            )
            paths = [
                *(commit.folder for commit in commits_of_kind),
                *metadata["inherited"],
            ]
            scans.append(
                reader.parquet(
                    *(files.join_path(self.path, path) for path in paths)
                ).select(*schema.names)
            )
        return reduce(lambda acc, df: acc.unionByName(df), scans)

    def _commit(
        self, rows: DataFrame, commit: _Commit, inherited_files: Sequence[str] = ()
    ) -> None:
        marker_path = files.join_path(self.path, commit.marker)
        if files.exists(self.spark, marker_path):
            return
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by).parquet(
            files.join_path(self.path, commit.folder)
        )
        files.create_marker(
            self.spark,
            marker_path,
            json.dumps({**rows.schema.jsonValue(), "inherited": inherited_files}),
        )
        _process_commits[self.path].add(commit)
