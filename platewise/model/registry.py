"""Model registry that stores numbered versions and tracks the active one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platewise import files
from platewise.model.ensemble import TreeModel
from platewise.sources.tables import write_table


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only store of immutable model versions. Activating a version creates a single marker file.

    If a run is interrupted at any point, the previously active version therefore stays active and intact.
    """

    spark: SparkSession
    folder: str

    def add(self, model: TreeModel, scores: DataFrame | None = None) -> int:
        """Save a model and its optional evaluation scores as a new, inactive version, and return its number."""
        version = self._highest("versions") + 1
        model.save(self.spark, self.version_folder(version))
        if scores is not None:
            write_table(scores, self.version_folder(version), "scores")
        return version

    def activate(self, version: int) -> None:
        """Activate a version after checking that it loads. To roll back, activate an older version."""
        TreeModel.load(self.spark, self.version_folder(version))
        files.create_marker(
            self.spark,
            self._entry("activations", self._highest("activations") + 1),
            str(version),
        )

    def active_version(self) -> int | None:
        """Return the most recently activated version, or None if none has been activated."""
        latest = self._highest("activations")
        return (
            int(files.read_text(self.spark, self._entry("activations", latest)))
            if latest
            else None
        )

    def active_model(self) -> TreeModel:
        version = self.active_version()
        if version is None:
            raise FileNotFoundError(f"{self.folder} has no active model")
        return TreeModel.load(self.spark, self.version_folder(version))

    def version_folder(self, version: int) -> str:
        return self._entry("versions", version)

    def _entry(self, subfolder: str, number: int) -> str:
        return files.join_path(self.folder, subfolder, f"{number:06d}")

    def _highest(self, subfolder: str) -> int:
        names = files.list_names(self.spark, files.join_path(self.folder, subfolder))
        return max((int(name) for name in names if name.isdigit()), default=0)
