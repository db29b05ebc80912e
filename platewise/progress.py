"""Track the completed stages of a restartable job with marker files in its output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from platewise import files

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track completed stages for one output folder; ``arguments`` must match so no other run's stages are reused."""

    def __init__(
        self, spark: SparkSession, out_dir: str, arguments: Mapping[str, Any]
    ) -> None:
        self._spark = spark
        self._folder = files.join_path(out_dir, "_progress")
        arguments_path = files.join_path(self._folder, "arguments.json")
        if not files.exists(spark, arguments_path):
            files.create_marker(spark, arguments_path, json.dumps(arguments))
        elif files.read_text(spark, arguments_path) != json.dumps(arguments):
            raise ValueError(
                f"{out_dir} holds a run with other arguments; choose another folder"
            )

    def is_finished(self, stage: str) -> bool:
        """Return whether an earlier run finished the stage."""
        if finished := files.exists(self._spark, files.join_path(self._folder, stage)):
            log.info("Reusing the finished %s stage", stage)
        return finished

    def finish(self, stage: str, **metadata: Any) -> None:
        """Mark a stage as finished and save ``metadata`` for later runs. Call only after all its output is written."""
        files.create_marker(
            self._spark, files.join_path(self._folder, stage), json.dumps(metadata)
        )

    def facts(self, stage: str) -> dict[str, Any]:
        """Return the metadata saved when the stage finished."""
        return json.loads(
            files.read_text(self._spark, files.join_path(self._folder, stage))
        )
