"""SparkSession builder with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and handles any skew remaining after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, and code generated for wide projections can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Without cleanup, long-running streams and iterative training accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late data, so use RocksDB to let their state grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("platewise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
