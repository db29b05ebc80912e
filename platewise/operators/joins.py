"""Skew-aware joins between a large fact table and a smaller lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from platewise.operators.sizing import broadcast_limit, measure_bytes, total_bytes
from platewise.workspace import materialize

HOT_KEY_SETTING = "spark.platewise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = str(1_000_000)

# Caps the broadcast list of hot keys. Only the most frequent keys are salted; the rest are joined unsalted.
MAX_HOT_KEYS = 100_000
_SAMPLES_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join. Uses a broadcast join if its measured size allows, and a salted join otherwise.

    The salted join uses a shuffle hash join if each task's lookup partition is within the broadcast limit. The large
    side, which may contain full text columns, is then streamed without sorting or spilling.
    """

    rows: DataFrame
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    @classmethod
    def computed(cls, frame: DataFrame) -> Lookup:
        """Create a lookup from an expensive DataFrame, checkpointing it and measuring its size in the same pass."""
        observation = Observation()
        materialized = materialize(
            frame.observe(observation, total_bytes(frame).alias("n_bytes"))
        )
        return cls(materialized, observation.get["n_bytes"])

    @classmethod
    def stored(cls, frame: DataFrame) -> Lookup:
        """Create a lookup from a DataFrame that is cheap to rescan."""
        return cls(frame, measure_bytes(frame))

    def attach(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to the lookup; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(broadcast(self.rows), join_keys, how)
        spark = facts.sparkSession
        partition_bytes = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        strategy = (
            "shuffle_hash" if partition_bytes <= broadcast_limit(spark) else "merge"
        )
        return salted_join(facts, self.rows, join_keys, how, strategy)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hint: str = "merge",
) -> DataFrame:
    """Run a shuffle join that salts hot keys across several tasks and replicates their lookup rows for each salt.

    Hot keys are detected by sampling, which affects only partitioning and never the result. The salt is
    derived from the input partition ID, so a retried task sends its rows to the same shuffle partitions.
    """
    rows_per_salt = get_hot_key_threshold(facts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_salt)
    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in join_keys)
    )
    hot_keys = materialize(
        facts.select(key_hash.alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(ceil(count("*") / fraction / rows_per_salt).cast("int").alias("_n_salts"))
        .filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )
    is_hot = key_hash == col("_hot_key")
    facts, lookup = (
        side.join(broadcast(hot_keys), is_hot, "left") for side in (facts, lookup)
    )
    n_salts = coalesce("_n_salts", lit(1))
    salted_facts = facts.withColumn("_salt", spark_partition_id() % n_salts).drop(
        *hot_keys.columns
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(*hot_keys.columns)
    return salted_facts.join(
        replicated_lookup.hint(hint), [*join_keys, "_salt"], how
    ).drop("_salt")
