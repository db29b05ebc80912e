"""Tiled self-joins within buckets, so that no task has to hold an entire skewed bucket.

A bucket with more than ``tile_rows`` rows is split into parts. Every pair of parts, including each part with itself,
forms a tile. Each pair of rows is compared in exactly one tile: the one where their ``side`` values sum to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from platewise.operators.joins import Lookup

_SAMPLES_PER_PART = 100


def partition_into_tiles(
    df: DataFrame, bucket_keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Add ``tile`` and ``side`` to rows with an ``id``, then repartition by bucket and tile and sort each tile by side.

    Skewed buckets are detected by sampling, which only affects where a pair is compared, never whether it is.
    """
    fraction = min(1.0, _SAMPLES_PER_PART / tile_rows)
    sample = df.sample(fraction, seed=0)
    part_counts = sample.groupBy(*bucket_keys).agg(
        ceil(count("*") / fraction / tile_rows).alias("n_parts")
    )
    with_part_counts = Lookup.computed(part_counts.filter(col("n_parts") > 1)).attach(
        df, bucket_keys, "left"
    )
    n_parts = coalesce("n_parts", lit(1))
    own_part = col("own_part")
    other_part = col("other_part")
    return (
        with_part_counts.withColumn("own_part", pmod(xxhash64("id"), n_parts))
        .withColumn("other_part", explode(sequence(lit(0), n_parts - 1)))
        .select(
            *df.columns,
            (
                least(own_part, other_part) * n_parts + greatest(own_part, other_part)
            ).alias("tile"),
            signum(own_part - other_part).cast("tinyint").alias("side"),
        )
        .repartition(*bucket_keys, "tile")
        .sortWithinPartitions(*bucket_keys, "tile", "side")
    )


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch], bucket_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a task's rows on tile boundaries, yielding each batch with its tile offsets."""
    pending_tile = None
    for batch in filter(len, batches):
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        keys = [rows[name].to_numpy() for name in (*bucket_keys, "tile")]
        starts = np.flatnonzero(
            np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
        )
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending_tile = rows[starts[-1] :]
    if pending_tile is not None:
        yield pending_tile, np.array([0, len(pending_tile)])
