"""Distributed bootstrap of group means that never needs a whole group in one task.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets an independent Poisson(1) weight in
each resample, so partial sums can be added across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, try_divide, xxhash64

# Each draw uses 16 random bits, so a 64-bit hash yields four draws.
_DRAW_VALUES = 2**16
_DRAWS_PER_HASH = 4


def resampled_means(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_col: str,
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``mean`` of the non-null ``value_col`` per integer group key and ``resample``.

    Draws are hashed from the row id, so task retries and reruns are deterministic. Each batch is pre-aggregated as
    a matrix, because exploding rows into resamples would cost hundreds of hash-table updates per row.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    weight_by_draw = np.searchsorted(
        poisson_cdf, (np.arange(_DRAW_VALUES) + 0.5) / _DRAW_VALUES
    ).astype(np.uint8)
    salts = np.random.default_rng(seed).integers(
        2**64, size=math.ceil(n_resamples / _DRAWS_PER_HASH), dtype=np.uint64
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, values, row_hashes = (column.to_numpy() for column in batch.columns)
            # The SplitMix64 finalizer derives an independent hash for each row and salt.
            bits = row_hashes.view(np.uint64)[:, None] + salts
            bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
            bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
            weights = weight_by_draw[
                (bits ^ (bits >> 31)).view(np.uint16)[:, :n_resamples]
            ]

            group_ids, offsets = np.unique(groups, return_index=True)
            group_terms = np.split(
                np.stack([values, np.ones(len(values))]), offsets[1:], axis=1
            )
            sums = [
                np.einsum("kr,rs->ks", *operands)
                for operands in zip(group_terms, np.split(weights, offsets[1:]))
            ]
            totals, sizes = zip(*sums)
            yield pa.record_batch(
                {
                    group_col: group_ids,
                    "totals": pa.array(totals),
                    "sizes": pa.array(sizes),
                }
            )

    hashed = df.select(
        col(group_col).cast("bigint"),
        value_col,
        xxhash64(lit(seed), id_col).alias("row_hash"),
    )
    # Range partitioning keeps a small group in one batch, yielding one set of sums, while still splitting hot keys.
    return (
        hashed.repartitionByRange(group_col, "row_hash")
        .sortWithinPartitions(group_col)
        .mapInArrow(
            aggregate_batches,
            f"{group_col} bigint, totals array<double>, sizes array<double>",
        )
        .select(group_col, "sizes", posexplode("totals").alias("resample", "total"))
        .groupBy(group_col, "resample")
        .agg(try_divide(F.sum("total"), F.sum(get("sizes", "resample"))).alias("mean"))
    )
