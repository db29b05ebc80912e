"""Deduplication and top-N selection, per key or across a whole table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from platewise.operators.sizing import broadcast_limit, reads_large_files
from platewise.workspace import materialize

# The Bloom filter is stored as a table of 64-bit words. Each key sets a few bits within a single word.
_BITS_PER_KEY = 4
_BYTES_PER_WORD_ROW = 32


def top_n_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in the ``place`` column.

    Spark applies the limit on both sides of the shuffle, so a hot key shuffles at most ``n`` rows per input
    partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return frame.withColumn(place, row_number).filter(col(place) <= n)


def keep_first(
    frame: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(frame, key, order, 1, place="_copy").drop("_copy")


def drop_rare_copies(
    frame: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, avoiding a full shuffle for a stored table with mostly unique keys.

    Only the keys are counted, and duplicate keys go into a Bloom filter sized to the broadcast limit. Only matching
    rows are sorted and shuffled. False positives add work but do not affect the result. ``frame`` is scanned three
    times, which is not worthwhile for a small table, and must return the same rows on each scan.
    """
    n_words = broadcast_limit(frame.sparkSession) // _BYTES_PER_WORD_ROW
    if n_words < 1 or not reads_large_files(frame):
        return keep_first(frame, key, order)
    word_index, mask = _bloom_position(key, n_words)
    duplicate_keys = (
        frame.groupBy(*key).agg(count("*").alias("_n")).filter(col("_n") > 1)
    )
    bloom = materialize(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    probed = frame.join(broadcast(bloom), word_index == col("_word"), "left")
    maybe_duplicate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique_rows, candidates = (
        probed.filter(cond).drop(*bloom.columns)
        for cond in (~maybe_duplicate, maybe_duplicate)
    )
    return unique_rows.union(keep_first(candidates, key, order))


def _bloom_position(key: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bitmask, derived from disjoint bits of one hash."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, mask


def smallest_n_rows(frame: DataFrame, sort_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``sort_col``, sorted, when ``n`` is too large for a per-partition top-N.

    A histogram of that numeric column, with buckets doubling in width from its minimum, gives an upper bound.
    The bound is pushed down to the scan, so the remaining rows are neither read in full nor sent to the merge task.
    """
    min_value = frame.agg(F.min(sort_col)).first()[0]
    bucket = floor(log2(col(sort_col).cast("double") - lit(min_value) + 1)).alias(
        "ring"
    )
    histogram = frame.groupBy(bucket).agg(
        F.max(sort_col).alias("last"), count(sort_col).alias("n")
    )
    cumulative_counts = histogram.withColumn(
        "n", F.sum("n").over(Window.orderBy("ring"))
    )
    upper_bound = cumulative_counts.filter(col("n") >= n).agg(F.min("last")).first()[0]
    candidates = (
        frame if upper_bound is None else frame.filter(col(sort_col) <= upper_bound)
    )
    return candidates.orderBy(asc_nulls_last(sort_col)).limit(n)
