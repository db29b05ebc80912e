"""Skew-tolerant window operations over groups of any size.

A window partitioned by a key sorts each key's rows in one task, and an unpartitioned window sorts the
whole table in one. These operators split the ordered rows into chunks, process the chunks in parallel and
pass only a small summary across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from platewise.operators.joins import Lookup, get_hot_key_threshold
from platewise.workspace import materialize

_CHUNK_COLUMN = "_piece"
_GLOBAL_GROUP_COLUMN = "_whole_table"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums: ``running`` up to and including the current row, ``overall`` over the whole group.

    ``order_cols`` must be unique within a group, and summed values must not be null. Rows are range-partitioned by
    group and order, so a hot key can span multiple chunks. Empty ``group_cols`` treats the table as one group.
    """
    overall = overall or {}
    group_keys = list(group_cols) or [_GLOBAL_GROUP_COLUMN]
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _CHUNK_COLUMN, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the rows to keep them stable across reads and retries.
    observation = Observation()
    partitioned = partitioned.observe(
        observation, coalesce(F.max(_CHUNK_COLUMN), lit(0)).alias("last_piece")
    )
    chunks = materialize(
        partitioned
        if group_cols
        else partitioned.withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
    )
    n_chunks = observation.get["last_piece"] + 1

    chunk_window = Window.partitionBy(*group_keys, _CHUNK_COLUMN).orderBy(*order_cols)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(expr).over(running_window) for name, expr in running.items()}
    sums |= {name: F.sum(expr).over(full_window) for name, expr in overall.items()}
    summed = chunks.repartitionById(n_chunks, _CHUNK_COLUMN).withColumns(sums)
    if n_chunks > 1:
        # Only a chunk's first and last groups can cross a boundary, so this broadcasts at most two rows per chunk.
        offsets = broadcast(
            _compute_chunk_offsets(chunks, group_keys, running, overall)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}"))
            for name in (*group_keys, _CHUNK_COLUMN)
        ]
        adjusted_sums = {
            name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in sums
        }
        summed = summed.join(offsets, join_condition, "left").withColumns(adjusted_sums)
    return summed.select(*df.columns, *sums)


def _compute_chunk_offsets(
    chunks: DataFrame,
    group_cols: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    """For each chunk of a multi-chunk group, compute the offsets that the other chunks contribute to its sums."""
    exprs = {**running, **overall}
    subtotals = chunks.groupBy(*group_cols, _CHUNK_COLUMN).agg(
        *(F.sum(exprs[name]).alias(name) for name in exprs)
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        *(col(name).alias(f"_of_{name}") for name in (*group_cols, _CHUNK_COLUMN)),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in running
        ),
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"_carried_{name}")
            for name in overall
        ),
        count("*").over(group_window).alias("_n_pieces"),
    ).filter(col("_n_pieces") > 1)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 and, if ``size`` names a column, add the group's row count."""
    return with_running_totals(
        df,
        group_cols,
        order_cols,
        {output_col: lit(1)},
        {size: lit(1)} if size else None,
    )


def with_moving_means(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add the 1-based ``position`` within the group and the ``running_mean`` and ``trailing_mean`` of ``value_col``.

    The trailing mean covers the last ``window_size`` rows and is null until the window is full. Rows are ordered by
    ``block_cols`` (e.g. games), then ``order_cols``. Only hot keys are split, at block boundaries using block totals,
    so the rows themselves are shuffled once and never materialized. ``df`` should be cheap to rescan.
    """
    chunk_size = max(get_hot_key_threshold(df.sparkSession), window_size)
    # Wrap the keys in structs to make the joins null-safe.
    keyed = df.withColumns(
        {"_group": struct(*group_cols), "_block": struct(*block_cols)}
    )
    group_sizes = keyed.groupBy(*group_cols).agg(count("*").alias("_n"))
    hot_keys = Lookup.computed(
        group_sizes.filter(col("_n") > chunk_size).select(
            struct(*group_cols).alias("_group")
        )
    )
    default_layout = _build_block_layout(lit(0), lit(0.0), array(lit(0)))
    if hot_keys.rows.isEmpty():
        keyed = keyed.withColumn("_at", default_layout)
    else:
        layouts = _compute_block_layouts(
            hot_keys.attach(keyed, "_group", "left_semi"),
            value_col,
            window_size,
            chunk_size,
        )
        keyed = layouts.attach(keyed, ["_group", "_block"], "left").withColumn(
            "_at", coalesce("_at", default_layout)
        )

    chunk_window = Window.partitionBy(*group_cols, _CHUNK_COLUMN).orderBy(
        *block_cols, *order_cols
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = col("position")
    chunk_cumsum = col("_in_piece")
    trailing_sum = chunk_cumsum - lag(chunk_cumsum, window_size, 0.0).over(chunk_window)
    return (
        keyed.select(
            "*",
            "_at.n_before",
            "_at.sum_before",
            posexplode("_at.pieces").alias("_loan", _CHUNK_COLUMN),
        )
        .withColumn(
            "position",
            first("n_before").over(running_window) + row_number().over(chunk_window),
        )
        .withColumn("_in_piece", F.sum(value_col).over(running_window))
        .withColumn(
            "running_mean",
            (first("sum_before").over(running_window) + chunk_cumsum) / position,
        )
        .withColumn(
            "trailing_mean", when(position >= window_size, trailing_sum / window_size)
        )
        .filter(col("_loan") == 0)
        .select(*df.columns, "position", "running_mean", "trailing_mean")
    )


def _build_block_layout(
    n_before: Column, sum_before: Column, chunk_ids: Column
) -> Column:
    schema = "struct<n_before bigint, sum_before double, pieces array<bigint>>"
    return struct(n_before, sum_before, chunk_ids).cast(schema)


def _compute_block_layouts(
    df: DataFrame, value_col: str, window_size: int, chunk_size: int
) -> Lookup:
    """Compute each block's row and sum offsets and chunk ids: its starting chunk, then any whose windows overlap it."""
    totals = df.groupBy("_group", "_block").agg(
        count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    running_totals = with_running_totals(
        totals, ["_group"], ["_block"], {"end": col("n"), "end_sum": col("sum")}
    )
    start = col("end") - col("n")
    end = col("end")
    chunk_ids = array_distinct(
        array(
            *(
                floor(offset / chunk_size)
                for offset in (start, end, end + window_size - 2)
            )
        )
    )
    layout = _build_block_layout(start, col("end_sum") - col("sum"), chunk_ids)
    return Lookup.computed(
        running_totals.select("_group", "_block", layout.alias("_at"))
    )


def with_next_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    chunk_size: int = 40_000,
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``; the last row of a group gets null.

    ``order_cols`` must be integers and unique within a group. To bound the sort in each task, groups larger than
    ``chunk_size`` are split by row number, and each chunk also includes the first row of the next.
    """
    # Small order values bound the group size, and Parquet statistics can confirm that without scanning rows.
    order_limit = int(chunk_size ** (1 / len(order_cols)))
    if df.filter(
        reduce(or_, (~col(column).between(0, order_limit - 1) for column in order_cols))
    ).isEmpty():
        return df.withColumn(
            output_col,
            lead(value_col).over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )

    primary_chunk, overlap_chunk = (
        floor((col("_position") - offset) / chunk_size) for offset in (1, 2)
    )
    return (
        with_row_number(df, group_cols, order_cols, "_position")
        .withColumn(
            _CHUNK_COLUMN,
            explode(sequence(greatest(overlap_chunk, lit(0)), primary_chunk)),
        )
        .withColumn(
            output_col,
            lead(value_col).over(
                Window.partitionBy(*group_cols, _CHUNK_COLUMN).orderBy("_position")
            ),
        )
        .filter(col(_CHUNK_COLUMN) == primary_chunk)
        .select(*df.columns, output_col)
    )
