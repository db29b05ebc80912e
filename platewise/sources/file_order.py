"""Sequential row numbering in source file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from platewise.operators.joins import Lookup
from platewise.operators.sequences import with_running_totals
from platewise.workspace import materialize

_SPLIT_KEY = ["_file", "_offset"]


def with_file_order(scan: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and then by position in the file.

    Spark reads file splits in arbitrary order but reads each split sequentially, so only the splits need
    sorting and the rows themselves are never shuffled.
    """
    rows = materialize(
        scan.withColumns(
            {
                "_file": col("_metadata.file_path"),
                "_offset": col("_metadata.file_block_start"),
                "_read_id": monotonically_increasing_id(),
            }
        )
    )
    split_stats = rows.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("_n"), F.max("_read_id").alias("_last_read_id")
    )
    id_offsets = with_running_totals(
        split_stats, [], _SPLIT_KEY, {"_last_number": col("_n")}
    ).select(*_SPLIT_KEY, (col("_last_number") - col("_last_read_id")).alias("_shift"))
    rows_with_offsets = Lookup.computed(id_offsets).attach(rows, _SPLIT_KEY)
    return rows_with_offsets.select(
        (col("_read_id") + col("_shift")).alias(output_column), "*"
    ).drop(*_SPLIT_KEY, "_read_id", "_shift")
