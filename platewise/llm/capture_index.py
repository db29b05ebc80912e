"""Build a globally sorted capture index with an external merge sort.

Each input partition sorts its index lines into a run. Sampled range bounds split every run into the same ranges,
and one task merges each range using a loser tree. Bounds are full index lines rather than URL keys, so the captures
of a skewed URL can span multiple ranges.

A merge task buffers one block per run. Blocks arrive in the order in which their predecessors are exhausted. This
is the forecasting technique from Knuth, "The Art of Computer Programming", volume 3, section 5.4.6.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_add,
    to_json,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platewise.llm.batches import iter_row_batches
from platewise.llm.expressions import text_or_empty
from platewise.operators.sizing import collect_bounded, create_small_dataframe
from platewise.workspace import materialize

_SAMPLES_PER_RANGE = 20
_LINES_PER_BATCH = 10_000
_ADDED_COLUMNS = ("url_key", "ordinal", "capture_no")
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www[0-9]*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_BLOCK_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "needed_after": pa.string(),
        "run": pa.int32(),
        "block": pa.int32(),
        "is_last": pa.bool_(),
        "lines": pa.list_(pa.string()),
    }
)
_MERGED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "place": pa.int64(),
        "place_in_key": pa.int64(),
        "line": pa.string(),
    }
)
_RANGE_OFFSET_COLUMNS = {
    "range": "int",
    "lines_before": "bigint",
    "open_key": "string",
    "open_captures": "bigint",
}


def url_key(url: Column | str) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.com/A?y=2&x=1#top`` is ``com,example)/a?x=1&y=2``."""
    normalized = regexp_replace(lower(trim(text_or_empty(url))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        btrim(path, lit("/")),
        when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        ).otherwise(""),
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per level for each line. Ties keep run order."""
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return (
            heads[j] is None or heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    k = len(runs)
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in reversed(range(1, k)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = winner + k
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def _split_run_into_blocks(
    lines: Iterable[str], bounds: Sequence[str], block_lines: int
) -> Iterator[dict[str, Any]]:
    run_id = TaskContext.get().partitionId()
    for range_id, range_lines in groupby(lines, partial(bisect_right, bounds)):
        blocks = _batched(range_lines, block_lines)
        needed_after, block = None, next(blocks)
        for block_id, next_block in enumerate(chain(blocks, [None])):
            yield dict(
                zip(
                    _BLOCK_SCHEMA.names,
                    (range_id, needed_after, run_id, block_id, not next_block, block),
                    strict=True,
                )
            )
            needed_after, block = block[-1], next_block


def _merge_range(blocks: Iterator[Mapping[str, Any]]) -> Iterator[str]:
    first_blocks = []
    for block in blocks:
        if block["needed_after"] is not None:
            blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: Mapping[str, Any]) -> Iterator[str]:
        yield from block["lines"]
        while not block["is_last"]:
            block = next(blocks)
            yield from block["lines"]

    return merge_runs([iter_run(block) for block in first_blocks])


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = chain.from_iterable(iter_row_batches(batches))
    for range_id, range_blocks in groupby(blocks, itemgetter("range")):
        histories = groupby(
            _merge_range(range_blocks), lambda line: line.partition(" ")[0]
        )
        numbered = enumerate(
            chain.from_iterable(enumerate(history, 1) for _, history in histories), 1
        )
        for rows in _batched(
            ((range_id, position, *capture) for position, capture in numbered),
            _LINES_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), _MERGED_SCHEMA)


def _sample_range_bounds(lines: DataFrame, n_ranges: int) -> list[str]:
    """Sample bounds for ranges of roughly equal size. Sampling affects only the partitioning, not the result."""
    sample_size = _SAMPLES_PER_RANGE * n_ranges
    sample = lines.sample(min(1.0, sample_size / max(lines.count(), 1)), seed=0).limit(
        2 * sample_size
    )
    ordered = sorted(sample.toArrow()["line"].to_pylist())
    return sorted(
        {ordered[i * len(ordered) // n_ranges] for i in range(1, n_ranges)}
        if ordered
        else ()
    )


def _compute_range_offsets(merged: DataFrame, n_ranges: int) -> DataFrame:
    """For each range, return the number of preceding lines, their last URL key and its running capture count."""
    last_row = F.max(
        struct("place", "place_in_key", substring_index("line", " ", 1).alias("key"))
    )
    range_ends = collect_bounded(
        merged.groupBy("range").agg(last_row.alias("end")).select("range", "end.*"),
        n_ranges,
        "ranges",
    )
    offsets = []
    lines_before = 0
    prev_key = None
    prev_key_count = 0
    for end in range_ends.sort_by("range").to_pylist():
        offsets.append((end["range"], lines_before, prev_key, prev_key_count))
        prev_key_count = end["place_in_key"] + (
            prev_key_count if end["key"] == prev_key else 0
        )
        lines_before = lines_before + end["place"]
        prev_key = end["key"]
    return create_small_dataframe(merged.sparkSession, offsets, _RANGE_OFFSET_COLUMNS)


def build_capture_histories(
    captures: DataFrame, n_ranges: int | None = None, block_lines: int = 128
) -> DataFrame:
    """Sort captures by URL key and capture time. Requires ``url`` and ``captured_at`` columns.

    The result is sorted within and across partitions. It adds ``url_key``, ``ordinal`` (the global row number) and
    ``capture_no`` (the row number per URL key), both 1-based. Input columns are serialized into the index lines and
    shuffled, so drop payloads first. ``n_ranges`` defaults to ``spark.sql.shuffle.partitions``.

    Ties are broken by the serialized row, and duplicates are preserved. A null URL gets the same key as an empty
    one, null timestamps sort first, and empty input returns an empty result.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    n_ranges = n_ranges or int(
        captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    captured_at_utc = timestamp_add(
        "MICROSECOND",
        unix_micros("captured_at"),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    timestamp = coalesce(date_format(captured_at_utc, "yyyyMMddHHmmssSSSSSS"), lit("-"))
    line = concat_ws(
        " ", url_key("url"), timestamp, to_json(struct("*"), _JSON_OPTIONS)
    )
    lines = materialize(
        captures.select(line.alias("line")).sortWithinPartitions("line")
    )
    bounds = _sample_range_bounds(lines, n_ranges)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        for blocks in _batched(
            _split_run_into_blocks(run, bounds, block_lines),
            _LINES_PER_BATCH // block_lines + 1,
        ):
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    blocks = lines.mapInArrow(
        split_partition, from_arrow_schema(_BLOCK_SCHEMA)
    ).repartitionById(len(bounds) + 1, "range")
    sorted_blocks = blocks.sortWithinPartitions("range", "needed_after", "run", "block")
    merged = materialize(
        sorted_blocks.mapInArrow(_merge_ranges, from_arrow_schema(_MERGED_SCHEMA))
    )

    key = substring_index("line", " ", 1)
    row_json = split("line", " ", 3)[2]
    capture_offset = when(key == col("open_key"), col("open_captures")).otherwise(0)
    return merged.join(
        broadcast(_compute_range_offsets(merged, n_ranges)), "range"
    ).select(
        inline(array(from_json(row_json, captures.schema, _JSON_OPTIONS))),
        key.alias("url_key"),
        (col("lines_before") + col("place")).alias("ordinal"),
        (capture_offset + col("place_in_key")).alias("capture_no"),
    )
