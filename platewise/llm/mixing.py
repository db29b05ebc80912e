"""Mix sources to target weights, interleaving them so that any contiguous range approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as its target needs, and split into fixed-size
blocks. Each output slot maps to a point of the van der Corput sequence, and the sources' cumulative shares map that
point to a source. A source's blocks are then assigned to its slots in order.

Uses only built-in Spark functions over ids and sizes. Running totals and ranks are range-partitioned, so a source
of any size is distributed across the cluster; only the table with one row per source is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from platewise.functions.numeric import add_up
from platewise.llm.expressions import text_or_empty, words
from platewise.operators.dedup import keep_first
from platewise.operators.joins import Lookup
from platewise.operators.sequences import with_row_number, with_running_totals
from platewise.workspace import materialize

BLOCK_SIZE = 2048
POSITION_COLUMNS = ("slot", "block_offset")


@dataclass(frozen=True)
class MixPlan:
    """The token allocation and block schedule of a data mix.

    ``documents`` has each id's ``source``, ``n_rows``, ``size``, ``source_size``, its source's ``target`` and the
    number of tokens ``taken`` from it. Each ``schedule`` row places ``length`` tokens of a document, starting at
    ``doc_offset``, at ``block_offset`` in the block for a ``slot``. Slots define the block order and are not
    contiguous. Rows with the same id are deduplicated by keeping the one with the highest ``precedence``.
    """

    documents: DataFrame
    schedule: DataFrame
    precedence: Column


def _compute_source_targets(
    sizes_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Return one row per source with its ``source_size`` and token ``target``.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to a single level of tokens
    per unit weight. Capping sources in saturation order gives one candidate level per step; the maximum is used.
    """
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    name = col("source.name")
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(
                when(name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            lit(0.0),
        )
    else:
        source_index = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        weight = lit([float(value) for value in weights])[source_index % len(weights)]
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(cap, "weight"), "source")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    # A running sum in reverse order is linear, whereas a frame from the current row to the end is quadratic.
    remaining_window = Window.orderBy(try_divide(cap, "weight").desc(), desc("source"))
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(
        budget
    ) - coalesce(F.sum(cap).over(preceding_window), lit(0.0))
    return (
        sources_df.withColumn("weight", weight)
        .withColumn(
            "level",
            try_divide(remaining_budget, F.sum("weight").over(remaining_window)),
        )
        .select(
            "source",
            "source_size",
            least(cap, col("weight") * F.max("level").over(full_window)).alias(
                "target"
            ),
        )
    )


def _with_block_ranges(
    targets_df: DataFrame, block_size: int, max_epochs: float
) -> DataFrame:
    """Add each source's integer token ``quota`` and its block range ``[first_point, end_point)``."""
    quota = least(
        F.round("target"), floor(col("source_size") * float(max_epochs))
    ).cast("bigint")
    n_blocks = ceil(col("quota") / block_size)
    return (
        targets_df.withColumn("quota", quota)
        .withColumn("end_point", F.sum(n_blocks).over(Window.orderBy("source")))
        .withColumn("first_point", col("end_point") - n_blocks)
    )


def _div(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _reverse_bits(value: Column, n_bits: int) -> Column:
    """Return the lowest ``n_bits`` bits of ``value`` in reverse order."""
    return add_up(
        shiftleft(shiftright(value, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )


def _assign_slots(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, its 0-based rank among that source's slots.

    The first 2**k van der Corput points, scaled by 2**k, are the bit-reversal permutation of the integers below 2**k,
    so each source gets exactly one slot per block. Points beyond the last source's range are skipped.
    """
    n_blocks, n_sources = sources_df.agg(
        coalesce(F.max("end_point"), lit(0)), count("*")
    ).first()
    n_bits = max(n_blocks - 1, 1).bit_length()
    # Match points to source ranges with a binned range join, using roughly as many bins as there are sources.
    bin_width = n_blocks // max(n_sources, 1) + 1
    bins = sequence(_div("first_point", bin_width), _div("end_point", bin_width))
    range_lookup = Lookup.stored(
        sources_df.select(
            "source", "first_point", "end_point", explode(bins).alias("cell")
        )
    )
    points_df = (
        sources_df.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", _reverse_bits(col("slot"), n_bits))
    )
    candidates_df = range_lookup.attach(
        points_df.withColumn("cell", _div("point", bin_width)), "cell"
    )
    slots_df = candidates_df.filter(
        col("point").between(col("first_point"), col("end_point") - 1)
    )
    ranked_df = with_row_number(
        slots_df.select("source", "slot"), ["source"], ["slot"], "rank"
    )
    return ranked_df.select("source", "slot", (col("rank") - 1).alias("block"))


def _build_source_streams(doc_quotas_df: DataFrame, seed: int) -> DataFrame:
    """Compute each document's offsets in its source's token stream per epoch, reshuffling for every epoch."""
    n_epochs = ceil(col("quota") / col("source_size"))
    doc_epochs_df = doc_quotas_df.filter((col("size") > 0) & (col("quota") > 0)).select(
        "source",
        "id",
        "size",
        "quota",
        explode(sequence(lit(1), n_epochs)).alias("epoch"),
    )
    keyed_df = doc_epochs_df.withColumn("lot", xxhash64("id", "epoch", lit(seed)))
    offsets_df = with_running_totals(
        keyed_df, ["source"], ["epoch", "lot", "id"], {"end": col("size")}
    )
    start = col("end") - col("size")
    return offsets_df.filter(start < col("quota")).select(
        "source",
        "id",
        "epoch",
        start.alias("start"),
        least("end", "quota").alias("end"),
    )


def _split_into_blocks(streams_df: DataFrame, block_size: int) -> DataFrame:
    blocks = sequence(_div("start", block_size), _div(col("end") - 1, block_size))
    block_start = col("block") * block_size
    start = greatest("start", block_start)
    end = least("end", block_start + block_size)
    return streams_df.withColumn("block", explode(blocks)).select(
        "source",
        "block",
        (start - block_start).alias("block_offset"),
        "id",
        "epoch",
        (start - col("start")).alias("doc_offset"),
        (end - start).alias("length"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 2,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Allocate ``budget`` times the corpus size across sources by weight, and schedule their documents.

    ``weights`` is either a mapping by source name, which excludes unlisted sources, or a sequence cycled over the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. ``size`` is a row's token count and defaults to the word count of ``text``.
    Each source meets its target to the nearest token, so one of its documents may be truncated and its last block
    may be partial.

    A null source is treated as a regular source. Null and blank texts have size zero and are never sampled. Rows
    with the same id, including null, are deduplicated by keeping the largest. Empty input gives an empty mix, and
    results are deterministic for a given ``seed``. Long documents span multiple blocks, and other columns are not read.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("There must be weights, and none may be negative")
    size = (
        F.size(words(text_or_empty("text"))) if size is None else greatest(size, lit(0))
    )
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source = struct(col(source_column).alias("name"))
    precedence = struct(size.cast("bigint").alias("size"), source.alias("source"))
    rows_df = docs.select(col(id_column).alias("id"), precedence.alias("row"))
    deduplicated_df = rows_df.groupBy("id").agg(
        F.max("row").alias("row"), count("*").alias("n_rows")
    )
    sizes_df = materialize(deduplicated_df.select("id", "n_rows", "row.*"))

    source_lookup = Lookup.computed(
        _with_block_ranges(
            _compute_source_targets(sizes_df, weights, budget, max_epochs),
            block_size,
            max_epochs,
        )
    )
    doc_quotas_df = source_lookup.attach(sizes_df, "source")
    blocks_df = _split_into_blocks(
        _build_source_streams(doc_quotas_df, seed), block_size
    )
    schedule_df = blocks_df.join(
        _assign_slots(source_lookup.rows).hint("merge"), ["source", "block"]
    )

    token_counts_df = schedule_df.groupBy(col("id").alias("taken_id")).agg(
        F.sum("length").alias("taken")
    )
    key_columns = (col("id").alias(id_column), col("source.name").alias("source"))
    documents_df = doc_quotas_df.join(
        token_counts_df.hint("merge"), col("id").eqNullSafe(col("taken_id")), "left"
    )
    return MixPlan(
        documents_df.select(
            *key_columns,
            "n_rows",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        ),
        schedule_df.select(
            "slot", "block_offset", *key_columns, "epoch", "doc_offset", "length"
        ),
        precedence,
    )


def resample_by_mix(
    docs: DataFrame, plan: MixPlan, id_column: str = "doc_id", keep_place: bool = False
) -> DataFrame:
    """Repeat and order the rows of ``docs`` according to the mix plan, for consumers that need whole documents.

    Copies are sorted by the ``slot`` and ``block_offset`` of their first token. ``keep_place`` adds these columns to
    the output, replacing any with the same names. Each source's truncated document is included if at least half of
    it is sampled.
    """
    join_key = struct(col(id_column).alias("id")).alias("key")
    n_copies = F.round(try_divide("taken", "size")).cast("int").alias("n_copies")
    counts_df = plan.documents.select(join_key, "n_rows", n_copies).filter(
        col("n_copies") > 0
    )
    starts_df = plan.schedule.filter(col("doc_offset") == 0).select(
        join_key, struct("epoch", *POSITION_COLUMNS).alias("start")
    )
    positions_df = counts_df.join(
        starts_df.groupBy("key")
        .agg(collect_list("start").alias("starts"))
        .hint("merge"),
        "key",
    )
    copies_df = materialize(
        positions_df.select(
            "key",
            "n_rows",
            F.slice(sort_array("starts"), 1, "n_copies").alias("starts"),
        )
    )
    keyed_df = docs.select(
        join_key, struct("*").alias("row"), plan.precedence.alias("precedence")
    )
    sampled_df = Lookup.stored(copies_df.filter(col("n_rows") == 1)).attach(
        keyed_df, "key"
    )
    if not (duplicate_ids_df := copies_df.filter(col("n_rows") > 1)).isEmpty():
        duplicates_df = Lookup.stored(duplicate_ids_df).attach(keyed_df, "key")
        sampled_df = sampled_df.unionByName(
            keep_first(duplicates_df, ["key"], [desc("precedence"), to_json("row")])
        )
    sorted_df = sampled_df.select("row", inline("starts")).sort(*POSITION_COLUMNS)
    if not keep_place:
        return sorted_df.select("row.*")
    return sorted_df.select(
        *(
            col("row")[name].alias(name)
            for name in docs.drop(*POSITION_COLUMNS).columns
        ),
        *POSITION_COLUMNS,
    )
