"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact join based on the general pigeonhole principle.

Texts are scanned once and never shuffled. Fingerprints are deduplicated before the join, and skewed buckets are split
into tiles. Tasks emit a spanning forest instead of all matching pairs, so a duplicate cluster produces no more rows
than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    posexplode,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from platewise.llm import hamming
from platewise.llm.batches import split_by_weight, expand_ranges, limit_batch_bytes
from platewise.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from platewise.llm.expressions import text_or_empty
from platewise.llm.tiles import partition_into_tiles, iter_tile_batches
from platewise.operators.dedup import keep_first
from platewise.operators.joins import Lookup
from platewise.operators.sizing import collect_bounded
from platewise.workspace import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 4096
_BUCKET_KEYS = ("key", "partition")
_SIGNATURE_SCHEMA = "id bigint, fingerprint bigint, key bigint, partition tinyint, is_entry boolean, is_probe boolean"
_CANDIDATE_BATCH_SIZE = 1 << 17
_DENSE_ENTRY_THRESHOLD = 64
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(hamming.N_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += hamming.to_bits(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * votes > len(hashes), bitorder="little").tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer, by strict bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. A text that is null or has no words hashes to zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text_or_empty(text).cast("binary"))


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cooccurrence = np.zeros((hamming.N_BITS, hamming.N_BITS))
    for batch in batches:
        bits = hamming.to_bits(batch["fingerprint"].to_numpy()).astype(float)
        cooccurrence += bits.T @ bits
    pairs = np.flatnonzero(np.triu(cooccurrence))
    yield pa.record_batch(
        {"pair": pairs, "n": cooccurrence.ravel()[pairs].astype(np.int64)}
    )


def plan_probes(
    distinct_fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
) -> hamming.ProbePlan:
    """Build a probe plan by partitioning the fingerprint bits and counting their values. Input must not be empty."""
    fingerprints = distinct_fingerprints.select("fingerprint")
    n = distinct_fingerprints.count()
    pairs = fingerprints.mapInArrow(_count_bit_pairs, "pair bigint, n bigint")
    count_table = collect_bounded(
        pairs.groupBy("pair").agg(F.sum("n").alias("n")),
        hamming.N_BITS**2,
        "pairs of bits",
    )
    cooccurrence = np.zeros((hamming.N_BITS, hamming.N_BITS))
    cooccurrence.ravel()[count_table["pair"].to_numpy()] = count_table["n"].to_numpy()
    n_partitions = n_partitions or hamming.choose_partition_count(n, max_distance)
    partitions = hamming.group_correlated_bits(
        np.maximum(cooccurrence, cooccurrence.T), n, n_partitions
    )

    fields = [
        bits for partition in partitions for bits in hamming.histogram_fields(partition)
    ]
    masked = array(
        *(col("fingerprint").bitwiseAND(int(hamming.bit_mask(bits))) for bits in fields)
    )
    value_counts = (
        fingerprints.select(posexplode(masked).alias("field", "value"))
        .groupBy("field", "value")
        .count()
    )
    count_table = collect_bounded(
        value_counts,
        len(fields) << hamming.HISTOGRAM_BITS,
        "values of fingerprint fields",
    )
    field_indices, field_values, counts = (
        column.to_numpy() for column in count_table.columns
    )
    selectivities = {}
    for field_idx, bits in enumerate(fields):
        in_field = field_indices == field_idx
        histogram = np.bincount(
            hamming.gather_bits(field_values[in_field], bits),
            counts[in_field],
            1 << len(bits),
        )
        selectivities[bits] = hamming.neighbour_shares(histogram, max_distance)
    return hamming.ProbePlan(max_distance, n, partitions, selectivities)


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _find_matches_in_ranges(
    probes: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's range of entries and yield the (probe, entry) indices of pairs within ``max_distance``."""
    is_dense = ends - starts >= _DENSE_ENTRY_THRESHOLD
    sparse = np.flatnonzero(~is_dense)
    dense = np.flatnonzero(is_dense)
    for start, end in split_by_weight((ends - starts)[sparse], _CANDIDATE_BATCH_SIZE):
        range_idx, entry_idx = expand_ranges(
            starts[sparse[start:end]], ends[sparse[start:end]]
        )
        is_match = _within_hamming_distance(
            probes[probe_idx := sparse[start + range_idx]],
            entries[entry_idx],
            max_distance,
        )
        yield probe_idx[is_match], entry_idx[is_match]
    # Probes in a dense bucket share one entry range, so compare them as a matrix without enumerating candidate pairs.
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(starts[dense], prepend=-1)), len(dense)]
    ):
        entry_offset = starts[dense[start]]
        bucket_entries = entries[entry_offset : ends[dense[start]]]
        for probe_idx in np.array_split(
            dense[start:end],
            (end - start) * len(bucket_entries) // _CANDIDATE_BATCH_SIZE + 1,
        ):
            rows, columns = np.divmod(
                np.flatnonzero(
                    _within_hamming_distance(
                        probes[probe_idx, None], bucket_entries, max_distance
                    )
                ),
                len(bucket_entries),
            )
            yield probe_idx[rows], entry_offset + columns


def _verified_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (probe, entry) ids of the candidate pairs in a batch of tiles that are within ``max_distance``."""
    ids, fingerprints, sides = (
        batch[name].to_numpy() for name in ("id", "fingerprint", "side")
    )
    probes, entries = (
        np.flatnonzero(batch[name].to_numpy(zero_copy_only=False))
        for name in ("is_probe", "is_entry")
    )
    tile_keys = 3 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    entry_keys = (tile_keys + sides)[entries]
    probe_keys = (tile_keys - sides)[probes]
    ranges = (
        np.searchsorted(entry_keys, probe_keys, bound) for bound in ("left", "right")
    )
    for left, right in _find_matches_in_ranges(
        fingerprints[probes], fingerprints[entries], *ranges, max_distance
    ):
        left = ids[probes[left]]
        right = ids[entries[right]]
        # Every match is found in both directions, so keep only one.
        yield left[left > right], right[left > right]


def _build_similarity_edges(
    fingerprints_df: DataFrame, plan: hamming.ProbePlan, tile_rows: int
) -> DataFrame:
    """Build edges that connect, directly or transitively, the ids of distinct fingerprints within ``plan.distance``."""
    max_distance = plan.distance

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for rows, bucket_columns in plan.signatures(fingerprints):
                yield pa.record_batch(
                    {
                        "id": ids[rows],
                        "fingerprint": fingerprints[rows],
                        **bucket_columns,
                    }
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for tiles in iter_tile_batches(batches, _BUCKET_KEYS)
            for pairs in _verified_pairs(*tiles, max_distance)
        )

    return partition_into_tiles(
        fingerprints_df.mapInArrow(emit_signatures, _SIGNATURE_SCHEMA),
        _BUCKET_KEYS,
        tile_rows,
    ).mapInArrow(verify_candidates, EDGE_SCHEMA)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``id`` and ``fingerprint``.

    Two fingerprints match if they differ in at most ``max_distance`` bits. The number of bit partitions is chosen
    from the data size unless ``n_partitions`` is set. Neither it nor ``tile_rows`` affects the result.
    """
    if not 0 <= max_distance < hamming.N_BITS:
        raise ValueError(f"max_distance must be from 0 to {hamming.N_BITS - 1}")
    fingerprints = materialize(
        fingerprints.select(col("id").cast("bigint"), "fingerprint")
    )
    counts = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )
    distinct_fingerprints = materialize(counts)
    if distinct_fingerprints.isEmpty():
        return fingerprints.withColumn("component_id", col("id"))
    components = connected_components(
        _build_similarity_edges(
            distinct_fingerprints,
            plan_probes(distinct_fingerprints, max_distance, n_partitions),
            tile_rows,
        )
    )
    fingerprint_components = (
        Lookup.stored(components.withColumnRenamed("node", "id"))
        .attach(distinct_fingerprints, "id", "left")
        .filter(col("component").isNotNull() | (col("n_copies") > 1))
        .select("fingerprint", coalesce("component", "id").alias("component"))
    )
    members = Lookup.computed(fingerprint_components).attach(
        fingerprints, "fingerprint", "left"
    )
    component_id = when(col("id").isNotNull(), coalesce("component", "id"))
    return members.select("id", "fingerprint", component_id.alias("component_id"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, :func:`fingerprint`, ``component_id`` and ``kept`` flag.

    A component is a set of transitively matching documents. Its smallest id is the ``component_id`` and the one kept.
    Texts that are null or have no words are matched like any other. Rows with a null id match nothing, have no
    component and are kept. Rows with duplicate ids each get a result, and empty input produces empty output. Texts are
    hashed in full regardless of length, tied bit votes resolve to zero, and other columns are not read.
    """
    limit_batch_bytes(docs.sparkSession)
    fingerprints = docs.select(
        col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    return grouped.withColumn(
        "kept", col("id").eqNullSafe(col("component_id"))
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_near_duplicates`. For duplicate ids, keep the row whose text sorts first."""
    dedup_results = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    id_stats = dedup_results.groupBy(col(id_column).alias("id")).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(id_stats.filter(~col("kept") | (col("n") > 1)).dropna())
    rows = docs.select(col(id_column).alias("id"), struct("*").alias("row"))
    deduplicated = Lookup.stored(affected_ids.select("id")).attach(
        rows, "id", "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("kept").select("id")).isEmpty():
        duplicate_rows = Lookup.stored(duplicate_ids).attach(rows, "id", "left_semi")
        deduplicated = deduplicated.unionByName(
            keep_first(
                duplicate_rows, ["id"], [col("row")[text_column], to_json("row")]
            )
        )
    return deduplicated.select("row.*")
