"""Select documents similar to a target corpus using importance resampling.

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is the ratio of
its probabilities under the two models, and the Gumbel top-k trick samples documents by weight without replacement.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).

Both models are fitted on all documents. Model size depends only on the number of buckets, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from platewise.llm.batches import (
    split_by_weight,
    limit_batch_bytes,
    iter_slices,
    flatten_texts,
)
from platewise.llm.expressions import text_or_empty
from platewise.operators.sequences import with_row_number
from platewise.operators.sizing import collect_bounded
from platewise.workspace import materialize

BUCKET_BITS = 16
MAX_BUCKET_BITS = 22
_SLICE_BYTES = 256 << 10

_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if bytes([byte]).isspace()
        else _LETTER if byte > 127 or bytes([byte]).isalnum() else _MARK
    )
    for byte in range(256)
)
# Odd multipliers with well-mixed bits: the golden ratio and the constants of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_PAIRER = np.uint64(0x94D049BB133111EB)


class NgramHasher:
    """Hash the unigrams and bigrams of texts into buckets.

    A token is a case-sensitive run of alphanumeric characters or a run of punctuation. Tokens use a polynomial
    hash of their bytes, so all tokens in a chunk of text can be hashed in a single pass.
    """

    def __init__(self, bucket_bits: int) -> None:
        self._shift = np.uint64(64 - bucket_bits)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, text_indices)`` arrays, first for the unigrams and then for the bigrams."""
        data, offsets = flatten_texts(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_run_start = np.ones(len(data) + 1, bool)
        is_run_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_run_start[offsets] = True
        is_token_byte = byte_classes != _SPACE
        starts = np.flatnonzero(is_run_start[:-1] & is_token_byte)
        if not len(starts):
            return
        masked_bytes = data * is_token_byte
        bounds = np.append(starts, len(data))
        chunks = split_by_weight(np.diff(bounds), _SLICE_BYTES)
        hashes = np.concatenate(
            [
                self._polynomials(masked_bytes, bounds[start : end + 1])
                for start, end in chunks
            ]
        )
        hashes = (hashes ^ hashes >> np.uint64(31)) * _MIXER
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        yield (hashes >> self._shift).view(np.int64), text_indices
        bigram_hashes = (hashes[:-1] * _PAIRER ^ hashes[1:]) * _MIXER
        same_text = text_indices[:-1] == text_indices[1:]
        yield (bigram_hashes[same_text] >> self._shift).view(np.int64), text_indices[
            1:
        ][same_text]

    def _polynomials(self, masked_bytes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        chunk = masked_bytes[bounds[0] : bounds[-1]]
        starts = bounds[:-1] - bounds[0]
        if len(chunk) > len(self._powers):
            bases = (_BASE, pow(_BASE, -1, 1 << 64))
            length = len(chunk) + _SLICE_BYTES
            self._powers, self._inverse_powers = (
                np.full(length, base, np.uint64).cumprod() for base in bases
            )
        return (
            np.add.reduceat(chunk * self._powers[: len(chunk)], starts)
            * self._inverse_powers[starts]
        )


def count_ngrams(
    docs: DataFrame, bucket_bits: int = BUCKET_BITS, text_column: str = "text"
) -> np.ndarray:
    """Count the corpus's unigrams and bigrams in each of ``2 ** bucket_bits`` hash buckets."""
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 1 to {MAX_BUCKET_BITS}")
    n_buckets = 1 << bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(bucket_bits)
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            text_slice
            for batch in batches
            for text_slice in iter_slices(batch[0], _SLICE_BYTES)
        ):
            for buckets, _ in hasher(texts):
                np.add.at(counts, buckets, 1)
        yield pa.record_batch({"bucket": np.arange(n_buckets), "n": counts}).filter(
            counts > 0
        )

    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(text_or_empty(text_column).alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = collect_bounded(
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")),
        n_buckets,
        "buckets",
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def fit_log_ratios(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = 10,
    text_column: str = "text",
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Additive smoothing adds ``smoothing`` to each target count and a proportional amount to each raw count, so
    sparse buckets have a ratio near one. If either corpus has no tokens, all ratios are one.
    """
    raw_counts, target_counts = (
        count_ngrams(docs, bucket_bits, text_column) for docs in (raw_docs, target_docs)
    )
    if not raw_counts.any() or not target_counts.any():
        return np.zeros(1 << bucket_bits)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(target_counts + smoothing) - np.log(expected_counts + smoothing)


def log_weight(
    spark: SparkSession, text: Column | str, log_ratios: np.ndarray
) -> Column:
    """Return the log importance weight of a text, or zero if it is null or has no tokens."""
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    @arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher(bucket_bits)

        def score_slice(texts: pa.Array) -> np.ndarray:
            sums = (
                np.bincount(text_indices, broadcast_ratios.value[buckets], len(texts))
                for buckets, text_indices in hasher(texts)
            )
            return sum(sums, np.zeros(len(texts)))

        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [np.zeros(0), *map(score_slice, iter_slices(batch, _SLICE_BYTES))]
                )
            )

    return compute_log_weights(text_or_empty(text))


def gumbel_top_k(
    weights_df: DataFrame, k: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Sample rows without replacement, weighted by ``exp(log_weight)``; add the 1-based rank ``draw`` and ``kept``.

    The noise is a hash of id and seed, so results are deterministic under any partitioning. Ranks are exact and
    computed without a single-partition sort, so ``k`` can be most of the table.
    """
    uniform = (shiftrightunsigned(xxhash64("id", lit(seed)), 12) + 0.5) / float(1 << 52)
    gumbel_key = col("log_weight") - log(-log(uniform))
    keyed_df = materialize(
        weights_df.select(col(id_column).alias("id"), "log_weight")
    ).withColumn("key", gumbel_key)
    ranked_df = with_row_number(keyed_df, [], [desc("key"), "id"], "draw")
    return ranked_df.select(
        col("id").alias(id_column),
        "log_weight",
        "draw",
        (col("draw") <= k).alias("kept"),
    )


def resample(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    k: int,
    bucket_bits: int = BUCKET_BITS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``log_weight`` and ``draw`` rank of each row of ``raw_docs``, flagging the top ``k`` as ``kept``.

    Null texts and texts without tokens have weight one. If the target is empty, all texts have weight one and
    sampling is uniform. Duplicate rows, like rows with a null id, get the same noise and are ranked consecutively.
    Exactly ``k`` rows are kept if there are at least that many. Empty input gives an empty result. Texts are never
    truncated, ties are broken by ascending id, and other columns are not read.
    """
    log_ratios = fit_log_ratios(
        raw_docs, target_docs, bucket_bits, text_column=text_column
    )
    weights_df = raw_docs.select(
        id_column,
        log_weight(raw_docs.sparkSession, text_column, log_ratios).alias("log_weight"),
    )
    return gumbel_top_k(weights_df, k, seed, id_column)
