"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from platewise.llm.batches import (
    to_binary_array,
    limit_batch_bytes,
    flatten_lists,
    iter_slices,
    flatten_texts,
)
from platewise.llm.chunking import (
    SLICE_BYTES,
    ChunkEncoder,
    is_plain_byte_bpe,
    cache_per_worker,
    read_tokenizer,
)
from platewise.llm.expressions import text_or_empty
from platewise.schema import to_ddl

# Pre-tokenization regex used by byte-level tokenizers. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for both ends of a word and for symbols that were merged into their left neighbour.
_NO_SYMBOL = -1


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping. Visible bytes map to themselves, the rest sequentially from U+0100."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def merge_symbols(
    word: Sequence[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges to adjacent symbols in O(n log n), lowest rank first and leftmost first on ties.

    The symbols form a doubly linked list, and a priority queue holds the candidate pairs. The queue uses lazy
    deletion: entries invalidated by a merge are left in place and skipped when popped.
    """
    symbols = [_NO_SYMBOL, *word, _NO_SYMBOL]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    get_rank = ranks.get
    queue = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(word, word[1:])), 1)
        if rank is not None
    ]
    heapify(queue)
    while queue:
        rank, left = heappop(queue)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = merged_ids[rank]
        symbols[right] = _NO_SYMBOL
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(queue, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(queue, (rank, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Encoder(ChunkEncoder):
    """Encode texts as token ids using the merge rules from a tokenizer file."""

    def __init__(self, tokenizer: str, **cache_options: int) -> None:
        spec = json.loads(tokenizer)
        vocabulary = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocabulary[left + right] for left, right in merges]
        self._byte_ids = [vocabulary[char] for char in byte_alphabet()]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = regex.compile(f"({added_token_pattern or '(?!)'})").split
        self._find_words = regex.compile(SPLIT_PATTERN).findall
        super().__init__(self._added, **cache_options)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for chunk in chunks.to_pylist():
            for segment in self._around_added(chunk):
                if segment in self._added:
                    ids.append(self._added[segment])
                    continue
                for word in self._words(segment):
                    ids += merge_symbols(
                        [self._byte_ids[byte] for byte in word.encode()],
                        self._ranks,
                        self._results,
                    )
            offsets.append(len(ids))
        return np.array(ids), np.array(offsets)

    def _words(self, text: str) -> list[str]:
        if text.isprintable() or "Cn" not in map(unicodedata.category, text):
            return self._find_words(text)
        # Libraries disagree on which new Unicode characters are letters. Defer to tokenizers, which defines the format.
        from tokenizers import Regex, pre_tokenizers

        return [
            word
            for word, _ in pre_tokenizers.Split(
                Regex(SPLIT_PATTERN), "isolated"
            ).pre_tokenize_str(text)
        ]


class Decoder:
    """Decode lists of token ids to texts by concatenating each token's bytes."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_lists(id_lists)
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().view(np.uint32), self._unknown
        )
        data, token_offsets = flatten_texts(self._spellings.take(clamped_ids))
        texts = to_binary_array(data, token_offsets[list_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def _read_byte_bpe(path: str | None) -> str:
    tokenizer = read_tokenizer(path)
    if not is_plain_byte_bpe(json.loads(tokenizer)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without normalization"
        )
    return tokenizer


def _map_column_in_arrow(
    df: DataFrame,
    source: Column,
    name: str,
    output_types: Mapping[str, str],
    convert: Callable[[pa.Array], list],
) -> DataFrame:
    """Apply ``convert`` to ``source`` slice by slice, replacing column ``name`` with the ``output_types`` columns."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for values in iter_slices(batch.columns[-1], SLICE_BYTES):
                passthrough = batch.slice(offset, len(values)).columns[:-1]
                yield pa.record_batch(
                    [*passthrough, *convert(values)],
                    [*batch.column_names[:-1], *output_types],
                )
                offset += len(values)

    limit_batch_bytes(df.sparkSession)
    # Temporarily alias columns to simple names, because mapInArrow cannot quote column names.
    passthrough_columns = df.drop(name, *output_types).columns
    aliased = (
        col(f"`{column}`").alias(f"passed_{index}")
        for index, column in enumerate(passthrough_columns)
    )
    input_df = df.select(*aliased, source.alias("source"))
    schema = StructType(
        [*input_df.schema[:-1], *StructType.fromDDL(to_ddl(output_types))]
    )
    return input_df.mapInArrow(convert_batches, schema).toDF(
        *passthrough_columns, *output_types
    )


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with token ``ids``, matching the ``tokenizers`` library without adding special tokens.

    Special tokens that appear in a text are encoded as their ids. The tokenizer's truncation and padding settings
    are ignored. Null and empty texts yield no ids. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Merges of equal rank are applied leftmost first. Other columns pass through,
    except that an existing ``ids`` column is overwritten.
    """
    encoder = cache_per_worker(
        docs.sparkSession, Encoder, _read_byte_bpe(tokenizer_path)
    )
    return _map_column_in_arrow(
        docs,
        text_or_empty(text_column),
        text_column,
        {"ids": "array<int>"},
        lambda texts: [encoder()(texts)],
    )


def decode(
    encoded: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Replace the token id column with the decoded ``text``, including special tokens.

    Null lists, null ids and out-of-vocabulary ids decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = cache_per_worker(
        encoded.sparkSession, Decoder, _read_byte_bpe(tokenizer_path)
    )
    id_lists = col(ids_column).try_cast("array<int>")
    return _map_column_in_arrow(
        encoded, id_lists, ids_column, {"text": "string"}, lambda ids: [decoder()(ids)]
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one ``mapInArrow`` pass, producing ``ids`` and ``decoded``."""
    spark = docs.sparkSession
    tokenizer = _read_byte_bpe(tokenizer_path)
    encoder = cache_per_worker(spark, Encoder, tokenizer)
    decoder = cache_per_worker(spark, Decoder, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        return [ids := encoder()(texts), decoder()(ids)]

    return _map_column_in_arrow(
        docs,
        text_or_empty(text_column),
        text_column,
        {"ids": "array<int>", "decoded": "string"},
        encode_and_decode,
    )
