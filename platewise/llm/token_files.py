"""Store a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks, sorted by document id.

    blocks | block offsets (n_blocks + 1) | document ids | document offsets (n_docs + 1)
    | number of blocks | number of documents | magic

Everything after the blocks is stored as little-endian 64-bit integers. The block offset index lets a reader decode
any token range without reading the rest of the file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from platewise import files
from platewise.llm import pfor
from platewise.llm.batches import (
    to_binary_array,
    split_by_weight,
    limit_batch_bytes,
    flatten_lists,
    lengths_to_offsets,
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
from platewise.llm.storage import (
    repartition_by_file,
    open_file,
    publish_file,
    read_manifest,
    write_manifest,
)
from platewise.operators.sequences import with_running_totals
from platewise.workspace import materialize

MAGIC = int.from_bytes(b"PFORTOK1", "little")
NULL_ID = np.iinfo(np.int64).min
DEFAULT_FILE_TOKENS = 64 << 20
_INTEGER = np.dtype("<i8")
_FOOTER_FIELDS = 3
_SLICE_TOKENS = 1024 * pfor.BLOCK_VALUES
_CHUNKS_PER_CALL = 128

Encode = Callable[[pa.Array], pa.Array]


def _load_hf_tokenizer(tokenizer: str) -> Tokenizer:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return hf_tokenizer


def _hf_token_ids(hf_tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    return (
        hf_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    )


class _CachedHfEncoder(ChunkEncoder):
    """A Hugging Face ``tokenizers`` wrapper that caches encoded chunks."""

    def __init__(self, hf_tokenizer: Tokenizer) -> None:
        added_tokens = {
            token.content: token_id
            for token_id, token in hf_tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = hf_tokenizer.get_vocab()
        self._library = hf_tokenizer
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token.encode() if token in added_tokens else token)
            for token in vocabulary
        ]
        super().__init__(added_tokens)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Per-call overhead is as costly as encoding a word, so concatenate chunks where that cannot change their ids.
        data, offsets = flatten_texts(chunks)
        is_boundary = np.append(~self.begin_with_split(data, offsets), True)
        is_boundary[::_CHUNKS_PER_CALL] = True
        merged_chunks = to_binary_array(data, offsets[is_boundary]).cast(
            pa.large_string()
        )
        ids = np.fromiter(
            chain.from_iterable(_hf_token_ids(self._library, merged_chunks)), np.int32
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _build_hf_encoder(tokenizer: str) -> Encode:
    hf_tokenizer = _load_hf_tokenizer(tokenizer)
    if is_plain_byte_bpe(json.loads(tokenizer)):
        return _CachedHfEncoder(hf_tokenizer)
    return lambda texts: pa.array(
        _hf_token_ids(hf_tokenizer, texts), pa.list_(pa.int32())
    )


class _TokenFileSerializer:
    """Streams the bytes of one file, consuming tokenized documents until it reaches ``file_tokens`` tokens."""

    def __init__(
        self,
        tokenized: Iterator[tuple[np.ndarray, ...]],
        file_tokens: int,
        percentile: float,
    ) -> None:
        self._tokenized = tokenized
        self._file_tokens = file_tokens
        self._percentile = percentile
        self._block_lengths: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def __iter__(self) -> Iterator[bytes]:
        doc_ids = []
        doc_lengths = []
        pending = np.zeros(0, np.uint32)
        for ids, lengths, tokens in self._tokenized:
            doc_ids.append(ids)
            doc_lengths.append(lengths)
            self.n_docs, self.n_tokens = self.n_docs + len(ids), self.n_tokens + len(
                tokens
            )
            pending = np.concatenate([pending, tokens])
            full_blocks, pending = np.split(
                pending, [len(pending) - len(pending) % pfor.BLOCK_VALUES]
            )
            yield from self._blocks(full_blocks)
            if self.n_tokens >= self._file_tokens:
                break
        yield from self._blocks(pending)
        block_starts, doc_starts = (
            lengths_to_offsets(np.concatenate(part))
            for part in (self._block_lengths, doc_lengths)
        )
        footer = [len(block_starts) - 1, self.n_docs, MAGIC]
        yield np.concatenate([block_starts, *doc_ids, doc_starts, footer]).astype(
            _INTEGER
        ).tobytes()

    def _blocks(self, tokens: np.ndarray) -> Iterator[bytes]:
        for start in range(0, len(tokens), _SLICE_TOKENS):
            data, lengths = pfor.pack(
                tokens[start : start + _SLICE_TOKENS], self._percentile
            )
            self._block_lengths.append(lengths)
            yield data.tobytes()


class TokenFile:
    """A random-access reader for an open token file."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        n_blocks, n_docs, magic = self._last_integers(_FOOTER_FIELDS)
        if magic != MAGIC:
            raise ValueError("Not a complete token file")
        index = self._last_integers(n_blocks + 2 * n_docs + 2 + _FOOTER_FIELDS)[
            :-_FOOTER_FIELDS
        ]
        self.block_starts, self.doc_ids, self.doc_starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def _last_integers(self, count: int) -> np.ndarray:
        n_bytes = int(count) * _INTEGER.itemsize
        return np.frombuffer(
            self._stream.read_at(n_bytes, self._stream.size() - n_bytes), _INTEGER
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in ``[start, end)``, decoding only the blocks that contain them."""
        first_block = start // pfor.BLOCK_VALUES
        last_block = (end - 1) // pfor.BLOCK_VALUES
        offsets = self.block_starts[first_block : last_block + 2]
        data = np.frombuffer(
            self._stream.read_at(int(offsets[-1] - offsets[0]), int(offsets[0])),
            np.uint8,
        )
        return pfor.unpack(data, offsets[:-1] - offsets[0])[
            start - first_block * pfor.BLOCK_VALUES :
        ][: end - start]


def _tokenize(
    batches: Iterator[pa.RecordBatch], encode: Encode, end_id: int, slice_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document ids, token counts and concatenated tokens for each slice of each batch."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 1, slice_bytes
        ):
            tokens, offsets = flatten_lists(encode(batch["text"][start:end]))
            terminated_tokens = np.insert(
                tokens.to_numpy().view(np.uint32), offsets[1:], end_id
            )
            yield batch["id"][start:end].fill_null(NULL_ID).to_numpy(), np.diff(
                offsets
            ) + 1, terminated_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = pfor.DEFAULT_PERCENTILE,
    file_tokens: int = DEFAULT_FILE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the results in ascending order of integer id.

    Documents are range-partitioned by id in a single shuffle. Files roll over at a document boundary soon after
    reaching ``file_tokens`` tokens. Null or empty text produces only ``end_id``. Rows with duplicate ids are all
    written, ordered by text hash. Null ids sort first and are stored as ``NULL_ID``. Empty input produces an empty
    manifest. Documents are never split across files, and only the id and text columns are read.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    get_encoder = cache_per_worker(
        spark, _build_hf_encoder, read_tokenizer(tokenizer_path)
    )
    folder_uri = files.uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize(
            batches, get_encoder(), end_id, min(SLICE_BYTES, file_tokens)
        )
        for file_index, first_slice in enumerate(tokenized):
            serializer = _TokenFileSerializer(
                chain([first_slice], tokenized), file_tokens, percentile
            )
            name = publish_file(folder_uri, file_index, ".tokens", serializer)
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_docs": [serializer.n_docs],
                    "n_tokens": [serializer.n_tokens],
                }
            )

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sort_keys = ("id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_manifest(
        sorted_texts.mapInArrow(
            write_partition, "name string, n_docs bigint, n_tokens bigint"
        ),
        folder,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a folder as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``tokens``.

    ``tokens`` is a binary column of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["uri"]) as stream:
                yield from _iter_document_batches(
                    TokenFile(stream), entry["end"] - entry["n_tokens"]
                )

    manifest = with_running_totals(
        read_manifest(spark, folder), [], ["name"], {"end": col("n_tokens")}
    )
    partitioned = repartition_by_file(materialize(manifest))
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )


def _iter_document_batches(
    token_file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for start, end in split_by_weight(np.diff(token_file.doc_starts), _SLICE_TOKENS):
        ids = token_file.doc_ids[start:end]
        offsets = token_file.doc_starts[start : end + 1]
        tokens = token_file.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False)
        packed = to_binary_array(
            tokens.view(np.uint8), (offsets - offsets[0]) * tokens.itemsize
        )
        columns = [
            pa.array(ids, mask=ids == NULL_ID),
            base_offset + offsets[:-1],
            np.diff(offsets),
        ]
        yield pa.record_batch(
            [*columns, packed.cast(pa.binary())],
            ["doc_id", "start", "n_tokens", "tokens"],
        )
