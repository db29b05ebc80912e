"""Tokenization with a per-worker cache of text chunks.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the resulting boundaries.
Texts are therefore split into chunks, using vectorized operations, at positions where that regex is guaranteed to
split, and only uncached chunks are tokenized. The token ids match those from tokenizing the full text.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from platewise.llm.batches import to_binary_array, to_list_array, flatten_texts

Built = TypeVar("Built")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode at once: large enough for most chunks to repeat, but small relative to worker memory.
SLICE_BYTES = 2 << 20
_ID_BYTES = 4
_MAX_CHUNKS = 1_500_000
_BYTES_PER_CHUNK = 20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_bpe(spec: Mapping[str, Any]) -> bool:
    """Return whether a tokenizer only matches added tokens, splits on the default regex and applies byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, model_options),
    ]
    options += [
        token.get(flag)
        for token in spec["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    pipeline = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return pipeline == ("BPE", "ByteLevel", True) and not any(options)


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Built], tokenizer: str
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``build(tokenizer)`` and caches the result across a worker's tasks.

    The tokenizer JSON, whose size depends on its vocabulary, is broadcast so executors do not need the file.
    """
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def get_or_build() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["tokenizer"])
        return state["built"]

    return get_or_build


class _ByteArena:
    """A fixed-size buffer of byte strings. It is never copied, and memory is committed only as it fills."""

    def __init__(self, max_items: int, max_bytes: int) -> None:
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(max_items + 1, np.int32)

    def first(self, n: int) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            n,
            [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)],
        )

    def put(self, index: int, items: pa.Array) -> bool:
        """Write items starting at ``index`` if they fit, and return whether they were written."""
        (data, offsets), start = flatten_texts(items), int(self._offsets[index])
        if fits := index + len(offsets) <= len(self._offsets) and start + len(
            data
        ) <= len(self._data):
            (
                self._data[start : start + len(data)],
                self._offsets[index : index + len(offsets)],
            ) = (data, start + offsets)
        return fits


class ChunkEncoder(ABC):
    """Encodes texts as lists of token ids, caching the ids of up to ``max_chunks`` chunks."""

    def __init__(
        self, added_tokens: Mapping[str, int], max_chunks: int = _MAX_CHUNKS
    ) -> None:
        self._chunks, self._packed_ids = (
            _ByteArena(max_chunks, _BYTES_PER_CHUNK * max_chunks) for _ in range(2)
        )
        self._n_known = 0
        # Added tokens are matched before pre-tokenization, so never split inside or immediately before one.
        self._may_cut = not any(
            char.isspace() or char in ".," for token in added_tokens for char in token
        )
        self._doubtful_leads = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }

    @abstractmethod
    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the offsets that delimit each chunk."""

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or an empty list for null."""
        data, text_offsets = flatten_texts(texts)
        boundaries = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, boundaries).cast(pa.binary()).dictionary_encode()
        packed, chunk_offsets = flatten_texts(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            packed.view(np.int32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // _ID_BYTES,
        )

    def begin_with_split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the chunks that start at a split boundary regardless of the preceding text."""
        starts = offsets[:-1]
        has_space_before_word = (data[starts] == ord(" ")) & self._begins_word(
            data.take(starts + 1, mode="clip")
        )
        return has_space_before_word & (np.diff(offsets) > 1) & self._may_cut

    def _begins_word(self, lead_bytes: np.ndarray) -> np.ndarray:
        is_word_start = lead_bytes > ord(" ")
        for ambiguous_byte in self._doubtful_leads:
            is_word_start &= lead_bytes != ambiguous_byte
        return is_word_start

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut and len(data) > 1:
            current, following = data[:-1], data[1:]
            before_word = self._begins_word(following) & ~is_boundary[1:-1]
            # Split before a word's leading space, around a line feed before a word, and between a-z and "," or ".".
            line_feed_before_word = (current == ord("\n")) & before_word
            is_letter = (current >= ord("a")) & (current <= ord("z"))
            is_boundary[:-2] |= (
                current == ord(" ")
            ) & before_word | line_feed_before_word
            is_boundary[1:-1] |= line_feed_before_word | is_letter & (
                (following == ord(",")) | (following == ord("."))
            )
        return np.flatnonzero(is_boundary)

    def _recall(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding only the cache misses."""
        matches = pc.index_in(self._chunks.first(self._n_known), distinct_chunks)
        results = self._packed_ids.first(self._n_known).filter(matches.is_valid())
        positions = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), positions)
        if len(misses):
            new_chunks = distinct_chunks.take(misses)
            ids, offsets = self.encode_chunks(new_chunks.cast(pa.string()))
            packed = to_binary_array(
                ids.astype(np.int32).view(np.uint8), offsets * _ID_BYTES
            ).cast(pa.binary())
            results = pa.concat_arrays([results, packed])
            positions = np.append(positions, misses)
            is_stored = self._chunks.put(
                self._n_known, new_chunks
            ) and self._packed_ids.put(self._n_known, packed)
            # Frequent chunks tend to appear early, so evict the newer half when the cache is full.
            self._n_known = (
                self._n_known + len(new_chunks) if is_stored else self._n_known // 2
            )
        return results.take(np.argsort(positions))
