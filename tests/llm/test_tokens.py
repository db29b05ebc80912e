"""Test BPE and token files against the ``tokenizers`` library and with lossless round trips."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import bpe, pfor, queries, token_files
from platewise.llm.batches import lengths_to_offsets
from platewise.llm.chunking import read_tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    load_library_tokenizer,
    prose,
    sha256,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.rows import collect_as_dict, records

LIBRARY_TOKENIZER = load_library_tokenizer()
ENCODERS = {
    "own": bpe.Encoder(read_tokenizer()),
    "forgetful": bpe.Encoder(read_tokenizer(), max_chunks=12),
    "chunked library": token_files._build_hf_encoder(read_tokenizer()),
}
DECODER = bpe.Decoder(read_tokenizer())
TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(30)), prose(30, 40_000)]

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<sa1é\u00a0\u2003\u3000\x85\x1c\u088f\U00010d4a",
    "'ll",
    "<|endoftext|>",
    " the",
]
texts_strategy = st.lists(
    st.text()
    | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


def library_ids(text: str | None) -> list[int]:
    return LIBRARY_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ENCODERS)
@settings(database=None, deadline=None, max_examples=500)
@given(texts_strategy)
def test_encoding_matches_library_and_round_trips(name, texts):
    ids = ENCODERS[name](pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert DECODER(ids).to_pylist() == texts


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 50_300)), max_size=12))
def test_decoding_arbitrary_ids_matches_library(ids):
    (decoded,) = DECODER(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == LIBRARY_TOKENIZER.decode(ids, skip_special_tokens=False)


def test_merges_by_lowest_rank_then_leftmost_and_skips_stale_pairs():
    a, b, c, bc, ab, aa = range(6)
    ranks = {(b, c): 0, (a, b): 1, (a, a): 2}
    merged_ids = [bc, ab, aa]
    assert bpe.merge_symbols([a, b, c], ranks, merged_ids) == [a, bc]
    assert bpe.merge_symbols([a, a, a], ranks, merged_ids) == [aa, a]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


def test_bpe_query_hashes_match_library_ids(spark, tmp_path):
    result_df = queries.bpe_round_trip(
        spark, write_data_folder(tmp_path, documents=table(TEXTS))
    )
    assert collect_as_dict(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: (
            len(ids := library_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        )
        for doc_id, text in enumerate(TEXTS)
    }


def test_encoding_preserves_all_rows_and_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "a b"], ids=[None, None]), "ids", "decoded"
    )
    rows = records(bpe.round_trip(docs_df))
    assert [(row["ids"], row["decoded"], row["a.b"]) for row in rows] == [
        ([64, 275], "a b", "mine")
    ] * 2
    assert records(bpe.decode(bpe.encode(docs_df))) == records(docs_df.drop("ids"))
    assert records(bpe.decode(bpe.encode(documents(spark, [])))) == []
    invalid_ids_df = spark.sql(
        "FROM VALUES (0, array(64L, NULL, -5, 9999999999, 65)), (1, NULL) AS lists(n, ids)"
    )
    assert collect_as_dict(bpe.decode(invalid_ids_df), "n", "text") == {0: "ab", 1: ""}
    with pytest.raises(ValueError, match="not a byte-level"):
        bpe.encode(docs_df, tokenizer_path("word_bpe_49k.json"))


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.integers(1, 1500),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 1),
    st.floats(0.1, 100),
)
def test_pfor_round_trips_arbitrary_values(
    n, typical_bits, outlier_bits, outlier_fraction, percentile
):
    rng = np.random.default_rng(n)
    bit_widths = (
        np.where(rng.random(n) < outlier_fraction, outlier_bits, typical_bits)
        >> np.arange(n) // 700
    )
    values = rng.integers(0, 1 << bit_widths).astype(np.uint32) | np.uint32(n % 2 << 31)
    packed, lengths = pfor.pack(values, percentile)
    np.testing.assert_array_equal(
        pfor.unpack(packed, lengths_to_offsets(lengths)[:-1])[:n], values
    )


def test_pfor_patches_outlier_without_increasing_block_bit_width():
    values = 1000 + np.arange(256) % 8
    values[5] = 1000 + (0x1234 << 3) + 5
    packed, lengths = pfor.pack(values)
    assert packed[:7].tobytes() == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert packed[7:].tolist() == [0b10101010] * 32 + [0b11001100] * 32 + [
        0b11110000
    ] * 32 + [5, 0x34, 0x12]
    assert (lengths.tolist(), pfor.pack(np.full(256, 9))[1].tolist()) == ([106], [7])


def _read_stored_tokens(spark, token_dir: Path) -> list[tuple]:
    rows = records(token_files.read_token_files(spark, str(token_dir)), "start")
    assert [row["start"] for row in rows] == lengths_to_offsets(
        [row["n_tokens"] for row in rows]
    )[:-1].tolist()
    return [
        (row["doc_id"], np.frombuffer(row["tokens"], "<u4").tolist()) for row in rows
    ]


def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, tmp_path, at_scale
):
    token_dir = tmp_path / "año 1"
    ids = [7 * i % len(TEXTS) - 3 for i in range(len(TEXTS))]
    docs_df = documents(
        spark, [*TEXTS, "twice", "twice", "unnamed"], ids=[*ids, 2**40, 2**40, None]
    )
    token_files.write_token_files(
        with_conflicting_columns(docs_df, "id"),
        str(token_dir),
        2**32 - 1,
        file_tokens=700,
    )
    sorted_docs = [
        (None, "unnamed"),
        *sorted(zip(ids, TEXTS, strict=True)),
        (2**40, "twice"),
        (2**40, "twice"),
    ]
    expected = [
        (doc_id, [*library_ids(text), 2**32 - 1]) for doc_id, text in sorted_docs
    ]

    paths = sorted(token_dir.glob("*.tokens"))
    token_stream = []
    assert len(paths) > 8
    for path in paths:
        with pa.OSFile(str(path)) as handle:
            token_file = token_files.TokenFile(handle)
            for start in range(0, token_file.doc_starts[-1], 333):
                token_stream += token_file.tokens(
                    start, min(start + 333, token_file.doc_starts[-1])
                ).tolist()
    assert token_stream == [token for _, tokens in expected for token in tokens]

    # Orphan files from failed task attempts are ignored because they are not in the manifest.
    (token_dir / "00000000-000000-00000000.tokens").write_bytes(paths[0].read_bytes())
    assert _read_stored_tokens(spark, token_dir) == expected
    with pytest.raises(ValueError, match="Not a complete"):
        token_files.TokenFile(pa.BufferReader(paths[0].read_bytes()[:-1]))


def test_writer_supports_other_tokenizers_and_empty_input_but_rejects_overwrite(
    spark, tmp_path
):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(
        documents(spark, ["Hello, World"]), str(tmp_path / "words"), 0, path
    )
    ids = (
        load_library_tokenizer("word_bpe_49k.json")
        .encode("Hello, World", add_special_tokens=False)
        .ids
    )
    assert _read_stored_tokens(spark, tmp_path / "words") == [(0, [*ids, 0])]
    token_files.write_token_files(documents(spark, []), str(tmp_path / "none"), 0)
    assert _read_stored_tokens(spark, tmp_path / "none") == []
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(
            documents(spark, ["x"]), str(tmp_path / "none"), 0
        )


def test_token_file_query_returns_offsets_and_checksums(spark, tmp_path):
    result_df = queries.token_file_round_trip(
        spark, write_data_folder(tmp_path, documents=table(TEXTS))
    )
    tokens = [np.array([*library_ids(text), 2], "<u4") for text in TEXTS]
    offsets = lengths_to_offsets(list(map(len, tokens)))
    assert collect_as_dict(result_df, "doc_id", "start", "n_tokens", "ids_crc32") == {
        doc_id: (offsets[doc_id], len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(tokens)
    }
