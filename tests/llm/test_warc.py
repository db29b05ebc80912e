"""Test lossless WARC round trips and check the capture index against a reference sort. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections import Counter
from datetime import datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import capture_index, queries, warc
from tests.llm.samples import write_data_folder, prose, with_conflicting_columns
from tests.rows import collect_as_dict, records

NOON = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
PAGES_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "seen": pa.timestamp("us", "UTC"),
    }
)
PAGES = [
    (5, "https://example.com/a", "<p>é😀</p>", NOON),
    (3, "http://www.Example.com:80/a/#top", "<p>é😀</p>", NOON + timedelta(days=1)),
    (4, None, None, None),
    (9, "", "", NOON),
    (
        -1,
        "https://example.org/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        NOON,
    ),
    (8, "https://example.net/", prose(0, 80_000), NOON),
    *(
        (page_id, f"https://example.net/{page_id}", prose(page_id % 7 + 1), NOON)
        for page_id in range(20, 60)
    ),
]


def pages(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_ARROW_SCHEMA.names, row, strict=True)) for row in rows],
        PAGES_ARROW_SCHEMA,
    )


def test_warc_query_matches_brute_force_reference(spark, tmp_path):
    expected = {}
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        original_id = min(page[0] for page in PAGES if (page[2] or "") == (html or ""))
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[page_id] = (
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )
    result_df = queries.warc_round_trip(
        spark, write_data_folder(tmp_path, pages=pages(PAGES))
    )
    assert (
        collect_as_dict(
            result_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_pages_round_trip_through_standard_warc_records(spark, tmp_path, at_scale):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages(PAGES)), "payload", "sha1", "original"
    )
    warc.write_archives(pages_df, str(tmp_path), archive_bytes=1500, time_column="seen")
    assert collect_as_dict(
        warc.read_pages(spark, str(tmp_path)), "page_id", "html"
    ) == {row[0]: row[2] or "" for row in PAGES}
    assert len(list(tmp_path.glob("*.warc.gz"))) > 8

    locations = collect_as_dict(
        warc.read_archives(spark, str(tmp_path)),
        "page_id",
        "archive",
        "offset",
        "length",
    )
    raw_records = {
        page_id: gzip.decompress(
            (tmp_path / archive).read_bytes()[offset : offset + length]
        ).decode()
        for page_id, (archive, offset, length) in locations.items()
    }
    assert raw_records[3].startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and raw_records[3].endswith("\r\n\r\n<p>é😀</p>\r\n\r\n")
    assert (
        f"WARC-Refers-To: {re.search('WARC-Record-ID: (<.*>)', raw_records[3])[1]}"
        in raw_records[5]
    )
    assert (
        "WARC-Refers-To-Date: 2024-03-11T12:00:00Z" in raw_records[5]
        and "<p>" not in raw_records[5]
    )
    assert (
        "WARC-Target-URI: https://example.org/x%20y%0D%0AWARC-Type:%20revisit\r\n"
        in raw_records[-1]
    )


def test_revisit_records_handle_small_payloads_duplicate_rows_and_null_ids(
    spark, tmp_path
):
    rows = [
        (1, "u", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (3, "u", "abcd"),
        (3, "v", "abcd"),
        (None, "u", "abcd"),
    ]
    warc.write_archives(
        spark.createDataFrame(pages((*row, None) for row in rows)),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .select("page_id", "url", "refers_to")
        .collect()
    )
    expected = [
        (1, "u", None),
        (2, "u", None),
        (3, "u", None),
        (3, "u", None),
        (3, "v", 3),
        (None, "u", 3),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        records(
            queries.warc_round_trip(spark, write_data_folder(tmp_path, pages=pages([])))
        )
        == []
    )


def test_corruption_error_includes_archive_name(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(pages(PAGES[:1])), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    original_bytes = path.read_bytes()
    # The archive is corrupted on purpose.
    tampered_bytes = gzip.compress(
        gzip.decompress(original_bytes).replace(b"<p>", b"<b>")
    )
    for content, expected_error in (
        (original_bytes[:-9], "cut short"),
        (tampered_bytes, "does not match its digest"),
    ):
        path.write_bytes(content)
        with pytest.raises(
            ValueError, match=f"{path.name} is damaged.*{expected_error}"
        ):
            list(warc._read_archive(path.as_uri()))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(list(map(iter, runs)))) == sorted(
        line for run in runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://me@example.com:80/a/": "com,example)/a",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(expected_keys)}))
    assert (
        collect_as_dict(
            urls_df.withColumn("key", capture_index.url_key("url")), "url", "key"
        )
        == expected_keys
    )


@pytest.mark.parametrize(("n_ranges", "block_lines"), [(1, 2), (9, 3)])
def test_histories_are_globally_sorted_when_url_spans_range_partitions(
    spark, configure, n_ranges, block_lines
):
    configure("spark.sql.session.timeZone", "America/New_York")
    rng = Random(4)
    rows = [
        (
            f"http://example.com/{rng.choice(['hot', rng.randrange(40)])}",
            NOON + timedelta(hours=hours),
        )
        for hours in rng.choices(range(-12, 12), k=600)
    ] + [(None, NOON), ("http://example.com/hot", None)]
    captures_df = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["url", "captured_at"])
    ).repartition(7)
    captures_df = with_conflicting_columns(captures_df, "line", "ordinal")
    histories_df = capture_index.build_capture_histories(
        captures_df, n_ranges, block_lines
    )

    actual = histories_df.toArrow().to_pylist()
    capture_counts = Counter()
    expected = sorted(
        rows, key=lambda row: (row[0] or "", row[1] or NOON - timedelta(days=9))
    )
    assert [(row["url"], row["captured_at"]) for row in actual] == expected
    for ordinal, row in enumerate(actual, 1):
        capture_counts[row["url"]] += 1
        assert (row["ordinal"], row["capture_no"], row["line"]) == (
            ordinal,
            capture_counts[row["url"]],
            "mine",
        )
