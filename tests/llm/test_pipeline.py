from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from platewise.llm import mixing
from platewise.llm.queries import STANDARD_MIX
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    load_library_tokenizer,
    prose,
    table,
    with_conflicting_columns,
)
from tests.rows import records


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [prose(seed) for seed in range(60)]
    # The email address is fictional.
    pii_text = f"{prose(60, 2000)} ada@example.com"
    texts = [
        *clean,
        pii_text,
        f"{pii_text} indeed",
        clean[0],
        clean[1].upper(),
        "spam " * 80,
        *EDGE_CASE_TEXTS,
    ]
    docs = table(texts, sources=[("a", "b", None)[i % 3] for i in range(len(texts))])
    docs = docs.append_column("kept", pa.array([False] * len(texts)))
    tokenized = records(
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, documents=docs), str(tmp_path / "out")
        )
    )
    filtered, deduplicated, sanitized, mixed = (
        pq.read_table(tmp_path / "out" / name).sort_by("doc_id").to_pydict()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert all(
        tuple(stage) == corpus_pipeline.DOCUMENT_COLUMNS
        for stage in (filtered, deduplicated, sanitized)
    )
    assert tuple(mixed) == (*corpus_pipeline.DOCUMENT_COLUMNS, "slot", "block_offset")
    assert (filtered["doc_id"], deduplicated["doc_id"]) == (
        list(range(63)),
        list(range(61)),
    )
    assert sanitized["text"] == [*clean, pii_text.replace("ada@example.com", "[EMAIL]")]
    assert sanitized["n_chars"] == list(map(len, sanitized["text"]))

    # The sources have 4,401, 2,400 and 2,400 words (9,201 total) and split a 13,801.5-word budget 3:1:2.
    word_counts = Counter()
    for source, text in zip(mixed["source"], mixed["text"], strict=True):
        word_counts[source] += len(text.split())
    assert (word_counts["b"], word_counts[None]) == (2280, 4560) and abs(
        word_counts["a"] - 6901
    ) <= 1001
    assert max(Counter(mixed["doc_id"]).values()) == 2

    tokenizer = load_library_tokenizer()
    assert sorted(row["doc_id"] for row in tokenized) == mixed["doc_id"]
    for row in tokenized:
        assert (
            row["round_trips"]
            and row["ids"] == tokenizer.encode(sanitized["text"][row["doc_id"]]).ids
        )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("quality_rules", 3), ("simhash_dedup", 9), ("personal_data", 12), ("bpe", 12)],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, n_rows):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)]
    docs = documents(
        spark,
        texts,
        ids=[*range(len(EDGE_CASE_TEXTS)), 20, 20, None],
        sources=[None] * len(texts),
    )
    docs = with_conflicting_columns(docs, "kept", "spans", "ids", "text_sha256")
    assert len(records(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))) == n_rows


def test_mixing_stage_handles_edge_case_rows_in_isolation(spark):
    texts = [None, "", " \n", prose(1), prose(1), prose(2)]
    docs = documents(
        spark, texts, ids=[0, 1, 2, 20, 20, None], sources=[None] * len(texts)
    )
    mixed = corpus_pipeline.mix_sources(
        spark, with_conflicting_columns(docs, "size", "taken", "row", "key"), ""
    )
    # Two documents of equal size share a budget of 1.5 times their total word count.
    sample_counts = Counter(row["doc_id"] for row in records(mixed))
    assert set(sample_counts) == {20, None} and sorted(sample_counts.values()) == [1, 2]


def test_input_sorted_by_source_is_written_in_schedule_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(
        spark, [prose(seed, 700) for seed in range(60)], sources=sorted("abc" * 20)
    )
    schedule = (
        mixing.mix_sources(docs, **STANDARD_MIX)
        .schedule.toPandas()
        .sort_values(["slot", "block_offset"])
    )
    schedule["taken"] = schedule.groupby(["doc_id", "epoch"])["length"].transform("sum")
    columns = ["doc_id", "source", "slot", "block_offset"]
    expected = schedule.query("doc_offset == 0 and taken >= 350")[columns].to_dict(
        "records"
    )

    for name, stage in corpus_pipeline.STAGES[-2:]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs, part_files = spark.read.parquet(str(tmp_path / name)), sorted(
            (tmp_path / name).glob("*.parquet")
        )
        written = [
            row for path in part_files for row in pq.read_table(path).to_pylist()
        ]
        assert len(part_files) > 1 and {row["source"] for row in written[:24]} == set(
            "abc"
        )
        assert [
            {column: row[column] for column in columns} for row in written
        ] == expected


def test_interrupted_run_resumes_without_overwriting_partial_output(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path, documents=table([prose(1), prose(2), "short"])
    )
    output_dir = tmp_path / "out"

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[0], ("bpe", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    # Simulate a partially written file.
    (output_dir / "bpe").mkdir()
    (output_dir / "bpe" / "part-0.parquet").write_text("cut short")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("quality_rules", interrupt), ("bpe", corpus_pipeline.tokenize)],
    )
    corpus_pipeline.main([data_dir, str(output_dir)])
    assert json.loads((output_dir / "_progress" / "bpe").read_text()) == {
        "folder": "bpe-2",
        "n_rows": 2,
    }
    assert (output_dir / "bpe" / "part-0.parquet").read_text() == "cut short"
    assert sorted(
        row["doc_id"]
        for row in records(corpus_pipeline.run(spark, data_dir, str(output_dir)))
    ) == [0, 1]

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="other arguments"):
        corpus_pipeline.run(
            spark,
            write_data_folder(tmp_path / "other", documents=table([])),
            str(output_dir),
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        records(
            corpus_pipeline.run(spark, write_data_folder(tmp_path, documents=table([])))
        )
        == []
    )
