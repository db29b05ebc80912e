"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Stage outputs are
checkpointed as Parquet on shared storage, so no stage is recomputed and losing an executor only reruns its own tasks.
Columns other than ``DOCUMENT_COLUMNS`` and the mix position columns are dropped, texts are never truncated, and every
stage accepts an empty table.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, when

from platewise import files
from platewise.llm import bpe, mixing, quality_rules, sanitization, simhash
from platewise.llm.queries import STANDARD_MIX
from platewise.operators.sizing import spread
from platewise.progress import ProgressTracker
from platewise.session import build_session
from platewise.sources.tables import write_table
from platewise.workspace import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(*DOCUMENT_COLUMNS))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return (
        quality_rules.apply_rules(_select_documents(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        _select_documents(docs), shingle_words=3, max_distance=3
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and recompute ``n_chars``. Other rows are unchanged."""
    n_chars = when(size("spans") > 0, length("sanitized")).otherwise(col("n_chars"))
    sanitized = sanitization.sanitize(_select_documents(docs))
    return sanitized.withColumns({"text": col("sanitized"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, emitting each zero, one or two times. Texts with no words are dropped.

    Rows are returned in mix order, which is recorded in ``slot`` and ``block_offset``.
    """
    docs = _select_documents(docs)
    return mixing.resample_by_mix(
        docs, mixing.mix_sources(docs, **STANDARD_MIX), keep_place=True
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether they decode back to it. Null text yields no ids.

    If the input has mix position columns, they are preserved and the output is sorted by them.
    """
    position_columns = (
        mixing.POSITION_COLUMNS
        if set(mixing.POSITION_COLUMNS) <= set(docs.columns)
        else ()
    )
    # Spark scans files in order of size, so even rows that were written in order must be sorted again.
    docs = (
        docs.select(*DOCUMENT_COLUMNS, *position_columns).sort(*position_columns)
        if position_columns
        else _select_documents(docs)
    )
    hashed_docs = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    return bpe.round_trip(hashed_docs).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
        *position_columns,
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def _unique_stage_name(spark: SparkSession, out_dir: str, stage: str) -> str:
    """Return an unused folder name for the stage, adding a numeric suffix to preserve output of interrupted runs."""
    candidates = (
        stage if attempt == 1 else f"{stage}-{attempt}" for attempt in count(1)
    )
    return next(
        name
        for name in candidates
        if not files.exists(spark, files.join_path(out_dir, name))
    )


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new folder named after it under ``out_dir``, then is marked complete with its row count.
    ``out_dir`` defaults to a temporary folder that is deleted when the application exits. Rerunning with the same
    folders resumes after the last completed stage.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus")
    source_path = files.join_path(sf_dir, "documents.parquet")
    docs = spark.read.parquet(source_path)
    progress = ProgressTracker(
        spark,
        out_dir,
        {"documents": files.uri(spark, source_path), "stages": list(dict(STAGES))},
    )
    for name, stage in STAGES:
        if not progress.is_finished(name):
            folder = _unique_stage_name(spark, out_dir, name)
            output_table = write_table(stage(spark, docs, sf_dir), out_dir, folder)
            progress.finish(name, folder=folder, n_rows=output_table.n_rows)
        docs = spark.read.parquet(
            files.join_path(out_dir, progress.facts(name)["folder"])
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and log each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir",
        help="where the stages are kept; name it again to resume a stopped run",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    run(build_session(), options.data_dir, options.out_dir)


if __name__ == "__main__":
    main()
