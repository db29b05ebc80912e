"""Corpus queries that run against a data directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from platewise import files
from platewise.llm import (
    bpe,
    capture_index,
    embeddings,
    importance,
    licenses,
    mixing,
    quality_rules,
    sanitization,
    simhash,
    token_files,
    warc,
)
from platewise.llm.identifiers import IDENTIFIER_KINDS
from platewise.operators.joins import Lookup
from platewise.operators.sizing import spread
from platewise.workspace import scratch_folder

END_OF_DOCUMENT = 2

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus size, with at most 2 epochs per source.
STANDARD_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_table(spark, data_dir, "documents").select("doc_id", "text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document (comma-separated) and their most restrictive category."""
    return licenses.scan_licenses(_texts(spark, data_dir)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the records in capture index order."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(spread(_read_table(spark, data_dir, "pages")), archive_dir)
    histories = capture_index.build_capture_histories(
        warc.read_archives(spark, archive_dir)
    )
    return histories.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "ordinal",
        "capture_no",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, ``kept`` flag and failed rules (comma-separated)."""
    return quality_rules.apply_rules(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


_BROKEN_RULES_SQL = ", ".join(
    f"CASE WHEN {rule.count} / nullif({rule.per}, 0) NOT BETWEEN {rule.at_least} AND '{rule.at_most}'::DOUBLE "
    f"THEN '{rule.name}' END"
    for rule in quality_rules.DEFAULT_RULES
)
QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        unnest([0, 1, 2]) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeated, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: lower(word) IN {quality_rules.ALL_STOP_WORDS}
            AND word IN (lower(word), upper(word), upper(word[1]) || lower(word[2:])))) AS n_stop_words,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',', {_BROKEN_RULES_SQL}) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component within its label, at cosine similarity >= 0.98."""
    return embeddings.find_near_duplicates(_read_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND try(list_cosine_similarity(one.vector, other.vector)) >= 0.98
), reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its connected component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans including disclosing terms."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitization.sanitize(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(_format_spans(filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labeled high quality, using the positive label rate as the sample fraction."""
    docs = _texts(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels")
    positive_ids = Lookup.stored(labels.filter(col("quality") == 1).select("doc_id"))
    positive_rate = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return importance.resample(
        docs,
        positive_ids.attach(docs, "doc_id", "left_semi"),
        round(positive_rate * docs.count()),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    token_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"), token_dir, END_OF_DOCUMENT
    )
    tokenized_docs = token_files.read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``STANDARD_MIX`` samples from each document, with its source's size and target."""
    mix = mixing.mix_sources(
        spread(_read_table(spark, data_dir, "documents")), **STANDARD_MIX
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
