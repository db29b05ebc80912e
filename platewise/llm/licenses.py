"""Detect licences by normalizing text and looking up its SHA-256 digest, so formatting differences are ignored.

Uses only built-in Spark functions. Texts are never shuffled, only one row of matches per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from platewise.llm.expressions import literal_table, text_or_empty
from platewise.llm.license_texts import (
    CATEGORIES,
    FULL_TEXT_DIGESTS,
    KNOWN_LICENSES,
    License,
)
from platewise.operators.joins import Lookup

# Maps spelling variants to a canonical form. Applied after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# The copyright match stops before any rights or licence statement on the same line.
_COPYRIGHT = (
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9<\[{])|©|\(c\) *+[0-9])"
    r"[^\n]*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_LIST_MARKER = r"(?:[0-9]{1,2}|[a-h])[.)](?= )"
_LINE_PREFIX = rf"(?md)^[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT}|{_LIST_MARKER})"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def _canonical_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and line breaks."""
    body = regexp_replace(lower(text), _LINE_PREFIX, "")
    return regexp_replace(
        replace(body, lit("&"), lit("and")), r"[^a-z\p{L}\p{N}\n]+", ""
    )


def _digest(lines: Column) -> Column:
    """Hash canonical lines after removing line breaks and normalizing spelling.

    "All rights reserved" followed by other text is stripped as part of a copyright line; alone it is kept as a notice.
    """
    normalized = regexp_replace(
        replace(lines, lit("\n")), f"{_ALL_RIGHTS_RESERVED}(?=.)", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return sha2(normalized, 256)


def canonical_digest(text: Column | str) -> Column:
    """Return a text's SHA-256, ignoring case, spacing, punctuation, list markers, copyright lines and spelling variants."""
    return _digest(_canonical_lines(text_or_empty(text)))


def license_digests(
    spark: SparkSession, licenses: Sequence[License] = KNOWN_LICENSES
) -> DataFrame:
    """Build the lookup table for :func:`scan_licenses`, with columns ``digest``, ``license`` and ``category``.

    To add licences, compute the :func:`canonical_digest` of their texts and append the rows.
    """
    rows = [
        (text, None, lic.spdx_id, lic.category)
        for lic in licenses
        for text in lic.texts()
    ]
    rows += [
        (None, FULL_TEXT_DIGESTS.get(lic.spdx_id), lic.spdx_id, lic.category)
        for lic in licenses
    ]
    entries_df = literal_table(
        spark, rows, dict.fromkeys(("text", "digest", "license", "category"), "string")
    )
    digest = coalesce("digest", canonical_digest("text")).alias("digest")
    return entries_df.dropna("all", subset=["text", "digest"]).select(
        digest, "license", "category"
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the digests of known licences.

    Returns one row per id, with
    - ``text_digest``: the canonical digest of the full text,
    - ``text_license``: the licence matching the full text, or null,
    - ``licenses``: all licences matching the full text, a paragraph or a line, sorted,
    - ``category``: the most restrictive matched category. It is ``reserved`` only if no match grants a licence,
      and ``unknown`` if there are no matches.

    Matching is exact after normalization, so one changed word prevents a match. Null is treated as empty text and
    matches nothing. Rows with the same id have their matches merged and report the minimum digest. Empty input
    gives an empty result. Texts are never truncated, and other columns are not read.
    """
    license_lookup = Lookup.computed(
        license_digests(docs.sparkSession) if catalogue is None else catalogue
    )
    text = col("text")
    is_full_text = col("unit_no") == 0
    segments = array_distinct(
        concat(array(text), split(text, "\n\n"), split(text, "\n"))
    )
    digests_df = (
        docs.select(
            col(id_column).alias("id"),
            _canonical_lines(text_or_empty(text_column)).alias("text"),
        )
        .select("id", posexplode(segments).alias("unit_no", "unit"))
        .select("id", "unit_no", _digest(col("unit")).alias("digest"))
    )
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    precedence = when(col("category") == "reserved", -1).otherwise(category_rank)
    return (
        license_lookup.attach(digests_df, "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy(col("id").alias(id_column))
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("text_digest"),
            F.min(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
            coalesce(max_by("category", precedence), lit("unknown")).alias("category"),
        )
    )
