"""Removing personal data, and the terms that would give it away again.

Identifiers and protected names are the *entities*. Masking one is not enough if the words around it occur with no
other: following Sánchez and Batet, "C-sanitized: A privacy model for document redaction and sanitization" (2016), a
term's *disclosure* of an entity is their pointwise mutual information over the entity's information content,

    log(P(entity | term) / P(entity)) / -log P(entity)

which is 1 if the term occurs only in documents with the entity and 0 if it says nothing about it. The probabilities
are shares of all documents. Texts are read several times and are not shuffled while the findings are small enough to
broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from platewise.llm.batches import iter_row_batches, limit_batch_bytes
from platewise.llm.expressions import bind, text_or_empty
from platewise.llm.identifiers import (
    EntityFinder,
    Span,
    mask_spans,
    sort_spans,
    replace_spans,
)
from platewise.operators.joins import Lookup
from platewise.workspace import materialize

REDACTION_PLACEHOLDER = "[REDACTED]"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TERM_REGEX = regex.compile(_TERM_PATTERN)
_WHOLE_TERM_REGEX = regex.compile(rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){_TERM_PATTERN}")

_MENTION_SCHEMA = pa.schema(
    {"text_key": pa.int64(), "entity": pa.binary(), "context": pa.string()}
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_REDACTION_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})

Generalizer = Callable[[Column], Column]


def by_initials(term: Column) -> Column:
    """Generalize a term to its first two characters plus ``*``, or to null if that would not mask most of it."""
    return when(length(term) > 4, concat(substring(term, 1, 2), lit("*")))


def taxonomy_generalizer(taxonomy: Mapping[str, str]) -> Generalizer:
    """Return a generalizer that maps lowercase terms to their broader terms in a small taxonomy."""
    return lambda term: try_element_at(
        map_from_arrays(lit(list(taxonomy)), lit(list(taxonomy.values()))), term
    )


@dataclass(frozen=True)
class SanitizationPolicy:
    """Protected names and disclosure thresholds for sanitization.

    A term *co-occurs* with an entity if both appear in the same text, at any distance. It discloses the entity if its
    disclosure exceeds ``max_disclosure`` and they co-occur in at least ``min_support`` distinct texts, since a single
    text cannot rule out chance. A disclosing term is generalized, or redacted if its generalization is null or also
    discloses the entity. This applies to texts that mention the entity, or to all texts if ``everywhere`` is set.

    Setting ``context_chars`` exempts terms that never occur within that many characters of the entity. It does not
    affect disclosure scores.
    """

    protected_names: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_support: int = 2
    context_chars: int | None = None
    generalize: Generalizer = by_initials
    everywhere: bool = False


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))


def _extract_features(text: Column, policy: SanitizationPolicy) -> Column:
    """Return a text's distinct lowercase terms and their generalizations."""

    def with_generalizations(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: policy.generalize(term))
        )

    return bind(_extract_terms(lower(text)), with_generalizations)


def _may_contain_entities(text: Column, policy: SanitizationPolicy) -> Column:
    return lit(True) if policy.protected_names else text.rlike("[0-9@]")


def _extract_entity_contexts(
    text: str, find_entities: EntityFinder, context_chars: int | None
) -> dict[str, set[str]]:
    """Map each entity to the whole non-entity terms within ``context_chars`` of it, or to an empty set if unset."""
    entities = find_entities(text)
    contexts = defaultdict(set)
    if context_chars is None:
        return {entity: set() for entity in entities.values()}
    masked_text = mask_spans(text, sort_spans(entities))
    for span, entity in entities.items():
        matches = _WHOLE_TERM_REGEX.finditer(
            masked_text,
            max(span.start - context_chars, 0),
            span.end + context_chars + 1,
        )
        contexts[entity].update(
            match[0] for match in matches if match.end() <= span.end + context_chars
        )
    return contexts


def _extract_mentions(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return one row per document and entity. Entities are stored as hashes."""
    protected_names = tuple(policy.protected_names)
    context_chars = policy.context_chars

    def find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_entities = EntityFinder(protected_names)
        for rows in iter_row_batches(batches):
            mentions = [
                {
                    "text_key": row["text_key"],
                    "entity": xxh3_128_digest(entity.encode()),
                    "context": " ".join(terms),
                }
                for row in rows
                for entity, terms in _extract_entity_contexts(
                    row["text"], find_entities, context_chars
                ).items()
            ]
            yield pa.RecordBatch.from_pylist(mentions, _MENTION_SCHEMA)

    candidates = texts.where(_may_contain_entities(col("text"), policy))
    return materialize(
        candidates.mapInArrow(find_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )


def _document_frequencies(
    texts: DataFrame, candidate_terms: Lookup, policy: SanitizationPolicy
) -> Lookup:
    """Return the document ``count`` for each candidate ``term``. Only counts are shuffled, never occurrences."""
    occurrences = texts.select(
        explode(_extract_features(col("text"), policy)).alias("term")
    )
    if candidate_terms.is_small:
        return Lookup.computed(
            candidate_terms.attach(occurrences, "term", "left_semi")
            .groupBy("term")
            .count()
        )
    return Lookup.computed(
        occurrences.groupBy("term")
        .count()
        .join(candidate_terms.rows.hint("merge"), "term")
    )


def _filter_texts_by_mentions(
    mentions: Lookup, texts: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return the documents that contain at least one of the given mentions."""
    candidates = (
        texts
        if mentions.is_small
        else texts.where(_may_contain_entities(col("text"), policy))
    )
    return replace(mentions, rows=mentions.rows.select("text_key")).attach(
        candidates, "text_key", "left_semi"
    )


def _frequent_entity_mentions(
    mentions: DataFrame, policy: SanitizationPolicy
) -> Lookup:
    """Return each ``entity`` that meets ``min_support``, once per ``text_key``, with its document count ``n_entity``."""
    mention_counts = mentions.groupBy("entity", "text_key").count()
    entities = mention_counts.groupBy("entity").agg(
        F.sum("count").alias("n_entity"), count("*").alias("support")
    )
    frequent_entities = Lookup.computed(
        entities.where(col("support") >= policy.min_support).drop("support")
    )
    return Lookup.computed(
        frequent_entities.attach(mention_counts.drop("count"), "entity")
    )


def _find_disclosing_pairs(
    texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Pair each ``entity`` with every ``term`` or generalization that discloses it, by document-level co-occurrence."""
    prior = col("n_entity") / max(texts.count(), 1)

    def exceeds_max_disclosure(joint_count: Column) -> Column:
        return (
            try_divide(log(joint_count / col("count") / prior), -log(prior))
            > policy.max_disclosure
        )

    frequent_mentions = _frequent_entity_mentions(mentions, policy)
    term = explode(_extract_features(col("text"), policy)).alias("term")
    terms = _filter_texts_by_mentions(frequent_mentions, texts, policy).select(
        "text_key", term
    )
    candidate_terms = (
        terms.groupBy("term")
        .count()
        .where(col("count") >= policy.min_support)
        .select("term")
    )
    doc_frequencies = _document_frequencies(
        texts, Lookup.computed(candidate_terms), policy
    )
    disclosing_pairs = (
        frequent_mentions.attach(doc_frequencies.attach(terms, "term"), "text_key")
        # Prune by upper bound: most terms are too common to disclose an entity even if all its documents contain them.
        .where(exceeds_max_disclosure(least("n_entity", "count")))
        .groupBy("entity", "n_entity", "term", "count")
        .agg(
            count("*").alias("n_together"), count_distinct("text_key").alias("support")
        )
        .where(
            (col("support") >= policy.min_support)
            & exceeds_max_disclosure(col("n_together"))
        )
        .select("entity", "term")
    )
    if policy.context_chars is None:
        return disclosing_pairs
    context_terms = mentions.select(
        "entity", explode(_extract_features(col("context"), policy)).alias("term")
    ).distinct()
    return disclosing_pairs.join(
        context_terms.hint("merge"), ["entity", "term"], "left_semi"
    )


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> Lookup:
    """Return each ``term`` that discloses an ``entity``, with its safe generalization, if any, in ``general``."""
    pairs = materialize(_find_disclosing_pairs(texts, mentions, policy))
    risky_forms = Lookup.stored(
        pairs.select(
            "entity", col("term").alias("general"), lit(True).alias("is_risky")
        )
    )
    generalized = pairs.withColumn("general", policy.generalize(col("term")))
    flagged = risky_forms.attach(generalized, ["entity", "general"], "left")
    safe_form = when(isnull("is_risky"), col("general"))
    return Lookup.computed(flagged.select("term", "entity", safe_form.alias("general")))


def _build_replacement_maps(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """For each text with disclosing terms, build a map from their original spellings to their replacements."""
    mentions = _extract_mentions(texts, policy)
    disclosing_terms = _find_disclosing_terms(texts, mentions, policy)
    if not policy.everywhere:
        disclosed_entities = replace(
            disclosing_terms, rows=disclosing_terms.rows.select("entity").distinct()
        )
        disclosed_mentions = Lookup.computed(
            disclosed_entities.attach(
                mentions.select("entity", "text_key"), "entity"
            ).distinct()
        )
        texts = _filter_texts_by_mentions(disclosed_mentions, texts, policy)
    spellings = texts.select(
        "text_key", explode(_extract_terms(col("text"))).alias("spelling")
    )
    matches = disclosing_terms.attach(
        spellings.withColumn("term", lower("spelling")), "term"
    )
    if not policy.everywhere:
        matches = disclosed_mentions.attach(
            matches, ["entity", "text_key"], "left_semi"
        )
    replacement = when(bool_and(isnotnull("general")), F.min("general")).otherwise(
        REDACTION_PLACEHOLDER
    )
    term_replacements = matches.groupBy("text_key", "spelling").agg(
        replacement.alias("replacement")
    )
    replacement_map = map_from_entries(collect_list(struct("spelling", "replacement")))
    return term_replacements.groupBy("text_key").agg(replacement_map.alias("terms"))


def _redact_text(
    text: str, replacements: Mapping[str, str], find_entities: EntityFinder
) -> tuple[list[Span], str | None]:
    spans = sort_spans(find_entities(text))
    if replacements:
        matches = _TERM_REGEX.finditer(mask_spans(text, spans))
        term_spans = [
            Span("term", *match.span(), replacements[match[0]])
            for match in matches
            if match[0] in replacements
        ]
        spans = sort_spans(spans + term_spans)
    return spans, replace_spans(text, spans) if spans else None


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Add the ``spans`` of personal data in each whole text, and the ``sanitized`` text with them replaced.

    A span has a ``kind`` of ``identifiers.KINDS``, a ``start`` and an ``end`` in code points and a ``replacement``.
    Spans are ordered by start and kind, and overlapping ones are replaced as one.

    A null or empty text has no spans and stays as it is. Repeated rows are treated alike; they count as documents,
    but as one text towards the support of a term. A disclosure exactly on the threshold is allowed, an entity in
    every document cannot be given away, and an empty table stays empty. Texts of any length are searched whole.
    Other columns pass through, unless ``spans`` or ``sanitized`` replaces them.
    """
    limit_batch_bytes(docs.sparkSession)
    text = text_or_empty(text_column)
    texts = docs.select(xxhash64(text).alias("text_key"), text.alias("text"))
    protected_names = tuple(policy.protected_names)

    @arrow_udf(from_arrow_type(_REDACTION_RESULT_TYPE))
    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find_entities = EntityFinder(protected_names)
        for candidates, replacement_maps in batches:
            rows = zip(candidates, replacement_maps.to_pylist(), strict=True)
            yield pa.array(
                [
                    (
                        _redact_text(text.as_py(), dict(entries or ()), find_entities)
                        if text.is_valid
                        else ([], None)
                    )
                    for text, entries in rows
                ],
                _REDACTION_RESULT_TYPE,
            )

    rows = docs.drop("spans", "sanitized").select(
        struct("*").alias("row"),
        col(text_column).alias("text"),
        xxhash64(text).alias("text_key"),
    )
    rows = Lookup.computed(_build_replacement_maps(texts, policy)).attach(
        rows, "text_key", "left"
    )
    # Null out texts that cannot need redaction so they are not serialized to the Python worker.
    candidate_text = when(
        _may_contain_entities(col("text"), policy) | isnotnull("terms"), col("text")
    )
    redacted = rows.withColumn("rewritten", redact(candidate_text, "terms"))
    return redacted.select(
        "row.*",
        "rewritten.spans",
        coalesce("rewritten.text", "text").alias("sanitized"),
    )
