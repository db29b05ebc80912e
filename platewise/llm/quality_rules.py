"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. There is no shuffle, no Python runs on
the executors, and the cost per text is dominated by sorting its words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from platewise.llm.expressions import (
    bind,
    text_or_empty,
    window_at,
    window_starts,
    words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(
    sorted({word for word_list in STOP_WORDS.values() for word in word_list.split()})
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RESULT_COLUMNS = ("base_failed", "kept", "failed_rules")
_POSITION_BITS = 31


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of ``COUNT_COLUMNS``, or on its ratio to another. A zero denominator never fails."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(
                f"Rule {self.name} uses {', '.join(sorted(unknown))}; known counts are {COUNT_COLUMNS}"
            )

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return ~value.between(float(self.at_least), float(self.at_most))


DEFAULT_RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.06),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.3),
    Rule("digits", "n_digits", per="word_chars", at_most=0.3),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items of a sorted array that share a key with an adjacent item. An item may be returned twice."""

    def flatten_duplicate_pairs(items: Column) -> Column:
        pair_starts = F.filter(
            window_starts(items, 2), lambda i: key(items[i]) == key(items[i + 1])
        )
        return flatten(transform(pair_starts, lambda i: array(*window_at(items, i, 2))))

    return bind(sorted_items, flatten_duplicate_pairs)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the low bits. Sorting
    these finds the few candidate duplicates, which are then compared as text, so hash collisions do not affect the count.
    """

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(
            xxhash64(*window_at(tokens, start, REPEAT_WINDOW)), _POSITION_BITS
        ).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window_at(tokens, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    sorted_hashes = sort_array(
        transform(window_starts(tokens, REPEAT_WINDOW), pack_hash_and_position)
    )
    candidates = array_distinct(
        _adjacent_duplicates(
            sorted_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
        )
    )
    duplicates = _adjacent_duplicates(
        sort_array(transform(candidates, resolve_ngram)), lambda ngram: ngram["text"]
    )
    word_positions = transform(
        duplicates,
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return size(array_distinct(flatten(word_positions)))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct with one field for each of ``COUNT_COLUMNS``."""
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return bind(
        words(text),
        lambda tokens: bind(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return bind(trimmed, lambda text: text.endswith("...") | text.endswith("…"))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Evaluate the quality rules on each text, adding ``COUNT_COLUMNS`` and ``RESULT_COLUMNS``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines equal to an
    earlier one, and ``n_repeat_words`` counts words in any trigram that occurs more than once. ``base_failed`` flags
    texts with fewer than 50 words or more than half of their words repeated, regardless of ``rules``.
    ``failed_rules`` lists the violated rules in the order given, and ``kept`` is true if all checks pass.

    Bounds are inclusive. Null is treated as empty text: all counts are zero and the base check fails. Rows are
    evaluated independently, so duplicates are preserved and empty input gives an empty result. Texts are never
    truncated. Other columns pass through, unless a count or result column of the same name replaces them.
    """

    def evaluate_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        violations = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(violations)
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    # Inline a single struct so it is evaluated once, no matter how many fields downstream filters and projections use.
    results = transform(
        array(_compute_text_counts(text_or_empty(text_column), stop_words)),
        evaluate_rules,
    )
    return docs.drop(*COUNT_COLUMNS, *RESULT_COLUMNS).select("*", inline(results))
