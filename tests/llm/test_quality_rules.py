from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from platewise.llm import quality_rules, queries
from platewise.llm.quality_rules import Rule, apply_rules
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_as_dict, records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RANDOM_TEXTS = [
    "".join(
        Random(seed).choices(["a", "b", "é#", " ", " ", "\n", "\t", "\r\n"], k=seed)
    )
    for seed in range(150)
]


def count_by_hand(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *RANDOM_TEXTS,
        "a b c x a b c",
        "ab c d a bc d",
        "x " * 30_000,
        prose(0, 60_000),
    ]
    actual = collect_as_dict(
        apply_rules(documents(spark, texts)), "doc_id", *BASE_COUNTS
    )
    assert actual == dict(enumerate(map(count_by_hand, texts)))


def test_each_rule_flags_only_its_own_violation(spark):
    clean = prose(1)
    lines = clean.split("\n")
    violations = {
        "word_length": re.sub(r"\w{6,}", lambda match: match[0] * 3, clean.lower()),
        "symbols": clean.replace(" the ", " the ### "),
        "stop_words": re.sub(r"(?i)\b(the|of|and|to|in)\b", "", clean),
        "capitals": clean.upper(),
        "digits": re.sub(
            r"\w{6,}", lambda match: f"{match[0][:3]}{match.start():04d}", clean
        ),
        "duplicate_lines": "\n".join([*lines, *["menu"] * 13]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": clean.replace(".", "..."),
    }
    actual = collect_as_dict(
        apply_rules(documents(spark, [clean, *violations.values()])),
        "doc_id",
        "kept",
        "failed_rules",
    )
    assert actual == dict(
        enumerate([(True, []), *((False, [name]) for name in violations)])
    )


def test_base_checks_apply_without_rules_and_bounds_are_inclusive(spark):
    def make_text(n_words: int) -> str:
        return " ".join(f"w{i}" for i in range(n_words))

    docs = documents(
        spark,
        [
            make_text(49),
            make_text(50),
            make_text(50) + " x" * 50,
            make_text(50) + " x" * 51,
        ],
    )
    assert collect_as_dict(apply_rules(docs, rules=[]), "doc_id", "kept") == {
        0: False,
        1: True,
        2: True,
        3: False,
    }
    custom_result = apply_rules(docs, [Rule("long", "n_words", at_most=50)])
    assert collect_as_dict(custom_result, "doc_id", "failed_rules") == {
        0: [],
        1: [],
        2: ["long"],
        3: ["long"],
    }
    with pytest.raises(ValueError, match="n_verbs"):
        Rule("verbs", "n_verbs")


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [prose(1)] * 2, ids=[None, None]), "kept", "n_words", "col"
    )
    actual = [
        (row["kept"], row["n_words"], row["col"], row["a.b"])
        for row in records(apply_rules(docs))
    ]
    assert actual == [(True, 120, "mine", "mine")] * 2
    assert apply_rules(documents(spark, [])).count() == 0


def test_quality_filter_splits_text_once_without_shuffle(spark, tiny_dir):
    filtered = quality_rules.apply_rules(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ).filter("kept")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_remove") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_query_matches_reference_sql(spark, tmp_path, small_dir):
    for data_dir in (
        small_dir,
        write_data_folder(tmp_path, documents=table([*EDGE_CASE_TEXTS, *RANDOM_TEXTS])),
    ):
        assert_same_rows(
            queries.quality_verdicts(spark, data_dir),
            run_sql(queries.QUALITY_VERDICTS_SQL, data_dir),
        )


def test_quality_filter_agrees_with_labels(small_dir):
    labeled_sql = f"FROM ({queries.QUALITY_VERDICTS_SQL}) JOIN labels USING (doc_id) WHERE n_words >= 50"
    assert run_sql(f"{labeled_sql} AND kept <> (quality = 1)", small_dir).num_rows <= 1
