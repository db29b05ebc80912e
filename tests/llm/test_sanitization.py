"""All addresses, numbers and names in these tests are synthetic."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import queries
from platewise.llm.identifiers import (
    IDENTIFIER_KINDS,
    EntityFinder,
    mask_spans,
    sort_spans,
    replace_spans,
)
from platewise.llm.sanitization import (
    SanitizationPolicy,
    taxonomy_generalizer,
    sanitize,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    prose,
    sha256,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_as_dict, records

ENTITY_FINDER = EntityFinder()
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_is_valid(kind: str, candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if reference_is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


_FRAGMENTS = [
    *"@.+-_ ()a01é😀٣",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "+1",
    "0000",
    "4111 1111",
    "555-0199",
]


@settings(database=None, deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join))
def test_detected_identifiers_match_reference_patterns(text):
    spans = sort_spans(ENTITY_FINDER(text))
    assert [span[:3] for span in spans] == reference_spans(text)
    assert len(mask_spans(text, spans)) == len(text)


def test_detection_takes_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for fragment in ("a", "7", "7 ", "+1 ", "a@", "a."):
        assert not ENTITY_FINDER(fragment * 200_000)
    assert [span.kind for span in ENTITY_FINDER("0" * 200_000 + "1.2.3.4")] == ["ip"]
    assert time.process_time() - start_time < 10


def test_overlapping_identifiers_get_single_placeholder():
    text = "ring +1 10.20.30.40 55 or write 10.0.0.1@example.com!"
    assert (
        replace_spans(text, sort_spans(ENTITY_FINDER(text)))
        == "ring [PHONE] or write [EMAIL]!"
    )


def test_personal_data_query_counts_and_hashes_code_point_spans(spark, tmp_path):
    mixed_text = "😀 ada@example.com 192.0.2.1, 999.0.2.1; 4111-1111-1111-1111, 4111111111111112; +1 (202) 555-0199, +1 23"
    texts = [*EDGE_CASE_TEXTS, mixed_text, f"{prose(1, 40_000)} bob@example.org"]
    actual = records(
        queries.personal_data(
            spark, write_data_folder(tmp_path, documents=table(texts))
        ),
        "doc_id",
    )
    for text, row in zip(texts, actual, strict=True):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized_spans,
            sha256(serialized_spans),
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in IDENTIFIER_KINDS
        )
    assert actual[-2]["spans"] == "email:2:17,ip:18:27,card:40:59,phone:79:96"


# The address appears in 4 of 40 documents. The disclosure score is 1 for "zoologist" and "Quarnby",
# log(8) / log(10) = 0.903 for "harpist" (4 of its 5 documents), and log(5) / log(10) for "mayor" (4 of 8).
# Other documents contain words with the prefixes "zo" and "ha", but not "qu".
MENTIONS = [
    f"Mayor and harpist ada@example.com, zoologist of Quarnby, {verb}"
    for verb in ("is", "was", "sang", "ran")
]
CORPUS = [
    *MENTIONS,
    "A harpist.",
    *["The mayor."] * 4,
    *(f"Zones of harbors and {n}" for n in range(31)),
]


@pytest.mark.parametrize(
    ("policy", "first", "bystander"),
    [
        (
            SanitizationPolicy(),
            "Mayor and ha* [EMAIL], zo* of [REDACTED], is",
            "A harpist.",
        ),
        (
            SanitizationPolicy(max_disclosure=0.91, context_chars=12),
            "Mayor and harpist [EMAIL], zo* of Quarnby, is",
            "A harpist.",
        ),
        (
            SanitizationPolicy(
                generalize=taxonomy_generalizer(
                    {"harpist": "mayor", "zoologist": "scientist"}
                ),
                everywhere=True,
            ),
            "Mayor and mayor [EMAIL], [REDACTED] of [REDACTED], is",
            "A mayor.",
        ),
    ],
)
def test_quasi_identifiers_are_generalized_or_redacted(
    spark, request, policy, first, bystander
):
    if policy == SanitizationPolicy():
        request.getfixturevalue("at_scale")
    actual = collect_as_dict(
        sanitize(documents(spark, CORPUS), policy), "doc_id", "sanitized"
    )
    assert (actual[0], actual[4]) == (first, bystander)
    assert [actual[doc_id] for doc_id in range(5, 40)] == CORPUS[5:]


FILLER = "and so on " * 500


@pytest.mark.parametrize("is_large", [False, True])
def test_redacts_quasi_identifier_thousands_of_characters_from_entity(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    sensitive_texts = [
        f"Quarnby {verb} {FILLER}ada@example.com" for verb in ("wrote", "asked")
    ]
    unrelated_texts = [f"{FILLER}{n}" for n in range(20)]
    actual = collect_as_dict(
        sanitize(documents(spark, [*sensitive_texts, *unrelated_texts])),
        "doc_id",
        "sanitized",
    )
    expected = [f"[REDACTED] {verb} {FILLER}[EMAIL]" for verb in ("wrote", "asked")]
    assert actual == dict(enumerate([*expected, *unrelated_texts]))


@pytest.mark.parametrize(
    "policy", [SanitizationPolicy(), SanitizationPolicy(context_chars=100)]
)
def test_distant_occurrences_do_not_lower_disclosure_score(spark, policy):
    near_texts = [f"{n} {FILLER}Quarnby ada@example.com" for n in range(4)]
    far_texts = [f"{n} Quarnby {FILLER}ada@example.com" for n in range(4, 10)]
    docs_df = documents(spark, [*near_texts, *far_texts, *[FILLER] * 30])
    actual = collect_as_dict(sanitize(docs_df, policy), "doc_id", "sanitized")
    assert sorted(
        doc_id for doc_id, text in actual.items() if "[REDACTED]" in text
    ) == list(range(10))
    assert not any("Quarnby" in text for text in actual.values())


def test_name_inside_email_address_does_not_lower_disclosure_score(spark):
    texts = [
        f"{prefix} ada@example.com"
        for prefix in ("Ada is", "Ada has", "ask", "try", "see")
    ]
    actual = collect_as_dict(
        sanitize(documents(spark, [*texts, *["nothing"] * 20])), "doc_id", "sanitized"
    )
    assert [actual[doc_id] for doc_id in range(3)] == [
        "[REDACTED] is [EMAIL]",
        "[REDACTED] has [EMAIL]",
        "ask [EMAIL]",
    ]


def test_protected_names_are_redacted_and_duplicates_do_not_inflate_counts(spark):
    texts = [
        "ADA  the luthier",
        "luthier Ada",
        "Adams",
        *["cooper bob@example.org"] * 3,
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, 3, 3, None, 6, 7]),
        "spans",
        "row",
        "terms",
    )
    result_df = sanitize(docs_df, SanitizationPolicy(protected_names=["ada"]))
    assert result_df.columns == [*docs_df.drop("spans").columns, "spans", "sanitized"]
    expected = [
        "[NAME]  the [REDACTED]",
        "[REDACTED] [NAME]",
        "Adams",
        *["cooper [EMAIL]"] * 3,
        None,
        "",
    ]
    assert sorted(map(repr, result_df.toArrow()["sanitized"].to_pylist())) == sorted(
        map(repr, expected)
    )


def test_handles_empty_input_and_entity_in_every_row(spark):
    assert records(sanitize(documents(spark, []))) == []
    result_df = sanitize(documents(spark, ["ask a@b.c now", "ask a@b.c later"]))
    assert collect_as_dict(result_df, "doc_id", "sanitized") == {
        0: "ask [EMAIL] now",
        1: "ask [EMAIL] later",
    }
