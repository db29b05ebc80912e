"""Detect PII in text: email addresses, IP addresses, card numbers, phone numbers and protected names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Tie-break order for spans with the same start. The last two are protected names and terms that re-identify an entity.
KINDS = (*IDENTIFIER_KINDS, "name", "term")

_NOT_DIGITS = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span and its replacement. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(found: str) -> str:
    return _NOT_DIGITS.sub("", found)


def _normalize_ip_address(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(found: str) -> str | None:
    if not 12 <= len(digits := _extract_digits(found)) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone_number(found: str) -> str | None:
    return digits if 9 <= len(digits := _extract_digits(found)) <= 15 else None


# Maps each kind to a regex and a normalizer that returns None for invalid matches. The lookbehinds only prevent
# retrying inside a run of characters that already failed to match, which keeps the search linear in the text length.
_PATTERNS: dict[str, tuple[str, Callable[[str], str | None]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        str.lower,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _normalize_ip_address),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _normalize_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
}


class EntityFinder:
    """Finds identifiers and case-insensitive, whole-word matches of ``protected_names``."""

    def __init__(self, protected_names: Sequence[str] = ()) -> None:
        self._patterns = {
            kind: (regex.compile(pattern), normalize)
            for kind, (pattern, normalize) in _PATTERNS.items()
        }
        if names := [name for name in protected_names if name]:
            self._patterns["name"] = (
                regex.compile(r"(?i)(?<!\w)\L<names>(?!\w)", names=names),
                str.lower,
            )

    def __call__(self, text: str) -> dict[Span, str]:
        """Map each matched span to its entity key. Matches are leftmost and overlap only if their kinds differ."""
        return {
            Span(kind, *match.span(), f"[{kind.upper()}]"): f"{kind}:{entity}"
            for kind, (pattern, normalize) in self._patterns.items()
            for match in pattern.finditer(text)
            if (entity := normalize(match[0]))
        }


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Apply the replacements of sorted spans. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], span.replacement)
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with spaces, preserving the text length."""
    parts, cursor = [], 0
    for span in spans:
        parts += (text[cursor : span.start], " " * (span.end - max(cursor, span.start)))
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
