"""Regex- and checksum-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a digit string, which is 0 for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def is_octet(digits: str) -> bool:
    """Return whether a digit string represents a value of at most 255."""
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


# Regex and validator for each PII kind. The email and IP patterns also consume incomplete matches, which the
# validator rejects. This finds the same spans without retrying the regex at every character of a long run.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
        lambda value: "." in value and all(map(is_octet, value.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and luhn_checksum(_extract_digits(value)) == 0,
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches, grouped by kind. Spans of different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
