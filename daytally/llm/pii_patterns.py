r"""Regex detection of fixed-format PII. Matches of each kind are leftmost and non-overlapping.

    email   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip      [0-9]+(\.[0-9]+){3}, with no octet above 255
    card    [0-9]([ -]?[0-9])+, with 16 to 19 digits that pass the Luhn check
    phone   \+[0-9][ ().0-9-]+[0-9], with 8 to 15 digits

A match that fails validation is dropped without trying a shorter match.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A code point range from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def is_card_number(text: str) -> bool:
    """Return whether the text contains 16 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(text) if digit.isdecimal()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    return is_card_number(match[0])


def _is_phone(match: re.Match) -> bool:
    return 8 <= sum(map(str.isdigit, match[0])) <= 15


# Per kind: prefilter characters (a match must contain one), the regex and a validator. The first two regexes
# also consume runs that cannot be valid, because retrying at each position of a long run takes quadratic time.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        _is_email,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return the validated matches, ordered by kind (as in `PATTERN_KINDS`) and then by start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _RULES.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
