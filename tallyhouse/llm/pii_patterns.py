"""The personal data that has a fixed form and a check of its own."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A piece of personal data, in code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int


# Maps each kind to (required character, pattern). If no match starts at a run of characters, none
# starts at any suffix of that run either, so (*SKIP) keeps the search linear.
_PATTERNS = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ),
    "ip": (".", regex.compile(r"[0-9]++(*SKIP)(\.[0-9]+){3}")),
    "card": ("", regex.compile(r"[0-9](?:[\x20-]?[0-9])+")),
    "phone": ("+", regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
}
PATTERN_KINDS = tuple(_PATTERNS)
# Text without any of these characters cannot match a pattern.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern) in _PATTERNS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid_match(kind, match[0])
    ]


def is_valid_match(kind: str, value: str) -> bool:
    """Return whether a value's digits are valid for its kind. Kinds without a check always pass."""
    digits = [int(digit) for digit in value if "0" <= digit <= "9"]
    if kind == "card":
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            16 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
        )
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "ip" and "." in value:
        return all(float(octet) <= 255 for octet in regex.findall("[0-9]+", value))
    return True
