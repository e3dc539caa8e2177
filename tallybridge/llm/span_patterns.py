"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Emails are matched outward from the '@', and IP addresses only from the start of a digit run. This gives the same
# matches as a plain left-to-right search, but stays linear on long runs of letters or digits.
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every match contains a digit or an '@'.
_DIGIT_OR_AT = re.compile(r"[0-9@]")

_OCTET = re.compile(r"0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])")


class Span(NamedTuple):
    """A PII span, given by its kind and its code point range [start, end) in the text."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    if not _DIGIT_OR_AT.search(text):
        return []
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = (
        Span(kind, *m.span())
        for kind, regex, is_valid in rules
        for m in regex.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_emails(text), *spans]


def is_card(number: str) -> bool:
    """Return whether `number` has 13 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        search_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    return all(map(_OCTET.fullmatch, match.split(".")))


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
