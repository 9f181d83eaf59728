"""Regex detection of fixed-format PII: email addresses, IP addresses, payment card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not change what matches. They avoid retrying a long non-matching run at every character.
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = "0123456789"


class Span(NamedTuple):
    """A labeled text range in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, sorted by start, then kind. Invalid matches are dropped."""
    matches_by_kind = {"email": _find_emails(text)} if "@" in text else {}
    if any(digit in text for digit in _DIGITS):
        matches_by_kind |= {
            "ip": filter(_is_valid_ipv4, _IP.finditer(text)),
            "card": filter(_is_valid_card_number, _CARD.finditer(text)),
            "phone": (
                match
                for match in _PHONE.finditer(text)
                if 10 <= len(_digits(match)) <= 15
            ),
        }
    spans = [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end):
        yield match
        end = match.end()


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character in _DIGITS]
