"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# These patterns avoid quadratic rescanning of long runs of digits or letters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for the leftmost matches of each kind that pass validation.

    An invalid match is discarded entirely; its substrings are not retried.
    """
    spans = [("email", *span) for span in _find_emails(text)] if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            spans += [
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(float(octet) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_NUMERIC_DETECTORS = [
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
]
