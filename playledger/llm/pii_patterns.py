"""Detect fixed-format PII with regexes: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns always consume the leading run, but only count as PII if the optional group matches.
# This scans a long non-matching run once, instead of rescanning it from each of its characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        spans += [
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if match[1] and _is_ip_address(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(extract_digits(match[0]))
        ]
        spans += [
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if _is_phone(extract_digits(match[0]))
        ]
    return spans


def extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_phone(digits: str) -> bool:
    return 9 <= len(digits) <= 15


def _is_card(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
