"""Strict PII patterns, whose matches are always redacted."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "iban", "ssn", "secret")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span of one of the `KINDS`, covering the code point offsets [`start`, `end`)."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation.

    An IP address has four octets of at most 255, a card has 16 to 19 digits that pass the Luhn
    check, and a phone number has a plus sign and 8 to 15 digits. Matches of different kinds may
    overlap. The search takes linear time, even on long runs of letters or digits.
    """
    detectors = (
        ("ip", IP, _is_ipv4_address),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def extract_digits(value: str) -> str:
    """Return the ASCII digits in `value`."""
    return NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each @ for the local part, up to the previous match."""
    min_start = 0
    for match in AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if match[1] and start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
