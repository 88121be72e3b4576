"""Feature extraction for PII candidates: the format of the span and its surrounding context."""

from __future__ import annotations

import ipaddress
import re
import string

from carrydesk.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

# Context keywords for each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip ipv address host client server adresse dirección".split(),
    "card": "card visa mastercard amex credit kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "ssn": "ssn social security taxpayer".split(),
    "secret": "password passwd pwd passwort secret token key bearer".split(),
}
# Context keywords that suggest a number or code is not PII.
NON_PII_CUES = (
    "order invoice isbn doi sku serial tracking ref ticket version build commit sha checksum "
    "total price date page rechnung commande factura"
).split()
# Common email TLDs, and the documented access key prefixes of some services.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co uk de fr es eu ca".split()
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

WORD = re.compile(r"[^\W\d_]+")
GROUP = re.compile(r"[^\W_]+")
DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
)
NUMBER_BEFORE = re.compile(r"([0-9]+)([^\w\n]{0,3})\Z")
NUMBER_AFTER = re.compile(r"([^\w\n]{0,3})([0-9]+)")
ADJACENT_CHAR_CLASSES = (
    string.whitespace,
    "\"'",
    "=:",
    ".-/",
    "+(",
    "$€£#",
    string.digits,
)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    return [
        *_extract_format_features(span.kind, value),
        *_extract_context_features(span.kind, value, before, after),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in GROUP.findall(value)] or [0]
    return [
        KINDS.index(kind),
        _is_well_formed(kind, value, digits),
        len(value),
        len(digits),
        len(digits) / len(value),
        int(digits[:1] or -1),
        len(set(value)) / len(value),
        (value != value.lower()) + 2 * (value != value.upper()),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        *map(value.count, " .-"),
        "(+".find(value[0]),
        value.count("(") != value.count(")"),
        any(symbol in value for symbol in "@[{("),
        DATE.search(value) is not None,
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether the value passes the format or checksum validation for its kind."""
    match kind:
        case "email":
            return GROUP.findall(value)[-1].lower() in TOP_LEVEL_DOMAINS
        case "ip":
            return _is_ip_address(
                value if ":" in value else re.sub(r"[^0-9]+", ".", value)
            )
        case "card":
            return passes_luhn(digits)
        case "phone":
            return len(digits) == 11 if digits[0] == "1" else 10 <= len(digits) <= 13
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return value.startswith(KEY_PREFIXES)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_context_features(
    kind: str, value: str, before: str, after: str
) -> list[float]:
    preceding_words = WORD.findall(before.lower())[: -CONTEXT_WORDS - 1 : -1]
    left_match = NUMBER_BEFORE.search(before)
    right_match = NUMBER_AFTER.match(after)
    return [
        _cue_distance(preceding_words, CUES[kind]),
        _cue_distance(preceding_words, NON_PII_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        _adjacent_char_class(before[-1:]),
        _adjacent_char_class(after[:1]),
        *_adjacent_digit_features(
            value, *(left_match.group(2, 1) if left_match else ("", ""))
        ),
        *_adjacent_digit_features(
            value, *(right_match.group(1, 2) if right_match else ("", ""))
        ),
    ]


def _cue_distance(words: list[str], cues: list[str]) -> int:
    """Return the number of words between the span and the nearest preceding cue."""
    return next(
        (distance for distance, word in enumerate(words) if word in cues), CONTEXT_WORDS
    )


def _adjacent_char_class(character: str) -> int:
    """Classify a character adjacent to the span. A text boundary counts as whitespace."""
    matches = (
        index for index, chars in enumerate(ADJACENT_CHAR_CLASSES) if character in chars
    )
    return next(matches, len(ADJACENT_CHAR_CLASSES) if character.isalnum() else -1)


def _adjacent_digit_features(value: str, separator: str, digits: str) -> list[float]:
    """Return an adjacent digit group's length and whether it appears to continue the span."""
    return [
        len(digits),
        bool(digits) and separator in value,
        bool(digits) and " " not in separator,
    ]
