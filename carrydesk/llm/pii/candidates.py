"""Candidate generators that find all potential PII spans. Candidate spans may overlap."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrydesk.llm.pii.patterns import Span

MAX_GROUPS = 7

# Match "@" and ".", including the obfuscated forms used to evade address scrapers.
AT = r"(?:@| ?[\[({]at[\])}] ?| at | @ )"
DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
DOMAIN = rf"(?:[\w-]{{1,63}}+{DOT}){{1,5}}[^\W\d_]{{2,24}}\b"
SECRET_NAME = r"(?:password|passwd|pwd|passwort|secret|token|key)[\"']? ?[:=] ?[\"']?"

DIGIT_GROUP = re.compile(r"[0-9]+")
GROUP_SEPARATOR = re.compile(r"[ ./-]|\)[ -]?| ?\(| - ")


class CandidateGenerator(NamedTuple):
    """A span generator and `hint`, a cheap RE2 prefilter that must match any text with a span."""

    hint: str
    propose: Callable[[str], Iterator[Span]]


def generate_candidates(texts: pa.Array) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) for every candidate in a batch of texts."""
    for hint, propose in GENERATORS:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, hint, ignore_case=True)
        ).tolist():
            text = texts[row].as_py()
            yield from ((row, text, span) for span in propose(text))


def _find_match_spans(kind: str, pattern: re.Pattern, text: str) -> Iterator[Span]:
    return (Span(kind, *match.span(1)) for match in pattern.finditer(text))


def _make_regex_generator(kind: str, hint: str, pattern: str) -> CandidateGenerator:
    """Build a generator for capture group 1 of `pattern`. Use a lookahead to allow overlaps."""
    return CandidateGenerator(
        hint, partial(_find_match_spans, kind, re.compile(pattern, re.IGNORECASE))
    )


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield every sequence of adjacent digit groups whose digit count fits a PII type.

    Subsequences are included so that a number directly next to another is still found.
    """
    groups: deque[tuple[int, int]] = deque(maxlen=MAX_GROUPS)
    for match in DIGIT_GROUP.finditer(text):
        if groups and not GROUP_SEPARATOR.fullmatch(text, groups[0][1], match.start()):
            groups.clear()
        groups.appendleft(match.span())
        n_digits, end = 0, match.end()
        for n_groups, (start, group_end) in enumerate(groups, 1):
            n_digits += group_end - start
            if 7 <= n_digits <= 15:
                prev_char = text[start - 1 : start]
                has_prefix = (
                    prev_char == "+" or prev_char == "(" and ")" in text[start:end]
                )
                yield Span("phone", start - has_prefix, end)
            if 13 <= n_digits <= 19:
                yield Span("card", start, end)
            if n_digits == 9 and n_groups in (1, 3):
                yield Span("ssn", start, end)
            if n_groups == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)


def _find_iban_candidates(text: str) -> Iterator[Span]:
    """Yield a span for each possible IBAN end, since a trailing word can look like a group."""
    for match in re.finditer(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b))", text):
        for group in re.finditer(r"\w+", match[1]):
            if group.end() >= 15:
                yield Span("iban", match.start(), match.start() + group.end())


GENERATORS = (
    CandidateGenerator(r"[0-9](?:[^0-9]{0,3}[0-9]){3}", _find_number_candidates),
    CandidateGenerator(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11}", _find_iban_candidates),
    _make_regex_generator(
        "email",
        rf"{AT}[^ .]+{DOT}[^ \n]{{2}}",
        rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{AT}{DOMAIN}))",
    ),
    _make_regex_generator(
        "ip", r":[0-9a-f]*:", r"(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b"
    ),
    _make_regex_generator(
        "ip",
        r"[0-9] ?(?:[\[({]|dot)",
        rf"(?<![\w.])((?:[0-9]{{1,3}}{DOT}){{3}}[0-9]{{1,3}})\b",
    ),
    _make_regex_generator(
        "secret", SECRET_NAME, rf"{SECRET_NAME}([^\s\"',;]{{5,}}[^\s\"',;.!?)])"
    ),
    _make_regex_generator(
        "secret",
        r"[a-z][_-]*[0-9]|[0-9][_-]*[a-z]",
        r"(?<![\w-])(?=[a-z0-9_-]{16})(?=[a-z_-]*+[0-9])(?=[0-9_-]*+[a-z])([a-z0-9_-]++)(?!\w)",
    ),
)
