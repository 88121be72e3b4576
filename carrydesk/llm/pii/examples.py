"""Synthetic training examples for a corpus with no annotated PII spans.

Randomly generated fake PII values are inserted into corpus passages, along with non-PII hard
negatives. Some formats are PII in any context; others, such as ten unformatted digits, count as
PII only after a cue word.
"""

from __future__ import annotations

import re
import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame

from carrydesk.llm.corpus import (
    bottom_k_by_rank,
    middle_substring,
    uniform,
    document_text,
)
from carrydesk.llm.pii.features import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    TOP_LEVEL_DOMAINS,
)
from carrydesk.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

EXAMPLE_COUNT = 10_000
MAX_PASSAGES = 1_000
PASSAGE_CHARS = 200

# Template placeholders: <d4> samples four items from alphabet d, <a3-9> three to nine, <at> one.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "a": string.ascii_lowercase,
    "e": "aeilnorstéèüöñ",
    "A": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
    "at": (" [at] ", "[at]", " (at) ", "(at)", " {at} ", " @ "),
    "dot": (".", " [dot] ", "[dot]", " (dot) ", " dot ", "[.]"),
    "tld": TOP_LEVEL_DOMAINS,
    "key": KEY_PREFIXES,
    "byte": [str(value) for value in range(256)],
    "year": [str(value) for value in range(1950, 2040)],
    "month": [f"{value:02}" for value in range(1, 13)],
    "issuer": ("40", "41", "44", "45", "49", "51", "53", "55", "22", "35", "60", "65"),
}
UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        "<a3-9>.<a5-11>@<a4-10>.<tld>",
        "<a1-7>.<d2>@<a2-8><d>.<a5-11>.<tld>",
        "<e5-11>@<e4-10>.<tld>",
        "<a4-10>@<a6-12>.<a2>",
        "<a4-10><at><a5-11><dot><tld>",
        "<a2-8>.<a4-10><at><a1-7><dot><a3-9><dot><tld>",
        "<a3-9> at <a5-11> dot <tld>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "<byte>[.]<byte>[.]<byte>[.]<byte>",
        "<byte> dot <byte> dot <byte> dot <byte>",
        "2<x3>:<x4>:<x4>:<x3>:<x4>:<x4>:<x2>:<x4>",
        "2<x3>:<x3>:<x4>::<x4>:<x3>:<x4>",
        "2<x3>:<x3>::<x>",
        "fe80::<x4>:<x4>",
    ),
    "card": (
        "<issuer><d14>",
        "<issuer><d2> <d4> <d4> <d4>",
        "<issuer><d2>-<d4>-<d4>-<d4>",
        "<issuer><d2>.<d4>.<d4>.<d4>",
        "37<d2> <d6> <d5>",
        "34<d13>",
    ),
    "phone": (
        "+1 (<d3>) <d3>-<d4>",
        "+1 <n><d2> <d3> <d4>",
        "+<n><d> <d2> <d4> <d4>",
        "+<n><d10>",
        "(<n><d2>) <d3>-<d4>",
        "<n><d2>-<d3>-<d4>",
        "<n><d2>.<d3>.<d4>",
        "1-<n><d2>-<d3>-<d4>",
        "0<n> <d2> <d2> <d2> <d2>",
        "0<n><d> <d4> <d4>",
        "0<n><d>/<d7>",
    ),
    "iban": (
        "DE00<d18>",
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "ES00 <d4> <d4> <d4> <d4> <d4>",
        "FR00<d23>",
        "GB00 <A4> <d4> <d4> <d4> <d2>",
    ),
    "ssn": ("<d3>-<d2>-<d4>",),
    "secret": ("<key><A16>", "<key><m20-48>"),
}
CONTEXTUAL_PII_TEMPLATES = {
    "email": ("<a4-10> at <a5-11>.<tld>",),
    "card": ("<d16>", "<d4> <d4> <d4> <d4>", "4<d12>"),
    "phone": (
        "<n><d9>",
        "0<d10>",
        "<n><d2>-<d4>",
        "<n><d2> <d3> <d4>",
        "<n><d2> <d3> <d3>",
    ),
    "ssn": ("<d9>", "<d3> <d2> <d4>"),
    "secret": (
        "<x16-24>",
        "<x24-64>",
        "<X16-64>",
        "<m16-40>",
        "<a4-10><d1-4>",
        "<m3-6>!<m3-6>",
    ),
}
NON_PII_TEMPLATES = (
    "<year>-<month>-<month>",
    "<year>-<month>-<month> <month>:<month>:<month>",
    "<month>.<month>.<year>",
    "<month>/<month>/<year>",
    "<year>-<year>",
    "<year> <year> <year> <year>",
    "<n>.<d3>.<d3>",
    "<n><d> <d3> <d3>",
    "$<d6>.<d2>",
    "<byte>.<d6>",
    "0.<d15>",
    "<d>.<d2>.<d4>.<d3>",
    "<d>.<d>.<d>.<d2>.<d>.<d3>",
    "978-<d>-<d3>-<d5>-<d>",
    "<d5>-<d4>",
    "<d7>",
    "1<d9>",
    "<d12>",
    "1<d12>",
    "<d18>",
    "<byte> <byte> <d> <d2> <byte> <d4> <d2>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<a5-11>_<a3-9>_<a2-8><d2>",
    "<a3-9>-<a4-10>-<a2-8>-<year>",
    "<A20>",
    "XK<d18>",
    "<a3-9> at <a4-10>.<a3-9>",
    "<x2>::<x3>",
    "key: <a5-11>",
)
CUE_TEMPLATES = ("{} ", "{}: ", "{}=", '{} = "', "{} is ", "{} number ", "{} me on ")
VALUE_SUFFIXES = ("", "", "", "", ".", ",", ")", '"', "!!", "\n")


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: frozenset[Span]


def generate_synthetic_examples(
    documents: DataFrame, count: int = EXAMPLE_COUNT
) -> list[Example]:
    """Generate `count` deterministic examples from at most `MAX_PASSAGES` short passages.

    Words containing digits or an @ are dropped because they may be unlabelled PII.
    """
    ranked = documents.select(
        (uniform("doc_id", "text") * documents.count()).alias("rank"),
        middle_substring(document_text(), PASSAGE_CHARS).alias("passage"),
    )
    passages = [row.passage for row in bottom_k_by_rank(ranked, MAX_PASSAGES).collect()]
    words = [
        word for word in " ".join(passages).split() if not re.search(r"[\d@]", word)
    ]
    rng = Random(0)
    return [_generate_example(rng, words) for _ in range(count)]


def _generate_example(rng: Random, words: list[str]) -> Example:
    """Generate an example with one or more adjacent values surrounded by a few corpus words."""
    start = rng.randrange(len(words) + 1)
    text = " ".join([*words[start : start + rng.randrange(5)], ""])
    spans = set()
    for _ in range(rng.choice((1, 1, 1, 1, 2, 2, 3))):
        kind, cue, value = _generate_value(rng)
        if cue:
            apply_case = rng.choice((str.lower, str.lower, str.title, str.upper))
            text += rng.choice(CUE_TEMPLATES).format(apply_case(cue))
        if kind:
            spans.add(Span(kind, len(text), len(text) + len(value)))
        text += (
            value + ('"' if text.endswith('"') else rng.choice(VALUE_SUFFIXES)) + " "
        )
    return Example(text + " ".join(words[start + 5 : start + 7]), frozenset(spans))


def _generate_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Return a random (PII type, optional cue word, value). The type is None for non-PII values."""
    kind = rng.choice((*KINDS, "card", "phone", "phone"))
    contextual_templates = CONTEXTUAL_PII_TEMPLATES.get(kind)
    cue, draw = rng.choice(CUES[kind]), rng.random()
    if draw < 0.4:
        value = _with_check_digits(
            kind, _fill_random_template(rng, UNAMBIGUOUS_PII_TEMPLATES[kind])
        )
        return kind, rng.choice((cue, None, None)), value
    if draw < 0.55 and contextual_templates:
        return kind, cue, _fill_random_template(rng, contextual_templates)
    templates = (
        contextual_templates
        if draw < 0.75 and contextual_templates
        else NON_PII_TEMPLATES
    )
    return (
        None,
        rng.choice((rng.choice(NON_PII_CUES), None)),
        _fill_random_template(rng, templates),
    )


def _fill_random_template(rng: Random, templates: tuple[str, ...]) -> str:
    def fill_placeholder(match: re.Match) -> str:
        size = rng.randint(int(match[2] or 1), int(match[3] or match[2] or 1))
        return "".join(rng.choices(ALPHABETS[match[1]], k=size))

    return re.sub(
        r"<([A-Za-z]+)([0-9]*)-?([0-9]*)>", fill_placeholder, rng.choice(templates)
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
