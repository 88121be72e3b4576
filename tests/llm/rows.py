"""Small document datasets and test helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.sources.literals import create_literal_df

SYLLABLES = "ba co di fu ga he ji ko lu ma ne po ri sa te vu".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 + 678",
    "It's  spaced oddly   here,\x1c\x85 isn't it?\r\n\r\n  end  ",
    "ÉCOLE İstanbul ΟΔΟΣ. Straße é \U0001f600 \x00 日本語の文章です。",
    "before <|endoftext|> after",
    "la " * 40,
    "same line\n\nsame line\n \nsame line \nsame line",
    "x" * 30_000,
    generate_text(0, 60_000),
]
# The edge-case texts plus a duplicate row, a duplicate ID, null IDs, duplicate text and min/max IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(1, 80)),
    (50, generate_text(1, 80)),
    (50, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (-(2**63), generate_text(4, 80)),
    (2**63 - 1, generate_text(4, 80)),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name requires quoting, all set to "mine"."""
    return documents.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("mine")))


def ids_of(packed: bytes) -> tuple[int, ...]:
    """Unpack little-endian uint32 token IDs from a binary column value."""
    return tuple(np.frombuffer(packed, "<u4").tolist())


def assert_same_multiset(actual: Iterable[object], expected: Iterable[object]) -> None:
    """Assert equal items and counts in any order. Failures show only truncated mismatches."""
    actual, expected = Counter(actual), Counter(expected)
    assert [str(item)[:200] for item in (actual - expected) + (expected - actual)] == []


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
