"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), without Python UDFs.

A fingerprint is an array of (position, hash) entries for selected word n-grams, where position is
the zero-based word offset. Texts that share a passage of `ngram_size + window_size - 1` words share
a hash within it, while shared passages shorter than `ngram_size` words produce no match. Everything
is implemented as column expressions, so fingerprinting needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.corpus import document_text

NGRAM_SIZE = 5
WINDOW = 5

# A word is one Chinese or Japanese character, or up to 32 other non-whitespace characters.
TOKEN_PATTERN = r"[\x{2E80}-\x{9FFF}]|[^\s\x{2E80}-\x{9FFF}]{1,32}"

# Karp-Rabin parameters. Both are prime, and HASH_MODULUS * (HASH_BASE + 1) fits in a signed int64.
HASH_BASE = 1021
HASH_MODULUS = 2**52 - 47


def with_fingerprints(
    documents_df: DataFrame, ngram_size: int = NGRAM_SIZE, window_size: int = WINDOW
) -> DataFrame:
    """Add a `fingerprint` column computed from each document's text; see `winnow`."""
    return documents_df.withColumn(
        "fingerprint", winnow(document_text(), ngram_size, window_size)
    )


def winnow(
    text: Column, ngram_size: int = NGRAM_SIZE, window_size: int = WINDOW
) -> Column:
    """Fingerprint `text` by selecting the minimum hash in each window of `window_size` n-grams.

    Entries are ordered by position, and ties go to the rightmost n-gram. Case and the amount of
    whitespace are ignored. A text shorter than one n-gram or one window has a single entry, and a
    null text or one without words has none. The cost is linear in the length of the text.
    """
    if ngram_size < 1 or window_size < 2:
        raise ValueError("a k-gram needs a word, and a window two k-grams")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    word_hashes = F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(HASH_MODULUS))
    )
    ngrams = _evaluate_once(
        word_hashes, lambda values: _rolling_hashes(values, ngram_size)
    )
    minima = _evaluate_once(ngrams, lambda values: _window_minima(values, window_size))
    return F.transform(
        _evaluate_once(minima, _drop_consecutive_duplicates),
        lambda entry: F.struct(
            (-entry["before"]).alias("position"), entry["hash"].alias("hash")
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return (hash, left_position, right_position) for each hash shared by two fingerprints.

    A hash that occurs several times is reported at its first position on each side.
    """

    def tag_with_side(entries: Column, side: int) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["hash"].alias("hash"),
                F.lit(side).alias("side"),
                (side * entry["position"]).alias("order"),
            ),
        )

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        return F.when(
            (entry["hash"] == next_entry["hash"])
            & (entry["side"] < next_entry["side"]),
            F.struct(
                entry["hash"].alias("hash"),
                (-entry["order"]).alias("left_position"),
                next_entry["order"].alias("right_position"),
            ),
        )

    # Sorting puts each hash's first left occurrence immediately before its first right occurrence.
    merged = F.sort_array(F.concat(tag_with_side(left, -1), tag_with_side(right, 1)))
    return F.array_compact(
        _evaluate_once(
            merged,
            lambda entries: F.transform(
                entries, lambda x, i: match_adjacent(x, F.get(entries, i + 1))
            ),
        )
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs with hexadecimal hashes."""
    entries = F.transform(
        fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.array_join(entries, ",")


def _rolling_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Return (hash, negated position) per n-gram, so the rightmost of equal hashes sorts first.

    Array functions cannot carry state between elements, so the polynomial is evaluated at all
    positions at once, advancing one word per step. The hashes equal those of the Karp-Rabin
    recurrence. A text shorter than one n-gram is padded with zeros.
    """

    def hash_ngram(word_hash: Column, position: Column) -> Column:
        ngram_hash = word_hash
        for offset in range(1, ngram_size):
            ngram_hash = (
                ngram_hash * HASH_BASE
                + F.coalesce(F.get(word_hashes, position + offset), F.lit(0))
            ) % HASH_MODULUS
        return F.struct(ngram_hash.alias("hash"), (-position).alias("before"))

    return F.transform(_window_starts(word_hashes, ngram_size), hash_ngram)


def _window_minima(ngrams: Column, window_size: int) -> Column:
    return F.transform(
        _window_starts(ngrams, window_size),
        lambda first, i: F.least(
            first, *(F.get(ngrams, i + offset) for offset in range(1, window_size))
        ),
    )


def _drop_consecutive_duplicates(picks: Column) -> Column:
    return F.filter(
        picks, lambda x, i: ~x["before"].eqNullSafe(F.get(picks, i - 1)["before"])
    )


def _window_starts(values: Column, length: int) -> Column:
    """Return the elements that start a full window of `length`, or just the first if none does."""
    return F.slice(values, 1, F.greatest(F.size(values) - length + 1, F.lit(1)))


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once instead of for each element that uses it."""
    return F.transform(F.array(value), lambda bound: function(bound))[0]
