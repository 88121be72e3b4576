"""Test winnowing fingerprints against a sequential reference and verify their match guarantees."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from carrydesk.llm.winnowing import (
    HASH_BASE,
    NGRAM_SIZE,
    HASH_MODULUS,
    WINDOW,
    format_fingerprint,
    likeness,
    matches,
    winnow,
    with_fingerprints,
)
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples


def reference_fingerprints(text, ngram_size, window_size):
    words = re.findall(r"[⺀-鿿]|[^ \t-\r⺀-鿿]{1,32}", (text or "").lower())
    digests = (xxhash.xxh64_digest(word.encode(), 42) for word in words)
    word_hashes = [
        int.from_bytes(digest, signed=True) % HASH_MODULUS for digest in digests
    ]
    if not word_hashes:
        return ()
    word_hashes += [0] * (ngram_size - len(word_hashes))
    rolling_hash, hashes = 0, []
    for outgoing, incoming in zip([0] * ngram_size + word_hashes, word_hashes):
        rolling_hash = (
            (rolling_hash - outgoing * HASH_BASE ** (ngram_size - 1)) * HASH_BASE
            + incoming
        ) % HASH_MODULUS
        hashes.append(rolling_hash)
    ngrams = list(enumerate(hashes[ngram_size - 1 :]))
    windows = (
        ngrams[i : i + window_size]
        for i in range(max(len(ngrams) - window_size + 1, 1))
    )
    return tuple(
        sorted(
            {min(reversed(window), key=lambda entry: entry[1]) for window in windows}
        )
    )


def evaluate_pair_metric(spark, pairs, metric):
    pairs_df = create_literal_df(spark, pairs, "left string, right string")
    result = metric(winnow(F.col("left")), winnow(F.col("right")))
    return [
        value for (value,) in collect_tuples(pairs_df.select(result.alias("result")))
    ]


@pytest.mark.parametrize(("gram", "window"), [(NGRAM_SIZE, WINDOW), (1, 2), (2, 9)])
def test_fingerprints_match_sequential_reference(spark, gram, window):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + n, " ".join(rng.choices("ab", k=n))) for n in range(40)
    ]
    documents = with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    result_df = with_fingerprints(documents, gram, window)
    actual = [
        (doc_id, tuple((entry["position"], entry["hash"]) for entry in fingerprint))
        for doc_id, fingerprint in collect_tuples(result_df, "doc_id", "fingerprint")
    ]
    assert_same_multiset(
        actual,
        [(doc_id, reference_fingerprints(text, gram, window)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


@pytest.mark.parametrize("length", [NGRAM_SIZE - 1, NGRAM_SIZE + WINDOW - 1])
def test_locates_shared_passage_only_when_long_enough(spark, length):
    def make_words(prefix, count):
        return "".join(f"{prefix}{i} " for i in range(count))

    pairs = [
        (
            make_words("a", n) + make_words(f"s{n}-", length) + "end",
            make_words("b", 7) + make_words(f"s{n}-", length),
        )
        for n in range(60)
    ]
    for start, pair_matches in enumerate(evaluate_pair_metric(spark, pairs, matches)):
        assert bool(pair_matches) == (length >= NGRAM_SIZE)
        assert all(
            match["left_position"] - start == match["right_position"] - 7 >= 0
            for match in pair_matches
        )


def test_similarity_measures_overlap_ignoring_case_and_whitespace(spark):
    first, second = (
        " ".join(map(str, range(start, start + 3000))) for start in (0, 1000)
    )
    pairs = [
        ("A b  c", "a\nB c"),
        (None, " "),
        ("a", ""),
        ("a b", "b a"),
        (first, second),
    ]
    assert evaluate_pair_metric(spark, pairs, likeness) == pytest.approx(
        [1, 1, 0, 0, 0.5], abs=0.02
    )


def test_ties_select_rightmost_hash(spark):
    (formatted,) = evaluate_pair_metric(
        spark, [("la " * 11, None)], lambda left, _: format_fingerprint(left)
    )
    assert [entry.split(":")[0] for entry in formatted.split(",")] == ["4", "5", "6"]


def test_empty_input_has_no_fingerprints(no_documents):
    assert with_fingerprints(no_documents).collect() == []
