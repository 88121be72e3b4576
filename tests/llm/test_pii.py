"""Test strict PII matching against reference regexes, and the boosted trees on held-out examples.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carrydesk.llm.boosting import (
    BoostedTrees,
    PlattCalibrator,
    sigmoid,
    find_threshold_for_precision,
)
from carrydesk.llm.pii.examples import EXAMPLE_COUNT, generate_synthetic_examples
from carrydesk.llm.pii.patterns import find_strict_spans
from carrydesk.llm.pii.redaction import Redactor
from carrydesk.llm.queries import personal_data_spans
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- ()é\n:",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2",
    "4111",
    "1111",
    "٣",
    "AB12",
]

REDACTIONS = {
    "Write to ann.lee@example.org.": "Write to [EMAIL].",
    "or ann [at] example [dot] org today": "or [EMAIL] today",
    "by andré.müller@example.org": "by [EMAIL]",
    "from 192.0.2.17 and 2001:db8:85a3::8a2e:370:7334": "from [IP] and [IP]",
    "paid 4111 1111 1111 1111 today": "paid [CARD] today",
    "an amex 3782 822463 10005 too": "an amex [CARD] too",
    "both 4111111111111111 5555555555554444 went": "both [CARD] [CARD] went",
    "so +1 (202) 555-0143 198.51.100.77 then": "so [PHONE] [IP] then",
    "ring (202) 555-0143 or phone: 2025550143": "ring [PHONE] or phone: [PHONE]",
    "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
    "with 219-09-9999 filed": "with [SSN] filed",
    "set password=0a1b2c3d4e5f6a7b8c now": "set password=[SECRET] now",
    "1.2.3.4@example.org overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "On 2024-01-25 12:30:45 it cost 1.250.000 in all.",
    "Your order 2025550143 has shipped.",
    "Number 4111111111111112 fails its check.",
    "Fixed in commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d of version 10.0.19045.300.",
    "We met at noon.Then we left.",
]


@pytest.fixture(scope="module")
def examples(sample_documents):
    return generate_synthetic_examples(sample_documents, EXAMPLE_COUNT + 2000)


@pytest.fixture(scope="module")
def redactor(examples):
    return Redactor.fit(examples[:EXAMPLE_COUNT])


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_strict_spans_match_reference_and_are_always_reported(redactor, text):
    assert find_strict_spans(text) == reference_spans(text)
    (findings,) = redactor.find(pa.array([text]))
    assert [finding[:3] for finding in findings if finding.strict] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "a.", "a1-", "+", "f:", "key=", " at "]
)
def test_repetitive_input_is_scanned_in_linear_time(redactor, unit):
    text = f"1.2 {unit * 100_000} ann@example.org"
    start_time = time.process_time()
    (findings,) = redactor.find(pa.array([text]))
    assert ("email", len(text) - 15, len(text)) in [finding[:3] for finding in findings]
    assert time.process_time() - start_time < 5


def test_model_outperforms_strict_patterns_on_held_out_examples(examples, redactor):
    texts, true_spans = zip(*examples[EXAMPLE_COUNT:])
    expected = {(i, *span) for i, spans in enumerate(true_spans) for span in spans}
    detected = [
        (i, finding)
        for i, findings in enumerate(redactor.find(pa.array(texts)))
        for finding in findings
    ]
    strict_spans = {(i, *finding[:3]) for i, finding in detected if finding.strict}
    model_spans = {(i, *finding[:3]) for i, finding in detected if not finding.strict}
    assert len(model_spans & expected) > 0.95 * len(model_spans)
    assert (
        len((strict_spans | model_spans) & expected)
        > 0.95 * len(expected)
        > 2 * len(strict_spans & expected)
    )


def test_redacts_pii_without_false_positives(spark, redactor):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    redacted_df = redactor.redact(make_documents(spark, enumerate(expected)))
    assert dict(collect_tuples(redacted_df, "text", "redacted")) == expected


def test_offsets_count_code_points(redactor):
    (findings,) = redactor.find(pa.array(["\U0001f600é a@b.co"]))
    assert [finding[:3] for finding in findings] == [("email", 3, 9)]


def test_edge_case_rows_are_unchanged(redactor, odd_documents):
    redacted_df = redactor.redact(
        with_conflicting_columns(odd_documents, "findings", "redacted")
    )
    assert_same_multiset(
        collect_tuples(redacted_df, "doc_id", "redacted"), EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_fit_accepts_empty_corpus_but_rejects_too_few_examples(no_documents):
    assert (
        Redactor.fit(generate_synthetic_examples(no_documents, 200))
        .redact(no_documents)
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="too few"):
        Redactor.fit([("nothing here", frozenset())])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], trees=20, depth=3)
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_calibration_corrects_overconfidence_and_threshold_meets_target_precision():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 3, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    probs = PlattCalibrator.fit(4 * logits + 2, labels).probabilities(4 * logits + 2)
    np.testing.assert_allclose(probs, sigmoid(logits), atol=0.02)
    assert (
        0.97
        <= labels[probs > find_threshold_for_precision(0.97, probs, labels)].mean()
        < 0.975
    )


def test_pii_query_hashes_strict_spans(spark, sample_folder, sample_documents):
    text_by_doc = dict(collect_tuples(sample_documents, "doc_id", "text"))
    rows = collect_dicts(personal_data_spans(spark, sample_folder))
    assert_same_multiset((row["doc_id"] for row in rows), text_by_doc.keys())
    for row in rows:
        spans = reference_spans(text_by_doc[row["doc_id"]])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
