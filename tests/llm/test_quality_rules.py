"""Test text counts against a Python reference and learned rules on synthetic and held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrydesk.llm.corpus import in_fold
from carrydesk.llm.decision_list import Condition, Rule, first_match, learn_rules
from carrydesk.llm.quality_rules import apply_quality_rules, learn_quality_rules
from carrydesk.llm.queries import quality_rule_verdicts
from carrydesk.llm.text_counts import compute_text_counts
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_dup_lines",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(repeated),
        len(lines) - len(set(lines)),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é\n", "#", "\t", "\xa0"])), min_size=1
    )
)
def test_batch_counts_match_per_text_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = compute_text_counts(pa.array(texts))
    actual = list(zip(*(counts[name].tolist() for name in BASE_COLUMNS[:4])))
    assert actual == [reference_counts(text)[:4] for text in texts]


def test_counts_edge_case_rows_and_replaces_conflicting_columns(odd_documents):
    result_df = apply_quality_rules(
        with_conflicting_columns(odd_documents, "kept", "N_WORDS", "_fields"), []
    )
    expected = [
        (doc_id, *reference_counts(text), "mine") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_multiset(
        collect_tuples(result_df, "doc_id", *BASE_COLUMNS, "_fields"), expected
    )
    assert set(collect_tuples(result_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_base_rules_reject_only_beyond_thresholds(spark):
    def make_text(word_count, repeated_phrase=""):
        return " ".join(
            [repeated_phrase, *map(str, range(word_count)), repeated_phrase]
        )

    texts = [
        make_text(9),
        make_text(10),
        make_text(39, "a b c d e"),
        make_text(40, "a b c d e"),
    ]
    result_df = apply_quality_rules(
        make_documents(spark, enumerate(texts)), []
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "rejected_by") == [
        ("too short",),
        (None,),
        ("repetitive",),
        (None,),
    ]


def test_learns_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)
    train, holdout = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def ground_truth(x):
        return (x["a"] > 0.85) | (x["b"] <= 0.3) & (x["c"] > 0.6)

    rules = learn_rules(train, ground_truth(train) ^ (rng.random(4000) < 0.02))
    predictions = np.any([rule.holds(holdout) for rule in rules], axis=0)
    assert (predictions == ground_truth(holdout)).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 15


def test_does_not_overfit_noise_or_constant_features():
    rng = np.random.default_rng(2)
    features = {"noise": rng.random(2000), "constant": np.ones(2000)}
    rules = learn_rules(features, rng.random(2000) < 0.1)
    assert sum(rule.holds(features).sum() for rule in rules) < 10


def test_first_matching_rule_takes_precedence_and_renders_as_sql(spark):
    narrow = Rule((Condition("id", True, 1.0), Condition("id", False, 2.0)))
    wide = Rule((Condition("id", True, 0.5),))
    df = spark.range(4).select("id", first_match([narrow, wide], {"id": F.col("id")}))
    assert [name for _, name in collect_tuples(df)] == [
        None,
        str(wide),
        str(narrow),
        str(wide),
    ]
    assert collect_tuples(df.filter(str(narrow)), "id") == [(2,)]


def test_learned_rules_generalize_to_held_out_documents(
    sample_documents, sample_labels
):
    rules = learn_quality_rules(sample_documents, sample_labels.filter(~in_fold(3, 0)))
    holdout_df = apply_quality_rules(sample_documents, rules).filter(in_fold(3, 0))
    base_passed_df = holdout_df.filter("not base_failed").join(sample_labels, "doc_id")
    confusion_matrix = Counter(collect_tuples(base_passed_df, "quality", "kept"))
    assert confusion_matrix[0, False] >= 5 * max(confusion_matrix[0, True], 1)
    assert confusion_matrix[1, True] >= 50 * max(confusion_matrix[1, False], 1)


def test_empty_input_returns_no_rules_and_no_rows(
    no_documents, sample_documents, sample_labels
):
    assert learn_quality_rules(no_documents, sample_labels) == []
    assert learn_quality_rules(sample_documents, sample_labels.limit(0)) == []
    assert apply_quality_rules(no_documents, []).collect() == []


def test_query_counts_match_reference(spark, sample_folder, sample_documents):
    expected = [
        (i, *reference_counts(text))
        for i, text in collect_tuples(sample_documents, "doc_id", "text")
    ]
    assert_same_multiset(
        collect_tuples(
            quality_rule_verdicts(spark, sample_folder), "doc_id", *BASE_COLUMNS
        ),
        expected,
    )


def test_verdict_filter_evaluates_udf_once_and_allows_predicate_pushdown(
    sample_documents,
):
    plan = get_physical_plan(
        apply_quality_rules(sample_documents, []).filter("kept and doc_id > 7")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThan(doc_id,7)" in plan
