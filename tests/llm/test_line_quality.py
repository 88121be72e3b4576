"""Test CRF forward-backward against brute force, and document scores against held-out labels."""

import itertools
import zlib

import numpy as np
import pytest

from carrydesk.llm.crf import ChainModel
from carrydesk.llm.line_quality import LineQualityModel
from carrydesk.llm.queries import line_quality_scores
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model(sample_documents, sample_labels):
    return LineQualityModel.fit(sample_documents, sample_labels)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in (1, 8, 2, 5, 1)]
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for features in sequences:
        paths = np.array(list(itertools.product((0, 1), repeat=len(features))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            paths @ features @ crf.weights + crf.transitions[label_pairs].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        np.add.at(transition_counts, label_pairs, (weights / weights.sum())[:, None])

    is_start = np.concatenate([np.arange(len(features)) == 0 for features in sequences])
    posterior = crf.posterior(np.vstack(sequences), is_start)
    np.testing.assert_allclose(posterior.marginals, marginals)
    np.testing.assert_allclose(posterior.transition_counts, transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_posterior_is_numerically_stable_for_long_sequence_with_extreme_features():
    features = np.random.default_rng(1).choice([-1e4, 1e4], size=(200_000, 1))
    crf = ChainModel(np.ones(1), 5 * np.eye(2))
    posterior = crf.posterior(features, np.arange(len(features)) == 0)
    np.testing.assert_allclose(posterior.marginals, features[:, 0] > 0, atol=1e-9)


def test_learned_transitions_outperform_per_item_baseline():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(4000) < 0.03) % 2
    features = np.column_stack([labels + rng.normal(size=4000), np.ones(4000)])
    is_start = np.arange(4000) % 100 == 0
    crf = ChainModel.fit(features[:2000], labels[:2000], is_start[:2000])
    predictions = crf.posterior(features[2000:], is_start[2000:]).marginals > 0.5
    assert (
        (predictions == labels[2000:]).mean()
        > 0.85
        > ((features[:, 0] > 0.5) == labels).mean()
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_folder, sample_labels):
    scored_rows = collect_dicts(line_quality_scores(spark, sample_folder))
    label_by_doc = dict(collect_tuples(sample_labels, "doc_id", "quality"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row["held_out"] and label_by_doc.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_detects_low_quality_lines_and_weights_score_by_length(
    spark, model, sample_documents
):
    scored_df = model.score(sample_documents)
    (clean_doc,) = scored_df.filter("score > 0.99 and size(line_scores) = 12").take(1)
    clean_lines = clean_doc.text.split("\n")
    # Append synthetic low-quality lines.
    lines = clean_lines + [
        " ".join(f"{word}###" for word in line.split()) for line in clean_lines[:6]
    ]
    (row,) = model.score(make_documents(spark, [(1, "\n".join(lines))])).collect()
    assert min(row.line_scores[:9]) > 0.5 > max(row.line_scores[13:])
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


def test_edge_case_scores_depend_only_on_text(model, odd_documents):
    scored_df = model.score(
        with_conflicting_columns(odd_documents, "score", "line_scores")
    )
    rows = collect_tuples(scored_df, "doc_id", "text", "score")
    assert_same_multiset((row[:2] for row in rows), EDGE_CASE_ROWS)
    score_by_text = {text: score for _, text, score in rows}
    assert all(0 <= score == score_by_text[text] <= 1 for _, text, score in rows)
    assert score_by_text[None] == score_by_text[""] == 0
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_defaults_to_half_without_training_data(
    spark, no_documents, sample_labels
):
    empty_model = LineQualityModel.fit(no_documents, sample_labels)
    assert collect_tuples(
        empty_model.score(make_documents(spark, [(1, "a\nb")])), "score"
    ) == [(0.5,)]
    assert empty_model.score(no_documents).collect() == []


def test_fit_on_edge_case_rows_produces_finite_weights(odd_documents, sample_labels):
    labels = odd_documents.selectExpr("doc_id", "int(pmod(doc_id, 2)) as quality")
    assert np.isfinite(LineQualityModel.fit(odd_documents, labels).chain.weights).all()
