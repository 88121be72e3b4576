"""Test the string kernel against an n-gram reference, and language ID on held-out documents."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrydesk.llm import string_kernel
from carrydesk.llm.corpus import in_fold
from carrydesk.llm.language_id import LanguageIdentifier
from carrydesk.llm.queries import language_predictions
from carrydesk.llm.string_kernel import Landmarks
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

SCHEMA = "doc_id long, text string, lang string"
# Syllables for a synthetic language in Greek script.
GREEK_SYLLABLES = "κα λο μη νε πι ρω σου".split()


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(100 + seed, generate_text(seed, 30), "common") for seed in range(300)]
    rows += [
        (500 + seed, generate_text(seed, 30, GREEK_SYLLABLES), "rare")
        for seed in range(4)
    ]
    rows += [
        (600, generate_text(5, 30, GREEK_SYLLABLES), None),
        *((*row, "common") for row in EDGE_CASE_ROWS),
    ]
    documents = create_literal_df(spark, rows, SCHEMA)
    return LanguageIdentifier.fit(documents, max_examples=40, landmarks=12)


def reference_kernel(left, right):
    def get_ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        ngrams = {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        }
        return ngrams - {" "}

    return (
        len(get_ngrams(left) & get_ngrams(right))
        / max(len(get_ngrams(left)) * len(get_ngrams(right)), 1) ** 0.5
    )


@pytest.mark.parametrize("slice_length", [5, string_kernel.SLICE])
def test_kernel_and_expansion_match_ngram_reference(monkeypatch, slice_length):
    monkeypatch.setattr(string_kernel, "SLICE", slice_length)
    landmark_texts = ["Banana bread", "ananás, 12 más", "", "a"] * 3
    texts = ["", "BAND", "a", "?!", "más  bananas...", "zzz"]
    landmarks = Landmarks.of(pa.array(landmark_texts), 3)
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmark_texts]
            for text in texts
        ]
    )
    np.testing.assert_allclose(landmarks.kernel(pa.array(texts)), expected)
    coefficients = np.random.default_rng(0).normal(size=(len(landmark_texts), 2))
    expansion = landmarks.expansion(coefficients)
    np.testing.assert_allclose(
        expansion(pa.array(texts)), expected @ coefficients, atol=1e-12
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_folder, sample_documents, tmp_path
):
    predictions = language_predictions(spark, sample_folder).toArrow()
    lang_by_doc = dict(collect_tuples(sample_documents, "doc_id", "lang"))
    held_out = {
        row["doc_id"]: row["lang_pred"]
        for row in collect_dicts(predictions)
        if row["held_out"]
    }
    assert held_out.keys() == {
        i for i in lang_by_doc if zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert (
        np.mean([predicted == lang_by_doc[i] for i, predicted in held_out.items()])
        > 0.98
    )

    masked_lang = F.when(in_fold(4, 2), "xx").otherwise(F.col("lang"))
    sample_documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(language_predictions(spark, str(tmp_path)), predictions)


def test_identifies_rare_language_and_rejects_unknown_script(spark, identifier):
    texts = [
        generate_text(900, 8),
        "1 2 3 " * 5000 + generate_text(901, 8, GREEK_SYLLABLES),
        "это не тот язык",
        "42",
    ]
    documents = make_documents(spark, enumerate(texts))
    predictions = collect_tuples(
        identifier.identify(documents).orderBy("doc_id"), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == [
        "common",
        "rare",
        "common",
        "und",
    ]
    assert [round(score) for _, score in predictions] == [1, 1, 0, 0]
    assert sorted(collect_tuples(documents.filter(identifier.accepts()), "doc_id")) == [
        (0,),
        (1,),
    ]


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(
    identifier, odd_documents
):
    predictions_df = identifier.identify(
        with_conflicting_columns(odd_documents, "score", "lang_pred", "lang")
    )
    rows = collect_tuples(predictions_df, "doc_id", "text", "lang_pred", "score")
    assert_same_multiset((row[:2] for row in rows), EDGE_CASE_ROWS)
    for _, text, language, score in rows:
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")
    assert "Exchange" not in get_physical_plan(predictions_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, "text", None)], [(1, "123", "en"), (2, None, "de")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, no_documents, rows):
    empty_model = LanguageIdentifier.fit(create_literal_df(spark, rows, SCHEMA))
    documents = make_documents(spark, [(1, "some words"), (2, "42")])
    assert set(
        collect_tuples(empty_model.identify(documents), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert collect_tuples(documents.filter(empty_model.accepts()), "doc_id") == [(1,)]
    assert empty_model.identify(no_documents).collect() == []
