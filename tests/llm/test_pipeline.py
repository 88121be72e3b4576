"""Test that each pipeline stage takes effect and that clean documents are retained end to end."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carrydesk.llm.corpus import materialize_to_parquet
from carrydesk.llm.tokenizer import vocabulary_file
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support.compare import collect_tuples

FILTERS = dict(corpus_pipeline.STAGES[:-1])
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "score",
    "lang_pred",
    "row",
    "findings",
    "redacted",
    "fingerprint",
)


def test_filters_or_redacts_injected_documents_and_retains_clean_ones(
    spark, sample_documents, sample_labels, tmp_path
):
    high_quality_df = sample_documents.join(
        sample_labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    unique_texts_df = (
        sample_documents.groupBy("text")
        .count()
        .filter("count = 1 and length(text) > 600")
    )
    clean_df = high_quality_df.join(unique_texts_df, "text", "left_semi").filter(
        ~F.col("text").rlike("[0-9]")
    )
    clean_texts = dict(collect_tuples(clean_df, "doc_id", "text"))
    words = max(clean_texts.values(), key=len).split()
    reversed_text = " ".join(words[199::-1])
    # Synthetic cases: low-quality text, an unknown language, two near duplicates and an email.
    injected_texts = {
        9001: "### ".join(words[:80]),
        9002: " ".join(
            "жщю"[: n % 3 + 1] + "фыцшэя"[n % 5 :] + "б" * (n % 7) for n in range(60)
        ),
        9003: " ".join(words),
        9004: " ".join(words + ["more"]),
        9005: f"{reversed_text} ann.lee@example.org",
    }
    rows = [
        (doc_id, text, None, "test", len(text))
        for doc_id, text in injected_texts.items()
    ]
    documents = sample_documents.union(
        create_literal_df(spark, rows, sample_documents.schema)
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    sample_labels.write.parquet(str(tmp_path / "labels.parquet"))

    token_counts = dict(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "doc_tokens"
        )
    )
    assert token_counts.keys() & injected_texts.keys() == {9005}
    assert len(token_counts.keys() & clean_texts.keys()) >= 0.98 * len(clean_texts)
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    assert (
        token_counts[9005] == len(tokenizer.encode(f"{reversed_text} [EMAIL]").ids) + 1
    )


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, odd_documents, small_folder, name
):
    nullable_columns = {
        "lang": F.when(F.col("doc_id") > 3, "xx"),
        "n_chars": F.lit(None).cast("long"),
    }
    documents = with_conflicting_columns(
        odd_documents.withColumns(nullable_columns), *CONFLICTING_COLUMNS
    )
    result_df = materialize_to_parquet(
        FILTERS[name](spark, documents, small_folder), name
    )
    assert result_df.dtypes == documents.dtypes
    rows = collect_tuples(result_df)
    assert 0 < len(rows) <= len(EDGE_CASE_ROWS) and set(rows) <= set(
        collect_tuples(documents)
    )


def test_redaction_updates_n_chars(spark, small_folder):
    # The email address is synthetic.
    rows = [(1, "mail ann.lee@example.org", 24)]
    documents = create_literal_df(spark, rows, "doc_id long, text string, n_chars long")
    assert collect_tuples(FILTERS["pii"](spark, documents, small_folder)) == [
        (1, "mail [EMAIL]", 12)
    ]


def test_empty_input_produces_empty_output(
    spark, sample_documents, sample_labels, tmp_path
):
    sample_documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    sample_labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
