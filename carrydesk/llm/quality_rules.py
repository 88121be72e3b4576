"""Quality filtering with two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.batches import map_texts
from carrydesk.llm.corpus import (
    labelled_sample,
    quality_labels,
    document_text,
    with_struct_fields,
)
from carrydesk.llm.decision_list import Rule, first_match, learn_rules
from carrydesk.llm.text_counts import (
    CHARACTER_COUNTS,
    WORD_COUNTS,
    compute_text_counts,
    split_lines,
    duplicate_mask,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000
MIN_PRECISION = 0.9

COUNT_COLUMNS = (*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_COUNTS)

# Ratio features for the learned rules, as (numerator, denominator). The repeated-word ratio has
# its own fixed rule and is excluded so that the learner looks for other signals.
STATISTICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "other_char_share": ("n_other_chars", "word_chars"),
    "stutter_share": ("n_stutter_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_counts(documents: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`. Only lines containing a word are counted; null text has no lines."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(
        documents, map_texts(_compute_counts, document_text(), schema)
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Learn rules that reject documents with quality 0 in `labels` (doc_id, quality).

    Trains on the statistics of at most `max_examples` labelled documents. Null and conflicting
    labels are excluded, as are texts too short to have meaningful statistics. Returns no rules
    unless both classes are present.
    """
    sample_df = with_counts(
        labelled_sample(documents, quality_labels(labels), max_examples)
    )
    features_df = sample_df.filter(F.col("n_words") >= MIN_WORDS).withColumns(
        _statistic_columns()
    )
    examples = (
        features_df.select("doc_id", "label", *STATISTICS).toArrow().sort_by("doc_id")
    )
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    rules = learn_rules(statistics, examples["label"].to_numpy() == 0, min_precision)
    logging.getLogger(__name__).info(
        "learned to reject: %s", "; ".join(map(str, rules))
    )
    return rules


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `rejected_by` (the first matching rule) and `kept`.

    The fixed rules apply first. They reject texts with fewer than ten words, including null or
    empty ones, and texts with over 20% of their words in repeated passages. Each row's result
    depends only on its own text, regardless of its id, and no shuffle is needed.
    """
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    fixed_rule_reason = F.when(too_short, "too short").when(repetitive, "repetitive")
    result_cols = {
        "base_failed": too_short | repetitive,
        "rejected_by": fixed_rule_reason.otherwise(
            first_match(rules, _statistic_columns())
        ),
    }
    return (
        with_counts(documents)
        .withColumns(result_cols)
        .withColumn("kept", F.isnull("rejected_by"))
    )


def _statistic_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in STATISTICS.items()
    }


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    lines = split_lines(texts)
    counts = compute_text_counts(texts) | {
        "n_lines": np.bincount(lines.owners, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            lines.owners[duplicate_mask(lines.codes())], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )
