"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema, so
extra columns pass through unchanged regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.llm.batches import configure_arrow_batch_size
from carrydesk.llm.corpus import read_table, materialize_to_parquet
from carrydesk.llm.language_id import LanguageIdentifier
from carrydesk.llm.packing import pack_documents
from carrydesk.llm.pii.examples import generate_synthetic_examples
from carrydesk.llm.pii.redaction import Redactor
from carrydesk.llm.quality_rules import apply_quality_rules, learn_quality_rules
from carrydesk.llm.queries import packing_encoder, scheduled_pieces
from carrydesk.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by fixed quality rules and rules learned from `labels` in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows and rows with a null ID are evaluated by text.
    """
    configure_arrow_batch_size(spark)
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_nest_original_row(docs), rules)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Null texts and texts with no letters are dropped. Only the text is classified, so a row with a
    null or incorrect `lang` may pass, with that value unchanged.
    """
    configure_arrow_batch_size(spark)
    return docs.filter(LanguageIdentifier.fit(docs).accepts())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Identical rows are deduplicated too, and all null and empty texts form a single group. Null IDs
    sort last.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` for the redacted texts.

    No rows are dropped. Rows without PII, including those with null text, are left unchanged.
    """
    configure_arrow_batch_size(spark)
    redacted_df = Redactor.fit(generate_synthetic_examples(docs)).redact(
        _nest_original_row(docs)
    )
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField("n_chars", F.length("redacted"))
    output_row = F.when(F.size("findings") > 0, redacted_row).otherwise(F.col("row"))
    return redacted_df.select(output_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return the pieces with their IDs.

    Null and empty texts encode to just the end-of-text token. Duplicate rows are each packed.
    """
    configure_arrow_batch_size(spark)
    return scheduled_pieces(pack_documents(docs, packing_encoder()))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each to shared Parquet storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), "text")
