"""Test bounded, deterministic training samples and Arrow batching of whole texts."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from carrydesk.llm.batches import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    configure_arrow_batch_size,
    text_chunks,
)
from carrydesk.llm.corpus import labelled_sample, quality_labels, document_text
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import collect_tuples


def test_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels = create_literal_df(spark, rows, "doc_id long, quality int")
    assert sorted(collect_tuples(quality_labels(labels))) == [(1, 1), (5, 0)]


def test_sample_is_bounded_deterministic_and_class_balanced(spark):
    label_col = (
        F.when(F.col("id") < 10, "rare")
        .when(F.col("id") < 500, "some")
        .otherwise("most")
    )
    documents = spark.range(5000).select(
        F.col("id").alias("doc_id"), label_col.alias("text")
    )
    labels = documents.toDF("doc_id", "label")
    class_sizes = {"rare": 10, "some": 490, "most": 4500}
    sample = sorted(
        collect_tuples(labelled_sample(documents, labels, 210, class_sizes))
    )
    assert sample == sorted(
        collect_tuples(
            labelled_sample(documents.repartition(3), labels, 210, class_sizes)
        )
    )
    counts = Counter(label for _, label, _ in sample)
    assert counts.total() == 210 and counts["rare"] == 10 and 75 < counts["some"] < 125


def test_chunks_are_bounded_without_splitting_texts():
    texts = [
        "a" * size
        for size in (0, CHUNK_BYTES // 2, CHUNK_BYTES // 2, 3 * CHUNK_BYTES, 1, 0)
    ]
    chunks = [
        chunk.to_pylist() for chunk in text_chunks(pa.array(["skipped", *texts])[1:])
    ]
    assert chunks == [texts[:3], texts[3:4], texts[4:]]


def test_replaces_invalid_utf8_bytes(spark):
    # The text is deliberately corrupted for the test.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert collect_tuples(malformed_df.select(document_text())) == [("a�b",)]


def test_arrow_batch_size_is_configured_only_when_unset(spark, configure):
    configure({BATCH_BYTES_SETTING: "9m"})
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"

    spark.conf.unset(BATCH_BYTES_SETTING)
    configure_arrow_batch_size(spark)
    texts_df = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("a"), 10_000))
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches), "n long"
    )
    assert len(collect_tuples(sizes_df)) == 3
