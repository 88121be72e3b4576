"""Test that shards are balanced, contiguous and deterministic, even under heavy skew."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carrydesk.llm import splitters
from carrydesk.llm.queries import balanced_shards
from carrydesk.llm.sharding import shard_documents
from carrydesk.llm.splitters import balanced_ranges, range_key
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert_same_multiset(
        assignments,
        [(shard, slot) for shard in counts for slot in range(counts[shard])],
    )


def test_splits_skewed_group_and_keeps_small_groups_together(spark):
    text_id = F.col("id") % 1500
    regular_text = F.repeat(text_id.cast("string"), text_id % 50 + 1)
    text = F.when(text_id < 500, "hot " * 25).otherwise(regular_text)
    documents = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    rows = collect_tuples(shard_documents(documents, 8))

    sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in rows:
        sizes[shard] += len(text) + 1
        shards_by_text[text].add(shard)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.02
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 25
    ]
    assert_contiguous_slots([row[2:] for row in rows])
    assert_same_multiset(
        collect_tuples(shard_documents(documents.repartition(3), 8)), rows
    )


@pytest.mark.parametrize("shared_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, shared_id):
    is_duplicate = F.col("id") % 3 == 0
    documents = spark.range(9000).select(
        F.when(is_duplicate, shared_id).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_duplicate, "same")
        .otherwise(F.col("id").cast("string"))
        .alias("text"),
    )
    documents = with_conflicting_columns(
        documents, "_member", "row", "copy", "number", "_partition"
    )
    rows = collect_tuples(shard_documents(documents, 8))

    assert_same_multiset((row[:-2] for row in rows), collect_tuples(documents))
    assert_contiguous_slots([row[-2:] for row in rows])
    sizes = [
        sum(len(row[1]) + 1 for row in rows if row[-2] == shard) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)


def test_resplits_oversized_ranges_after_poor_sampling(spark, monkeypatch):
    monkeypatch.setattr(splitters, "SAMPLES_PER_RANGE", 2)
    size = F.when(F.col("id") == 77, 100_000).otherwise(F.col("id") % 97 + 1)
    key = range_key(F.col("id") % 3, F.col("id"))
    partitioning = balanced_ranges(spark.range(5000), key, size, 60)
    target_size = sum(key_range.size for key_range in partitioning.ranges) / 60
    assert (
        max(key_range.size - key_range.heaviest for key_range in partitioning.ranges)
        <= 2 * target_size
    )
    counts = sorted(
        collect_tuples(spark.range(5000).groupBy(partitioning.index_of(key)).count())
    )
    assert counts == [
        (index, key_range.rows) for index, key_range in enumerate(partitioning.ranges)
    ]


def test_assigns_slots_to_edge_case_rows_and_replaces_conflicting_columns(
    odd_documents,
):
    sharded_df = shard_documents(
        with_conflicting_columns(odd_documents, "shard", "_range", "key", "size"), 3
    )
    rows = collect_tuples(sharded_df, "doc_id", "text", "_range", "shard", "slot")
    assert_same_multiset(
        (row[:3] for row in rows), [(*row, "mine") for row in EDGE_CASE_ROWS]
    )
    assert_contiguous_slots([row[3:] for row in rows])
    assert {row[3] for row in rows} <= {0, 1, 2}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_one_shard_per_document_when_shards_outnumber_documents(spark, count):
    documents = make_documents(
        spark, [(doc_id, str(doc_id)) for doc_id in range(count)]
    )
    assert collect_tuples(shard_documents(documents, 8), "slot") == [(0,)] * count


def test_query_balances_shards_without_python_udfs(
    spark, sample_folder, sample_documents
):
    sharded_df = balanced_shards(spark, sample_folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    rows = collect_tuples(sharded_df, "doc_id", "size", "text_crc32", "shard", "slot")
    texts = [
        (i, text.encode())
        for i, text in collect_tuples(sample_documents, "doc_id", "text")
    ]
    assert_same_multiset(
        (row[:3] for row in rows), [(i, len(t) + 1, zlib.crc32(t)) for i, t in texts]
    )
    assert_contiguous_slots([row[3:] for row in rows])
    sizes = [sum(row[1] for row in rows if row[3] == shard) for shard in range(8)]
    assert max(sizes) < 1.1 * min(sizes)
