"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carrydesk.llm.components import connected_components
from carrydesk.llm.covering_lsh import covering_masks, find_near_duplicate_edges
from carrydesk.llm.queries import simhash_groups
from carrydesk.llm.simhash import drop_near_duplicates, near_duplicate_groups
from carrydesk.session import TASK_ROWS_SETTING
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_fingerprint_clusters(fingerprints, radius=4):
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius)
    return reference_components(fingerprints, edges)


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = reference_fingerprint_clusters(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    min_id_by_cluster = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_cluster.setdefault(clusters[fingerprint], doc_id)
    return [(*row, min_id_by_cluster.get(clusters[row[1]])) for row in doc_fingerprints]


def test_masks_cover_all_four_bit_differences_at_every_level():
    fixed_bits = 0
    for _ in range(3):
        masks = covering_masks(4, fixed_bits)
        free_bits = np.array(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], np.uint64
        )
        differences = free_bits[
            np.array(list(itertools.combinations(range(len(free_bits)), 4)))
        ].sum(axis=1)
        for mask in masks:
            differences = differences[differences & np.uint64(mask % 2**64) != 0]
            assert mask & fixed_bits == fixed_bits
            assert ((mask ^ fixed_bits) % 2**64).bit_count() > 0.4 * len(free_bits)
        assert len(masks) == 31 and len(differences) == 0
        fixed_bits = min(masks, key=lambda mask: (mask % 2**64).bit_count())


@pytest.mark.parametrize("bucket_limit", [4096, 40])
def test_lsh_components_match_brute_force_for_dense_cluster_and_chain(
    spark, bucket_limit
):
    rng = random.Random(0)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    cluster = [flip_bits(centre, rng.randint(0, 7)) for _ in range(900)]
    chain = itertools.accumulate(
        [4, 4, 4, 5] * 25, flip_bits, initial=rng.getrandbits(64)
    )
    fingerprints = {value - 2**63 for value in (*cluster, *chain)}
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_tuples(find_near_duplicate_edges(fingerprints_df, 4, bucket_limit))
    assert reference_components(fingerprints, edges) == reference_fingerprint_clusters(
        fingerprints
    )


@pytest.mark.usefixtures("as_if_huge")
def test_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(100, n) for n in range(101, 160)]
        + [(-1, -2)] * 2
    )
    label_by_node = dict(
        collect_tuples(
            connected_components(create_literal_df(spark, edges, "a long, b long"))
        )
    )
    expected = reference_components(itertools.chain(*edges), edges)
    assert label_by_node.keys() == expected.keys()
    for node, label in label_by_node.items():
        assert {
            other for other in label_by_node if label_by_node[other] == label
        } == expected[node]


@pytest.mark.parametrize("task_rows", [150, 1000])
def test_components_are_independent_of_single_task_threshold(
    spark, configure, task_rows
):
    configure(
        {
            TASK_ROWS_SETTING: task_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
        }
    )
    rng = random.Random(0)
    nodes = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(600)]
    labels = collect_tuples(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    )
    actual = {
        node: {other for other, other_label in labels if other_label == label}
        for node, label in labels
    }
    assert len(actual) == len(labels) and actual == reference_components(
        itertools.chain(*edges), edges
    )


def test_groups_edge_case_rows_by_text(odd_documents):
    groups = collect_tuples(
        near_duplicate_groups(
            with_conflicting_columns(odd_documents, "fingerprint", "own")
        )
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ]
    assert_same_multiset(unsigned, reference_duplicate_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_complete_row_per_group(odd_documents):
    documents = with_conflicting_columns(
        odd_documents, "_own", "_copy", "leader", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(documents)
    first_by_fingerprint = {
        reference_simhash(text): (doc_id, text)
        for doc_id, text in reversed(EDGE_CASE_ROWS)
    }
    assert deduplicated_df.columns == documents.columns
    assert_same_multiset(
        collect_tuples(deduplicated_df),
        [(*row, *["mine"] * 5) for row in first_by_fingerprint.values()],
    )


def test_empty_input_has_no_groups(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


def test_many_exact_duplicates_form_one_group(spark):
    duplicates_df = spark.range(7, 60_000).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text")
    )
    assert collect_tuples(
        near_duplicate_groups(duplicates_df).groupBy("component_id").count()
    ) == [(7, 59_993)]


def test_query_matches_brute_force_reference(spark, sample_folder, sample_documents):
    groups = reference_duplicate_groups(
        collect_tuples(sample_documents, "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert len({row[2] for row in groups}) < len({row[1] for row in groups})
    assert_same_multiset(collect_tuples(simhash_groups(spark, sample_folder)), expected)
