"""Test that model fitting and grouping keep driver memory and scheduling overhead low."""

import random
import tracemalloc

import pyarrow as pa

from carrydesk.llm.components import connected_components
from carrydesk.llm.language_id import LANDMARKS, TRAINING_TASKS, LanguageIdentifier
from carrydesk.llm.packing import pack_documents
from carrydesk.llm.queries import packing_encoder
from carrydesk.llm.simhash import near_duplicate_groups
from carrydesk.llm.string_kernel import Landmarks
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import generate_text
from tests.support.compare import collect_tuples
from tests.support.work import work_done

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_training_sums_are_aggregated_before_collect(spark, configure):
    configure(NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": TRAINING_TASKS})
    rows = [(seed, generate_text(seed, 30), "common") for seed in range(2 * LANDMARKS)]
    documents = create_literal_df(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(2)
    with work_done(spark) as metrics:
        LanguageIdentifier.fit(documents)
    assert metrics["result_bytes"] < 4 * 8 * LANDMARKS**2


def test_kernel_peak_memory_is_bounded_for_large_alphabet():
    # Synthetic text made of random CJK characters.
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + offset) for offset in range(3000)]
    texts = pa.array("".join(rng.choices(alphabet, k=1000)) for _ in range(LANDMARKS))
    landmarks = Landmarks.of(texts, 4)
    tracemalloc.start()
    try:
        landmarks.kernel(texts[:32])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40e6


def test_connected_components_task_count_is_bounded_for_small_input(spark, configure):
    configure(NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": 64})
    edges = spark.range(0, 20, 2, 1).selectExpr("id as a", "id + 1 as b").repartition(2)
    with work_done(spark) as metrics:
        assert connected_components(edges).count() == 20
    assert metrics["tasks"] < 2 * 64


def test_connected_components_avoids_per_iteration_jobs_for_small_path_graph(spark):
    edges = spark.range(0, 500, 1, 2).selectExpr("id as a", "id + 1 as b")
    with work_done(spark) as metrics:
        component_by_node = dict(collect_tuples(connected_components(edges)))
    assert (
        component_by_node.keys() == set(range(501))
        and len(set(component_by_node.values())) == 1
    )
    assert metrics["jobs"] <= 4


def test_near_duplicate_grouping_task_count_is_bounded_for_small_input(
    spark, configure
):
    configure(NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": 64})
    rows = [(doc_id, f"{generate_text(0, 400)} {doc_id}") for doc_id in range(200)]
    documents = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        2
    )
    with work_done(spark) as metrics:
        groups = collect_tuples(
            near_duplicate_groups(documents), "fingerprint", "component_id"
        )
    assert len(groups) == 200 and len(set(dict(groups).values())) < len(dict(groups))
    assert metrics["tasks"] < 4 * 64


def test_packing_task_count_is_bounded_for_small_input(spark, configure):
    configure(NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": 64})
    rows = [(seed, generate_text(seed, 300)) for seed in range(100)]
    documents = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        2
    )
    with work_done(spark) as metrics:
        packing = pack_documents(documents, packing_encoder())
        sequence_ids = sorted(row.sequence_id for row in packing.schedule.collect())
    assert sequence_ids == list(range(packing.sequences.count()))
    assert metrics["tasks"] < 64
