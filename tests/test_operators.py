"""Test the generic operators against native Spark and pure-Python reference implementations."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import HOUR, MICROSECOND, utc
from carrydesk.operators import timeline
from carrydesk.operators.claims import allocate_greedily
from carrydesk.operators.grid import Grid, forward_fill
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.median import exact_median
from carrydesk.operators.numbering import MAX_ID, number_rows
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.operators.smoothing import smooth_exponentially
from carrydesk.operators.timeline import Timeline
from carrydesk.session import TASK_ROWS_SETTING
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with a third of its rows on key 0 and long runs of null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            time,
            rng.randrange(-99, 99),
        )
        for time in rng.sample(range(-5000, 5000), 3000)
    ]
    df = create_literal_df(spark, rows, "key long, time long, value long")
    has_value = ~F.col("time").between(0, 2000) & (F.col("value") <= 60)
    return df.withColumn("value", F.when(has_value, F.col("value")))


@pytest.mark.parametrize("rows_per_task", [1, 200, 10**6])
def test_timeline_matches_native_window_for_any_slice_size(
    skewed, configure, rows_per_task
):
    configure({TASK_ROWS_SETTING: rows_per_task})
    result = (
        Timeline.of(skewed, ["key"], "time")
        .add(
            before=timeline.previous("value"),
            after=timeline.next_value("value"),
            known=timeline.last_non_null("value"),
            high=timeline.preceding_max("value"),
            low=timeline.preceding_min("value"),
            peak=timeline.max_over_key(F.col("value") * F.col("time")),
        )
        .add(total=timeline.running_sum(F.zeroifnull("before")))
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
            "known": F.last("value", True).over(window),
            "high": F.max("value").over(preceding_window),
            "low": F.min("value").over(preceding_window),
            "peak": F.max(F.col("value") * F.col("time")).over(
                Window.partitionBy("key")
            ),
        }
    ).withColumn("total", F.sum(F.zeroifnull("before")).over(window))
    assert_same_rows(result.rows, expected_df)


def test_timeline_distributes_hot_key_across_partitions(skewed, configure):
    configure(
        {TASK_ROWS_SETTING: 1, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = (
        Timeline.of(skewed, ["key"], "time").add(before=timeline.previous("value")).rows
    )
    assignments = collect_tuples(
        df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    hot_key_counts = Counter(
        partition_id for key, partition_id in assignments if key == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_timeline_handles_thousands_of_slices_per_key(spark, configure):
    configure({TASK_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 10_000})
    df = spark.range(0, 80_000, numPartitions=2).withColumn("key", F.col("id") < 0)
    running_counts = Timeline.of(df, ["key"], "id").add(
        seen=timeline.running_sum(F.lit(1))
    )
    lagged_df = running_counts.add(before=timeline.previous("seen")).rows
    assert lagged_df.filter(F.col("before") == F.col("id")).count() == 79_999


@pytest.mark.parametrize("limit", ["-1", "1k", "10MB"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, configure, how, limit):
    configure({TASK_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": limit})
    fact_df = skewed.withColumn("key", F.when(F.isnotnull("value"), F.col("key")))
    lookup_df = spark.range(0, 40, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    lookup = Lookup.of(lookup_df, "key")
    assert lookup.is_small == (limit == "10MB")
    assert_same_rows(lookup.join(fact_df, how), fact_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = Lookup.of(spark.range(40).toDF("key"), "key").join(
        skewed.repartition(8)
    )
    assignments = collect_tuples(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    hot_key_counts = Counter(
        partition_id for key, partition_id in assignments if key == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


@pytest.mark.usefixtures("as_if_huge")
def test_running_sum_includes_all_rows_tied_on_sort_key(spark):
    df = create_literal_df(
        spark, [(1, time // 3) for time in range(300)], "key long, time long"
    )
    result_df = (
        Timeline.of(df, ["key"], "time").add(seen=timeline.running_sum(F.lit(1))).rows
    )
    assert {
        running_count - 3 * time for _, time, running_count in collect_tuples(result_df)
    } == {3}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_for_any_partitioning(
    skewed, configure, partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = ["key", F.desc("time")]
    numbered_df, row_count = number_rows(
        skewed.repartition(partitions), order_by, "n", after=2**40
    )
    sorted_rows = sorted(
        collect_tuples(numbered_df, "key", "time", "n"),
        key=lambda row: (row[0], -row[1]),
    )
    assert row_count == 3000
    assert [number - 2**40 for *_, number in sorted_rows] == list(range(1, 3001))


def test_row_numbering_raises_on_overflow(spark):
    numbered_df = number_rows(spark.range(1), ["id"], "n", MAX_ID - 1).rows
    assert collect_tuples(numbered_df) == [(0, MAX_ID)]
    with pytest.raises(OverflowError):
        number_rows(spark.range(2), ["id"], "n", MAX_ID - 1)


def reference_greedy_dedup(rows):
    used_keys, accepted = set(), []
    for row in sorted(rows):
        _, scope, *keys = row
        scoped_keys = {(scope, key) for key in keys}
        if not scoped_keys & used_keys:
            used_keys |= scoped_keys
            accepted.append(row)
    return accepted


_rng = random.Random(2)
KEY_CONFLICT_CASES = {
    "random": [(i, i % 3, *_rng.sample(range(80), 2)) for i in range(600)],
    "one long chain": [(i, 0, i, i + 1) for i in range(400)],
    "one hot claim": [(0, 0, 1, 2), *((i, 0, 0, i) for i in range(1, 400))],
    "the same claim twice": [(i, 0, i // 2, i // 2) for i in range(400)],
}


@pytest.mark.parametrize("rows_per_task", [75, 10**6])
@pytest.mark.parametrize("contest", KEY_CONFLICT_CASES)
def test_greedy_allocation_matches_sequential_reference(
    spark, configure, contest, rows_per_task
):
    configure({TASK_ROWS_SETTING: rows_per_task})
    df = create_literal_df(
        spark,
        KEY_CONFLICT_CASES[contest][::-1],
        "turn long, scope long, a long, b long",
    )
    accepted_df = allocate_greedily(
        df, F.col("scope"), [F.col("a"), F.col("b")], [F.col("turn")]
    )
    assert sorted(collect_tuples(accepted_df)) == reference_greedy_dedup(
        KEY_CONFLICT_CASES[contest]
    )


def test_pairs_are_unique_with_lower_value_first(spark):
    rows = [(1, 5, "a"), (1, 3, "b"), (1, 5, "c"), (2, 1, "d")]
    df = create_literal_df(spark, rows, "key int, rate int, name string")
    pairs = pairs_within_group(df, ["key"], "rate")
    actual = collect_tuples(pairs.select(F.concat("leg1.name", "leg2.name")))
    assert sorted(actual) == [("ba",), ("bc",)]


@pytest.mark.usefixtures("as_if_huge")
def test_median_is_exact_for_odd_and_even_counts(spark):
    rng = random.Random(3)
    groups = {
        size: [Decimal(rng.randrange(200)) for _ in range(size)]
        for size in (1, 2, 7, 500)
    }
    groups[4] = [Decimal(value) for value in (1, 1, 2, 2)]
    rows = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    histogram = create_literal_df(
        spark, rows, "key int, value decimal(12,6), count long"
    )
    actual = dict(collect_tuples(exact_median(histogram, ["key"], "value")))
    assert actual == {key: statistics.median(values) for key, values in groups.items()}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("weight", [0.25, 0.9, 0.01])
def test_smoothing_matches_recurrence_across_blocks(spark, weight):
    rng = random.Random(4)
    values = [rng.uniform(-1, 1) for _ in range(6000)]
    df = create_literal_df(spark, enumerate(values), "at int, x double").withColumn(
        "key", F.lit(1)
    )
    actual = collect_tuples(
        smooth_exponentially(df, "key", "at", "x", weight).orderBy("at"), "smoothed"
    )
    expected = accumulate(
        values, lambda smoothed, value: weight * value + (1 - weight) * smoothed
    )
    assert [value for (value,) in actual] == pytest.approx(
        list(expected), rel=0, abs=1e-13
    )


def test_smoothing_does_not_truncate_small_weights(spark):
    df = spark.range(1900).selectExpr("1 as key", "id", "if(id = 0, 1d, 0d) as x")
    actual = collect_tuples(
        smooth_exponentially(df, "key", "id", "x", 0.25).orderBy("id"), "smoothed"
    )
    expected = [0.75**n for n in range(1900)]
    assert [value for (value,) in actual] == pytest.approx(expected, rel=1e-12, abs=0)


def test_forward_fill_starts_at_first_grid_point_at_or_after_row(spark):
    start = utc("2024-01-01")
    grid = Grid(start, start + 4.5 * HOUR, HOUR)
    offsets = {
        "old": -9 * HOUR,
        "on": HOUR,
        "after": 2 * HOUR + MICROSECOND,
        "late": 4.25 * HOUR,
    }
    rows = [(1, start + offset, name) for name, offset in offsets.items()]
    df = create_literal_df(spark, rows, "key int, time timestamp, name string")
    actual = sorted(
        collect_tuples(forward_fill(df, "key", "time", grid), "step", "name")
    )
    assert actual == [(0, "old"), (1, "on"), (2, "on"), (3, "after"), (4, "after")]


def test_grid_chunks_cover_each_timestamp_once():
    grid = Grid(utc("2024-01-01"), utc("2024-01-03 01:00"), 8 * HOUR)
    assert [len(chunk) for chunk in grid.pieces(3)] == [3, 3, 1]
    assert [timestamp for chunk in grid.pieces(3) for timestamp in chunk] == list(grid)
