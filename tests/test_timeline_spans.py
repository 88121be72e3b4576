"""Check that range joins and key aggregates reuse the timeline's shuffle and match plain joins."""

import pytest
from pyspark.sql import functions as F

from carrydesk.models.bad_ticks import score_ticks
from carrydesk.operators.timeline import Timeline, with_key_aggregates
from carrydesk.session import TASK_ROWS_SETTING
from tests.support.compare import assert_same_rows
from tests.support.work import work_done


@pytest.mark.parametrize("rows_per_task", [1, 10**6])
def test_range_join_and_aggregates_match_plain_joins_for_any_partitioning(
    spark, configure, rows_per_task
):
    configure({TASK_ROWS_SETTING: rows_per_task})
    events_df = spark.range(900).selectExpr(
        "if(id % 2 = 0, 0, id % 7) as key", "nullif(id, 5) as time"
    )
    intervals_df = spark.range(15).selectExpr(
        "id % 5 as key",
        "id div 5 * 300 + 10 as first",
        "first + 300 - id % 2 * 90 as until",
        "id",
    )
    slices = (
        Timeline.of(events_df, ["key"], "time")
        .during(intervals_df, "first", "until")
        .slices
    )
    actual_df = with_key_aggregates(
        slices, ["key"], ["key", "time", "id"], total=F.sum("id")
    )

    join_condition = F.expr("key = owner and time >= first and time < until")
    joined_df = events_df.join(
        intervals_df.withColumnRenamed("key", "owner"), join_condition, "left"
    )
    totals_df = joined_df.groupBy("key").agg(F.sum("id").alias("total"))
    assert_same_rows(
        actual_df, joined_df.join(totals_df, "key").select(actual_df.columns)
    )


@pytest.mark.parametrize("rows_per_task", [5000, 10**6])
def test_scoring_shuffles_ticks_once(spark, configure, rows_per_task):
    configure(
        {TASK_ROWS_SETTING: rows_per_task, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    markets_df = spark.range(30).selectExpr("id as market_id", "id div 3 as token_id")
    prices_df = spark.range(30_000).selectExpr(
        "id as price_id",
        "greatest(id % 60 - 30, 0) as market_id",
        "cast(1 as decimal(20,8)) as price",
        "timestamp_seconds(id) as last_update",
    )
    with work_done(spark) as metrics:
        assert score_ticks(markets_df, prices_df, 10).toArrow().num_rows == 30_000
    assert metrics["shuffled_rows"] < 1.5 * 30_000
