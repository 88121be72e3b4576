"""Test that merging a late-arriving rate shuffles the affected day partitions only once."""

from decimal import Decimal

import pytest

from carrydesk.functions.clock import EPOCH, MINUTE
from carrydesk.jobs.history import merge_observations
from carrydesk.jobs.ids import last_id
from carrydesk.session import TASK_ROWS_SETTING
from carrydesk.sources.catalog import RATES, UNCHAINED_MARKETS
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import collect_tuples
from tests.support.work import work_done

OBSERVATION_SCHEMA = (
    "market_id long, rate_value decimal(9,6), effective_from timestamp, line_id long"
)
NEXT_DAY = 25 * 60


@pytest.fixture
def chained(spark, store):
    """Return a store where 200 markets have a rate version for each of the first 100 minutes."""
    versions = spark.range(20_000).selectExpr(
        "id as funding_rate_id",
        "id div 100 as market_id",
        "0 as rate_value",
        "timestamp_seconds(id % 100 * 60) as effective_from",
        "if(id % 100 < 99, timestamp_seconds(id % 100 * 60 + 60), null) as effective_to",
        "id % 100 = 99 as is_current",
    )
    with store.transaction() as txn:
        txn.add(RATES, versions)
        txn.create(UNCHAINED_MARKETS)
    return store


def test_unchanged_versions_are_shuffled_only_on_write(spark, chained, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    starts = [(7, 50.5), *((market, NEXT_DAY) for market in range(200))]
    observations = [
        (m, Decimal(1), EPOCH + minute * MINUTE, line_id)
        for line_id, (m, minute) in enumerate(starts)
    ]
    with work_done(spark) as metrics, chained.transaction() as txn:
        merge_observations(
            txn, create_literal_df(spark, observations, OBSERVATION_SCHEMA)
        )

    expected = []
    for market in range(200):
        minutes = sorted([*range(100), NEXT_DAY, *([50.5] if market == 7 else [])])
        times = [EPOCH + minute * MINUTE for minute in minutes]
        expected += [
            (market, start, end) for start, end in zip(times, [*times[1:], None])
        ]
    assert (
        sorted(
            collect_tuples(chained.rates, "market_id", "effective_from", "effective_to")
        )
        == expected
    )
    assert metrics["shuffled_rows"] < 1.5 * 20_000


def test_late_rate_merge_scans_day_partition_at_most_four_times(
    spark, chained, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, TASK_ROWS_SETTING: 1000})
    late_rates = [(7, Decimal(1), EPOCH + 50.5 * MINUTE, 1)]
    with chained.transaction() as txn:
        last_id(txn, RATES)
        with work_done(spark) as metrics:
            merge_observations(
                txn, create_literal_df(spark, late_rates, OBSERVATION_SCHEMA)
            )
    assert chained.rates.count() == 20_001
    assert metrics["read_rows"] < 4.5 * 20_000
