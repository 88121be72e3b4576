"""Test the physical plan properties that keep queries fast on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from carrydesk.functions.clock import day_number
from carrydesk.jobs.lifecycle import compact
from carrydesk.models.bad_ticks import with_neighbours
from carrydesk.operators.claims import allocate_greedily
from carrydesk.plans.market_history import get_market_history
from carrydesk.plans.markets import current_rates
from carrydesk.queries import (
    archive,
    audits,
    defaults,
    history,
    reports,
    screening,
    spreads,
    venues,
)
from carrydesk.sources.catalog import PRICES, RATES
from carrydesk.sources.partitions import OPEN_PERIOD

PAIRING_QUERIES = [
    reports.funding_spread_pairs,
    reports.price_spread_pairs,
    reports.ranked_opportunities,
    screening.fee_and_age_scenarios,
    history.prices_with_rate_in_force,
    history.realized_pair_returns,
    history.backtest_carry_strategy,
    history.funding_rate_spikes,
    spreads.pair_funding_stability,
    venues.exchange_listing_overlap,
    venues.exchange_lead_lag,
    archive.snapshot_changes,
    audits.audit_documented_rules,
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", PAIRING_QUERIES)
def test_pairing_queries_avoid_cartesian_joins_and_python_udfs(
    spark, small_folder, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(query(spark, small_folder))
    )


def test_ranking_scans_each_history_once_with_pruning_and_pushdown(
    spark, small_folder, plan_of
):
    plan = plan_of(reports.ranked_opportunities(spark, small_folder))
    (price_scan,) = re.findall("FileScan.*market_prices.*", plan)
    (rate_scan,) = re.findall("FileScan.*funding_rates.*", plan)
    assert "price_id" not in price_scan
    assert "EqualTo(is_current,true)" in rate_scan
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query", [reports.ranked_opportunities, reports.opportunity_report]
)
def test_large_tables_are_not_broadcast(spark, small_folder, plan_of, query):
    assert "Broadcast" not in plan_of(query(spark, small_folder))


def test_top_n_per_run_applies_limit_before_shuffle(spark, small_folder, plan_of):
    plan = plan_of(archive.top_opportunities_per_run(spark, small_folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_store_reads_prune_partitions(awkward_store):
    for table in (RATES, PRICES):
        compact(awkward_store, table)
    day = day_number(defaults.HISTORY_START)
    dfs_by_period = {
        OPEN_PERIOD: current_rates(awkward_store.open_rates),
        day: awkward_store.read(PRICES, [day]),
    }
    for period, df in dfs_by_period.items():
        assert [path.split("/")[-2] for path in df.inputFiles()] == [f"period={period}"]


def test_single_market_lookup_uses_data_skipping(spark, store):
    ticks = spark.range(400_000).selectExpr(
        "id as price_id",
        "id % 500 as market_id",
        "1 as price",
        "timestamp(id / 10) as last_update",
    )
    with store.transaction() as txn:
        txn.add(PRICES, ticks)
    assert get_market_history(store, [77, 77, -1]).count() == 800
    assert count_scanned_rows(store.prices.filter("market_id in (77, -1)")) <= 40_000


@pytest.mark.usefixtures("as_if_huge")
def test_skew_handling_adds_one_scan_without_materializing_history(
    spark, awkward, plan_of
):
    ranges = spreads.cross_exchange_range_history(spark, awkward.location)
    for df in (with_neighbours(awkward.prices), ranges):
        assert len(re.findall("FileScan.*market_prices", plan_of(df))) == 2


def test_greedy_allocation_skips_python_udf_without_conflict_chains(spark, plan_of):
    row_id = F.col("id")
    accepted_df = allocate_greedily(
        spark.range(1000), row_id % 2, [row_id % 900, row_id + 1000], [row_id]
    )
    assert accepted_df.count() == 900 and "Arrow" not in plan_of(accepted_df)


def count_scanned_rows(df):
    """Collect `df`, which must be a filtered scan, and return the Parquet scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
