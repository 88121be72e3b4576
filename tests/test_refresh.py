"""Check that snapshots are immutable and appended atomically, exactly once."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from carrydesk.errors import RuleViolation
from carrydesk.functions.clock import timestamp_literal, now
from carrydesk.jobs.lifecycle import compact
from carrydesk.jobs.rebuild import rebuild_from_feeds
from carrydesk.jobs.refresh import backfill, refresh, refresh_from_feeds
from carrydesk.plans.inventory import control_totals
from carrydesk.queries import defaults, reports, reports_sql, snapshots_sql
from carrydesk.sources.catalog import (
    OPPORTUNITIES,
    PRICE_FEED,
    PRICES,
    RATE_FEED,
    REJECTED_LINES,
    STORED_TABLES,
)
from carrydesk.sources.store import Store
from tests.support.compare import assert_same_rows, run_sql, collect_tuples
from tests.support.files import opened_folders
from tests.support.stops import stopped_at_commit


@pytest.fixture
def without_archive(awkward, tmp_path):
    tables = [table for table in STORED_TABLES if table is not OPPORTUNITIES]
    return Store.starting_as(awkward, str(tmp_path / "store"), tables)


def test_refresh_orders_ids_by_unrounded_profit_and_defaults_to_now(
    awkward, awkward_store
):
    start_time = now()
    snapshot_df = refresh(awkward_store).rows.orderBy("arbitrage_id")

    legs = collect_tuples(
        snapshot_df, "funding_rate1", "funding_rate2", "price1", "price2"
    )
    profits = [
        Fraction(r2 - r1) - abs(Fraction(p2) / Fraction(p1) - 1)
        for r1, r2, p1, p2 in legs
    ]
    assert all(
        previous > current - 1e-14 for previous, current in zip(profits, profits[1:])
    )
    assert min(collect_tuples(snapshot_df, "arbitrage_id")) > max(
        collect_tuples(awkward.opportunities, "arbitrage_id")
    )
    ((calculated_at,),) = set(collect_tuples(snapshot_df, "calculated_at"))
    assert start_time <= calculated_at <= now()


def test_duplicate_snapshot_timestamp_is_rejected_without_side_effects(
    awkward, awkward_store
):
    first_df = refresh(awkward_store, defaults.HISTORY_END).rows
    with pytest.raises(RuleViolation, match="pair_time"):
        refresh(awkward_store, defaults.HISTORY_END)
    second_df = refresh(awkward_store, defaults.FEEDS_END).rows

    archive_df = awkward_store.opportunities
    assert_same_rows(archive_df, awkward.opportunities.union(first_df).union(second_df))
    assert archive_df.select("arbitrage_id").distinct().count() == archive_df.count()


def test_interrupted_backfill_resumes_without_duplicates(awkward, without_archive):
    with stopped_at_commit(2):
        backfill(without_archive, defaults.PAST_REFRESHES, instants_per_commit=8)
    for _ in range(2):
        backfill(without_archive, defaults.PAST_REFRESHES, instants_per_commit=15)
    expected = run_sql(awkward.location, snapshots_sql.BACKFILL_SNAPSHOTS)
    assert_same_rows(
        without_archive.opportunities.select(expected.column_names), expected
    )


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_schedule_can_be_rerun(awkward, without_archive, committed):
    first_time, second_time, *_ = defaults.SCHEDULED_REFRESHES
    feeds = awkward.read(RATE_FEED), awkward.read(PRICE_FEED)

    def run_schedule():
        for refresh_time in (first_time, second_time):
            refresh_from_feeds(without_archive, *feeds, refresh_time)

    with stopped_at_commit(2, committed):
        run_schedule()
    run_schedule()

    all_runs = run_sql(awkward.location, snapshots_sql.SCHEDULED_REFRESH)
    expected_df = awkward.spark.createDataFrame(all_runs)
    assert_same_rows(
        without_archive.opportunities.select(expected_df.columns),
        expected_df.filter(F.col("calculated_at") <= timestamp_literal(second_time)),
    )


def test_batched_backfill_reads_price_history_once(without_archive):
    compact(without_archive, PRICES)
    with opened_folders() as opened:
        backfill(without_archive, defaults.PAST_REFRESHES, instants_per_commit=8)
    assert {opened.count(name) for name in opened if name.startswith(PRICES.name)} == {
        1
    }


def test_reports_show_stored_prices_after_scheduled_refresh(
    spark, awkward, awkward_store
):
    feeds = awkward.read(RATE_FEED), awkward.read(PRICE_FEED)
    refresh_from_feeds(awkward_store, *feeds, defaults.FEEDS_END)
    expected = run_sql(awkward.location, reports_sql.LATEST_PRICES)
    assert_same_rows(reports.latest_prices(spark, awkward_store.location), expected)


def assert_sorted_by_profit_desc(report_df):
    profits = collect_tuples(report_df, "expected_profit_pct")
    assert len(set(profits)) > 1 and profits == sorted(profits, reverse=True)


def test_opportunity_report_is_sorted_by_profit_desc(spark, awkward):
    assert_sorted_by_profit_desc(reports.opportunity_report(spark, awkward.location))


def test_rebuild_is_atomic_and_idempotent(awkward, awkward_store):
    def rebuild():
        exchange_codes = defaults.MAIN_EXCHANGES
        return rebuild_from_feeds(
            awkward, awkward_store, exchange_codes, defaults.FEEDS_END
        )

    with stopped_at_commit():
        rebuild()
    assert_same_rows(control_totals(awkward_store.catch_up()), control_totals(awkward))

    with stopped_at_commit(committed=True):
        rebuild()
    first_totals_df = control_totals(awkward_store.catch_up())
    report_df = rebuild()
    assert_same_rows(report_df, run_sql(awkward.location, snapshots_sql.FULL_RUN))
    assert_sorted_by_profit_desc(report_df)
    assert_same_rows(control_totals(awkward_store), first_totals_df)
    assert (
        len(set(collect_tuples(awkward_store.read(REJECTED_LINES), "table_name"))) == 4
    )
