"""Check that streaming jobs match batch results across multiple triggers and restarts."""

from __future__ import annotations

import os
import time
from collections import Counter
from decimal import Decimal
from itertools import chain, product

import pytest
from pyspark.sql import functions as F

from carrydesk.functions.clock import MICROSECOND, MINUTE, utc
from carrydesk.jobs import changes
from carrydesk.jobs.refresh import refresh
from carrydesk.plans.alerts import find_wide_spreads
from carrydesk.queries import streams_sql
from carrydesk.queries.workspace import DIMENSIONS
from carrydesk.sources.arrivals import read_feed_stream, replay_in_line_order
from carrydesk.sources.catalog import PRICE_FEED, PRICES, RATE_FEED, RATES
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export
from carrydesk.streaming import ingest, monitors, ticks, triggers
from tests.support.compare import assert_same_rows, run_sql, collect_tuples
from tests.support.files import opened_folders
from tests.support.stops import stopped_at_commit
from tests.support.tables import write_folder, write_rows
from tests.support.work import work_done

MIDNIGHT = utc("2024-02-02")

# The first commit records the checkpoint, so the second trigger makes the third commit.
SECOND_TRIGGER = 3


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a factory that streams each given list of feed lines as one micro-batch."""

    def make_stream(feed, *batches):
        for index, lines in enumerate(batches):
            file = tmp_path / feed.name / f"{index}.parquet"
            write_rows(file, feed, lines)
            os.utime(file, (index + 1, index + 1))
        return read_feed_stream(
            spark, feed, str(tmp_path / feed.name), files_per_trigger=1
        )

    return make_stream


@pytest.fixture
def out_of_order(awkward, deliver):
    """Return a factory that streams an edge-case feed in three micro-batches.

    Lines and their duplicates arrive out of order.
    """

    def make_stream(feed):
        lines = collect_tuples(awkward.read(feed))
        return deliver(feed, *(lines[offset::3] for offset in range(3)))

    return make_stream


def run_with_restart(start, committed):
    with stopped_at_commit(SECOND_TRIGGER, committed):
        start().awaitTermination()
    start().awaitTermination()


def price_line(line_id, exchange, offset_minutes, price="100"):
    return (
        line_id,
        1,
        MIDNIGHT + offset_minutes * MINUTE,
        exchange,
        "AAA",
        Decimal(price),
        0,
    )


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            monitors.keep_price_board,
            monitors.PRICE_BOARD,
            streams_sql.STREAM_LATEST_PRICES,
        ),
        (
            monitors.watch_feed_health,
            monitors.FEED_HEALTH,
            streams_sql.STREAM_FEED_HEALTH,
        ),
        (ticks.build_bars, ticks.PRICE_BARS, streams_sql.STREAM_PRICE_BARS),
        (ticks.track_sessions, ticks.QUOTE_SESSIONS, streams_sql.STREAM_QUOTE_SESSIONS),
    ],
    ids=["board", "health", "bars", "sessions"],
)
def test_views_ignore_arrival_order(
    awkward, store, out_of_order, job, table, statement, committed
):
    stream_df = out_of_order(PRICE_FEED)
    run_with_restart(lambda: job(stream_df, awkward, store), committed)
    assert_same_rows(store.read(table), run_sql(awkward.location, statement))


def test_alerts_are_written_exactly_once(awkward, store):
    stream_df = replay_in_line_order(awkward, PRICE_FEED, 3)
    run_with_restart(
        lambda: ticks.raise_alerts(stream_df, awkward, store), committed=True
    )
    expected = run_sql(awkward.location, streams_sql.STREAM_SPREAD_ALERTS)
    assert_same_rows(store.read(ticks.SPREAD_ALERTS), expected)


@pytest.mark.parametrize("committed", [False, True])
def test_ingests_ticks_exactly_once_and_quarantines_invalid_lines(
    awkward, awkward_store, committed
):
    stream_df = replay_in_line_order(awkward, PRICE_FEED, 3)
    run_with_restart(lambda: ingest.ingest_prices(stream_df, awkward_store), committed)

    stored_df = awkward_store.read_traced(PRICES)
    expected = run_sql(awkward.location, streams_sql.STREAM_PRICE_INGEST)
    assert_same_rows(stored_df.filter(F.isnotnull("line_id")), expected)
    assert_same_rows(
        stored_df.filter(F.isnull("line_id")).drop("line_id"), awkward.prices
    )

    quarantined = collect_tuples(
        awkward_store.read(ingest.QUARANTINED_PRICE_LINES), "line_id", "reason"
    )
    assert len(quarantined) == len(dict(quarantined))
    assert set(dict(quarantined).values()) == {
        "unknown_market",
        "price_missing",
        "price_overflow",
        "positive_price",
        "last_update_missing",
    }


def test_late_rates_split_versions_and_keep_one_current_per_market(
    awkward, out_of_order, tmp_path
):
    store = Store.starting_as(awkward, str(tmp_path / "store"), DIMENSIONS)
    stream_df = out_of_order(RATE_FEED)
    with stopped_at_commit(SECOND_TRIGGER, committed=True):
        ingest.ingest_rates(stream_df, store).awaitTermination()
    current_counts = Counter(
        collect_tuples(store.catch_up().rates.filter("is_current"), "market_id")
    )
    assert set(current_counts.values()) == {1}

    ingest.ingest_rates(stream_df, store).awaitTermination()
    expected = run_sql(awkward.location, streams_sql.STREAM_RATE_HISTORY)
    assert_same_rows(store.read_traced(RATES).select(expected.column_names), expected)


def test_every_trigger_appends_one_snapshot_even_if_replayed(
    awkward, awkward_store, out_of_order
):
    feeds = out_of_order(RATE_FEED), out_of_order(PRICE_FEED)
    run_with_restart(
        lambda: ingest.refresh_continuously(*feeds, awkward_store), committed=True
    )

    appended_df = awkward_store.opportunities.exceptAll(awkward.opportunities)
    assert appended_df.select("calculated_at").distinct().count() == 3
    assert awkward.opportunities.exceptAll(awkward_store.opportunities).isEmpty()
    expected = run_sql(awkward.location, streams_sql.STREAM_REFRESH).drop_columns(
        "calculated_at"
    )
    assert_same_rows(
        ingest.read_latest_snapshot(awkward_store).select(expected.column_names),
        expected,
    )


def test_snapshot_timestamp_does_not_collide_with_existing_snapshot(
    awkward_store, deliver
):
    refresh(awkward_store, MIDNIGHT)
    feeds = deliver(RATE_FEED, []), deliver(PRICE_FEED, [price_line(1, "ORVANTH", 0)])
    ingest.refresh_continuously(*feeds, awkward_store).awaitTermination()
    timestamps = collect_tuples(
        ingest.read_latest_snapshot(awkward_store), "calculated_at"
    )
    assert set(timestamps) == {(MIDNIGHT + MICROSECOND,)}


def test_late_tick_merges_two_sessions(awkward, store, deliver):
    first_batch = [
        price_line(line_id, "ORVANTH", minutes)
        for line_id, minutes in enumerate((-30, 30, 61))
    ]
    late_batch = [price_line(4, "ORVANTH", 0), price_line(5, "ORVANTH", 30)]
    ticks.track_sessions(
        deliver(PRICE_FEED, first_batch, late_batch), awkward, store
    ).awaitTermination()
    sessions = collect_tuples(
        store.read(ticks.QUOTE_SESSIONS), "first_update", "last_update", "tick_count"
    )
    assert sorted(sessions) == [
        (MIDNIGHT - 30 * MINUTE, MIDNIGHT + 30 * MINUTE, 3),
        (MIDNIGHT + 61 * MINUTE, MIDNIGHT + 61 * MINUTE, 1),
    ]


def test_alert_can_span_triggers_and_midnight(awkward, store, deliver):
    first_batch = [price_line(1, "ORVANTH", -0.5)]
    second_batch = [
        price_line(2, "KELMUTH", 0.5, "103"),
        price_line(3, "KELMUTH", 0.51, "104"),
    ]
    ticks.raise_alerts(
        deliver(PRICE_FEED, first_batch, second_batch), awkward, store
    ).awaitTermination()
    (prices,) = collect_tuples(store.read(ticks.SPREAD_ALERTS), "price1", "price2")
    assert sorted(prices) == [100, 103]


def replayed_line_ids(export, store):
    ids_by_batch = []

    def record_line_ids(_, batch_df):
        ids_by_batch.append(sorted(collect_tuples(batch_df, "line_id")))

    stream_df = replay_in_line_order(export, PRICE_FEED, 4)
    triggers.start(store, "note", stream_df, record_line_ids).awaitTermination()
    return ids_by_batch


def test_replay_emits_entire_feed_in_line_order(awkward, store):
    ids_by_batch = replayed_line_ids(awkward, store)
    assert len(ids_by_batch) == 4
    assert list(chain(*ids_by_batch)) == sorted(
        collect_tuples(awkward.read(PRICE_FEED), "line_id")
    )


def test_replay_splits_duplicate_lines_across_batches(spark, store, tmp_path):
    rows_by_table = {PRICE_FEED: [price_line(1, "ORVANTH", 0)] * 400}
    export = Export(
        spark, write_folder(tmp_path / "copies", rows_by_table, files_per_table=8)
    )
    assert max(map(len, replayed_line_ids(export, store))) < 400


def test_running_stream_picks_up_new_files(awkward, store, deliver, tmp_path):
    stream_df = deliver(PRICE_FEED, [price_line(1, "ORVANTH", 0)])
    query = monitors.keep_price_board(stream_df, awkward, store, every=MINUTE / 300)
    try:
        query.processAllAvailable()
        staging_file = tmp_path / PRICE_FEED.name / "_next.parquet"
        write_rows(staging_file, PRICE_FEED, [price_line(2, "ORVANTH", 1, "101")])
        staging_file.rename(staging_file.with_name("next.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(store.read(monitors.PRICE_BOARD), "price", "line_id") == [
        (101, 2)
    ]


def test_price_board_excludes_unknown_markets(awkward, store, deliver):
    lines = [
        price_line(1, "ORVANTH", 0),
        *(price_line(n, f"JUNK{n}", 0) for n in range(2, 9)),
    ]
    query = monitors.keep_price_board(deliver(PRICE_FEED, lines), awkward, store)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert collect_tuples(store.read_every_file(monitors.PRICE_BOARD), "line_id") == [
        (1,)
    ]


def test_ingest_reads_each_batch_once(awkward_store, deliver):
    stream_df = deliver(
        PRICE_FEED, [price_line(1, "ORVANTH", 0), price_line(2, "NOWHERE", 0)]
    )
    query = ingest.ingest_prices(stream_df, awkward_store)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


@pytest.mark.parametrize(
    "job", [ticks.build_bars, ticks.track_sessions, ticks.raise_alerts]
)
def test_folder_reads_per_trigger_stay_bounded(
    awkward, store, deliver, job, monkeypatch
):
    monkeypatch.setattr(changes.gather, "__defaults__", (1,))
    batches = [
        [price_line(line_id, "ORVANTH", 10 + 30 * line_id)] for line_id in range(6)
    ]
    original_publish = HadoopFileSystem.publish_text
    reads_per_commit = []

    with opened_folders() as opened:

        def count_and_publish(*args):
            reads_per_commit.append(len(opened))
            opened.clear()
            return original_publish(*args)

        monkeypatch.setattr(HadoopFileSystem, "publish_text", count_and_publish)
        job(deliver(PRICE_FEED, *batches), awkward, store).awaitTermination()
    assert (
        reads_per_commit[-2:] == reads_per_commit[-4:-2] and len(reads_per_commit) == 7
    )


def make_dense_ticks(spark, market_id, num_ticks, price_expr="100", start=0):
    return spark.range(num_ticks).selectExpr(
        "1L as token_id",
        f"{market_id}L as market_id",
        f"cast({price_expr} as decimal(20,8)) as price",
        f"timestamp_micros({start} + id * {60_000_000 // num_ticks}) as last_update",
    )


def test_alerts_between_high_volume_markets_avoid_cartesian_product(spark):
    outlier_price_expr = "if(id = 50000, 100.51, 100.5)"
    ticks_df = make_dense_ticks(spark, 1, 100_000).union(
        make_dense_ticks(spark, 2, 100_000, outlier_price_expr)
    )
    start_time = time.monotonic()
    assert (
        find_wide_spreads(ticks_df, ticks_df.limit(0), MINUTE, Decimal("0.5")).count()
        == 100_000
    )
    assert time.monotonic() - start_time < 120


@pytest.mark.usefixtures("as_if_huge")
def test_alerts_between_high_volume_markets_match_brute_force(spark):
    market1_df = make_dense_ticks(
        spark, 1, 300, "100 + hash(id) % 30 / 100", start=-20_000_000
    )
    market2_df = make_dense_ticks(
        spark, 2, 400, "100 + hash(id, 1) % 30 / 100", start=20_000_000
    )
    is_new = F.hash("last_update") % 3 != 0
    ticks_df = market1_df.union(market2_df)
    alerts_df = find_wide_spreads(
        ticks_df.filter(is_new), ticks_df.filter(~is_new), MINUTE, Decimal("0.5")
    )
    legs = (
        collect_tuples(df.select("last_update", "price", is_new))
        for df in (market1_df, market2_df)
    )
    assert sorted(collect_tuples(alerts_df, "last_update1", "last_update2")) == sorted(
        (time1, time2)
        for (time1, price1, is_new1), (time2, price2, is_new2) in product(*legs)
        if (is_new1 or is_new2)
        and abs(time2 - time1) <= MINUTE
        and abs(price2 - price1) * 200 > price1
    )


@pytest.mark.usefixtures("as_if_huge")
def test_ticks_in_minutes_without_price_spread_are_not_shuffled(spark):
    ticks_df = spark.range(24_000).selectExpr(
        "1L as token_id",
        "id % 2 as market_id",
        "cast(if(id = 12000, 101, 100) as decimal(20,8)) as price",
        "timestamp_seconds(id) as last_update",
    )
    with work_done(spark) as metrics:
        alerts = collect_tuples(
            find_wide_spreads(ticks_df, ticks_df.limit(0), MINUTE, Decimal("0.5"))
        )
    assert len(alerts) == 60
    assert metrics["shuffled_rows"] < 24_000 / 4


@pytest.mark.usefixtures("as_if_huge")
def test_ticks_with_nulls_are_ignored_and_duplicates_each_raise_an_alert(spark):
    low_price = Decimal(100)
    high_price = Decimal(103)
    next_minute = MIDNIGHT + MINUTE
    valid_rows = [
        (1, 1, low_price, MIDNIGHT),
        (1, 2, high_price, next_minute),
        (1, 2, high_price, next_minute),
    ]
    null_token_rows = [
        (None, 3, low_price, next_minute),
        (None, 4, high_price, next_minute),
    ]
    incomplete_rows = [
        (1, None, high_price, next_minute),
        (1, 5, None, next_minute),
        (1, 6, high_price, None),
    ]
    ticks_df = create_literal_df(
        spark,
        [*valid_rows, *null_token_rows, *incomplete_rows],
        "token_id long, market_id long, price decimal(20,8), last_update timestamp",
    )
    alerts_df = find_wide_spreads(ticks_df, ticks_df.limit(0), MINUTE, Decimal("0.5"))
    assert (
        collect_tuples(alerts_df)
        == [(1, 2, MIDNIGHT, next_minute, low_price, high_price, 3)] * 2
    )


@pytest.mark.usefixtures("as_if_huge")
def test_late_ticks_in_mixed_batch_are_checked_against_stored_ticks(
    awkward, store, deliver
):
    first_batch = [price_line(1, "ORVANTH", 0)]
    late_lines = [
        price_line(2, "ORVANTH", 0, "90"),
        price_line(3, "KELMUTH", -1, "103"),
    ]
    on_time_lines = [
        price_line(4, "ORVANTH", 300, "200"),
        price_line(5, "KELMUTH", 300, "206"),
    ]
    stream_df = deliver(PRICE_FEED, first_batch, late_lines + on_time_lines)
    ticks.raise_alerts(stream_df, awkward, store).awaitTermination()
    alerts = collect_tuples(store.read(ticks.SPREAD_ALERTS), "price1", "price2")
    assert sorted(map(sorted, alerts)) == [[100, 103], [200, 206]]
