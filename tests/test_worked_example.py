"""Test the loads and standard reports on the worked example against hand-calculated results."""

from decimal import Decimal

import pytest

from carrydesk.functions.clock import HOUR, MINUTE, utc
from carrydesk.jobs.lifecycle import delist
from carrydesk.jobs.loads import generate_markets, load_feed
from carrydesk.jobs.rebuild import rebuild_from_feeds
from carrydesk.queries import reports
from carrydesk.sources.catalog import DELISTINGS, STORED_TABLES
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export
from tests.support.compare import collect_tuples
from tests.support.example import LISTING_EXCHANGES, QUOTES, example_feeds
from tests.support.tables import write_folder

LOADED_AT = utc("2024-02-01")

# Token, the two legs ordered by market id, funding spread, price spread in percent.
PAIRS = (
    ("BTC", "BINANCE", "BYBIT", "-0.000230", "-0.052446"),
    ("BTC", "BINANCE", "OKX", "-0.000160", "0.030963"),
    ("BTC", "BYBIT", "OKX", "0.000070", "0.083453"),
    ("ETH", "BINANCE", "BYBIT", "0.000120", "-0.125713"),
    ("ETH", "BINANCE", "OKX", "-0.000120", "0.134483"),
    ("ETH", "BYBIT", "OKX", "-0.000240", "0.260523"),
    ("SOL", "BINANCE", "BYBIT", "0.000180", "-0.330469"),
    ("SOL", "BINANCE", "OKX", "0.000270", "0.396563"),
    ("SOL", "BYBIT", "OKX", "0.000090", "0.729443"),
    ("XRP", "BINANCE", "BYBIT", "0.000050", "-0.130719"),
    ("XRP", "BINANCE", "OKX", "-0.000050", "0.179739"),
    ("XRP", "BYBIT", "OKX", "-0.000100", "0.310864"),
)

# Token, long leg, short leg, price spread and expected profit in percent, highest profit first.
RANKING = (
    ("BTC", "OKX", "BINANCE", "-0.030954", "-0.014954"),
    ("BTC", "BYBIT", "BINANCE", "0.052474", "-0.029474"),
    ("BTC", "BYBIT", "OKX", "0.083453", "-0.076453"),
    ("ETH", "BINANCE", "BYBIT", "-0.125713", "-0.113713"),
    ("ETH", "OKX", "BINANCE", "-0.134303", "-0.122303"),
    ("XRP", "BINANCE", "BYBIT", "-0.130719", "-0.125719"),
    ("XRP", "OKX", "BINANCE", "-0.179416", "-0.174416"),
    ("ETH", "OKX", "BYBIT", "-0.259846", "-0.235846"),
    ("XRP", "OKX", "BYBIT", "-0.309901", "-0.299901"),
    ("SOL", "BINANCE", "BYBIT", "-0.330469", "-0.312469"),
    ("SOL", "BINANCE", "OKX", "0.396563", "-0.369563"),
    ("SOL", "BYBIT", "OKX", "0.729443", "-0.720443"),
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    feeds = Export(spark, write_folder(base_dir / "feeds", example_feeds(LOADED_AT)))
    store = Store(spark, str(base_dir / "store"))
    rebuild_from_feeds(feeds, store, LISTING_EXCHANGES, LOADED_AT)
    return store


@pytest.fixture
def copy(spark, example, tmp_path):
    rows_by_table = {
        table: collect_tuples(example.read(table)) for table in STORED_TABLES
    }
    export = Export(spark, write_folder(tmp_path / "export", rows_by_table))
    return Store.starting_as(export, str(tmp_path / "store"))


def count_table_rows(store):
    return [store.read(table).count() for table in STORED_TABLES]


def test_archives_nothing_when_no_pair_is_profitable(example):
    assert count_table_rows(example) == [4, 4, 12, 13, 12, 0]


def test_catalog_excludes_exchange_without_markets(spark, example):
    expected = [(code, token, f"{token}USDT", 8) for token, code, *_ in QUOTES]
    assert collect_tuples(reports.market_catalog(spark, example.location)) == expected


def test_current_rates_exclude_closed_version(spark, example):
    rates = [(token, code, Decimal(rate)) for token, code, rate, *_ in QUOTES]
    report_df = reports.current_funding_rates(spark, example.location)
    expected = sorted(rates, key=lambda row: (row[0], -row[2]))
    assert collect_tuples(report_df, "token", "exchange", "rate_value") == expected


def test_price_timestamps_equal_load_time_minus_age(spark, example):
    expected = [
        (code, token, Decimal(price), LOADED_AT - age_minutes * MINUTE)
        for token, code, _, price, age_minutes in QUOTES
    ]
    assert collect_tuples(reports.latest_prices(spark, example.location)) == expected


def test_funding_spreads_equal_to_threshold_are_excluded(spark, example):
    pairs = [
        (*key, Decimal(spread))
        for *key, spread, _ in PAIRS
        if spread.lstrip("-") != "0.000050"
    ]
    report_df = reports.funding_spread_pairs(spark, example.location)
    actual = collect_tuples(
        report_df, "token", "long_exchange", "short_exchange", "funding_spread"
    )
    assert len(actual) == 10
    assert actual == sorted(pairs, key=lambda pair: -pair[-1])


def test_price_spreads_are_sorted_by_absolute_value_descending(spark, example):
    pairs = [(*key, Decimal(spread)) for *key, _, spread in PAIRS]
    report_df = reports.price_spread_pairs(spark, example.location)
    actual = collect_tuples(
        report_df, "token", "exchange1", "exchange2", "price_spread_pct"
    )
    assert actual == sorted(pairs, key=lambda pair: -abs(pair[-1]))


def test_ranking_uses_lower_funding_rate_as_long_leg(spark, example):
    df = reports.ranked_opportunities(spark, example.location)
    actual = collect_tuples(
        df, *df.columns[:3], "price_spread_pct", "expected_profit_pct"
    )
    assert actual == [
        (*key, Decimal(spread), Decimal(profit)) for *key, spread, profit in RANKING
    ]


@pytest.mark.parametrize(
    ("delay", "expected"),
    [(0 * HOUR, [4, 4, 12, 13, 12, 0]), (HOUR, [4, 4, 12, 14, 24, 0])],
)
def test_reload_inserts_only_new_timestamps_without_duplicating_current_rates(
    spark, copy, delay, expected
):
    for feed, rows in example_feeds(LOADED_AT + delay).items():
        load_feed(copy, feed, create_literal_df(spark, rows, feed.schema))
    generate_markets(copy, LISTING_EXCHANGES)
    assert count_table_rows(copy) == expected


@pytest.mark.parametrize(
    ("wish", "expected"),
    [
        (("exchange", "BINANCE", None), [3, 4, 8, 8, 8, 0]),
        (("token", None, "BTC"), [4, 3, 9, 9, 9, 0]),
    ],
)
def test_delisting_cascades_to_markets_rates_and_prices(spark, copy, wish, expected):
    delist(copy, create_literal_df(spark, [(1, *wish)], DELISTINGS.schema))
    assert count_table_rows(copy) == expected
