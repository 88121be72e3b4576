"""Hand-calculated boundary cases for the analytic queries."""

from datetime import date
from decimal import Decimal

import pytest

from carrydesk.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, utc
from carrydesk.operators.grid import Grid
from carrydesk.plans.as_of import realized_returns
from carrydesk.plans.backtest import simulate_carry_trades
from carrydesk.plans.rate_history import daily_accrual, detect_spikes
from carrydesk.plans.spreads import funding_stability, find_off_market_ticks
from carrydesk.plans.venues import lead_lag
from carrydesk.sources.catalog import MARKETS, PRICES, RATES
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import collect_tuples

START = utc("2024-01-25")


def make_markets(spark, count):
    """Create markets 1 to `count` for a single token, with an 8-hour funding interval."""
    return create_literal_df(
        spark, [(n, n, 1, "M", 8) for n in range(1, count + 1)], MARKETS.schema
    )


def make_rates(spark, *versions):
    """Create a rates DataFrame from (market, rate, start hour, end hour or None) tuples."""
    rows = [
        (
            i,
            market,
            Decimal(rate),
            START + start * HOUR,
            end and START + end * HOUR,
            False,
        )
        for i, (market, rate, start, end) in enumerate(versions)
    ]
    return create_literal_df(spark, rows, RATES.schema)


def make_prices(spark, *ticks):
    """Create a prices DataFrame from (market, price, offset from START) tuples."""
    rows = [
        (i, tick[0], Decimal(tick[1]), START + tick[2]) for i, tick in enumerate(ticks)
    ]
    return create_literal_df(spark, rows, PRICES.schema)


def parse_decimals(text):
    return tuple(map(Decimal, text.split()))


def test_spike_requires_z_score_above_three_and_five_versions_in_lookback(spark):
    # The baseline has a mean of 0 and a sample standard deviation of exactly 0.001.
    baseline = list(enumerate(["0.001", "-0.001", "0", "0.001", "-0.001"]))
    candidates = {
        1: ("0.003", 10),
        2: ("-0.003001", 10),
        3: ("0.004", 72),
        4: ("0.004", 72.001),
    }
    versions = [
        (market, rate, hour, None) for market in candidates for hour, rate in baseline
    ]
    versions += [(market, *candidate, None) for market, candidate in candidates.items()]
    result_df = detect_spikes(make_rates(spark, *versions), 72 * HOUR, 5, 3)
    assert dict(collect_tuples(result_df, "market_id", "z_score")) == pytest.approx(
        {2: -3.001, 3: 4}
    )


def test_funding_accrues_until_version_end_next_start_or_cutoff(spark):
    rates = make_rates(
        spark, (1, "0.0008", 16, 30), (1, "-0.0004", 28, 32), (1, "0.0016", 46, None)
    )
    result_df = daily_accrual(rates, make_markets(spark, 1), START + 2 * DAY)
    # The second day has 4 hours at 0.0008, 4 at -0.0004 and 2 at 0.0016.
    assert sorted(collect_tuples(result_df)) == [
        (1, date(2024, 1, 25), 8 * 3_600_000_000, *parse_decimals("0.0008 0.0008")),
        (1, date(2024, 1, 26), 10 * 3_600_000_000, *parse_decimals("0.00048 0.0006")),
    ]


def test_holding_period_is_start_exclusive_and_end_inclusive(spark):
    rates = make_rates(
        spark, (1, "0.001", -1, 8), (2, "0.5", -8, 1), (2, "0.004", 1, 9)
    )
    ticks = [(1, 100, HOUR), (2, 100, HOUR), (1, 103, 9 * HOUR), (2, 101, 5 * HOUR)]
    prices = make_prices(spark, *ticks, (2, 200, 9 * HOUR + MICROSECOND))
    grid = Grid(START + HOUR, START + 9 * HOUR, 8 * HOUR)
    result_df = realized_returns(make_markets(spark, 2), rates, prices, grid)
    assert collect_tuples(result_df) == [
        (START + HOUR, 1, 2, *parse_decimals("0.3 3 -1 0.3 2.3"))
    ]


def test_position_is_held_until_spread_closes_despite_better_pair(spark):
    rates = make_rates(
        spark,
        (1, "0", 0, None),
        *[(2, "0.001", 0, 8), (2, "0.001", 8, 16), (2, "0", 16, None)],
        (3, "0.005", 8, 40),
    )
    prices = make_prices(
        spark, *((market, 100, 0 * HOUR) for market in (1, 2, 3)), (3, 99, DAY)
    )
    grid = Grid(START, START + 32 * HOUR, 8 * HOUR)
    result_df = simulate_carry_trades(make_markets(spark, 3), rates, prices, grid)
    # At hour 16, markets 1 and 2 tie for the long leg; the lower ID breaks the tie.
    assert sorted(collect_tuples(result_df)) == [
        (1, START, START + 16 * HOUR, 1, 2, *parse_decimals("0.1 0 0 0.2 0.2 0.2")),
        (
            1,
            START + 16 * HOUR,
            START + 32 * HOUR,
            1,
            3,
            *parse_decimals("0.5 0 1 0 1 1.2"),
        ),
    ]


def test_spread_sign_changes_are_counted_across_zeros_and_gaps(spark):
    versions = [
        ("0.002", 0, 2),
        ("0", 2, 3),
        ("-0.001", 3, 4),
        ("0", 5, 6),
        ("0.003", 6, None),
    ]
    rates = make_rates(
        spark, (1, "0", 0, None), *((2, *version) for version in versions)
    )
    result_df = funding_stability(
        make_markets(spark, 2), rates, Grid(START, START + 6 * HOUR, HOUR)
    )
    assert collect_tuples(result_df) == [(1, 2, 6, 3, 1, Decimal("0.001"), 2)]


def test_tick_is_off_market_only_when_deviation_exceeds_tolerance(spark):
    boundary_prices = enumerate(["102", "102.00000001", "98", "97.99999999"])
    closes = [(1, 99, HOUR - MICROSECOND), (2, 100, MINUTE), (3, 101, MINUTE)]
    sparse_ticks = [(1, 500, HOUR), (2, 100, HOUR)]
    prices = make_prices(
        spark,
        *((1, price, i * MINUTE) for i, price in boundary_prices),
        *closes,
        *sparse_ticks,
    )
    result_df = find_off_market_ticks(make_markets(spark, 3), prices, 3, Decimal(2))
    assert sorted(collect_tuples(result_df, "price_id", "consensus_price")) == [
        (1, 100),
        (3, 100),
    ]


def test_price_move_requires_closes_in_consecutive_hours(spark):
    closes = {1: {0: 100, 1: 101, 2: 100, 3: 100}, 2: {1: 50, 2: 51, 3: 52, 5: 40}}
    ticks = [
        (m, price, hour * HOUR)
        for m, by_hour in closes.items()
        for hour, price in by_hour.items()
    ]
    venues = make_markets(spark, 2).selectExpr("*", "string(market_id) as exchange")
    # Market 1 rises in hour 1 and falls in hour 2; market 2 rises in hours 2 and 3.
    assert collect_tuples(lead_lag(make_prices(spark, *ticks), venues)) == [
        ("1", "2", 2, 1, 0.5)
    ]
