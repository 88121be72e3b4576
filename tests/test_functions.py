"""Test column expressions against exact fractions and Python datetimes."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrydesk.functions import clock
from carrydesk.functions.exact import quotient_digits, rounded_quotient
from carrydesk.functions.measures import Profit, change_pct
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import collect_tuples

RATES = st.decimals(-1, 1, places=6)
PRICES = st.decimals("0.00000001", "999999999999.99999999", places=8)
PAIR_SCHEMA = (
    "rate1 decimal(9,6), rate2 decimal(9,6), price1 decimal(20,8), price2 decimal(20,8)"
)

EDGE_PRICES = (
    ("100", "100.01"),
    ("100", "100.00999999"),
    ("100", "100.0000005"),
    ("100", "99.9999995"),
    ("200000.00000001", "200000.00100001"),
    ("0.00000001", "999999999999.99999999"),
    ("999999999999.99999999", "0.00000001"),
)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value > 0 else -units, 10**places)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(RATES, RATES, PRICES, PRICES), min_size=40, max_size=40))
@example(
    [(Decimal(0), Decimal("0.0001"), *map(Decimal, prices)) for prices in EDGE_PRICES]
)
def test_measures_have_no_intermediate_rounding(spark, pairs):
    legs = (
        F.struct(
            F.col(f"rate{leg}").alias("rate_value"), F.col(f"price{leg}").alias("price")
        )
        for leg in (1, 2)
    )
    profit = Profit(*legs)
    result_df = create_literal_df(spark, pairs, PAIR_SCHEMA).select(
        change_pct(F.col("price1"), F.col("price2")),
        profit.rounded(),
        profit.is_positive(),
    )
    for pair, actual in zip(pairs, collect_tuples(result_df), strict=True):
        rate1, rate2, price1, price2 = map(Fraction, pair)
        spread_pct = 100 * (price2 - price1) / price1
        profit_pct = 100 * (rate2 - rate1) - abs(spread_pct)
        assert actual == (
            round_half_away_from_zero(spread_pct, 6),
            round_half_away_from_zero(profit_pct, 6),
            profit_pct > 0,
        )


@pytest.mark.parametrize("places", [6, 10, 12])
def test_quotient_rounding_at_and_near_midpoint(spark, places):
    divisor = 2 * 10**18
    midpoint = 10 ** (18 - places)
    rows = [
        (sign * (midpoint + offset), divisor)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    quotient = rounded_quotient(F.col("top"), F.col("bottom"), places)
    actual = collect_tuples(
        create_literal_df(spark, rows, "top long, bottom long").select(quotient)
    )
    assert actual == [
        (round_half_away_from_zero(Fraction(*row), places),) for row in rows
    ]


def test_division_raises_when_allow_precision_loss_is_disabled(configure):
    configure({"spark.sql.decimalOperations.allowPrecisionLoss": "false"})
    with pytest.raises(RuntimeError, match="allowPrecisionLoss"):
        rounded_quotient(F.lit(1), F.lit(3))


def test_quotients_differing_in_fortieth_decimal_place_sort_correctly(spark):
    max_unscaled = 10**20 - 1
    unscaled_pairs = [
        (max_unscaled - offset - 1, max_unscaled - offset) for offset in (3, 0, 2, 1)
    ]
    unscaled_pairs += [
        (max_unscaled, 1),
        (max_unscaled - 1, 1),
        (0, 5),
        (1, max_unscaled),
        (1, max_unscaled - 1),
    ]
    rows = [tuple(Decimal(value).scaleb(-8) for value in row) for row in unscaled_pairs]
    df = create_literal_df(spark, rows, "top decimal(20,8), bottom decimal(20,8)")
    actual = collect_tuples(df.orderBy(*quotient_digits(F.col("top"), F.col("bottom"))))
    assert actual == sorted(rows, key=lambda row: Fraction(row[0]) / Fraction(row[1]))


def test_period_start_floors_to_hour_before_and_after_epoch(spark):
    expected_starts = {
        "1969-12-31 23:59:59.999999": "1969-12-31 23:00",
        "1970-01-01 00:00": "1970-01-01 00:00",
        "2024-01-25 10:59:59.999999": "2024-01-25 10:00",
    }
    df = create_literal_df(
        spark, [(clock.utc(time),) for time in expected_starts], "time timestamp"
    )
    actual = collect_tuples(df.select(clock.period_start("time", clock.HOUR)))
    assert actual == [(clock.utc(start),) for start in expected_starts.values()]


def test_subtract_millis_returns_null_outside_timestamp_range(spark):
    max_age_ms = -clock.epoch_micros(clock.MIN_TIMESTAMP) // 1000
    ages = [max_age_ms, max_age_ms + 1, 2**63 - 1, -(2**63), None]
    df = create_literal_df(
        spark, [(clock.EPOCH, age) for age in ages], "time timestamp, age long"
    )
    actual = collect_tuples(df.select(clock.subtract_millis("time", "age")))
    assert actual == [(clock.MIN_TIMESTAMP,), (None,), (None,), (None,), (None,)]


def test_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        clock.epoch_micros(datetime(2024, 1, 1))
