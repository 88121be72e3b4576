"""Screen the current market pairs for trading opportunities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import timestamp_literal, duration_micros, micros_between
from carrydesk.functions.measures import Profit, daily_rate, funding_spread
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.plans.scoring import build_long_short_pairs, pair_profit
from carrydesk.sources.catalog import STORED_PERCENT


class Scenario(NamedTuple):
    """Trading assumptions: a percentage fee (up to six decimal places) and a maximum price age."""

    name: str
    fee_pct: Decimal
    max_age: timedelta | None = None


def best_pairs(market_state: DataFrame) -> DataFrame:
    """Return each token's best pair, even if unprofitable, and its total and profitable counts."""
    profit = pair_profit()
    sort_key = F.struct(
        (-profit.rounded()).alias("loss"),
        F.col("leg1.market_id").alias("market1_id"),
        F.col("leg2.market_id").alias("market2_id"),
        F.col("leg1.exchange").alias("market1_exchange"),
        F.col("leg2.exchange").alias("market2_exchange"),
    )
    best_pair = F.min(sort_key)
    return (
        build_long_short_pairs(market_state, ["token"], carried=["exchange"])
        .groupBy("token")
        .agg(
            best_pair["market1_exchange"].alias("market1_exchange"),
            best_pair["market2_exchange"].alias("market2_exchange"),
            (-best_pair["loss"]).alias("expected_profit_pct"),
            F.count("*").alias("pair_count"),
            F.count_if(profit.is_positive()).alias("profitable_count"),
        )
    )


def daily_carry(market_state: DataFrame) -> DataFrame:
    """Pair markets by daily funding rate and compute the days to break even on the price spread."""
    legs = market_state.select(
        "token",
        "exchange",
        "rate_value",
        "price",
        daily_rate(F.col("rate_value"), F.col("funding_interval")).alias("daily_rate"),
    )
    leg1, leg2 = F.col("leg1"), F.col("leg2")
    daily_spread = funding_spread(leg1["daily_rate"], leg2["daily_rate"])
    price_spread = F.abs(leg2["price"] - leg1["price"]).cast("double") / leg1["price"]
    return pairs_within_group(legs, ["token"], "daily_rate").select(
        "token",
        leg1["exchange"].alias("long_exchange"),
        leg2["exchange"].alias("short_exchange"),
        daily_spread.alias("daily_spread"),
        (price_spread / daily_spread).alias("breakeven_days"),
        (leg1["rate_value"] > leg2["rate_value"]).alias("is_reversed"),
    )


def evaluate_scenarios(
    market_state: DataFrame, scenarios: Sequence[Scenario], as_of: datetime
) -> DataFrame:
    """Return the profitable pair count and best profit, net of fees, per scenario and token.

    Pairs are built once and then evaluated against every scenario.
    """
    oldest_update = F.least("leg1.last_update", "leg2.last_update")
    max_age = F.col("max_age_micros")
    is_fresh = max_age.isNull() | (
        micros_between(oldest_update, timestamp_literal(as_of)) <= max_age
    )
    net_profit = Profit(F.col("leg1"), F.col("leg2"), F.col("fee_pct"))
    return (
        build_long_short_pairs(market_state, ["token"], carried=["last_update"])
        .select("*", F.inline(F.array(*map(_scenario_row, scenarios))))
        .filter(is_fresh & net_profit.is_positive())
        .groupBy("scenario", "token")
        .agg(
            F.count("*").alias("pair_count"),
            F.max(net_profit.rounded()).cast(STORED_PERCENT).alias("best_net_pct"),
        )
    )


def _scenario_row(scenario: Scenario) -> Column:
    if scenario.fee_pct < 0 or round(scenario.fee_pct, 6) != scenario.fee_pct:
        raise ValueError(
            f"{scenario.name}: a fee is at least 0 and has at most six places"
        )
    max_age = None if scenario.max_age is None else duration_micros(scenario.max_age)
    return F.struct(
        F.lit(scenario.name).alias("scenario"),
        F.lit(scenario.fee_pct).cast(STORED_PERCENT).alias("fee_pct"),
        F.lit(max_age).cast("long").alias("max_age_micros"),
    )


def rate_matrix(
    labels: DataFrame, current_rates: DataFrame, exchange_codes: Sequence[str]
) -> DataFrame:
    """Pivot each token's rates on `exchange_codes` and add its min and max across all exchanges."""
    rate = F.col("rate_value")
    pivot_cols = [
        F.max(F.when(F.col("exchange") == code, rate)).alias(f"rate_{code.lower()}")
        for code in exchange_codes
    ]
    return (
        labels.join(current_rates, "market_id")
        .groupBy("token")
        .agg(
            *pivot_cols,
            F.count("*").alias("market_count"),
            F.min(rate).alias("low_rate"),
            F.min_by("exchange", F.struct(rate, "market_id")).alias("low_exchange"),
            F.max(rate).alias("high_rate"),
            F.min_by("exchange", F.struct(-rate, "market_id")).alias("high_exchange"),
        )
    )
