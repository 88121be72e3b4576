"""Point-in-time (as-of) queries over market history.

The effective rate at a timestamp comes from the latest version starting at or before it, ignoring
`is_current`. If that version has expired the market has no rate; there is no fallback to an older
version. The price comes from the latest tick at or before the timestamp, however stale.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import end_micros, timestamp_literal
from carrydesk.functions.measures import change_pct
from carrydesk.operators.grid import Grid, explode_steps, build_step_ranges
from carrydesk.operators.latest import latest_per_key
from carrydesk.operators.timeline import Timeline, last_non_null
from carrydesk.plans.markets import newest_prices
from carrydesk.plans.price_history import prices_on_grid
from carrydesk.plans.scoring import profitable_pairs
from carrydesk.sources.catalog import PERCENT

_VERSION_COLUMNS = ("market_id", "rate_value", "effective_from", "effective_to")


def get_state_as_of(
    labels: DataFrame, rates: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every market with its rate and price at `as_of`, or null where it had none."""
    as_of_ts = timestamp_literal(as_of)
    started_versions = rates.filter(F.col("effective_from") <= as_of_ts).select(
        *_VERSION_COLUMNS
    )
    effective_rates = latest_per_key(
        started_versions, ["market_id"], "effective_from"
    ).filter(_ends_after("effective_to", as_of_ts))
    latest_prices = newest_prices(prices.filter(F.col("last_update") <= as_of_ts))
    return (
        labels.select("market_id", "exchange", "token")
        .join(effective_rates.drop("effective_to"), "market_id", "left")
        .join(latest_prices, "market_id", "left")
    )


def join_rates_as_of(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join each tick to the id and value of the rate effective at its timestamp.

    Ticks and rate versions are unioned into one timeline and the latest version is forward-filled.
    A range join would instead compare each tick with every version of its market.
    """
    rate_events = rates.select(
        "market_id",
        F.col("effective_from").alias("last_update"),
        "funding_rate_id",
        "rate_value",
        end_micros("effective_to").alias("end"),
    )
    events = prices.unionByName(rate_events, allowMissingColumns=True)
    forward_fills = {
        name: last_non_null(name) for name in ("funding_rate_id", "rate_value", "end")
    }
    is_effective = F.col("end") > F.unix_micros("last_update")
    return (
        Timeline.of(events, ["market_id"], "last_update")
        .add(**forward_fills)
        .rows.dropna(subset="price_id")
        .withColumns(
            {name: F.when(is_effective, F.col(name)) for name in forward_fills}
        )
        .select(*prices.columns, "funding_rate_id", "rate_value")
    )


def build_rate_step_ranges(
    rates: DataFrame, markets: DataFrame, grid: Grid
) -> DataFrame:
    """Return the range of `grid` steps in which each rate is effective, with the market's token."""
    end_step = F.least("end_step", grid.step_reaching("effective_to"))
    return (
        build_step_ranges(
            rates.select(*_VERSION_COLUMNS), "market_id", "effective_from", grid
        )
        .join(markets, "market_id")
        .select(
            "token_id",
            "market_id",
            "rate_value",
            "first_step",
            end_step.alias("end_step"),
        )
    )


def build_historical_snapshots(
    markets: DataFrame, rates: DataFrame, prices: DataFrame, grid: Grid
) -> DataFrame:
    """Return the profitable pairs at every `grid` timestamp, in one pass over the history."""
    state = _state_on_grid(
        build_rate_step_ranges(rates, markets, grid), prices_on_grid(prices, grid)
    )
    pairs = profitable_pairs(state, ["token_id", "step"])
    return pairs.withColumn("calculated_at", grid.time_at("step"))


def realized_returns(
    markets: DataFrame, rates: DataFrame, prices: DataFrame, grid: Grid
) -> DataFrame:
    """Compute the return from holding each `build_historical_snapshots` pair for one `grid` step.

    A rate version pays funding when it ends. Exit prices and payments are joined to the markets
    before pairing, which avoids a join on the much larger set of pairs.
    """
    exit_price = F.lead("price").over(Window.partitionBy("market_id").orderBy("step"))
    prices_with_exit = (
        prices_on_grid(prices, grid)
        .withColumn("exit", exit_price)
        .dropna(subset="exit")
    )
    payments = rates.groupBy(
        "market_id", (grid.step_reaching("effective_to") - 1).alias("step")
    )
    state = (
        _state_on_grid(build_rate_step_ranges(rates, markets, grid), prices_with_exit)
        .join(
            payments.agg(F.sum("rate_value").alias("paid")),
            ["market_id", "step"],
            "left",
        )
        .withColumn("paid", F.zeroifnull("paid"))
    )
    return profitable_pairs(
        state, ["token_id", "step"], carried=["exit", "paid"]
    ).select(
        grid.time_at("step").alias("calculated_at"),
        "market1_id",
        "market2_id",
        "expected_profit_pct",
        *holding_returns(F.col("leg1"), F.col("leg2")),
    )


def holding_returns(long_leg: Column, short_leg: Column) -> list[Column]:
    """Compute holding-period returns from each leg's entry `price`, `exit` and funding `paid`."""
    returns = {
        "long_return_pct": change_pct(long_leg["price"], long_leg["exit"]),
        "short_return_pct": -change_pct(short_leg["price"], short_leg["exit"]),
        "funding_pct": ((short_leg["paid"] - long_leg["paid"]) * 100).cast(PERCENT),
    }
    returns["realized_pct"] = sum(returns.values()).cast(PERCENT)
    return [col.alias(name) for name, col in returns.items()]


def _state_on_grid(step_ranges: DataFrame, grid_prices: DataFrame) -> DataFrame:
    return explode_steps(step_ranges).join(grid_prices, ["market_id", "step"])


def _ends_after(end_col: str, timestamp: Column) -> Column:
    return F.isnull(end_col) | (F.col(end_col) > timestamp)
