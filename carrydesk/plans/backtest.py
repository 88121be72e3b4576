"""Backtest of the long/short strategy: each token holds its best pair while the spread is positive.

A position's exit depends only on its own legs, so exits are computed for every candidate entry.
Trades are then selected per token by keeping the entries that do not overlap the previous trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.operators.grid import Grid, explode_steps
from carrydesk.plans.as_of import holding_returns, build_rate_step_ranges
from carrydesk.plans.price_history import prices_on_grid
from carrydesk.plans.scoring import build_long_short_pairs, pair_profit
from carrydesk.session import checkpoint, get_shuffle_partitions
from carrydesk.sources.catalog import PERCENT, STORED_PERCENT

_PAIR_KEY = ("token_id", "market1_id", "market2_id")


def simulate_carry_trades(
    markets: DataFrame, rates: DataFrame, prices: DataFrame, grid: Grid
) -> DataFrame:
    """Simulate the strategy at each step of `grid` and return every trade with its returns.

    A token with no open position enters its most profitable pair. The position closes when a leg
    has no rate, the short leg's rate is no longer higher, or the grid ends. There is no look-ahead.
    """
    mark_prices = checkpoint(_prices_with_cumulative_funding(rates, prices, grid))
    market_state = explode_steps(build_rate_step_ranges(rates, markets, grid)).join(
        mark_prices, ["market_id", "step"]
    )
    trades = _select_non_overlapping_trades(
        _select_best_entries(market_state, len(grid) - 1)
    )
    for leg in (1, 2):
        exits = mark_prices.toDF(
            f"market{leg}_id", "closing", f"exit{leg}", f"paid{leg}"
        )
        trades = trades.join(exits, exits.columns[:2])

    def build_leg_struct(leg: int) -> Column:
        funding_paid = F.col(f"paid{leg}") - F.col(f"leg{leg}.paid_so_far")
        return F.struct(
            f"leg{leg}.price",
            F.col(f"exit{leg}").alias("exit"),
            funding_paid.alias("paid"),
        )

    cumulative_return = F.sum("realized_pct").over(
        Window.partitionBy("token_id").orderBy("opened_at")
    )
    return trades.select(
        "token_id",
        grid.time_at("step").alias("opened_at"),
        grid.time_at("closing").alias("closed_at"),
        "market1_id",
        "market2_id",
        "expected_profit_pct",
        *holding_returns(build_leg_struct(1), build_leg_struct(2)),
    ).withColumn("cumulative_pct", cumulative_return.cast(PERCENT))


def _prices_with_cumulative_funding(
    rates: DataFrame, prices: DataFrame, grid: Grid
) -> DataFrame:
    """Return each market's price and cumulative funding paid at each grid step."""
    payments = rates.groupBy(
        "market_id", grid.step_reaching("effective_to").alias("step")
    )
    cumulative_funding = F.sum("paid").over(
        Window.partitionBy("market_id").orderBy("step")
    )
    return (
        prices_on_grid(prices, grid)
        .join(
            payments.agg(F.sum("rate_value").alias("paid")),
            ["market_id", "step"],
            "left",
        )
        .select(
            "market_id",
            "step",
            "price",
            F.zeroifnull(cumulative_funding).alias("paid_so_far"),
        )
    )


def _select_best_entries(market_state: DataFrame, last_step: int) -> DataFrame:
    """Select each token's best profitable pair at each step, with its exit step in `closing`."""
    by_token = market_state.repartition(
        get_shuffle_partitions(market_state.sparkSession), "token_id"
    )
    # Gaps and islands: step minus row number is constant within a run of consecutive steps.
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*_PAIR_KEY).orderBy("step")
    )
    run_end = F.max("step").over(Window.partitionBy(*_PAIR_KEY, "run"))
    rank_window = Window.partitionBy("token_id", "step").orderBy(
        F.desc("expected_profit_pct"), "market1_id", "market2_id"
    )
    return (
        build_long_short_pairs(by_token, ["token_id", "step"], carried=["paid_so_far"])
        .withColumns(
            {f"market{leg}_id": F.col(f"leg{leg}.market_id") for leg in (1, 2)}
        )
        .withColumn("run", run_id)
        .withColumn("closing", F.least(run_end + 1, F.lit(last_step)))
        .filter(pair_profit().is_positive() & (F.col("step") < last_step))
        .withColumn("expected_profit_pct", pair_profit().rounded().cast(STORED_PERCENT))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
    )


def _select_non_overlapping_trades(entries: DataFrame) -> DataFrame:
    """Keep entries whose token has no open position. Expects at most one per token and step."""
    entry = F.struct(
        "step", "closing", *_PAIR_KEY[1:], "expected_profit_pct", "leg1", "leg2"
    )

    def append_if_no_overlap(acc: Column, candidate: Column) -> Column:
        is_previous_closed = candidate["step"] >= F.element_at(acc, -1)["closing"]
        return F.when(is_previous_closed, F.concat(acc, F.array(candidate))).otherwise(
            acc
        )

    sorted_entries = entries.groupBy("token_id").agg(
        F.sort_array(F.collect_list(entry)).alias("all")
    )
    trades = F.aggregate("all", F.slice("all", 1, 1), append_if_no_overlap)
    return sorted_entries.select("token_id", F.inline(trades))
