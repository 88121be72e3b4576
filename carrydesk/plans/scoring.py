"""Build and score long/short pairs of same-token markets, and select the profitable ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.measures import Profit, change_pct, funding_spread
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.sources.catalog import STORED_PERCENT


def pair_profit() -> Profit:
    """Return the profit expression for the pair in the `leg1` and `leg2` columns."""
    return Profit(F.col("leg1"), F.col("leg2"))


def build_long_short_pairs(
    market_state: DataFrame, group_cols: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Pair the markets within each group, going long the lower rate and short the higher.

    Pairs with equal rates earn no funding and are excluded. Each leg contains `market_id`,
    `rate_value`, `price` and the pass-through columns in `carried`.
    """
    legs = market_state.select(
        *group_cols, "market_id", "rate_value", "price", *carried
    )
    return pairs_within_group(legs, group_cols, "rate_value")


def with_profit_metrics(pairs: DataFrame) -> DataFrame:
    """Add each leg's ID, rate and price, both spreads and expected profit as top-level columns."""
    leg1, leg2 = F.col("leg1"), F.col("leg2")
    return pairs.withColumns(
        {
            "market1_id": leg1["market_id"],
            "market2_id": leg2["market_id"],
            "funding_rate1": leg1["rate_value"],
            "funding_rate2": leg2["rate_value"],
            "price1": leg1["price"],
            "price2": leg2["price"],
            "funding_spread": funding_spread(leg1["rate_value"], leg2["rate_value"]),
            "price_spread_pct": change_pct(leg1["price"], leg2["price"]),
            "expected_profit_pct": pair_profit().rounded(),
        }
    )


def profitable_pairs(
    market_state: DataFrame,
    group_cols: Sequence[str] = ("token_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return pairs with positive unrounded profit, with metrics cast to the archive schema.

    The downcast cannot overflow: rates lie in [-1, 1], so a profitable price spread is below 200%.
    """
    pairs = build_long_short_pairs(market_state, group_cols, carried).filter(
        pair_profit().is_positive()
    )
    pct_cols = ("price_spread_pct", "expected_profit_pct")
    downcast_cols = {name: F.col(name).cast(STORED_PERCENT) for name in pct_cols}
    return with_profit_metrics(pairs).withColumns(
        {
            **downcast_cols,
            "fine_profit": pair_profit().finely_rounded().cast("decimal(15,12)"),
        }
    )
