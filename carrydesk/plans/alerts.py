"""Find same-token ticks that are close in time but far apart in price, without comparing all pairs.

Each market's ticks are indexed in a tree over time. The roots are periods as long as the maximum
time gap, and each node stores its min and max price. A tick only descends into nodes that overlap
its time window and contain a price beyond the spread threshold. Except for the two at the window
edges, every such node yields an alert, so the cost scales with the number of ticks plus alerts.

Most periods have only a narrow price range for a token. Their ticks are pruned before indexing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import floor_divide, duration_micros
from carrydesk.functions.measures import change_pct
from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.session import checkpoint_with_metrics

# A node has up to 2^BRANCH_BITS children. A node with at most LEAF_TICKS ticks is a leaf.
BRANCH_BITS = 4
LEAF_TICKS = 16

_ROOT_KEY = ("market_id", "is_new", "period")
_ROOT1, _ROOT2 = ([f"{name}{leg}" for name in _ROOT_KEY] for leg in (1, 2))


def find_wide_spreads(
    new_ticks: DataFrame,
    prior_ticks: DataFrame,
    max_gap: timedelta,
    min_spread_pct: Decimal,
) -> DataFrame:
    """Return same-token, cross-market tick pairs within `max_gap` that exceed `min_spread_pct`.

    At least one tick must come from `new_ticks`. Leg 1 is the market with the lower id. Both inputs
    are read more than once, so checkpoint them first if they are expensive to compute.
    """
    if min_spread_pct <= 0:
        raise ValueError("min_spread_pct must be above 0")
    max_gap_micros = duration_micros(max_gap)

    def is_wide_spread(price1: str, price2: str) -> Column:
        return (
            F.abs(F.col(price2) - F.col(price1)) * 100 > F.col(price1) * min_spread_pct
        )

    def can_match(first: str, last: str, low: str, high: str) -> Column:
        in_window = F.col("time1").between(
            F.col(first) - max_gap_micros, F.col(last) + max_gap_micros
        )
        return in_window & (
            is_wide_spread("price1", low) | is_wide_spread("price1", high)
        )

    def node_id(shift: int) -> Column:
        return F.shiftright(F.pmod("time2", F.lit(max_gap_micros)), shift)

    ticks = (
        new_ticks.withColumn("is_new", F.lit(True))
        .unionByName(prior_ticks.withColumn("is_new", F.lit(False)))
        .withColumn("time", F.unix_micros("last_update"))
        .withColumn("period", floor_divide(F.col("time"), max_gap_micros))
        .select("token_id", *_ROOT_KEY, "price", "time")
    )
    ticks, (tick_count,) = checkpoint_with_metrics(
        _filter_wide_range_periods(ticks, is_wide_spread), F.count("*")
    )
    ticks1, ticks2 = (_with_leg_suffix(ticks, leg).drop("token_id") for leg in (1, 2))
    has_wide_range = is_wide_spread("low1", "high2") | is_wide_spread("high1", "low2")
    root_pairs = (
        _pair_adjacent_roots(ticks).filter(has_wide_range).drop("low1", "high1")
    )
    frontier = (
        Lookup.computed(root_pairs, *_ROOT1)
        .join(ticks1)
        .withColumn("node", F.lit(0).cast("long"))
    )

    pair_dfs, shift = [], max_gap_micros.bit_length()
    while True:
        is_leaf = (F.col("size2") <= LEAF_TICKS) | F.lit(shift == 0)
        candidates = frontier.filter(can_match("first2", "last2", "low2", "high2"))
        probes, (non_leaf_count,) = checkpoint_with_metrics(
            candidates.select(*ticks1.columns, *_ROOT2, "node", "size2"),
            F.count_if(~is_leaf),
        )
        tick_lookup = Lookup(
            ticks2.withColumn("node", node_id(shift)), [*_ROOT2, "node"], tick_count
        )
        leaf_ticks = _filter_to_probed_nodes(tick_lookup, probes.filter(is_leaf))
        pair_dfs.append(
            Lookup(leaf_ticks, tick_lookup.on, tick_count).join(probes.filter(is_leaf))
        )
        if not non_leaf_count:
            break
        shift = max(shift - BRANCH_BITS, 0)
        non_leaf_probes = probes.filter(~is_leaf).drop("size2")
        children = _filter_to_probed_nodes(tick_lookup, non_leaf_probes).groupBy(
            *tick_lookup.on, node_id(shift).alias("child")
        )
        frontier = Lookup.computed(
            children.agg(*_leg_bound_aggregates("2")), *tick_lookup.on
        ).join(non_leaf_probes)
        frontier = frontier.withColumn("node", F.col("child"))

    candidate_pairs = reduce(DataFrame.unionByName, pair_dfs)
    return candidate_pairs.filter(
        can_match("time2", "time2", "price2", "price2")
    ).select(
        F.col("market_id1").alias("market1_id"),
        F.col("market_id2").alias("market2_id"),
        F.timestamp_micros("time1").alias("last_update1"),
        F.timestamp_micros("time2").alias("last_update2"),
        "price1",
        "price2",
        change_pct(F.col("price1"), F.col("price2")).alias("price_spread_pct"),
    )


def _filter_wide_range_periods(
    ticks: DataFrame, is_wide_spread: Callable[[str, str], Column]
) -> DataFrame:
    """Keep the `ticks` in any two adjacent periods where the token's price range exceeds the threshold.

    No alerts are lost: both ticks fall within two adjacent periods, whose range bounds the spread.
    """
    period = F.col("period")
    first_period = F.col("first_period")
    wide_periods = (
        ticks.withColumn("first_period", F.explode(F.array(period - 1, period)))
        .groupBy("token_id", "first_period")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .filter(is_wide_spread("low", "high"))
        .select(
            "token_id",
            F.explode(F.array(first_period, first_period + 1)).alias("period"),
        )
    )
    period_lookup = Lookup.computed(
        wide_periods.distinct(), *wide_periods.columns, expects=FactTableHint.MANY
    )
    return period_lookup.join(period_lookup.sifted(ticks), like=ticks)


def _pair_adjacent_roots(ticks: DataFrame) -> DataFrame:
    """Pair roots across a token's markets in the same or adjacent periods, if at least one is new."""
    roots = ticks.groupBy("token_id", *_ROOT_KEY).agg(*_leg_bound_aggregates(""))
    candidate_periods = F.explode(
        F.sequence(F.col("period1") - 1, F.col("period1") + 1)
    )
    return (
        _with_leg_suffix(roots.drop("first", "last", "size"), 1)
        .withColumn("period2", candidate_periods)
        .join(_with_leg_suffix(roots, 2), ["token_id", "period2"])
        .filter("market_id1 < market_id2 and (is_new1 or is_new2)")
        .drop("token_id")
    )


def _filter_to_probed_nodes(tick_lookup: Lookup, probes: DataFrame) -> DataFrame:
    """Return the ticks in `tick_lookup` whose node appears in `probes`."""
    return Lookup.computed(
        probes.select(*tick_lookup.on).distinct(), *tick_lookup.on
    ).join(tick_lookup.rows)


def _leg_bound_aggregates(leg: str) -> list[Column]:
    return [
        F.min(f"time{leg}").alias(f"first{leg}"),
        F.max(f"time{leg}").alias(f"last{leg}"),
        F.min(f"price{leg}").alias(f"low{leg}"),
        F.max(f"price{leg}").alias(f"high{leg}"),
        F.count("*").alias(f"size{leg}"),
    ]


def _with_leg_suffix(df: DataFrame, leg: int) -> DataFrame:
    return df.toDF(
        *(name if name == "token_id" else f"{name}{leg}" for name in df.columns)
    )
