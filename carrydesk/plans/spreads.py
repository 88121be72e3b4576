"""Funding and price spreads between same-token markets over time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carrydesk.functions.clock import HOUR, duration_micros, period_number
from carrydesk.functions.exact import rounded_quotient, to_scaled_integer
from carrydesk.functions.measures import change_pct
from carrydesk.functions.robust import median_of_sorted
from carrydesk.operators.grid import Grid, explode_steps
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.pairs import pairs_within_group
from carrydesk.operators.skew import sample_rows
from carrydesk.operators.timeline import Timeline
from carrydesk.plans.as_of import build_rate_step_ranges
from carrydesk.plans.markets import lookup_by_market_id
from carrydesk.plans.rate_history import MEAN_RATE_TYPE, RATE_SCALE
from carrydesk.session import checkpoint, get_shuffle_partitions
from carrydesk.sources.catalog import PRICE, TIMESTAMP, LONG

_RANGE_SCHEMA = (
    StructType()
    .add("token_id", LONG)
    .add("quote_time", TIMESTAMP)
    .add("market_count", LONG)
    .add("low_price", PRICE)
    .add("high_price", PRICE)
)


def funding_stability(markets: DataFrame, rates: DataFrame, grid: Grid) -> DataFrame:
    """Summarize each pair's funding spread on `grid`: mean, step counts by sign, and sign flips.

    Rates are shuffled once, by token, so the much larger set of pairs needs no shuffle. Each pair
    has a row only where either rate starts, weighted by the number of steps both remain in effect.
    """
    rate_ranges = (
        build_rate_step_ranges(rates, markets, grid)
        .withColumn("rate_value", to_scaled_integer(F.col("rate_value"), RATE_SCALE))
        .repartition(get_shuffle_partitions(rates.sparkSession), "token_id")
    )
    pair_keys = ["token_id", "market1_id", "market2_id"]
    spread, steps = F.col("spread"), F.col("steps")
    # Put zero spreads in a separate window partition so that they cannot mask a sign flip.
    prev_spread = F.lag(spread).over(
        Window.partitionBy(*pair_keys, spread == 0).orderBy("step")
    )
    mean_spread = rounded_quotient(
        F.sum(spread * steps), F.sum(steps) * 10**RATE_SCALE, 10
    )
    return (
        pairs_within_group(
            explode_steps(rate_ranges), ["token_id", "step"], "market_id"
        )
        .where(F.greatest("leg1.first_step", "leg2.first_step") == F.col("step"))
        .select(
            "token_id",
            "step",
            F.col("leg1.market_id").alias("market1_id"),
            F.col("leg2.market_id").alias("market2_id"),
            (F.col("leg2.rate_value") - F.col("leg1.rate_value")).alias("spread"),
            (F.least("leg1.end_step", "leg2.end_step") - F.col("step")).alias("steps"),
        )
        .withColumn("is_flip", prev_spread * spread < 0)
        .groupBy(*pair_keys)
        .agg(
            F.sum(steps).alias("hour_count"),
            F.sum(F.when(spread > 0, steps).otherwise(0)).alias("positive_count"),
            F.sum(F.when(spread < 0, steps).otherwise(0)).alias("negative_count"),
            mean_spread.cast(MEAN_RATE_TYPE).alias("mean_spread"),
            F.count_if("is_flip").alias("flip_count"),
        )
        .drop("token_id")
    )


def price_range_history(
    markets: DataFrame, prices: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return each token's lowest and highest fresh quote across markets at each tick timestamp."""
    token_lookup = lookup_by_market_id(markets, "token_id")
    ticks = token_lookup.join(prices.drop("price_id"))
    if sample := sample_rows(prices.select("market_id", "last_update")):
        sample = sample._replace(rows=token_lookup.join(checkpoint(sample.rows)))
    timeline = Timeline.cut_by(sample, ticks, ["token_id"], "last_update")
    ranges = timeline.walk(
        _make_price_range_fn(duration_micros(max_age)), _RANGE_SCHEMA, per="market_id"
    )
    return ranges.withColumn(
        "range_pct", change_pct(F.col("low_price"), F.col("high_price"))
    )


def _make_price_range_fn(max_age_micros: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that computes price ranges from a batch of one token's ticks.

    Each market's latest tick is forward-filled. A window function would need one column per
    exchange for every token. Prices are compared by rank because ranks fit in a machine word and
    the decimal prices do not.
    """
    schema = to_arrow_schema(_RANGE_SCHEMA)

    def compute_ranges(ticks: pa.Table) -> pa.Table:
        ticks = ticks.sort_by("last_update")
        times = ticks["last_update"].cast(pa.int64()).to_numpy()
        market_ids = ticks["market_id"].to_numpy()
        price_order = pc.sort_indices(ticks["price"]).to_numpy()
        price_ranks = np.argsort(price_order)
        row_idx = np.arange(len(times))

        counts, min_ranks, max_ranks = (
            np.full(len(times), initial) for initial in (0, len(times), -1)
        )
        for market_id in np.unique(market_ids):
            last_idx = np.maximum.accumulate(
                np.where(market_ids == market_id, row_idx, -1)
            )
            is_fresh = (last_idx >= 0) & (times - times[last_idx] <= max_age_micros)
            counts += is_fresh
            np.minimum(min_ranks, price_ranks[last_idx], out=min_ranks, where=is_fresh)
            np.maximum(max_ranks, price_ranks[last_idx], out=max_ranks, where=is_fresh)

        is_last_at_time = np.append(times[:-1] < times[1:], True)
        output_idx = np.flatnonzero(
            is_last_at_time & (counts >= 2) & ~ticks["is_repeat"].to_numpy()
        )
        output_keys = ticks.select(["token_id", "last_update"]).take(output_idx)
        price_bounds = [
            ticks["price"].take(price_order[ranks[output_idx]])
            for ranks in (min_ranks, max_ranks)
        ]
        return pa.table(
            [*output_keys.columns, counts[output_idx], *price_bounds], schema=schema
        )

    return compute_ranges


def find_off_market_ticks(
    markets: DataFrame, prices: DataFrame, min_markets: int, tolerance_pct: Decimal
) -> DataFrame:
    """Return ticks more than `tolerance_pct` from their token's median close for that hour."""
    ticks = prices.withColumn("hour", period_number("last_update", HOUR))
    wide_range_hours = _find_wide_range_hours(markets, ticks, tolerance_pct)
    if not wide_range_hours.is_small:
        ticks = (
            wide_range_hours.sieve(ticks, "is_suspect")
            .where("is_suspect")
            .drop("is_suspect")
        )
    ticks = checkpoint(wide_range_hours.join(ticks))
    median = median_of_sorted(F.sort_array(F.collect_list("close"))).cast(
        "decimal(21,9)"
    )
    hourly_consensus = (
        ticks.groupBy("token_id", "hour", "market_id")
        .agg(F.max_by("price", "last_update").alias("close"))
        .groupBy("token_id", "hour")
        .agg(median.alias("consensus_price"), F.count("*").alias("market_count"))
        .where(F.col("market_count") >= min_markets)
    )
    consensus = F.col("consensus_price")
    scaled_deviation = (F.col("price") - consensus) * 100
    return (
        Lookup.computed(hourly_consensus, "token_id", "hour")
        .join(ticks)
        .where(F.abs(scaled_deviation) > consensus * tolerance_pct)
        .select(*prices.columns, consensus, "market_count")
        .withColumn("deviation_pct", scaled_deviation.cast("double") / consensus)
    )


def _find_wide_range_hours(
    markets: DataFrame, ticks: DataFrame, tolerance_pct: Decimal
) -> Lookup:
    """Return a lookup of markets and hours where the token's price range exceeds `tolerance_pct`.

    The median lies within that range, so no other hour can contain an off-market tick.
    """
    low, high = F.min("price"), F.max("price")
    wide_range_hours = (
        lookup_by_market_id(markets, "token_id")
        .join(ticks)
        .groupBy("token_id", "hour")
        .agg(((high - low) * 100 > low * tolerance_pct).alias("is_unsteady"))
        .where("is_unsteady")
        .join(markets, "token_id")
    )
    return Lookup.computed(
        wide_range_hours.select("market_id", "hour", "token_id"), "market_id", "hour"
    )
