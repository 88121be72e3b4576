"""Outlier detection for ticks that are likely feed errors rather than real price moves.

Each tick has three reference prices: the previous tick, the next tick, and the token's price on
other exchanges in the same hour. At least two of them confirm a real move but not an isolated
error, so their median is the expected price. In a run of errors the neighbouring ticks are also
wrong, but the tick then falls far outside the range quoted by the other exchanges.

A baseline deviation is estimated for each market, and a tick's score is its deviation divided by
that baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import (
    HOUR,
    MINUTE,
    duration_micros,
    micros_between,
    period_start,
)
from carrydesk.functions.robust import median_of_sorted, median_of_three
from carrydesk.operators.timeline import (
    Timeline,
    next_value,
    nth_from_boundary,
    previous,
    with_key_aggregates,
)
from carrydesk.plans.price_history import bars, log_return

# Quantile of a market's tick deviations used as its baseline.
BASELINE_QUANTILE = 0.8
# Weight of the prior, in ticks, that shrinks sparse markets towards the global baseline.
PRIOR_TICKS = 20
# Minimum baseline as a fraction of price, so even a market that never moves has some tolerance.
MIN_BASELINE_MOVE = 0.001
# Time over which price diffusion roughly equals the noise of a single tick.
DIFFUSION_TIME_SCALE = 30 * MINUTE
# Down-weight deviations from other exchanges, which may have quoted before or after a real move.
CROSS_MARKET_WEIGHT = 0.1

_PRICE_STEP = 1e-8
_SKETCH_ACCURACY = 200


def score_ticks(
    markets_df: DataFrame, prices_df: DataFrame, threshold: float
) -> DataFrame:
    """Add `expected_price`, `normal_move`, `score` and `is_bad` (score > `threshold`) to each tick."""
    peer_prices_df = _peer_market_prices(markets_df, prices_df)
    max_deviation = F.greatest(_score_isolated_outlier(), _score_outlier_run())
    deviations_df = with_key_aggregates(
        with_neighbours(prices_df, peer_prices_df)
        .withColumn("verdict", max_deviation)
        .select("*", "verdict.*"),
        ["market_id"],
        [*prices_df.columns, "expected_price", "miss"],
        usual=F.percentile_approx("miss", BASELINE_QUANTILE, _SKETCH_ACCURACY),
        ticks=F.count("*"),
    )
    scored_df = _with_baseline_moves(deviations_df).withColumn(
        "score", F.expr("miss / normal_move")
    )
    return scored_df.select(
        *prices_df.columns, "expected_price", "normal_move", "score"
    ).withColumn("is_bad", F.col("score") > threshold)


def with_neighbours(
    prices_df: DataFrame, hourly_df: DataFrame | None = None
) -> DataFrame:
    """Add each tick's current (`own`), previous (`before`) and next (`after`) prices.

    Also adds `silence`, the time gap to the nearest neighbour. At either end of a market's history,
    the missing neighbour falls back to the tick two positions inwards, then to the tick itself.
    The columns of `hourly_df`, which has one row per market and `hour`, are added in the same
    shuffle. Returns the `slices` of a timeline keyed by market.
    """
    timeline = Timeline.of(prices_df, ["market_id"], "last_update")
    if hourly_df is not None:
        hour_end = F.timestamp_micros(F.unix_micros("hour") + duration_micros(HOUR))
        timeline = timeline.during(
            hourly_df.withColumn("hour_end", hour_end), "hour", "hour_end"
        )
    timeline = timeline.add(
        before=previous("price"),
        after=next_value("price"),
        time_before=previous("last_update"),
        time_after=next_value("last_update"),
        second_before=nth_from_boundary("price", -2),
        second_after=nth_from_boundary("price", 2),
    )
    min_gap_micros = F.least(
        micros_between("time_before", "last_update"),
        micros_between("last_update", "time_after"),
    )
    return timeline.slices.withColumns(
        {
            "own": F.col("price").cast("double"),
            "before": F.coalesce("before", "second_after", "price").cast("double"),
            "after": F.coalesce("after", "second_before", "price").cast("double"),
            "silence": F.zeroifnull(min_gap_micros),
        }
    )


def _peer_market_prices(markets_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute the median close and price range of the token's other markets, per market and hour.

    The range is null unless there are at least two peers, since a single peer may itself be wrong.
    """
    bar = F.struct("market_id", "close_price", "low_price", "high_price")
    all_bars = F.collect_list(bar).over(Window.partitionBy("token_id", "hour"))
    peer_bars = F.filter("bars", lambda x: x["market_id"] != F.col("market_id"))
    has_multiple_peers = F.size("others") >= 2
    return (
        bars(prices_df.withColumn("price", F.col("price").cast("double")), HOUR, "hour")
        .join(markets_df, "market_id")
        .withColumn("bars", all_bars)
        .filter(F.size("bars") > 1)
        .withColumn("others", peer_bars)
        .select(
            "market_id",
            "hour",
            median_of_sorted(F.sort_array("others.close_price")).alias("elsewhere"),
            F.when(has_multiple_peers, F.array_min("others.low_price")).alias(
                "lowest_elsewhere"
            ),
            F.when(has_multiple_peers, F.array_max("others.high_price")).alias(
                "highest_elsewhere"
            ),
        )
    )


def _score_isolated_outlier() -> Column:
    """Compute the tick's deviation from the median of its reference prices.

    Prices diffuse with the square root of time, so a longer gap between ticks allows more deviation.
    """
    expected_price = median_of_three(
        F.col("before"), F.col("after"), F.coalesce("elsewhere", "own")
    )
    diffusion_factor = F.sqrt(
        1 + F.col("silence") / duration_micros(DIFFUSION_TIME_SCALE)
    )
    return _deviation_struct(
        _relative_distance_to(expected_price) / diffusion_factor, expected_price
    )


def _score_outlier_run() -> Column:
    clamped_price = F.least(F.greatest("own", "lowest_elsewhere"), "highest_elsewhere")
    deviation = _deviation_struct(
        _relative_distance_to(clamped_price) * CROSS_MARKET_WEIGHT, F.col("elsewhere")
    )
    return F.when(clamped_price != F.col("own"), deviation)


def _relative_distance_to(price: Column) -> Column:
    """Return the tick's log distance from `price`, minus a tolerance of one price step.

    The tolerance matters for low-priced tokens, where a single step is a large relative move.
    """
    step_tolerance = F.log1p(_PRICE_STEP / F.least("own", price))
    return F.greatest(
        F.abs(log_return(price, F.col("own"))) - step_tolerance, F.lit(0.0)
    )


def _deviation_struct(deviation: Column, expected_price: Column) -> Column:
    return F.struct(deviation.alias("miss"), expected_price.alias("expected_price"))


def _with_baseline_moves(deviations_df: DataFrame) -> DataFrame:
    """Add each market's `normal_move`, shrunk towards the global baseline if it has few ticks."""
    log_baseline = F.log(F.greatest("usual", F.lit(MIN_BASELINE_MOVE)))
    baselines_df = deviations_df.groupBy("market_id").agg(F.max("usual").alias("usual"))
    (global_log_baseline,) = baselines_df.agg(F.zeroifnull(F.avg(log_baseline))).first()
    weight = F.col("ticks") / (F.col("ticks") + PRIOR_TICKS)
    return deviations_df.withColumn(
        "normal_move", F.exp(weight * log_baseline + (1 - weight) * global_log_baseline)
    )
