"""Per-market tick history: aggregation, resampling and latest-price tracking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import (
    DAY,
    HOUR,
    timestamp_literal,
    duration_micros,
    micros_between,
    period_number,
    period_start,
)
from carrydesk.operators.grid import Grid, forward_fill
from carrydesk.operators.latest import latest_per_key
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.timeline import (
    Timeline,
    preceding_max,
    last_non_null,
    preceding_min,
    previous,
)
from carrydesk.session import checkpoint

TICK_KEY = ["market_id", "last_update"]


def bars(ticks: DataFrame, length: timedelta, start_column: str) -> DataFrame:
    """Aggregate ticks into per-market OHLC bars of duration `length`, omitting empty periods."""
    return ticks.groupBy(
        "market_id", period_start("last_update", length).alias(start_column)
    ).agg(
        F.min_by("price", "last_update").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "last_update").alias("close_price"),
        F.count("*").alias("tick_count"),
    )


def hourly_closes(prices: DataFrame) -> DataFrame:
    """Return each market's `close` price for every UTC `hour` index that has ticks."""
    by_hour = prices.groupBy(
        "market_id", period_number("last_update", HOUR).alias("hour")
    )
    return by_hour.agg(F.max_by("price", "last_update").alias("close"))


def prices_on_grid(prices: DataFrame, grid: Grid) -> DataFrame:
    """Return each market's latest tick at or before every `step` of `grid`, regardless of age."""
    ticks = prices.select("market_id", "price", "last_update")
    return forward_fill(ticks, "market_id", "last_update", grid)


def align_prices(prices: DataFrame, grid: Grid, max_age: timedelta) -> DataFrame:
    """Forward-fill prices onto `grid`, marking those older than `max_age` as stale."""
    grid_time = grid.time_at("step")
    return prices_on_grid(prices, grid).select(
        "market_id",
        grid_time.alias("grid_time"),
        "price",
        "last_update",
        (micros_between("last_update", grid_time) > duration_micros(max_age)).alias(
            "is_stale"
        ),
    )


def thinned(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample ticks before `cutoff` to the last per market and UTC hour, keeping all others."""
    is_old = F.col("last_update") < timestamp_literal(cutoff)
    old_ticks = prices.filter(is_old).withColumn(
        "hour", period_number("last_update", HOUR)
    )
    closes = latest_per_key(old_ticks, ["market_id", "hour"], "last_update").drop(
        "hour"
    )
    return prices.filter(~is_old).unionByName(closes)


def latest_ticks(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest tick for each key.

    Ties are broken by the lowest `line_id`, with a null `line_id` taking highest precedence.
    """
    line_id = F.col("line_id")
    precedence = F.struct(
        "last_update", line_id.isNull(), F.bitwise_not(line_id), line_id, "price"
    )
    latest = ticks.groupBy(*keys).agg(F.max(precedence).alias("tick"))
    return latest.select(*keys, "tick.price", "tick.last_update", "tick.line_id")


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each market's latest price `after` an upsert as inserted, updated or kept."""
    previous_times = before.select("market_id", F.col("last_update").alias("time"))
    outcome = (
        F.when(F.isnull("time"), "inserted")
        .when(F.col("last_update") > F.col("time"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(previous_times, "market_id", "left")
        .withColumn("outcome", outcome)
        .drop("time")
    )


def daily_risk(prices: DataFrame) -> DataFrame:
    """Compute realized volatility, maximum drawdown and maximum run-up per market and UTC day."""
    ticks = prices.select("market_id", "price", "last_update").withColumn(
        "day", period_number("last_update", DAY)
    )
    timeline = Timeline.of(ticks, ["market_id", "day"], "last_update").add(
        before=previous("price"),
        peak=preceding_max("price"),
        trough=preceding_min("price"),
    )

    def max_or_zero(price_change: Column) -> Column:
        return F.greatest(F.max(price_change), F.lit(0.0))

    price = F.col("price")
    peak = F.col("peak")
    trough = F.col("trough")
    realized_variance = F.sum(F.pow(log_return(F.col("before"), price), 2))
    return (
        timeline.rows.groupBy("market_id", "day")
        .agg(
            F.count("*").alias("tick_count"),
            F.sqrt(F.zeroifnull(realized_variance)).alias("volatility"),
            max_or_zero((peak - price).cast("double") / peak).alias("max_fall"),
            max_or_zero((price - trough).cast("double") / trough).alias("max_rise"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
        .withColumnRenamed("day", "utc_date")
    )


def log_return(start_price: Column, end_price: Column) -> Column:
    """Return the natural logarithm of `end_price / start_price`."""
    return F.log(end_price.cast("double") / start_price.cast("double"))


def extend_sessions(
    sessions: DataFrame, ticks: DataFrame, max_gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Merge new `ticks` into `sessions`, which are per-market runs of ticks at most `max_gap` apart.

    Returns the new or extended sessions, and the existing sessions they replace.
    """
    earliest_times = ticks.groupBy("market_id").agg(
        F.min("last_update").alias("earliest")
    )
    candidate_sessions = (
        Lookup.of(earliest_times, "market_id")
        .join(sessions)
        .filter(micros_between("last_update", "earliest") <= duration_micros(max_gap))
        .select(*sessions.columns, F.lit(False).alias("is_new"))
    )
    single_tick_columns = {
        "first_update": F.col("last_update"),
        "tick_count": F.lit(1),
        "is_new": F.lit(True),
    }
    intervals = candidate_sessions.union(
        ticks.withColumns(single_tick_columns).select(*candidate_sessions.columns)
    )

    gap = micros_between("quoted_until", "first_update")
    new_session_start = F.when(gap <= duration_micros(max_gap), None).otherwise(
        F.col("first_update")
    )
    sessionized = checkpoint(
        Timeline.of(checkpoint(intervals), ["market_id"], "first_update")
        .add(quoted_until=preceding_max("last_update"))
        .add(session_start=last_non_null(new_session_start))
        .rows
    )
    merged = sessionized.groupBy(
        "market_id", F.col("session_start").alias("first_update")
    ).agg(
        F.max("last_update").alias("last_update"),
        F.sum("tick_count").alias("tick_count"),
        F.bool_or("is_new").alias("has_grown"),
    )
    changed_sessions = merged.filter("has_grown")
    changed_keys = changed_sessions.select(
        "market_id", F.col("first_update").alias("session_start")
    )
    return changed_sessions, sessionized.filter("not is_new").join(
        changed_keys, changed_keys.columns, "left_semi"
    )
