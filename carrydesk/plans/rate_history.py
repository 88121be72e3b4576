"""Maintenance and time-series analysis of the versioned (SCD Type 2) funding rate history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import (
    DAY,
    HOUR,
    floor_divide,
    timestamp_literal,
    duration_micros,
    micros_between,
)
from carrydesk.functions.exact import rounded_quotient, to_scaled_integer
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.timeline import (
    Timeline,
    next_value,
    max_over_key,
    last_non_null,
    previous,
    running_sum,
)
from carrydesk.sources.catalog import RATES

VERSION_KEY = ["market_id", "effective_from"]
RATE_SCALE = 6
MEAN_RATE_TYPE = "decimal(13,10)"


def build_version_timeline(rates: DataFrame, row_count: int | None = None) -> Timeline:
    """Build a timeline of each market's versions, ordered by `effective_from`."""
    return Timeline.of(rates, ["market_id"], "effective_from", row_count)


def compute_reprocessing_bounds(
    observations: DataFrame, unchained_markets: DataFrame
) -> DataFrame:
    """Compute `settled`, the time up to which each observed market's history is unaffected.

    This is the market's earliest observation. It is null for `unchained_markets`, where any
    version may need repair.
    """
    earliest_times = observations.groupBy("market_id").agg(
        F.min("effective_from").alias("earliest")
    )
    flagged = earliest_times.join(
        unchained_markets.withColumn("is_unchained", F.lit(True)), "market_id", "left"
    )
    lower_bound = F.when(F.isnull("is_unchained"), F.col("earliest"))
    return flagged.select("market_id", lower_bound.alias("settled"))


def find_affected_versions(
    history: DataFrame, bounds: Lookup, end_days: Collection[int] = ()
) -> DataFrame:
    """Find versions that observations could change: those not closed by their reprocessing bound.

    A single late observation causes old partitions to be read for every market. Passing `end_days`
    does not change the result, but keeps the other markets' versions out of the shuffle.
    """
    is_unaffected = F.coalesce(F.col("effective_to") <= F.col("settled"), F.lit(False))
    candidates = history
    if end_days and not bounds.is_small:
        candidates = _prune_by_end_day(history, bounds, sorted(end_days))
    return (
        bounds.join(candidates, like=history)
        .filter(~is_unaffected)
        .select(*history.columns)
    )


def _prune_by_end_day(
    history: DataFrame, bounds: Lookup, end_days: list[int]
) -> DataFrame:
    """Drop most versions that end on one of `end_days` before their market's reprocessing bound."""
    first_day = RATES.partitioning.at("settled")
    affected_days = F.explode(
        F.filter(F.lit(end_days), lambda day: day >= first_day)
    ).alias("day")
    keys = bounds.rows.select("market_id", affected_days)
    with_end_day = history.withColumn("day", RATES.partitioning.of_row())
    flagged = Lookup(keys, keys.columns, bounds.row_count * len(end_days)).sieve(
        with_end_day, "is_reached"
    )
    return flagged.filter(F.col("is_reached") | ~F.col("day").isin(end_days)).select(
        *history.columns
    )


def upsert_observations(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert `observations` into `history`, marking inserted and updated versions `is_fresh`.

    Among rows with the same version key, the lowest `line_id` wins regardless of arrival order, and
    a null `line_id` takes highest precedence. Inserted versions have no id, `effective_to` or
    `is_current` yet.
    """
    is_incoming = F.isnull("funding_rate_id")
    precedence = F.struct("line_id", is_incoming)
    history_only_columns = ("funding_rate_id", "effective_to", "is_current")
    return (
        history.unionByName(observations, allowMissingColumns=True)
        .groupBy(*VERSION_KEY)
        .agg(
            *(F.max(name).alias(name) for name in history_only_columns),
            *(
                F.min_by(name, precedence).alias(name)
                for name in ("rate_value", "line_id")
            ),
            F.min_by(is_incoming, precedence).alias("is_fresh"),
        )
    )


def rebuild_version_chains(versions: Timeline) -> DataFrame:
    """Rebuild the chain of each market with an `is_fresh` version and return the changed rows.

    Each version then ends where the next begins. Only the last stays open and is marked current.
    """
    chain_columns = {
        "effective_to": F.col("next_start"),
        "is_current": F.isnull("next_start"),
    }
    is_unchanged = F.equal_null(
        F.struct(*chain_columns), F.struct(*chain_columns.values())
    ) & ~F.col("is_fresh")
    return (
        versions.add(
            next_start=next_value("effective_from"), has_fresh=max_over_key("is_fresh")
        )
        .rows.filter(F.col("has_fresh") & ~is_unchanged)
        .withColumns(chain_columns)
        .drop("next_start", "has_fresh", "is_fresh")
    )


def compact_versions(rates: DataFrame) -> DataFrame:
    """Merge each run of contiguous versions with the same rate into one row."""
    is_continuation = (F.col("rate_before") == F.col("rate_value")) & (
        F.col("end_before") == F.col("effective_from")
    )
    new_run_start = F.when(is_continuation, None).otherwise(F.col("effective_from"))
    return (
        build_version_timeline(rates)
        .add(rate_before=previous("rate_value"), end_before=previous("effective_to"))
        .add(stretch=last_non_null(new_run_start))
        .rows.groupBy("market_id", "stretch")
        .agg(
            F.max_by("effective_to", "effective_from").alias("effective_to"),
            F.min("rate_value").alias("rate_value"),
            F.bool_or("is_current").alias("is_current"),
            F.count("*").alias("version_count"),
        )
        .withColumnRenamed("stretch", "effective_from")
    )


def find_gaps(rates: DataFrame) -> DataFrame:
    """Find gaps between the end of a version and the start of the same market's next version."""
    return (
        build_version_timeline(rates)
        .add(gap_to=next_value("effective_from"))
        .rows.select("market_id", F.col("effective_to").alias("gap_from"), "gap_to")
        .withColumn("gap_micros", micros_between("gap_from", "gap_to"))
        .filter(F.col("gap_micros") > 0)
    )


def daily_accrual(rates: DataFrame, markets: DataFrame, until: datetime) -> DataFrame:
    """Compute time covered, time-weighted mean rate and accrued funding per market and UTC day.

    A version stops accruing at the earliest of its end, the next version's start and `until`.
    """
    day_micros = duration_micros(DAY)
    start, end = F.col("start"), F.col("end")
    intervals = (
        build_version_timeline(rates)
        .add(next_start=next_value("effective_from"))
        .rows.select(
            "market_id",
            to_scaled_integer(F.col("rate_value"), RATE_SCALE).alias("rate"),
            F.unix_micros("effective_from").alias("start"),
            F.unix_micros(
                F.least("effective_to", "next_start", timestamp_literal(until))
            ).alias("end"),
        )
        .filter(end > start)
    )
    days = F.explode(
        F.sequence(floor_divide(start, day_micros), floor_divide(end - 1, day_micros))
    )
    covered_micros = F.least(end, (F.col("day") + 1) * day_micros) - F.greatest(
        start, F.col("day") * day_micros
    )

    def time_weighted_rate(duration: Column) -> Column:
        return rounded_quotient(
            F.col("rate_time"), duration * 10**RATE_SCALE, 10
        ).cast(MEAN_RATE_TYPE)

    return (
        intervals.withColumn("day", days)
        .groupBy("market_id", "day")
        .agg(
            F.sum(covered_micros).alias("covered_micros"),
            F.sum(covered_micros * F.col("rate")).alias("rate_time"),
        )
        .join(markets, "market_id")
        .select(
            "market_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("utc_date"),
            "covered_micros",
            time_weighted_rate(F.col("covered_micros")).alias("mean_rate"),
            time_weighted_rate(F.col("funding_interval") * duration_micros(HOUR)).alias(
                "accrued_rate"
            ),
        )
    )


def detect_spikes(
    rates: DataFrame,
    lookback: timedelta,
    min_baseline_count: int,
    threshold: int | Fraction,
) -> DataFrame:
    """Find versions more than `threshold` sample standard deviations from their baseline mean."""
    count = F.col("baseline_count")
    total = F.col("total")
    sum_squares = F.col("squares")
    # Scale the deviation and the sum of squared deviations (SSD) by the count to keep them integers.
    scaled_deviation = (
        count * to_scaled_integer(F.col("rate_value"), RATE_SCALE) - total
    )
    scaled_ssd = count * sum_squares - _to_decimal(total) * total
    z_score = F.col("distance") / F.sqrt(
        F.col("scatter").cast("double") * count / (count - 1)
    )

    threshold_squared = Fraction(threshold) ** 2
    observed = (
        _to_decimal("distance") * F.col("distance") * threshold_squared.denominator
    )
    allowed = F.col("scatter") * threshold_squared.numerator
    # Equivalent to observed * (count - 1) > allowed * count. A product that overflows 38 digits
    # exceeds `observed` in magnitude, so its sign alone still gives the exact result.
    is_spike = F.coalesce(
        F.try_multiply(observed - allowed, count) > observed, observed > allowed
    )
    return (
        _with_baseline(rates, lookback)
        .withColumns({"distance": scaled_deviation, "scatter": scaled_ssd})
        .filter(
            F.when((count >= min_baseline_count) & (F.col("scatter") > 0), is_spike)
        )
        .select(
            "funding_rate_id",
            "market_id",
            "effective_from",
            "rate_value",
            "baseline_count",
            z_score.alias("z_score"),
        )
    )


def _with_baseline(rates: DataFrame, lookback: timedelta) -> DataFrame:
    """Add the count, sum and sum of squares of rates starting within `lookback` before each version.

    A sliding window frame would be re-aggregated for every version. Instead, each version is added
    to a running sum at its start and subtracted `lookback` later, which takes linear time.
    """
    sign = F.col("sign")
    rate = to_scaled_integer(F.col("rate_value"), RATE_SCALE)
    offset_micros = F.when(sign > 0, 0).otherwise(duration_micros(lookback) + 1)
    events = rates.withColumn("sign", F.explode(F.lit([1, -1]))).withColumn(
        "time", F.unix_micros("effective_from") + offset_micros
    )
    running_totals = Timeline.of(events, ["market_id"], "time").add(
        baseline_count=running_sum(sign),
        total=running_sum(sign * rate),
        squares=running_sum(_to_decimal(sign * rate * rate)),
    )
    row_contributions = {"baseline_count": 1, "total": rate, "squares": rate * rate}
    return running_totals.rows.filter(sign > 0).withColumns(
        {
            name: F.col(name) - contribution
            for name, contribution in row_contributions.items()
        }
    )


def _to_decimal(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(18,0)")
