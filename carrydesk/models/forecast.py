"""Forecast each market's next funding rate with linear regression.

Rates are noisy around a level that drifts with the token. The model therefore learns how far the
last rate reverts towards the market's recent median, its long-run mean and the token's rolling
means. All values are daily percentages, so that funding intervals are comparable.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import HOUR, timestamp_literal, period_number
from carrydesk.functions.measures import clipped_daily_pct
from carrydesk.functions.robust import clip, median_of_three
from carrydesk.operators.timeline import previous, running_sum
from carrydesk.plans.rate_history import build_version_timeline
from carrydesk.session import checkpoint

log = logging.getLogger(__name__)

# Lookback window, in hours, for each token-level rolling mean.
TOKEN_LOOKBACK_HOURS = {"token_lately": 4, "token_today": 8, "token_usually": 168}
FEATURE_COLUMNS = (
    "second_last",
    "recent_median",
    "long_run_mean",
    *TOKEN_LOOKBACK_HOURS,
)

# L2 penalty that shrinks the forecast towards "no change". Divided by the training row count.
RIDGE_PENALTY = 0.05
IRLS_ITERATIONS = 2
_MIN_RESIDUAL_PCT = 0.005


def forecast_rates(markets: DataFrame, rates: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rate versions effective before `cutoff` and predict the rest one step ahead."""
    features_df = checkpoint(_build_features(markets, rates))
    is_training = F.col("effective_from") < timestamp_literal(cutoff)
    change_pct = _fit_rate_change(features_df.filter(is_training))
    predicted = (F.col("last") + change_pct) * F.col("funding_interval") / 2400
    # A rate that stays beyond the clipping limit is the market's true level, not an outlier.
    stays_extreme = (F.abs("last") == 1) & (F.col("recent_median") == F.col("last"))
    predicted = F.when(stays_extreme, F.col("previous_rate")).otherwise(predicted)
    return features_df.filter(~is_training).select(
        "funding_rate_id",
        "market_id",
        "effective_from",
        "rate_value",
        "previous_rate",
        clip(predicted, 1.0).alias("predicted_rate"),
    )


def _build_features(markets: DataFrame, rates: DataFrame) -> DataFrame:
    """Build features for every version except a market's first, using only earlier rates."""
    rate_value = F.col("rate_value")
    lags = (
        build_version_timeline(rates.drop("effective_to", "is_current"))
        .add(previous_rate=previous(rate_value))
        .add(second=previous(F.coalesce("previous_rate", rate_value)))
    )
    # Smooth with a rolling median so that an isolated spike does not affect the level features.
    smoothed = median_of_three(
        rate_value,
        F.coalesce("previous_rate", rate_value),
        F.coalesce("second", rate_value),
    )
    history = lags.add(
        steady_before=previous(smoothed),
        steady_sum=running_sum(smoothed),
        seen=running_sum(F.lit(1)),
    )
    prior_sum = (F.col("steady_sum") - smoothed).cast("double")
    rate_columns = {
        "daily": rate_value,
        "steady": smoothed,
        "last": F.col("previous_rate"),
        "second_last": F.col("second"),
        "recent_median": F.col("steady_before"),
        "long_run_mean": F.try_divide(prior_sum, F.col("seen") - 1),
    }
    interval = F.col("funding_interval")
    versions = checkpoint(
        history.rows.join(
            markets.select("market_id", "token_id", interval), "market_id"
        )
        .withColumns(
            {
                name: clipped_daily_pct(rate, interval)
                for name, rate in rate_columns.items()
            }
        )
        .withColumn("hour", period_number("effective_from", HOUR))
        .drop("second", "steady_before", "steady_sum", "seen")
    )
    return (
        versions.dropna(subset="previous_rate")
        .join(_token_rolling_means(versions), ["token_id", "hour"])
        .withColumns(
            {name: F.coalesce(name, "recent_median") for name in TOKEN_LOOKBACK_HOURS}
        )
    )


def _token_rolling_means(versions: DataFrame) -> DataFrame:
    """Compute rolling means of smoothed rates per token and hour, excluding the current hour."""
    token_window = Window.partitionBy("token_id").orderBy("hour")
    windows = {
        name: token_window.rangeBetween(-hours, -1)
        for name, hours in TOKEN_LOOKBACK_HOURS.items()
    }
    means = [
        (F.sum("total").over(window) / F.sum("count").over(window)).alias(name)
        for name, window in windows.items()
    ]
    hourly = versions.groupBy("token_id", "hour").agg(
        F.sum("steady").alias("total"), F.count("*").alias("count")
    )
    return hourly.select("token_id", "hour", *means)


def _fit_rate_change(train_df: DataFrame) -> Column:
    """Fit the expected change from the last rate and return it as an expression over the features.

    Iteratively reweighted least squares (IRLS) approximates a least absolute error fit, which is
    robust to spikes.
    """
    change = F.lit(0.0)
    if not (row_count := train_df.count()):
        log.warning("no rates to learn from; forecasting that each stays as it is")
        return change
    deltas = [F.col(feature) - F.col("last") for feature in FEATURE_COLUMNS]
    label = F.col("daily") - F.col("last")
    weight = F.lit(1.0)
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY / row_count, weightCol="weight"
    )
    for _ in range(1 + IRLS_ITERATIONS):
        weighted_df = train_df.select(
            array_to_vector(F.array(*deltas)).alias("features"),
            label.alias("label"),
            weight.alias("weight"),
        )
        coefficients = regression.fit(weighted_df).coefficients.toArray().tolist()
        change = sum(
            delta * coefficient for delta, coefficient in zip(deltas, coefficients)
        )
        weight = 1 / F.greatest(F.abs(label - change), F.lit(_MIN_RESIDUAL_PCT))
    log.info("pull towards each anchor: %s", dict(zip(FEATURE_COLUMNS, coefficients)))
    return change
