"""Detect funding regimes: intervals in which a token is calm, crowded long or crowded short.

Each token's median funding per period is modelled by a hidden Markov model shared by all tokens:
each regime has a mean level with Gaussian noise, and regimes tend to persist. A model is fitted
for every subset of the three regimes by Viterbi training, which alternates between decoding each
token's most likely path and re-estimating the parameters. The subset with the best penalised
likelihood is selected, to avoid fitting regimes to noise.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import duration_micros, period_number
from carrydesk.functions.measures import clipped_daily_pct
from carrydesk.plans.markets import lookup_by_market_id
from carrydesk.session import checkpoint

log = logging.getLogger(__name__)

# Maximum absolute level of a calm regime, in percent per day. Typical funding is about 0.03.
CALM_THRESHOLD_PCT = 0.05
# Prior odds of staying in a regime rather than switching to another.
SELF_TRANSITION_PRIOR_ODDS = 50
TRAINING_ITERATIONS = 2
_MIN_VARIANCE = 1e-12


class RegimeModel(NamedTuple):
    """Ascending regime levels in daily percent, and the switching penalty in squared error units.

    `loss` is the negative log likelihood of the paths that the model was estimated from, plus a
    Bayesian information criterion (BIC) penalty for its parameters.
    """

    levels: list[float]
    switch_cost: float
    loss: float = math.inf


def regime_name(level: float) -> str:
    """Classify a level as calm, crowded long (longs pay heavily) or crowded short (shorts do)."""
    return (
        "calm"
        if abs(level) <= CALM_THRESHOLD_PCT
        else "crowded_long" if level > 0 else "crowded_short"
    )


def fit_funding_regimes(
    markets: DataFrame, rates: DataFrame, period: timedelta
) -> DataFrame:
    """Return one row per token and regime interval. Each start but the first is a change point."""
    daily_pct = clipped_daily_pct(F.col("rate_value"), F.col("funding_interval"))
    # A token has one point per period regardless of version count: about 1,100 a year at 8 hours.
    series = checkpoint(
        lookup_by_market_id(markets, "token_id", "funding_interval")
        .join(rates)
        .groupBy("token_id", period_number("effective_from", period).alias("period"))
        .agg(F.percentile_approx(daily_pct, 0.5).alias("daily_pct"))
        .groupBy("token_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("period", "daily_pct"))).alias(
                "points"
            )
        )
    )
    models = _initialize_models(series)
    for _ in range(TRAINING_ITERATIONS if models else 0):
        models = _reestimate_models(series, models)
    best_model = min(
        models, key=lambda model: model.loss, default=RegimeModel([0.0], 0.0)
    )
    log.info("learned %s", best_model)
    return _build_regime_intervals(
        _decode_regimes(series, [best_model]), best_model, period
    )


def _initialize_models(series: DataFrame) -> list[RegimeModel]:
    """Create a sticky HMM for every subset of the regimes whose range contains an observation.

    The noise variance is estimated from first differences, which regimes barely affect.
    """
    value = F.col("point.daily_pct")
    diff = value - F.get("points", F.col("place") - 1)["daily_pct"]
    regime_stats = (
        series.select("points", F.posexplode("points").alias("place", "point"))
        .groupBy(value > CALM_THRESHOLD_PCT, value < -CALM_THRESHOLD_PCT)
        .agg(F.avg(value), F.zeroifnull(F.sum(diff * diff)), F.count(diff))
        .collect()
    )
    variance = sum(row[-2] for row in regime_stats) / max(
        2 * sum(row[-1] for row in regime_stats), 1
    )
    levels = sorted(row[-3] for row in regime_stats)
    subsets = (subset for size in (1, 2, 3) for subset in combinations(levels, size))
    return [
        RegimeModel(list(subset), 2 * variance * math.log(SELF_TRANSITION_PRIOR_ODDS))
        for subset in subsets
    ]


def _decode_regimes(series: DataFrame, models: Sequence[RegimeModel]) -> DataFrame:
    """Label each point with its most likely `regime_id` and the previous point's, per `model`."""
    paths = [_viterbi_path(F.col("points.daily_pct"), model) for model in models]
    return (
        series.withColumn("paths", F.array(*paths))
        .select("token_id", "points", F.posexplode("paths").alias("model", "path"))
        .select(
            "token_id", "model", "path", F.posexplode("points").alias("place", "point")
        )
        .select(
            "token_id",
            "model",
            "point.*",
            F.get("path", "place").alias("regime_id"),
            F.get("path", F.col("place") - 1).alias("regime_before"),
        )
    )


def _viterbi_path(values: Column, model: RegimeModel) -> Column:
    """Return the regime sequence that minimises squared error plus switching costs.

    Each time step is vectorised across all the series in a batch that are long enough.
    """
    transition_costs = model.switch_cost * (1 - np.eye(len(model.levels)))

    @F.arrow_udf("array<int>")
    def decode(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        step_indices = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        costs = np.subtract.outer(series.flatten().to_numpy(), model.levels) ** 2
        for idx in step_indices:
            costs[idx] += (costs[idx - 1, None] + transition_costs).min(axis=2)
        path = costs.argmin(axis=1).astype(np.int32)
        for idx in reversed(step_indices):
            path[idx - 1] = (costs[idx - 1] + transition_costs[path[idx]]).argmin(
                axis=1
            )
        return pa.ListArray.from_arrays(offsets, path)

    return decode(values)


def _reestimate_models(
    series: DataFrame, models: Sequence[RegimeModel]
) -> list[RegimeModel]:
    """Re-estimate the models from their decoded paths, dropping any with duplicate regime names."""
    regime_stats = (
        _decode_regimes(series, models)
        .groupBy("model", "regime_id")
        .agg(
            F.avg("daily_pct").alias("level"),
            F.var_pop("daily_pct").alias("variance"),
            F.count("*").alias("points"),
            F.count_if(F.col("regime_before") == F.col("regime_id")).alias("stays"),
            F.count_if(F.col("regime_before") != F.col("regime_id")).alias("switches"),
        )
        .collect()
    )
    fits = (
        _estimate_model([row for row in regime_stats if row.model == idx])
        for idx in range(len(models))
    )
    return [
        fit for fit in fits if len(set(map(regime_name, fit.levels))) == len(fit.levels)
    ]


def _estimate_model(regime_stats: Sequence[Row]) -> RegimeModel:
    points, stays, switches = (
        sum(row[name] for row in regime_stats)
        for name in ("points", "stays", "switches")
    )
    variance = max(
        sum(row.variance * row.points for row in regime_stats) / points, _MIN_VARIANCE
    )
    loss = points * math.log(variance) / 2 + len(regime_stats) * math.log(points)
    levels = sorted(row.level for row in regime_stats)
    if len(levels) == 1:
        return RegimeModel(levels, 0.0, loss)
    stay_prob = (stays + SELF_TRANSITION_PRIOR_ODDS) / (
        stays + switches + SELF_TRANSITION_PRIOR_ODDS + 1
    )
    switch_prob = (1 - stay_prob) / (len(levels) - 1)
    loss += (points - stays - switches) * math.log(len(levels))
    loss -= stays * math.log(stay_prob) + switches * math.log(switch_prob)
    return RegimeModel(
        levels, 2 * variance * max(math.log(stay_prob / switch_prob), 0.0), loss
    )


def _build_regime_intervals(
    decoded_df: DataFrame, model: RegimeModel, period: timedelta
) -> DataFrame:
    is_change = F.col("regime_before") != F.col("regime_id")
    interval_id = F.count_if(is_change).over(
        Window.partitionBy("token_id").orderBy("period")
    )
    regime_names = F.lit([regime_name(level) for level in model.levels])
    return (
        decoded_df.withColumn("stretch", interval_id)
        .groupBy("token_id", "stretch", "regime_id")
        .agg(
            F.get(regime_names, "regime_id").alias("regime"),
            F.get(regime_names, F.min_by("regime_before", "period")).alias(
                "previous_regime"
            ),
            F.timestamp_micros(F.min("period") * duration_micros(period)).alias(
                "started_at"
            ),
            F.timestamp_micros((F.max("period") + 1) * duration_micros(period)).alias(
                "ended_at"
            ),
            F.count("*").alias("period_count"),
            F.avg("daily_pct").alias("mean_daily_pct"),
            F.get(F.lit(model.levels), "regime_id").alias("regime_daily_pct"),
        )
        .drop("stretch")
    )
