"""Test the models against held-out outcomes and synthetic data with known patterns."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrydesk.functions.clock import HOUR, MINUTE, timestamp_literal, utc
from carrydesk.models.bad_ticks import score_ticks
from carrydesk.models.forecast import forecast_rates
from carrydesk.models.market_groups import cluster_by_funding
from carrydesk.models.regimes import fit_funding_regimes
from carrydesk.models.survival import predict_survival
from carrydesk.queries import defaults, models, models_sql
from carrydesk.sources.catalog import MARKETS, PRICES, RATES
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.tables import Export
from tests.support.compare import assert_same_rows, run_sql, collect_tuples

START = defaults.HISTORY_START


def make_markets(spark, *token_ids):
    rows = [(market, market, token, "M", 8) for market, token in enumerate(token_ids)]
    return create_literal_df(spark, rows, MARKETS.schema)


def make_rates(spark, *series):
    rows = [
        (
            market * 1000 + i,
            market,
            round(Decimal(rate), 6),
            START + i * 8 * HOUR,
            None,
            False,
        )
        for market, rates in enumerate(series)
        for i, rate in enumerate(rates)
    ]
    return create_literal_df(spark, rows, RATES.schema)


def test_forecast_outperforms_previous_rate_baseline(spark, sample_folder):
    predictions = models.forecast_funding_rates(spark, sample_folder).toArrow()
    expected_rows = run_sql(sample_folder, models_sql.VERSIONS_TO_FORECAST)
    assert_same_rows(predictions.drop_columns("predicted_rate"), expected_rows)

    def compute_clipped_mae(prediction_col):
        predicted, actual = (
            predictions[name].to_numpy().astype(float)
            for name in (prediction_col, "rate_value")
        )
        return np.minimum(np.abs(predicted - actual), 0.001).mean()

    assert compute_clipped_mae("predicted_rate") < 0.97 * compute_clipped_mae(
        "previous_rate"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_forecast_has_no_lookahead_bias(awkward):
    effective_from = F.col("effective_from")
    mask_start = timestamp_literal(utc("2024-01-31"))
    masked_value = F.when(effective_from < mask_start, F.col("rate_value")).otherwise(1)
    masked_rates = awkward.rates.withColumn("rate_value", masked_value)
    original_forecast, masked_forecast = (
        forecast_rates(awkward.markets, rates, defaults.TRAINING_CUTOFF)
        .where(effective_from <= mask_start)
        .select("funding_rate_id", "predicted_rate")
        for rates in (awkward.rates, masked_rates)
    )
    assert all(-1 <= rate <= 1 for _, rate in collect_tuples(original_forecast))
    assert_same_rows(masked_forecast, original_forecast)


@pytest.mark.parametrize("market_count", [1, 30])
@pytest.mark.parametrize("rate", ["0.0001", "-0.5"])
def test_constant_rate_yields_constant_forecast(spark, market_count, rate):
    markets = make_markets(spark, *range(market_count))
    rates = make_rates(spark, *[[rate] * 20] * market_count)
    predicted = collect_tuples(
        forecast_rates(markets, rates, defaults.TRAINING_CUTOFF), "predicted_rate"
    )
    assert [value for (value,) in predicted] == pytest.approx(
        [float(rate)] * 5 * market_count
    )


def test_forecast_learns_from_small_training_set(spark):
    rates = make_rates(spark, *[["0.0001", "0.0005"] * 10] * 4)
    cutoff = START + 13 * 8 * HOUR
    predictions = forecast_rates(make_markets(spark, 1, 2, 3, 4), rates, cutoff)
    for actual, predicted in collect_tuples(
        predictions, "rate_value", "predicted_rate"
    ):
        assert predicted == pytest.approx(float(actual), abs=0.0001)


def test_surviving_opportunities_get_higher_probabilities(spark, sample_folder):
    predictions = models.predict_opportunity_survival(spark, sample_folder)
    outcomes = run_sql(sample_folder, models_sql.SURVIVAL_OUTCOMES)
    assert_same_rows(predictions.drop("probability"), outcomes)
    rows = collect_tuples(predictions, "survived", "probability")
    positive_probs, negative_probs = (
        [prob for survived, prob in rows if survived is label]
        for label in (True, False)
    )
    assert all(0 <= prob <= 1 for _, prob in rows)
    assert np.greater.outer(positive_probs, negative_probs).mean() > 0.7


def test_survival_probabilities_do_not_depend_on_later_runs(awkward):
    opportunities = awkward.opportunities
    (last_run,) = max(collect_tuples(opportunities, "calculated_at"))
    is_before_last_run = F.col("calculated_at") < timestamp_literal(last_run)
    assert_same_rows(
        predict_survival(opportunities.where(is_before_last_run), 4).drop("survived"),
        predict_survival(opportunities, 5).where(is_before_last_run).drop("survived"),
    )


def test_survival_probability_defaults_to_half_without_training_runs(awkward):
    assert set(
        collect_tuples(predict_survival(awkward.opportunities, 99), "probability")
    ) == {(0.5,)}


def test_clusters_explain_most_of_the_variance(spark, sample_folder):
    clustered = models.cluster_markets_by_funding(spark, sample_folder).toArrow()
    profiles = run_sql(sample_folder, models_sql.FUNDING_PROFILES)
    assert_same_rows(clustered.drop_columns("cluster_id"), profiles)
    markets = clustered.to_pandas()
    features = markets[["mean_pct", "stddev_pct"]]
    residuals = features - features.groupby(markets["cluster_id"]).transform("mean")
    assert set(markets["cluster_id"]) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() < 0.3 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_markets_with_identical_features_share_a_cluster(spark):
    rates = make_rates(spark, ["0.5"] * 3, ["0.9"] * 4, ["0.5"] * 2)
    clustered = cluster_by_funding(make_markets(spark, 1, 2, 3), rates, 4)
    assert sorted(collect_tuples(clustered)) == [(0, 1.0, 0.0, 0), (1, 1.0, 0.0, 0)]


@pytest.mark.usefixtures("as_if_huge")
def test_flags_bad_ticks_but_not_real_moves_or_volatile_markets(spark):
    rng = random.Random(5)
    # Markets 0-2 share a token with a real price jump, 3 jumps without peers, 4 is always volatile.
    error_factors = {
        (0, 0): 10,
        (0, 50): 0.1,
        (1, 70): 1.05,
        (2, 199): 10,
        (3, 30): 100,
        (3, 199): 0.1,
    }
    error_factors |= {(1, step): 10 for step in range(140, 155)}
    rows = []
    for market, noise in enumerate([0.0005, 0.0005, 0.0005, 0.0005, 0.03]):
        for step in range(200):
            true_price = (100 if step < 120 else 150) * rng.gauss(1, noise)
            price = round(Decimal(true_price * error_factors.get((market, step), 1)), 8)
            rows.append(
                (market * 1000 + step, market, price, START + step * 10 * MINUTE)
            )
    prices = create_literal_df(spark, rows, PRICES.schema)
    flagged_df = score_ticks(make_markets(spark, 1, 1, 1, 2, 3), prices, 10).where(
        "is_bad"
    )
    assert {
        divmod(price_id, 1000) for (price_id,) in collect_tuples(flagged_df, "price_id")
    } == set(error_factors)


def test_every_tick_gets_a_score(spark, awkward):
    scored_df = models.detect_bad_ticks(spark, awkward.location).where(
        F.col("score") >= 0
    )
    assert_same_rows(scored_df.select(PRICES.columns), awkward.prices)


def test_detects_synthetic_regimes_and_change_points(spark):
    rng = random.Random(6)
    levels = [0] * 30 + [0.001] * 20 + [-0.001] * 25
    series = [
        [rng.gauss(level, 0.0002) for level in means] for means in (levels, [0] * 75)
    ]
    result_df = fit_funding_regimes(
        make_markets(spark, 1, 2), make_rates(spark, *series), 8 * HOUR
    )
    assert sorted(
        collect_tuples(result_df, "token_id", "started_at", "previous_regime", "regime")
    ) == [
        (1, START, None, "calm"),
        (1, START + 240 * HOUR, "calm", "crowded_long"),
        (1, START + 400 * HOUR, "crowded_long", "crowded_short"),
        (2, START, None, "calm"),
    ]


@pytest.mark.parametrize(
    ("level", "noise", "regime"),
    [
        (0, 0.000005, "calm"),
        (0, 0.0003, "calm"),
        (0.002, 0.00005, "crowded_long"),
        (-0.0002, 0.00005, "crowded_short"),
    ],
)
def test_stationary_funding_yields_one_regime_labeled_by_mean(
    spark, level, noise, regime
):
    rng = random.Random(7)
    series = [[rng.gauss(level, noise) for _ in range(40)] for _ in range(30)]
    result_df = fit_funding_regimes(
        make_markets(spark, *range(30)), make_rates(spark, *series), 8 * HOUR
    )
    assert collect_tuples(result_df, "regime", "period_count") == [(regime, 40)] * 30


def test_regimes_cover_every_version_once(spark, small_folder):
    tables = Export(spark, small_folder)
    joined_df = (
        tables.rates.join(tables.markets, "market_id")
        .join(models.detect_funding_regimes(spark, small_folder), "token_id")
        .where("started_at <= effective_from and effective_from < ended_at")
    )
    assert_same_rows(joined_df.select(RATES.columns), tables.rates)
