"""Predict the probability that a stored opportunity persists into the next run."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.timeline import Timeline, next_value, previous, running_sum
from carrydesk.plans.archive import PAIR_KEY, number_runs
from carrydesk.session import checkpoint

log = logging.getLogger(__name__)

# Added to percentages before the log transform to avoid log(0).
_MIN_PCT = 0.001


def predict_survival(opportunities: DataFrame, held_out_runs: int) -> DataFrame:
    """Fit a logistic regression on all but the last `held_out_runs` runs and score the holdout.

    If the training set is empty or has only one class, every row gets its smoothed base rate.
    """
    runs = number_runs(opportunities)
    run, run_count = F.col("run"), runs.row_count
    pair_history = Timeline.of(runs.join(opportunities), PAIR_KEY, "run").add(
        run_before=previous(run), run_after=next_value(run), seen=running_sum(F.lit(1))
    )
    features_df = checkpoint(
        pair_history.rows.select(
            "arbitrage_id",
            "calculated_at",
            "run",
            F.when(run < run_count, F.equal_null("run_after", run + 1)).alias(
                "survived"
            ),
            _build_features().alias("features"),
        )
    )
    is_training = run <= run_count - held_out_runs
    train_df = features_df.filter(is_training).withColumn(
        "label", F.col("survived").cast("double")
    )
    holdout_df = features_df.filter(~is_training)

    positives, total = train_df.agg(F.count_if("survived"), F.count("*")).first()
    if 0 < positives < total:
        holdout_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(holdout_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        log.warning(
            "%d of %d earlier pairs survived, which teaches nothing", positives, total
        )
        probability = F.lit((positives + 1) / (total + 2))
    return holdout_df.select(
        "arbitrage_id", "calculated_at", "survived", probability.alias("probability")
    )


def _build_features() -> Column:
    """Build a feature vector from a pair's log margins and its appearance recency and frequency."""
    percentages = (
        F.col("expected_profit_pct"),
        F.col("funding_spread") * 100,
        F.col("price_spread_pct"),
    )
    log_margins = [F.log(F.abs(value) + _MIN_PCT) for value in percentages]
    was_in_last_run = F.equal_null("run_before", F.col("run") - 1).cast("double")
    appearance_rate = (F.col("seen") - 0.5) / (F.col("run") + 0.5)
    return array_to_vector(F.array(*log_margins, was_in_last_run, appearance_rate))
