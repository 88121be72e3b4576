"""Run-level analytics over archived opportunities. A run is one distinct `calculated_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.operators.claims import allocate_greedily
from carrydesk.operators.lookup import Lookup
from carrydesk.operators.median import exact_median
from carrydesk.operators.numbering import number_rows
from carrydesk.operators.timeline import Timeline, running_sum
from carrydesk.plans.reports import with_leg_labels
from carrydesk.session import checkpoint

PAIR_KEY = ["market1_id", "market2_id"]
ALL_EXCHANGES = "(all exchanges)"

QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def number_runs(opportunities: DataFrame) -> Lookup:
    """Map each distinct `calculated_at` to a chronological `run` number, starting at 1."""
    run_timestamps = opportunities.select("calculated_at").distinct()
    runs, run_count = number_rows(run_timestamps, ["calculated_at"], "run")
    return Lookup(runs, ["calculated_at"], run_count)


def changes_between_runs(opportunities: DataFrame) -> DataFrame:
    """Classify pairs as opened, closed or kept in every run after the first.

    Each row is exploded into its own run and the next, so one aggregation aligns consecutive runs.
    """
    runs = number_runs(opportunities)
    previous_runs = runs.rows.select(
        F.col("calculated_at").alias("previous_at"), (F.col("run") + 1).alias("run")
    )
    runs_with_previous = Lookup(
        runs.rows.join(previous_runs, "run"), ["run"], runs.row_count
    )
    is_previous_run = F.col("ahead") == 1
    profit = F.col("expected_profit_pct")
    status = (
        F.when(F.isnull("profit_before"), "opened")
        .when(F.isnull("profit_after"), "closed")
        .otherwise("kept")
    )
    changes = (
        runs.join(opportunities)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*PAIR_KEY, (F.col("run") + F.col("ahead")).alias("run"))
        .agg(
            F.max(F.when(is_previous_run, profit)).alias("profit_before"),
            F.max(F.when(~is_previous_run, profit)).alias("profit_after"),
        )
        .withColumn("status", status)
    )
    return runs_with_previous.join(changes).select(
        "calculated_at",
        *PAIR_KEY,
        "previous_at",
        "status",
        "profit_before",
        "profit_after",
    )


def find_episodes(opportunities: DataFrame) -> DataFrame:
    """Return one row per maximal streak of consecutive runs containing a pair (gaps and islands)."""
    runs = number_runs(opportunities)
    df = opportunities.select(*PAIR_KEY, "calculated_at", "expected_profit_pct")
    numbered_df = (
        Timeline.of(df, PAIR_KEY, "calculated_at").add(seen=running_sum(F.lit(1))).rows
    )
    episode_id = F.col("run") - F.col("seen")
    peak_sort_key = F.struct(-F.col("expected_profit_pct"), "calculated_at")
    return (
        runs.join(numbered_df, like=opportunities)
        .groupBy(*PAIR_KEY, episode_id.alias("episode"))
        .agg(
            F.min("calculated_at").alias("first_at"),
            F.max("calculated_at").alias("last_at"),
            F.count("*").alias("run_count"),
            F.max("expected_profit_pct").alias("peak_profit_pct"),
            F.min(peak_sort_key)["calculated_at"].alias("peak_at"),
            (F.max("run") == runs.row_count).alias("is_open"),
        )
        .drop("episode")
    )


def top_per_run(opportunities: DataFrame, labels: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most profitable opportunities of each run, ranked and labelled.

    Spark applies the limit in each task before the shuffle, so no task receives all of a large run.
    For `top_n` above 1,000, raise `spark.sql.optimizer.windowGroupLimitThreshold` to preserve this.
    """
    rank_window = Window.partitionBy("calculated_at").orderBy(
        F.desc("expected_profit_pct"), "arbitrage_id"
    )
    ranked_df = opportunities.withColumn(
        "profit_rank", F.row_number().over(rank_window)
    )
    return with_leg_labels(
        ranked_df.filter(F.col("profit_rank") <= top_n), labels
    ).select(
        "calculated_at",
        "profit_rank",
        "arbitrage_id",
        "token",
        "market1_exchange",
        "market2_exchange",
        "expected_profit_pct",
    )


def allocate_disjoint_opportunities(opportunities: DataFrame) -> DataFrame:
    """Greedily select opportunities by descending profit, using each market at most once per run."""
    return allocate_greedily(
        opportunities.select(
            "arbitrage_id", "calculated_at", *PAIR_KEY, "expected_profit_pct"
        ),
        scope=F.unix_micros("calculated_at"),
        claims=[F.col(leg) for leg in PAIR_KEY],
        order=[-F.col("expected_profit_pct"), F.col("arbitrage_id")],
    )


def profit_quantiles(opportunities: DataFrame) -> DataFrame:
    """Return the opportunity count, maximum profit and approximate profit quantiles per run."""
    quantiles = F.percentile_approx(
        "expected_profit_pct", list(QUANTILE_LEVELS.values()), QUANTILE_ACCURACY
    )
    return opportunities.groupBy("calculated_at").agg(
        F.count("*").alias("opportunity_count"),
        F.max("expected_profit_pct").alias("max_profit_pct"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILE_LEVELS)),
    )


def summarize_by_exchange_pair(
    opportunities: DataFrame, venues: DataFrame
) -> DataFrame:
    """Cube profit statistics by long and short exchange, including subtotals and the grand total."""
    dimensions = ["long_exchange", "short_exchange"]
    df = checkpoint(
        with_leg_labels(opportunities, venues, token="token_id").select(
            F.col("market1_exchange").alias("long_exchange"),
            F.col("market2_exchange").alias("short_exchange"),
            "token_id",
            "calculated_at",
            F.col("expected_profit_pct").alias("profit"),
        )
    )

    def build_histogram(column: str) -> DataFrame:
        """Count the values of `column` in all four grouping sets, rolled up from the finest grain."""
        counts = df.groupBy(*dimensions, column).count()
        for dim in dimensions:
            counts = counts.withColumn(
                dim, F.explode(F.array(dim, F.lit(ALL_EXCHANGES)))
            )
        return counts.groupBy(*dimensions, column).agg(F.sum("count").alias("count"))

    def count_distinct(column: str, output_col: str) -> DataFrame:
        return (
            build_histogram(column)
            .groupBy(*dimensions)
            .agg(F.count("*").alias(output_col))
        )

    profit_histogram = checkpoint(build_histogram("profit"))
    totals = profit_histogram.groupBy(*dimensions).agg(
        F.sum("count").alias("opportunity_count"),
        F.sum(F.col("profit") * F.col("count")).alias("profit_sum"),
        F.max("profit").alias("max_profit_pct"),
    )
    return (
        totals.join(count_distinct("token_id", "token_count"), dimensions)
        .join(count_distinct("calculated_at", "run_count"), dimensions)
        .join(exact_median(profit_histogram, dimensions, "profit"), dimensions)
        .select(
            *dimensions,
            "opportunity_count",
            "token_count",
            "run_count",
            (F.col("profit_sum").cast("double") / F.col("opportunity_count")).alias(
                "mean_profit_pct"
            ),
            F.col("median").cast("double").alias("median_profit_pct"),
            "max_profit_pct",
        )
    )
