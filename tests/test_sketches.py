"""Check that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from carrydesk.plans.archive import QUANTILE_LEVELS
from carrydesk.plans.venues import active_markets
from carrydesk.queries import archive, archive_sql, venues, venues_sql
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(estimates, sorted_values):
    assert estimates == sorted(estimates)
    for level, estimate in zip(QUANTILE_LEVELS.values(), estimates, strict=True):
        assert sorted_values[0] <= estimate <= sorted_values[-1]
        assert bisect_left(sorted_values, estimate) <= (level + 0.01) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (level - 0.01) * len(
            sorted_values
        )


def test_profit_quantiles(spark, folder):
    exact_profits = dict(collect_tuples(run_sql(folder, archive_sql.EXACT_PROFITS)))
    for row in collect_dicts(archive.approx_profit_quantiles(spark, folder)):
        profits = exact_profits.pop(row["calculated_at"])
        assert (row["opportunity_count"], row["max_profit_pct"]) == (
            len(profits),
            profits[-1],
        )
        assert_near_quantiles([row[name] for name in QUANTILE_LEVELS], profits)
    assert not exact_profits


@pytest.mark.usefixtures("as_if_huge")
def test_quote_gap_quantiles(spark, folder):
    exact_gaps = dict(collect_tuples(run_sql(folder, venues_sql.EXACT_QUOTE_GAPS)))
    for row in collect_dicts(venues.approx_quote_gap_quantiles(spark, folder)):
        gaps = exact_gaps.pop(row["exchange"])
        assert row["gap_count"] == len(gaps)
        assert_near_quantiles([row[f"{name}_micros"] for name in QUANTILE_LEVELS], gaps)
    assert not exact_gaps


def test_active_market_count_is_exact_at_low_cardinality(spark, folder):
    expected = run_sql(folder, venues_sql.EXACT_ACTIVE_MARKETS)
    assert_same_rows(venues.approx_active_markets(spark, folder), expected)


def test_active_market_count_is_within_five_percent_at_high_cardinality(spark):
    markets_df = (
        spark.range(120_000).toDF("market_id").withColumn("exchange", F.lit("X"))
    )
    hour = F.get(F.lit([0, 23, 24]), (F.col("market_id") / 40_000).cast("int"))
    ticks_df = markets_df.select(
        "market_id", F.timestamp_seconds(hour * 3600).alias("last_update")
    )
    counts_df = active_markets(ticks_df, markets_df).orderBy("hour_start")
    hourly, daily = zip(*collect_tuples(counts_df, "markets_1h", "markets_24h"))
    assert hourly == pytest.approx([40_000] * 3, rel=0.05)
    assert daily == pytest.approx([40_000, 80_000, 80_000], rel=0.05)
