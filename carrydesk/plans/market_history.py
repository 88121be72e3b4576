"""Queries for the full rate and price history of selected markets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.lookup import Lookup
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.tables import TableSource

# Maximum number of ids to push down as a scan filter. Larger sets skip few pages, so use a join.
MAX_PUSHDOWN_IDS = 1000


def get_market_history(
    tables: TableSource, market_ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Return all rate versions and ticks for `market_ids`, ordered by market, newest first.

    Store files are sorted by market, so Parquet can skip the pages of nearly all other markets.
    """
    if not isinstance(market_ids, DataFrame):
        market_ids = create_literal_df(
            tables.spark, zip(market_ids), "market_id bigint"
        )
    market_lookup = Lookup.computed(
        market_ids.select("market_id").distinct(), "market_id"
    )
    versions = tables.rates.select(
        "market_id",
        F.lit("rate").alias("kind"),
        F.col("funding_rate_id").alias("row_id"),
        F.col("effective_from").alias("event_time"),
        "rate_value",
        "effective_to",
        "is_current",
    )
    ticks = tables.prices.withColumnsRenamed(
        {"price_id": "row_id", "last_update": "event_time"}
    )
    events = versions.unionByName(ticks.withColumn("kind", F.lit("price")), True)
    if market_lookup.row_count <= MAX_PUSHDOWN_IDS:
        events = events.filter(
            F.col("market_id").isin(
                [market_id for (market_id,) in market_lookup.rows.collect()]
            )
        )
    else:
        events = market_lookup.join(events, "left_semi")
    return events.orderBy("market_id", F.desc("event_time"))


def best_pair_market_ids(opportunities: DataFrame) -> DataFrame:
    """Return both market ids of each run's most profitable pair; lowest `arbitrage_id` wins ties."""
    sort_key = F.struct(
        -F.col("expected_profit_pct"), "arbitrage_id", "market1_id", "market2_id"
    )
    best_pairs = opportunities.groupBy("calculated_at").agg(
        F.min(sort_key).alias("best")
    )
    return best_pairs.select(
        F.explode(F.array("best.market1_id", "best.market2_id")).alias("market_id")
    )
