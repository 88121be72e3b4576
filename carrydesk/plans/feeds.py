"""Transformations that conform raw feed lines to the schemas of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import subtract_millis
from carrydesk.functions.rules import coerce_to_field, row_violation_conditions
from carrydesk.operators.lookup import Lookup
from carrydesk.plans.markets import exchange_codes, market_labels, token_symbols
from carrydesk.sources.catalog import PRICE, PRICES, RATE, RATES
from carrydesk.sources.schema import Table
from carrydesk.sources.tables import TableSource

MARKET_NAME_KEY = ["exchange_code", "token_symbol"]
_FEED_LABELS = {"exchange": "exchange_code", "token": "token_symbol"}


def with_missing_columns(delivery: DataFrame, table: Table) -> DataFrame:
    """Add missing optional columns, filled with their default or null if there is none.

    Existing columns are left unchanged, so an explicit null still counts as a violation.
    """
    missing_columns = {
        field.name: F.expr(field.default or "null").cast(field.type)
        for field in table.fields
        if field.name not in delivery.columns and (field.default or not field.required)
    }
    return delivery.withColumns(missing_columns)


def union_rate_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate rate deliveries keyed by layout, flagging null `is_current` values."""
    aligned_dfs = (
        with_missing_columns(delivery, RATES).withColumn("layout", F.lit(layout))
        for layout, delivery in deliveries.items()
    )
    lines = reduce(DataFrame.unionByName, aligned_dfs).dropDuplicates(["line_id"])
    return lines.withColumn("flag_missing", F.isnull("is_current"))


def conform_lines(feed: DataFrame, table: Table) -> DataFrame:
    """Round and trim values to the schema of `table`, adding `last_update` to price lines."""
    lines = with_last_update(feed) if table is PRICES else feed
    return lines.withColumns(
        {
            field.name: coerce_to_field(field)
            for field in table.fields
            if field.name in lines.columns
        }
    )


def with_last_update(price_feed: DataFrame) -> DataFrame:
    """Add `last_update` to each price line, computed as `loaded_at` minus `delay_ms`."""
    return price_feed.withColumn(
        "last_update", subtract_millis("loaded_at", "delay_ms")
    )


def market_names(tables: TableSource) -> DataFrame:
    """Map each market's exchange code and token symbol to its `market_id` and `token_id`."""
    labelled = market_labels(tables).withColumnsRenamed(_FEED_LABELS)
    return labelled.select(*MARKET_NAME_KEY, "market_id", "token_id")


def build_market_lookup(tables: TableSource) -> Lookup:
    """Build a `market_names` lookup for joining to a feed that may be skewed by market."""
    return Lookup(market_names(tables), MARKET_NAME_KEY, tables.markets.count())


def with_parent_ids(
    lines: DataFrame, tables: TableSource, how: str = "inner"
) -> DataFrame:
    """Add `exchange_id` and `token_id` by joining on exchange code and token symbol."""
    exchanges = exchange_codes(tables.exchanges).withColumnsRenamed(_FEED_LABELS)
    tokens = token_symbols(tables.tokens).withColumnsRenamed(_FEED_LABELS)
    with_exchange_id = Lookup.of(exchanges, "exchange_code").join(lines, how)
    return Lookup.of(tokens, "token_symbol").join(with_exchange_id, how, like=lines)


def resolve_foreign_keys(
    lines: DataFrame, table: Table, tables: TableSource
) -> DataFrame:
    """Add the foreign keys that `table` requires, dropping lines with no matching parent."""
    if "market_id" in table.parents:
        return build_market_lookup(tables).join(lines)
    return with_parent_ids(lines, tables) if table.parents else lines


def any_of(conditions: Mapping[str, Column]) -> Column:
    """Combine the named conditions with OR, treating null as false."""
    return F.coalesce(reduce(or_, conditions.values()), F.lit(False))


def validate_price_lines(price_feed: DataFrame, market_lookup: Lookup) -> DataFrame:
    """Return every price line with its market and tick, plus a rejection `reason` if invalid."""
    lines = market_lookup.join(conform_lines(price_feed, PRICES), "left")
    violation_conditions = {"unknown_market": F.isnull("market_id")}
    violation_conditions |= row_violation_conditions(PRICES, ["price", "last_update"])
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in violation_conditions.items())
    )
    return lines.withColumn("reason", reason)


def valid_price_lines(price_feed: DataFrame) -> DataFrame:
    """Return conformed lines with a valid price and timestamp, even if their batch has errors."""
    lines = conform_lines(price_feed, PRICES)
    valid_lines = lines.filter(~any_of(row_violation_conditions(PRICES, lines.columns)))
    return valid_lines.withColumn("price", F.col("price").try_cast(PRICE))


def extract_valid_ticks(price_feed: DataFrame, market_lookup: Lookup) -> DataFrame:
    """Extract a tick from each valid price line that matches a known market."""
    matched_lines = market_lookup.join(valid_price_lines(price_feed))
    return matched_lines.select(
        "market_id", "token_id", "price", "last_update", "line_id"
    )


def extract_rate_observations(rate_feed: DataFrame, market_lookup: Lookup) -> DataFrame:
    """Extract each valid line's market, rate and start, ignoring `effective_to` and `is_current`."""
    lines = conform_lines(rate_feed, RATES)
    valid_lines = lines.filter(
        F.expr(RATES.checks["rate_range"]) & F.isnotnull("effective_from")
    )
    return market_lookup.join(valid_lines).select(
        "market_id", F.col("rate_value").try_cast(RATE), "effective_from", "line_id"
    )
