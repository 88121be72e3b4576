"""Schemas and constraints for the six stored tables and their source feeds.

exchanges 1--N markets N--1 tokens
                 |--N funding_rates
                 |--N market_prices
                 '--N arbitrage_opportunities, once for each leg
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from carrydesk.sources.partitions import Partitioning
from carrydesk.sources.schema import Field, Table, UniqueKey

LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
RATE = DecimalType(9, 6)
PRICE = DecimalType(20, 8)
STORED_PERCENT = DecimalType(12, 6)
# The ratio of two prices can reach 10^20, so an unfiltered percentage needs 22 integer digits.
PERCENT = DecimalType(32, 6)

EXCHANGES = Table(
    "exchanges",
    description="Trading venues. Feeds and reports name one by its code.",
    fields=(
        Field("exchange_id", LONG),
        Field("name", TEXT, max_length=100),
        Field("code", TEXT, max_length=10),
        Field("api_url", TEXT, required=False, max_length=255),
    ),
    unique_keys=(
        UniqueKey("exchange_name", ("name",)),
        UniqueKey("exchange_code", ("code",)),
    ),
)

TOKENS = Table(
    "tokens",
    description="Traded assets. Feeds and reports name one by its symbol.",
    fields=(
        Field("token_id", LONG),
        Field("symbol", TEXT, max_length=10),
        Field("name", TEXT, max_length=50),
        Field("asset_type", TEXT, required=False, max_length=20),
    ),
    unique_keys=(UniqueKey("token_symbol", ("symbol",)),),
    checks={"asset_type": "asset_type in ('coin', 'stablecoin', 'token')"},
)

MARKETS = Table(
    "markets",
    description="One token's perpetual future on one exchange. The funding interval is in hours.",
    fields=(
        Field("market_id", LONG),
        Field("exchange_id", LONG),
        Field("token_id", LONG),
        Field("symbol", TEXT, max_length=20),
        Field("funding_interval", ShortType()),
    ),
    unique_keys=(
        UniqueKey("market_token", ("exchange_id", "token_id")),
        UniqueKey("market_symbol", ("exchange_id", "symbol")),
    ),
    checks={"funding_interval": "funding_interval in (1, 4, 8, 12, 24)"},
    parents={"exchange_id": EXCHANGES, "token_id": TOKENS},
)

RATES = Table(
    "funding_rates",
    description="Every version of each market's funding rate, with the period in which it applies.",
    fields=(
        Field("funding_rate_id", LONG),
        Field("market_id", LONG),
        Field("rate_value", RATE),
        Field("effective_from", TIMESTAMP),
        Field("effective_to", TIMESTAMP, required=False),
        Field("is_current", BOOLEAN, default="true"),
    ),
    unique_keys=(
        UniqueKey("rate_start", ("market_id", "effective_from")),
        UniqueKey("one_current", ("market_id",), among="is_current"),
    ),
    checks={
        "period": "effective_to > effective_from",
        "rate_range": "rate_value between -1 and 1",
    },
    parents={"market_id": MARKETS},
    row_key=("market_id", "effective_from"),
    partitioning=Partitioning(
        "effective_to", open_if="is_current or effective_to is null"
    ),
    file_order=("market_id", "effective_from"),
)

PRICES = Table(
    "market_prices",
    description="Every price tick of each market.",
    fields=(
        Field("price_id", LONG),
        Field("market_id", LONG),
        Field("price", PRICE),
        Field("last_update", TIMESTAMP),
    ),
    unique_keys=(UniqueKey("price_time", ("market_id", "last_update")),),
    checks={"positive_price": "price > 0"},
    parents={"market_id": MARKETS},
    row_key=("market_id", "last_update"),
    partitioning=Partitioning("last_update"),
    file_order=("market_id", "last_update"),
)

OPPORTUNITIES = Table(
    "arbitrage_opportunities",
    description="The profitable long/short pairs of one token that each refresh found.",
    fields=(
        Field("arbitrage_id", LONG),
        Field("market1_id", LONG),
        Field("market2_id", LONG),
        Field("calculated_at", TIMESTAMP, default="current_timestamp()"),
        Field("funding_rate1", RATE),
        Field("funding_rate2", RATE),
        Field("price1", PRICE),
        Field("price2", PRICE),
        Field("funding_spread", RATE),
        Field("price_spread_pct", STORED_PERCENT),
        Field("expected_profit_pct", STORED_PERCENT),
    ),
    unique_keys=(
        UniqueKey("pair_time", ("market1_id", "market2_id", "calculated_at")),
    ),
    checks={"different_markets": "market1_id != market2_id"},
    parents={"market1_id": MARKETS, "market2_id": MARKETS},
    partitioning=Partitioning("calculated_at"),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = (EXCHANGES, TOKENS, MARKETS, RATES, PRICES, OPPORTUNITIES)

LATEST_PRICES = Table(
    "newest_prices",
    description="Each market's newest price, kept so that refreshes need not scan the history.",
    fields=(
        Field("market_id", LONG),
        Field("price", PRICE),
        Field("last_update", TIMESTAMP),
    ),
    parents={"market_id": MARKETS},
    row_key=("market_id",),
)

RATE_CHANGES = Table(
    "rate_changes",
    description="The rate history with touching versions of the same rate joined.",
    fields=(
        Field("market_id", LONG),
        Field("effective_from", TIMESTAMP),
        Field("effective_to", TIMESTAMP, required=False),
        Field("rate_value", RATE),
        Field("is_current", BOOLEAN),
        Field("version_count", LONG),
    ),
    parents={"market_id": MARKETS},
)

UNCHAINED_MARKETS = Table(
    "unchained_markets",
    description="Markets with imported or loaded rate versions, which may have gaps or overlaps.",
    fields=(Field("market_id", LONG),),
    parents={"market_id": MARKETS},
)

# These tables exist only after a job has derived them from the stored tables.
DERIVED_TABLES = (LATEST_PRICES, RATE_CHANGES, UNCHAINED_MARKETS)

REJECTED_LINES = Table(
    "refused_lines",
    description="The feed lines for which a load refused their batch, and the rules they broke.",
    fields=(
        Field("table_name", TEXT),
        Field("batch_id", LONG),
        Field("line_id", LONG),
        Field("violation", TEXT),
    ),
    row_key=("table_name", "line_id", "violation"),
)

RULE_VIOLATIONS = Table(
    "rule_violations",
    description="The rows that broke a declared rule when the tables were imported.",
    fields=(Field("table_name", TEXT), Field("row_id", LONG), Field("violation", TEXT)),
)


def _define_feed(name: str, /, **columns: DataType) -> Table:
    """Define a feed: records ordered by `line_id`, accepted or rejected together per `batch_id`."""
    payload_fields = (
        Field(column, dtype, required=False) for column, dtype in columns.items()
    )
    return Table(
        name, (Field("line_id", LONG), Field("batch_id", LONG), *payload_fields)
    )


EXCHANGE_FEED = _define_feed("exchange_feed", name=TEXT, code=TEXT, api_url=TEXT)
TOKEN_FEED = _define_feed("token_feed", symbol=TEXT, name=TEXT, asset_type=TEXT)
MARKET_FEED = _define_feed(
    "market_feed",
    exchange_code=TEXT,
    token_symbol=TEXT,
    symbol=TEXT,
    funding_interval=ShortType(),
)
RATE_FEED = _define_feed(
    "rate_feed",
    loaded_at=TIMESTAMP,
    exchange_code=TEXT,
    token_symbol=TEXT,
    rate_value=DecimalType(14, 8),
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BOOLEAN,
)
PRICE_FEED = _define_feed(
    "price_feed",
    loaded_at=TIMESTAMP,
    exchange_code=TEXT,
    token_symbol=TEXT,
    price=DecimalType(28, 10),
    delay_ms=LONG,
)

FEED_TARGETS = {
    EXCHANGE_FEED: EXCHANGES,
    TOKEN_FEED: TOKENS,
    MARKET_FEED: MARKETS,
    RATE_FEED: RATES,
    PRICE_FEED: PRICES,
}

DELISTINGS = Table(
    "delistings",
    description="Requests to remove an exchange, a token or a market.",
    fields=(
        Field("request_id", LONG),
        Field("entity", TEXT, required=False),
        Field("exchange_code", TEXT, required=False),
        Field("token_symbol", TEXT, required=False),
    ),
)
