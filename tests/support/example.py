"""A worked example that is small enough to check by hand: four tokens on three exchanges.

The quotes are sample values, not real market data.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from carrydesk.functions.clock import HOUR
from carrydesk.sources.catalog import EXCHANGE_FEED, PRICE_FEED, RATE_FEED, TOKEN_FEED
from carrydesk.sources.schema import Table

EXCHANGES = {"BINANCE": "Binance", "BYBIT": "Bybit", "OKX": "OKX", "GATE": "Gate.io"}
TOKENS = {"BTC": "Bitcoin", "ETH": "Ethereum", "SOL": "Solana", "XRP": "Ripple"}
LISTING_EXCHANGES = ("BINANCE", "BYBIT", "OKX")

# Token, exchange, current rate, price, and the price's age in minutes.
QUOTES = (
    ("BTC", "BINANCE", "0.000180", "65400.10", 2),
    ("BTC", "BYBIT", "-0.000050", "65365.80", 3),
    ("BTC", "OKX", "0.000020", "65420.35", 1),
    ("ETH", "BINANCE", "0.000090", "3420.50", 2),
    ("ETH", "BYBIT", "0.000210", "3416.20", 4),
    ("ETH", "OKX", "-0.000030", "3425.10", 1),
    ("SOL", "BINANCE", "-0.000110", "151.30", 2),
    ("SOL", "BYBIT", "0.000070", "150.80", 3),
    ("SOL", "OKX", "0.000160", "151.90", 1),
    ("XRP", "BINANCE", "0.000030", "0.6120", 2),
    ("XRP", "BYBIT", "0.000080", "0.6112", 3),
    ("XRP", "OKX", "-0.000020", "0.6131", 1),
)


def example_feeds(received_at: datetime) -> dict[Table, list[tuple]]:
    """Build the example feeds, each as a single batch arriving at `received_at`."""
    period_start = received_at - 8 * HOUR
    closed_rate = (
        received_at,
        "BINANCE",
        "BTC",
        Decimal("0.000120"),
        period_start - 8 * HOUR,
        period_start,
        False,
    )
    feeds = {
        EXCHANGE_FEED: [(name, code, None) for code, name in EXCHANGES.items()],
        TOKEN_FEED: [(symbol, name, "coin") for symbol, name in TOKENS.items()],
        RATE_FEED: [closed_rate]
        + [
            (received_at, code, token, Decimal(rate), period_start, None, True)
            for token, code, rate, *_ in QUOTES
        ],
        PRICE_FEED: [
            (received_at, code, token, Decimal(price), age * 60_000)
            for token, code, _, price, age in QUOTES
        ],
    }
    return {
        feed: [(line_id, 1, *row) for line_id, row in enumerate(rows, 1)]
        for feed, rows in feeds.items()
    }
