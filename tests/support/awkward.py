"""Generate small edge-case tables that satisfy all declared constraints.

All names and values are synthetic, and the invalid and oversized strings are intentional. The
data is skewed so that one market holds a third of the history. IDs are sparse and need 64 bits,
timestamps fall on and next to every boundary, and values include rounding ties and type limits.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from carrydesk.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, utc
from carrydesk.queries.defaults import HISTORY_END, HISTORY_START, MAIN_EXCHANGES
from carrydesk.sources import catalog
from carrydesk.sources.schema import Table

CODES = [*MAIN_EXCHANGES, "orvanth", "ZÜRICH𝔛 ", "", "TENLETTERS", "NO_MARKETS"]
SYMBOLS = ["AAA", "aaa", "AAA ", "", "𝔸" * 10, "￮", "it's,\"", "BBB", "UNLISTED"]
JUNK = [None, "nobody", " AAA", "ORVANTH ", "kelmuth", "bbb ", "x" * 1200]
INTERVALS = [1, 4, 8, 12, 24]

NEAR_PRICES = [
    "100",
    "100",
    "100.01",
    "100.00999999",
    "100.0000005",
    "99.9999995",
    "100.02",
]
FAR_PRICES = ["100.5", "100.50000001", "102", "102.00000001", "98", "125"]
EXTREME_PRICES = [
    "0.00000001",
    "999999999999.99999999",
    "200000.00000001",
    "200000.00100001",
]
NEAR_RATES = [
    "0",
    "0.0001",
    "0.0001",
    "0.00005",
    "-0.00005",
    "0.000151",
    "0.0004",
    "0.002",
]
EXTREME_RATES = ["1", "-1"]

VALID_FEED_PRICES = ["100.000000005", "0.000000005", "999999999999.9999999949"]
INVALID_FEED_PRICES = [
    None,
    "0",
    "-3",
    "0.0000000049",
    "999999999999.999999995",
    "999999999999999999.9",
]
VALID_FEED_RATES = ["0.0001005", "-0.0001005", "1.00000049", "-1.00000049"]
INVALID_FEED_RATES = [
    None,
    "1.0000005",
    "-999.9999995",
    "999.99999949",
    "999999.99999999",
]

YEAR_MS = 365 * 86_400_000
DELAYS = [
    0,
    0,
    1,
    -1,
    60_000,
    60_001,
    300_000,
    300_001,
    1_800_000,
    1_800_001,
    86_400_000,
]
EDGE_CASE_DELAYS = [
    None,
    2**63 - 1,
    -(2**63),
    2020 * YEAR_MS,
    2030 * YEAR_MS,
    -7900 * YEAR_MS,
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for every input table."""
    return _EdgeCaseBuilder(seed).build()


class _EdgeCaseBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.exchanges = self.with_ids(
            [(f"Venue {code}", code, self.pick([None, "u" * 255])) for code in CODES]
        )
        self.tokens = self.with_ids(
            [
                (symbol, "Same name", self.pick([None, "coin", "token"]))
                for symbol in SYMBOLS
            ]
        )
        listings = [
            (exchange, token)
            for exchange in self.exchanges[:-1]
            for token in self.tokens[:-1]
            if token is self.tokens[0] or self.random.random() < 0.5
        ]
        self.markets = self.with_ids(
            [
                (exchange[0], token[0], f"{token[1]}USDT", self.pick(INTERVALS))
                for exchange, token in listings
            ]
        )
        self.names = [(exchange[2], token[1]) for exchange, token in listings]

    def build(self) -> dict[Table, list[tuple]]:
        rates = [row for market in self.markets for row in self.rates(market)]
        ticks = [row for market in self.markets for row in self.ticks(market)]
        return {
            catalog.EXCHANGES: self.exchanges,
            catalog.TOKENS: self.tokens,
            catalog.MARKETS: self.markets,
            catalog.RATES: self.with_ids(rates),
            catalog.PRICES: self.with_ids(ticks),
            catalog.OPPORTUNITIES: self.with_ids(self.opportunities()),
            catalog.EXCHANGE_FEED: self.as_feed(self.exchange_lines()),
            catalog.TOKEN_FEED: self.as_feed(self.token_lines()),
            catalog.MARKET_FEED: self.as_feed([self.market_line() for _ in range(150)]),
            catalog.RATE_FEED: self.as_feed([self.rate_line() for _ in range(500)]),
            catalog.PRICE_FEED: self.as_feed([self.price_line() for _ in range(900)]),
            catalog.DELISTINGS: self.with_ids(self.delistings()),
        }

    def pick(
        self, common: list, rare: list | None = None, rare_probability: float = 0.05
    ):
        return self.random.choice(
            rare if rare and self.random.random() < rare_probability else common
        )

    def number(self, common: list, rare: list) -> Decimal | None:
        text = self.pick(common, rare, 0.03)
        return None if text is None else Decimal(text)

    def time(self, start: datetime, step: timedelta, max_steps: int) -> datetime:
        jitter = self.pick([0], [-1, 1], 0.2) * MICROSECOND
        return start + self.random.randint(0, max_steps) * step + jitter

    def with_ids(self, rows: list[tuple]) -> list[tuple]:
        ids = self.random.sample(range(-(2**60), 2**62), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def as_feed(self, rows: list[tuple]) -> list[tuple]:
        """Assign dense or sparse line IDs and batch IDs, add duplicates, and shuffle the rows."""
        first_id, stride = self.pick([(1, 1), (2**40, 3), (-(2**62), 2**53)])
        batch_ids = [
            *range(20),
            *self.random.choices(range(20, len(rows)), k=len(rows)),
        ]
        numbered_rows = [
            (first_id + i * stride, batch_ids[i], *row) for i, row in enumerate(rows)
        ]
        feed_rows = numbered_rows + self.random.choices(
            numbered_rows, k=len(rows) // 10
        )
        self.random.shuffle(feed_rows)
        return feed_rows

    def history_times(
        self, market: tuple, base_count: int, step: timedelta
    ) -> list[datetime]:
        if market is self.markets[0]:
            count = base_count * len(self.markets) // 2
        elif market[2] == self.tokens[0][0]:
            count = base_count * 3
        else:
            count = self.pick([base_count], [0, 1], 0.3)
        times = {
            self.time(HISTORY_START - DAY, step, 9 * DAY // step) for _ in range(count)
        }
        return sorted(times | self.pick([set()], [{utc("1969-12-31 23:30")}]))

    def rates(self, market: tuple) -> list[tuple]:
        starts = self.history_times(market, 14, 2 * HOUR)
        current_start = self.pick(starts[-1:] or [None], [None, *starts], 0.3)
        ends = [
            self.pick([next_start], [None, start + HOUR, start + 2 * DAY], 0.2)
            for start, next_start in zip(starts, [*starts[1:], None])
        ]
        return [
            (
                market[0],
                self.number(NEAR_RATES, EXTREME_RATES),
                start,
                end,
                start == current_start,
            )
            for start, end in zip(starts, ends)
        ]

    def ticks(self, market: tuple) -> list[tuple]:
        return [
            (market[0], self.number(NEAR_PRICES * 4 + FAR_PRICES, EXTREME_PRICES), time)
            for time in self.history_times(market, 50, 30 * MINUTE)
        ]

    def opportunities(self) -> list[tuple]:
        run_times = [self.time(utc("2024-01-19"), HOUR, 120) for _ in range(9)]
        market_ids = [market[0] for market in self.markets[:10]]
        keys = {
            (
                *self.random.sample(market_ids, 2),
                self.pick(run_times, run_times[:1], 0.3),
            )
            for _ in range(400)
        }
        price = Decimal(100)
        return [
            (*key, Decimal(0), rate, price, price, rate, Decimal(0), abs(rate) * 100)
            for key in sorted(keys)
            for rate in [self.number(NEAR_RATES, EXTREME_RATES)]
        ]

    def exchange_lines(self) -> list[tuple]:
        existing = [(f"Venue {code}", code, None) for code in CODES]
        conflict_chain = [
            (f"Chain {i // 2}", f"C{(i + 1) // 2}", None) for i in range(12)
        ]
        names = ["n" * 100, "n" * 100 + "  ", "", "New", "C1", "Other"]
        codes = ["TENLETTERS  ", "NEW", "NEW" + " " * 9, "NEW ", "Chain 1", "X"]
        edge_cases = [
            (
                self.pick(names, [None, "n" * 101]),
                self.pick(codes, [None, "TENLETTERS\t"]),
                self.pick([None, "u" * 255 + " "], ["u" * 256]),
            )
            for _ in range(25)
        ]
        return existing + conflict_chain + edge_cases

    def token_lines(self) -> list[tuple]:
        symbols = [
            "NEW",
            "new",
            "NEW" + " " * 8,
            "NEW" + " " * 9,
            "𝔹" * 10 + " ",
            *SYMBOLS,
        ]
        edge_cases = [
            (
                self.pick(symbols, [None, "𝔹" * 11]),
                self.pick(["", "Name", "n" * 50 + " "], [None, "n" * 2000]),
                self.pick(
                    [None, "coin", "stablecoin"], ["Coin", "coin ", "", "t" * 21]
                ),
            )
            for _ in range(60)
        ]
        return [(symbol, "Name", None) for symbol in SYMBOLS] + edge_cases

    def market_line(self) -> tuple:
        symbols = ["S1", "S2", "S3", "AAAUSDT", "s" * 20, "s" * 20 + " "]
        return (
            self.pick(CODES, JUNK),
            self.pick(SYMBOLS, JUNK),
            self.pick(symbols, [None, "s" * 21]),
            self.pick(INTERVALS, [None, 0, 6]),
        )

    def arrival(self) -> tuple:
        """Generate an arrival time and an (exchange, token) key, which may not match any market."""
        edge_case_key = (self.pick(CODES, JUNK, 0.3), self.pick(SYMBOLS, JUNK, 0.3))
        market_key = self.pick(
            [self.pick(self.names, self.names[:1], 0.33)], [edge_case_key], 0.1
        )
        return (self.time(HISTORY_END, 30 * MINUTE, 98), *market_key)

    def rate_line(self) -> tuple:
        start = self.time(HISTORY_END - DAY, 8 * HOUR, 8)
        return (
            *self.arrival(),
            self.number(NEAR_RATES * 3 + VALID_FEED_RATES, INVALID_FEED_RATES),
            self.pick([start], [None], 0.02),
            self.pick([None, start + 8 * HOUR], [start, start - HOUR], 0.02),
            self.pick([True, False], [None], 0.02),
        )

    def price_line(self) -> tuple:
        price = self.number(
            NEAR_PRICES * 3 + FAR_PRICES + VALID_FEED_PRICES, INVALID_FEED_PRICES
        )
        return (*self.arrival(), price, self.pick(DELAYS, EDGE_CASE_DELAYS, 0.03))

    def delistings(self) -> list[tuple]:
        return [
            ("exchange", CODES[3], SYMBOLS[0]),
            ("token", CODES[0], SYMBOLS[1]),
            ("token", None, SYMBOLS[1]),
            ("market", *self.names[0]),
            ("market", CODES[1], None),
            ("Exchange", CODES[1], None),
            ("exchange", "ORVANTH ", None),
            (None, *self.names[-1]),
        ]
