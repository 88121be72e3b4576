"""Default query parameters: one week of history from 25 January 2024, then two days of feeds."""

from decimal import Decimal

from carrydesk.functions.clock import DAY, HOUR, MINUTE, utc
from carrydesk.operators.grid import Grid
from carrydesk.plans.screening import Scenario

HISTORY_START = utc("2024-01-25")
HISTORY_END = utc("2024-02-01")
FEEDS_END = utc("2024-02-03")

AS_OF_TIME = utc("2024-01-29 12:00")
TRAINING_CUTOFF = utc("2024-01-30")
DOWNSAMPLE_CUTOFF = HISTORY_END - DAY

REFRESH_INTERVAL = 8 * HOUR
REFRESH_ATTEMPTS = (HISTORY_END, HISTORY_END, HISTORY_END + REFRESH_INTERVAL)
PAST_REFRESHES = Grid(HISTORY_START, HISTORY_END, REFRESH_INTERVAL)
SCHEDULED_REFRESHES = Grid(HISTORY_END + REFRESH_INTERVAL, FEEDS_END, REFRESH_INTERVAL)
HOURLY_GRID = Grid(HISTORY_START, HISTORY_END, HOUR)
HOUR_START_GRID = Grid(HISTORY_START, HISTORY_END - HOUR, HOUR)

MAIN_EXCHANGES = ("ORVANTH", "KELMUTH", "DRAVELK")
STALE_AFTER = HOUR

SCENARIOS = (
    Scenario("base", Decimal("0")),
    Scenario("low_fee", Decimal("0.02"), HOUR),
    Scenario("high_fee", Decimal("0.1"), HOUR),
    Scenario("fresh", Decimal("0.02"), 3 * MINUTE),
)
