"""Spread and profit metrics for a long/short pair of markets.

Leg 1 is held long and leg 2 short. The pair earns the funding rate spread and pays the price
spread, which counts as a cost regardless of its sign.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrydesk.functions.exact import rounded_quotient
from carrydesk.functions.robust import clip
from carrydesk.sources.catalog import PERCENT, RATE

NO_FEE = Decimal(0)


def funding_spread(rate1: Column, rate2: Column) -> Column:
    """Return `rate2 - rate1` as a fraction per funding interval."""
    return (rate2 - rate1).cast(RATE)


def change_pct(base: Column, other: Column) -> Column:
    """Return `100 * (other - base) / base`, signed and rounded once to six decimal places."""
    return rounded_quotient((other - base) * 100, base).cast(PERCENT)


def daily_rate(rate: Column, interval_hours: Column) -> Column:
    """Convert a rate per funding interval to a daily rate. Every allowed interval divides 24."""
    return rate * F.call_function("div", F.lit(24), interval_hours).cast("decimal(2,0)")


def clipped_daily_pct(rate: Column, interval_hours: Column) -> Column:
    """Convert a rate to percent per day for model training, as a double clipped to +/-1%."""
    return clip(rate.cast("double") * 2400 / interval_hours, 1.0)


class Profit:
    """A pair's expected profit in percent: `100 * funding spread - |price spread| - fee`.

    Each leg is a struct with `rate_value` and `price`. The profit is stored as an exact fraction
    over the long leg's price, so that its sign is known before rounding.
    """

    def __init__(
        self, leg1: Column, leg2: Column, fee_pct: Column | Decimal = NO_FEE
    ) -> None:
        self._price = leg1["price"]
        net_funding_pct = (leg2["rate_value"] - leg1["rate_value"]) * 100 - fee_pct
        self._numerator = (
            net_funding_pct.cast("decimal(14,6)") * self._price
            - F.abs(leg2["price"] - self._price) * 100
        )

    def is_positive(self) -> Column:
        """Return whether the unrounded profit is greater than zero."""
        return self._numerator > 0

    def rounded(self) -> Column:
        """Return the profit, rounded once to six decimal places."""
        return rounded_quotient(self._numerator, self._price).cast(PERCENT)

    def finely_rounded(self) -> Column:
        """Return a positive profit to twelve decimal places, to break ties when ranking pairs."""
        return rounded_quotient(self._numerator, self._price, 12)
