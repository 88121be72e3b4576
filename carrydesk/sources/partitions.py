"""Time-based partitioning. Each period is a partition that is read and overwritten separately."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrydesk.functions.clock import DAY, EPOCH, timestamp_literal, period_number, utc

# Timestamps before 1970 are clamped to the first period, and those at or after this time to the
# last. This bounds the partition count, and any list of periods, regardless of feed timestamps.
MAX_PARTITION_TIME = utc("2100-01-01")
# Sentinel period for rows that have not ended yet. It sorts after all other periods.
OPEN_PERIOD = 999_999_999


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table on the `time` column into periods of `length`, numbered from the epoch.

    Rows matching the SQL condition `open_if` are assigned to `OPEN_PERIOD` instead.
    """

    time: str
    length: timedelta = DAY
    open_if: str | None = None

    def between(self, start: datetime, end: datetime) -> range:
        """Return the periods covering `start` through `end`, inclusive."""
        return range(self._number(start), self._number(end) + 1)

    def at(self, time_col: Column | str) -> Column:
        """Return the period number for `time_col`, clamped to the supported range."""
        period = F.greatest(period_number(time_col, self.length), F.lit(0))
        return F.least(period, F.lit(self._number(MAX_PARTITION_TIME))).cast("int")

    def of_row(self) -> Column:
        """Return the partition value for each row."""
        period = self.at(self.time)
        return (
            F.when(F.expr(self.open_if), OPEN_PERIOD).otherwise(period)
            if self.open_if
            else period
        )

    def touched(self, condition: Column | None = None) -> Column:
        """Aggregate the distinct periods of all rows, or only of rows matching `condition`."""
        return F.collect_set(
            self.of_row() if condition is None else F.when(condition, self.of_row())
        )

    def spanned(self, start: Column, end: Column) -> Column:
        """Aggregate the distinct periods that overlap any row's `start` to `end` range."""
        return F.array_distinct(
            F.flatten(F.collect_set(F.sequence(self.at(start), self.at(end))))
        )

    def reaches(self, start: Column, end: Column, periods: Collection[int]) -> Column:
        """Return a predicate for rows whose `start` to `end` range overlaps any of `periods`."""
        spanned_periods = F.sequence(self.at(start), self.at(end))
        return F.exists(spanned_periods, lambda period: period.isin(list(periods)))

    def within(self, periods: Collection[int]) -> Column:
        """Return a predicate for rows in `periods`. Time bounds let Parquet skip row groups."""
        if not periods:
            return F.lit(False)
        if isinstance(periods, range):
            first, last = periods[0], periods[-1]
            predicate = self.of_row().between(first, last)
        else:
            first, last = min(periods), max(periods)
            predicate = self.of_row().isin(list(periods))
        if self.open_if is None and first > 0:
            predicate &= F.col(self.time) >= timestamp_literal(
                EPOCH + first * self.length
            )
        if self.open_if is None and last < self._number(MAX_PARTITION_TIME):
            predicate &= F.col(self.time) < timestamp_literal(
                EPOCH + (last + 1) * self.length
            )
        return predicate

    def _number(self, timestamp: datetime) -> int:
        return (min(max(timestamp, EPOCH), MAX_PARTITION_TIME) - EPOCH) // self.length


def periods_since(period: int) -> range:
    """Return `period` and all later periods, including `OPEN_PERIOD`."""
    return range(period, OPEN_PERIOD + 1)
