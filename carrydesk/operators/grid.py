"""Resample irregular observations onto a regular time grid."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.clock import (
    epoch_micros,
    floor_divide,
    timestamp_literal,
    duration_micros,
)
from carrydesk.operators.latest import latest_per_key


@dataclass(frozen=True)
class Grid:
    """Timestamps from `start` to `end` inclusive, spaced `every` apart. Steps are zero-based."""

    start: datetime
    end: datetime
    every: timedelta

    def __post_init__(self) -> None:
        if self.every <= timedelta(0) or self.end < self.start:
            raise ValueError(
                "a grid needs a positive spacing and an end at or after its start"
            )

    def __len__(self) -> int:
        return (self.end - self.start) // self.every + 1

    def __iter__(self) -> Iterator[datetime]:
        return (self.start + step * self.every for step in range(len(self)))

    def pieces(self, size: int) -> Iterator[Grid]:
        """Split the grid into consecutive grids of at most `size` timestamps."""
        for step in range(0, len(self), size):
            start = self.start + step * self.every
            yield Grid(
                start,
                start + (min(size, len(self) - step) - 1) * self.every,
                self.every,
            )

    def time_at(self, step_col: str) -> Column:
        """Convert the step number in `step_col` to a timestamp."""
        return F.timestamp_micros(
            F.col(step_col) * duration_micros(self.every) + epoch_micros(self.start)
        )

    def holds(self, time_col: str) -> Column:
        """Return whether `time_col` falls exactly on a grid timestamp."""
        offset = F.unix_micros(time_col) - epoch_micros(self.start)
        in_range = F.col(time_col).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
        return in_range & (
            floor_divide(offset, duration_micros(self.every))
            == self.step_reaching(time_col)
        )

    def step_reaching(self, time_col: str) -> Column:
        """Return the first step at or after `time_col`, without clamping to the grid's bounds."""
        return -floor_divide(
            epoch_micros(self.start) - F.unix_micros(time_col),
            duration_micros(self.every),
        )


def forward_fill(df: DataFrame, key: str, time_col: str, grid: Grid) -> DataFrame:
    """Return each key's latest row at or before each timestamp of `grid`, with its `step`."""
    return explode_steps(build_step_ranges(df, key, time_col, grid)).drop(
        "first_step", "end_step"
    )


def build_step_ranges(df: DataFrame, key: str, time_col: str, grid: Grid) -> DataFrame:
    """Return rows with the range [`first_step`, `end_step`) in which each is its key's latest.

    The history is first deduplicated to one row per key and step, so the window that computes
    `end_step` holds at most `len(grid)` rows, even for a hot key.
    """
    history = df.filter(
        F.col(time_col) <= timestamp_literal(grid.start + (len(grid) - 1) * grid.every)
    )
    binned_df = history.withColumn(
        "first_step", F.greatest(grid.step_reaching(time_col), F.lit(0))
    )
    key_window = Window.partitionBy(key).orderBy("first_step")
    return latest_per_key(binned_df, [key, "first_step"], time_col).withColumn(
        "end_step", F.lead("first_step", default=len(grid)).over(key_window)
    )


def explode_steps(step_ranges: DataFrame) -> DataFrame:
    """Explode each step range into one row per `step`."""
    steps = F.sequence("first_step", F.col("end_step") - 1)
    return step_ranges.filter("first_step < end_step").withColumn(
        "step", F.explode(steps)
    )
