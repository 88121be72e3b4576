"""Skew-tolerant window functions.

A standard window sends all rows of a key to one task, and one market can hold a third of a table.
`Timeline` splits these hot keys into slices of consecutive rows, evaluates the window per slice,
and gives each slice a one-row summary of the preceding slices. The result matches the standard
window regardless of the split points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carrydesk.functions.clock import floor_divide
from carrydesk.operators.latest import latest_per_key
from carrydesk.operators.skew import RowSample, sample_rows
from carrydesk.session import checkpoint

# A key is never split within this many rows of its start or end.
BOUNDARY_ROWS = 3

_SLICE = "_slice"
_IS_HOT = "_is_hot"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ResumableWindowFunction:
    """A window function that can resume from a summary of the rows in other slices.

    Attributes:
        summarize: Aggregates values, given the ordering column. Also merges its own partial results.
        resume: Evaluates the function for a value over a slice's window, given that summary.
        unseen: Restricts a window over a key's slices to those the summary must cover.
    """

    value: Column | str
    summarize: Callable[[Column | str, str], Column]
    resume: Callable[[Column | str, WindowSpec, Column], Column]
    unseen: Callable[[WindowSpec], WindowSpec] = lambda window: _preceding_frame(
        window.orderBy(_SLICE)
    )


def previous(value: Column | str) -> ResumableWindowFunction:
    """Return `value` from the previous row (lag). Rows tied in the ordering must have equal values."""
    return ResumableWindowFunction(
        value,
        F.max_by,
        lambda col, window, summary: F.call_function(
            "lag", col, F.lit(1), summary
        ).over(window),
    )


def next_value(value: Column | str) -> ResumableWindowFunction:
    """Return `value` from the next row (lead). Rows tied in the ordering must have equal values."""
    return ResumableWindowFunction(
        value,
        F.min_by,
        lambda col, window, summary: F.call_function(
            "lead", col, F.lit(1), summary
        ).over(window),
        lambda window: _preceding_frame(window.orderBy(F.desc(_SLICE))),
    )


def nth_from_boundary(value: Column | str, offset: int) -> ResumableWindowFunction:
    """Return `value` at `offset` rows after a key's first row or, if negative, before its last.

    Only valid on that first or last row, and `abs(offset)` must be less than `BOUNDARY_ROWS`.
    """
    return ResumableWindowFunction(
        value,
        lambda col, _: F.count(col),
        lambda col, window, _: F.lead(col, offset).over(window),
    )


def last_non_null(value: Column | str) -> ResumableWindowFunction:
    """Return the latest non-null `value` at or before this row's position (forward fill)."""
    return ResumableWindowFunction(
        value,
        lambda col, order_col: F.max_by(
            col, F.when(F.isnotnull(col), F.col(order_col))
        ),
        lambda col, window, summary: F.coalesce(
            F.last(col, True).over(window), summary
        ),
    )


def running_sum(value: Column | str) -> ResumableWindowFunction:
    """Return the cumulative sum of `value` through this row's position. Values must not be null."""
    return ResumableWindowFunction(
        value,
        lambda col, _: F.sum(col),
        lambda col, window, summary: F.sum(col).over(window)
        + F.coalesce(summary, F.lit(0)),
    )


def preceding_max(value: Column | str) -> ResumableWindowFunction:
    """Return the maximum `value` over the preceding rows."""
    return ResumableWindowFunction(
        value,
        lambda col, _: F.max(col),
        lambda col, window, summary: F.greatest(
            F.max(col).over(_preceding_frame(window)), summary
        ),
    )


def preceding_min(value: Column | str) -> ResumableWindowFunction:
    """Return the minimum `value` over the preceding rows."""
    return ResumableWindowFunction(
        value,
        lambda col, _: F.min(col),
        lambda col, window, summary: F.least(
            F.min(col).over(_preceding_frame(window)), summary
        ),
    )


def max_over_key(value: Column | str) -> ResumableWindowFunction:
    """Return the maximum `value` over all rows of the key."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ResumableWindowFunction(
        value,
        lambda col, _: F.max(col),
        lambda col, window, summary: F.greatest(
            F.max(col).over(window.rowsBetween(*frame)), summary
        ),
        lambda window: window,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered by one column, with hot keys split into slices.

    Example:
        Timeline.of(prices, ["market_id"], "last_update").add(before=previous("price")).rows
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _position: str
    _cuts: pa.Table | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        row_count: int | None = None,
    ) -> Timeline:
        """Detect and split the hot keys of `df`. Key and ordering columns must not be null.

        `df` is read more than once, so checkpoint it first if it is expensive to compute. Passing
        `row_count`, if known, saves one scan.
        """
        return cls.cut_by(
            sample_rows(df.select(*keys, order_col), row_count), df, keys, order_col
        )

    @classmethod
    def cut_by(
        cls,
        sample: RowSample | None,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
    ) -> Timeline:
        """Like `of`, for callers that have a cheaper way to sample `df`."""
        splits = None if sample is None else _find_split_points(sample, keys, order_col)
        if splits is None:
            return cls(df, tuple(keys), order_col, None)
        return cls(
            _with_slice_id(df, keys, order_col, splits), tuple(keys), order_col, splits
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._rows.drop(_SLICE, _IS_HOT)

    @property
    def slices(self) -> DataFrame:
        """The `rows` plus the internal slice columns that `with_key_aggregates` needs."""
        return self._rows

    @property
    def _is_sliced(self) -> bool:
        return self._cuts is not None

    def during(self, intervals: DataFrame, start: str, end: str) -> Timeline:
        """Add the value columns of the same-key interval containing each row, or nulls if none does.

        Intervals are half-open, [`start`, `end`), and must not overlap within a key. They are
        unioned and sorted with the rows, so unlike a join this shares its shuffle with `add`.
        """
        keys = list(self._keys)
        partition_cols = list(self._keys)
        value_cols = [
            name for name in intervals.columns if name not in (*keys, start, end)
        ]
        intervals = intervals.dropna(subset=[*keys, start, end])
        if self._is_sliced:
            partition_cols.append(_SLICE)
            intervals = _with_slice_id(
                intervals, keys, end, self._cuts
            ).withColumnRenamed(_SLICE, "_until")
            intervals = _with_slice_id(intervals, keys, start, self._cuts)
            intervals = intervals.withColumn(
                _SLICE, F.explode_outer(F.sequence(_SLICE, "_until"))
            )
        start_events = intervals.select(
            *partition_cols,
            F.col(start).alias(self._position),
            F.struct(end, *value_cols).alias("_opens"),
        )
        window = Window.partitionBy(*partition_cols).orderBy(self._position, "_is_row")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        active_interval = F.when(
            F.col(self._position) < F.col("_span")[end], F.col("_span")
        )
        df = (
            self._rows.withColumn("_is_row", F.lit(True))
            .unionByName(
                start_events.withColumn("_is_row", F.lit(False)),
                allowMissingColumns=True,
            )
            .withColumn("_span", F.last("_opens", True).over(running_window))
            .filter("_is_row")
            .select(
                *self._rows.columns,
                *(active_interval[name].alias(name) for name in value_cols),
            )
        )
        return replace(self, _rows=df)

    def add(self, **window_funcs: ResumableWindowFunction) -> Timeline:
        """Add window columns. Later calls can use them, and all calls share one shuffle and sort."""
        df, partition_cols = self._rows, list(self._keys)
        summaries = dict.fromkeys(window_funcs, F.lit(None))
        if self._is_sliced:
            partition_cols.append(_SLICE)
            # Join after repartitioning so the summaries are not shuffled with every row.
            df = df.repartition(*partition_cols).join(
                F.broadcast(self._carried(window_funcs)), partition_cols, "left"
            )
            summaries = {name: F.col(_carried_name(name)) for name in window_funcs}
        window = Window.partitionBy(*partition_cols).orderBy(self._position)
        new_cols = {
            name: func.resume(func.value, window, summaries[name])
            for name, func in window_funcs.items()
        }
        return replace(
            self, _rows=df.withColumns(new_cols).drop(*map(_carried_name, window_funcs))
        )

    def walk(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType, per: str
    ) -> DataFrame:
        """Apply a stateful `func` to each slice, where the state is the latest row for each `per` value.

        Slices are passed unsorted. The rows that form a slice's initial state are replicated into
        it, with `is_repeat` set to true.
        """
        df = self._rows.withColumn("is_repeat", F.lit(False))
        partition_cols = list(self._keys)
        if self._is_sliced:
            partition_cols.append(_SLICE)
            df = df.unionByName(self._repeats(per).withColumn("is_repeat", F.lit(True)))
        return df.groupBy(*partition_cols).applyInArrow(func, schema)

    def _repeats(self, per: str) -> DataFrame:
        """Copy each slice's latest row for each `per` value into later slices, through its next update."""
        next_slice = F.lead(_SLICE).over(
            Window.partitionBy(*self._keys, per).orderBy(_SLICE)
        )
        last_slice = F.max(_SLICE).over(Window.partitionBy(*self._keys))
        return (
            latest_per_key(self._hot_rows, [*self._keys, _SLICE, per], self._position)
            .withColumn("_until", F.coalesce(next_slice, last_slice))
            .filter(F.col("_until") > F.col(_SLICE))
            .withColumn(_SLICE, F.explode(F.sequence(F.col(_SLICE) + 1, "_until")))
            .drop("_until")
        )

    @property
    def _hot_rows(self) -> DataFrame:
        # A predicate on the slice id would be pushed down through each step of the binary search,
        # doubling in size every time.
        return self._rows.filter(_IS_HOT)

    def _carried(
        self, window_funcs: Mapping[str, ResumableWindowFunction]
    ) -> DataFrame:
        """For each slice of a hot key, summarize the slices that each function depends on."""
        partition_cols = [*self._keys, _SLICE]
        partial_aggs = [
            func.summarize(func.value, self._position).alias(name)
            for name, func in window_funcs.items()
        ]
        key_window = Window.partitionBy(*self._keys)
        summaries = [
            func.summarize(name, _SLICE)
            .over(func.unseen(key_window))
            .alias(_carried_name(name))
            for name, func in window_funcs.items()
        ]
        return (
            self._hot_rows.groupBy(*partition_cols)
            .agg(*partial_aggs)
            .select(*partition_cols, *summaries)
        )


def with_key_aggregates(
    slices: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Checkpoint `columns` of a timeline's `slices` and add per-key aggregates of them.

    An unsplit key is already in a single partition. Hot keys are few, so their aggregates are
    broadcast. Neither case reshuffles the rows.
    """
    is_sliced = _SLICE in slices.columns
    window = (
        Window.partitionBy(*keys, _SLICE) if is_sliced else Window.partitionBy(*keys)
    )
    df = slices.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if not is_sliced:
        return checkpoint(df.select(*columns, *aggregates))
    df = checkpoint(df.select(*columns, *aggregates, _IS_HOT))
    hot_key_aggs = (agg.alias(_carried_name(name)) for name, agg in aggregates.items())
    hot_keys_df = df.filter(_IS_HOT).groupBy(*keys).agg(*hot_key_aggs)
    result_cols = (
        F.when(F.col(_IS_HOT), F.col(_carried_name(name)))
        .otherwise(F.col(name))
        .alias(name)
        for name in aggregates
    )
    return df.join(F.broadcast(hot_keys_df), list(keys), "left").select(
        *columns, *result_cols
    )


def _carried_name(name: str) -> str:
    return f"_carried_{name}"


def _find_split_points(
    sample: RowSample, keys: Sequence[str], order_col: str
) -> pa.Table | None:
    """Return the sorted split points of each hot key, or None if there are no hot keys."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    row_index = F.row_number().over(window) - 1
    is_interior = (row_index >= BOUNDARY_ROWS) & F.isnotnull(
        F.lead(order_col, BOUNDARY_ROWS - 1).over(window)
    )
    splits = (
        sample.rows.withColumn(
            _SLICE, F.when(is_interior, floor_divide(row_index, sample.per_slice))
        )
        .filter(F.col(_SLICE) > 0)
        .groupBy(*keys, _SLICE)
        .agg(F.min(order_col).alias("_cut"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .toArrow()
    )
    return splits if splits.num_rows else None


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order_col: str, splits: pa.Table
) -> DataFrame:
    """Assign each row a slice id by binary search over its key's split points, if any."""
    max_splits = pc.max(pc.list_value_length(splits["_cuts"])).as_py()
    df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(splits)), list(keys), "left"
    )
    df = df.withColumns({_SLICE: F.lit(0), _IS_HOT: F.isnotnull("_cuts")})
    for stride in (1 << bit for bit in reversed(range(max_splits.bit_length()))):
        reached_split = F.get("_cuts", F.col(_SLICE) + (stride - 1)) <= F.col(order_col)
        df = df.withColumn(
            _SLICE, F.col(_SLICE) + F.when(reached_split, stride).otherwise(0)
        )
    return df.drop("_cuts")
