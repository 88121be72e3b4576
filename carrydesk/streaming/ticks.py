"""Bars, sessions and alerts from the price stream.

All three must recognise a repeated tick however late it comes. Streaming state would then have
to hold every tick for ever, so they keep their ticks in a table partitioned by hour instead. A
trigger reads only the hours that it touches, each from a few folders, and replaces only the
periods of its result that change. Its cost therefore does not grow as the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrydesk.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    period_number,
    period_start,
    add_duration,
)
from carrydesk.jobs.changes import gather, build_key_lookup, upsert
from carrydesk.operators.latest import first_per_key
from carrydesk.operators.lookup import Lookup
from carrydesk.plans.alerts import find_wide_spreads
from carrydesk.plans.feeds import build_market_lookup, extract_valid_ticks
from carrydesk.plans.loading import find_conflict_candidates
from carrydesk.plans.price_history import TICK_KEY, bars, extend_sessions
from carrydesk.session import checkpoint, checkpoint_with_metrics
from carrydesk.sources.catalog import PERCENT, PRICE, TIMESTAMP, LONG
from carrydesk.sources.partitions import Partitioning, periods_since
from carrydesk.sources.schema import Field, Table
from carrydesk.sources.store import Transaction, Store
from carrydesk.sources.tables import TableSource
from carrydesk.streaming.triggers import start

PRICE_BARS = Table(
    "price_bars",
    description="Open, high, low and close of each market per window of tick time.",
    fields=(
        Field("market_id", LONG),
        Field("window_start", TIMESTAMP),
        Field("open_price", PRICE),
        Field("high_price", PRICE),
        Field("low_price", PRICE),
        Field("close_price", PRICE),
        Field("tick_count", LONG),
    ),
    row_key=("market_id", "window_start"),
    partitioning=Partitioning("window_start"),
    file_order=("market_id", "window_start"),
)

QUOTE_SESSIONS = Table(
    "quote_sessions",
    description="The stretches in which each market is quoted without a long pause.",
    fields=(
        Field("market_id", LONG),
        Field("first_update", TIMESTAMP),
        Field("last_update", TIMESTAMP),
        Field("tick_count", LONG),
    ),
    row_key=("market_id", "first_update"),
    partitioning=Partitioning("last_update"),
    file_order=("market_id", "first_update"),
)

SPREAD_ALERTS = Table(
    "spread_alerts",
    description="Two exchanges quoting one token far apart at nearly the same time.",
    fields=(
        Field("market1_id", LONG),
        Field("market2_id", LONG),
        Field("last_update1", TIMESTAMP),
        Field("last_update2", TIMESTAMP),
        Field("price1", PRICE),
        Field("price2", PRICE),
        Field("price_spread_pct", PERCENT),
    ),
    partitioning=Partitioning("last_update1"),
    file_order=("last_update1",),
)

_HOURLY_PARTITIONING = Partitioning("last_update", HOUR)
_BAR_TICKS = Table(
    "bar_ticks",
    description="The ticks that a stream has seen so far.",
    fields=(
        Field("market_id", LONG),
        Field("token_id", LONG),
        Field("price", PRICE),
        Field("last_update", TIMESTAMP),
        Field("line_id", LONG),
    ),
    partitioning=_HOURLY_PARTITIONING,
    file_order=("last_update",),
)
_SESSION_TICKS = replace(_BAR_TICKS, name="session_ticks")
_ALERT_TICKS = replace(_BAR_TICKS, name="alert_ticks")


def build_bars(
    lines: DataFrame,
    tables: TableSource,
    output: Store,
    every: timedelta | None = None,
    length: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Keep `price_bars` in `output`. A bar is rebuilt from its ticks whenever a line touches it."""
    if DAY % length:
        raise ValueError("the length of a bar must divide a day")
    period = period_number("last_update", length)
    opening = period_start("last_update", length)

    def rebuild_touched(draft: Transaction, arrived: DataFrame) -> None:
        new, (hours, days) = checkpoint_with_metrics(
            _deduplicate_ticks(arrived, tables),
            _HOURLY_PARTITIONING.spanned(
                opening, add_duration(opening, length - MICROSECOND)
            ),
            F.collect_set(PRICE_BARS.partitioning.at(opening)),
        )
        ticks = new
        if draft.has(_BAR_TICKS):
            touched = new.select("market_id", period.alias("period"))
            earlier = _semi_join_by_period(
                draft.read(_BAR_TICKS, set(hours)), period, touched
            )
            ticks = first_per_key(new.unionByName(earlier), TICK_KEY, "line_id")
        rebuilt, (count,) = checkpoint_with_metrics(
            bars(ticks, length, "window_start"), F.count("*")
        )
        upsert(
            draft,
            PRICE_BARS,
            rebuilt,
            build_key_lookup(PRICE_BARS, rebuilt, count),
            days,
        )
        _append_state(draft, _BAR_TICKS, new)

    return start(output, PRICE_BARS.name, lines, rebuild_touched, every)


def track_sessions(
    lines: DataFrame,
    tables: TableSource,
    output: Store,
    every: timedelta | None = None,
    max_pause: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Keep `quote_sessions` in `output`. A late tick can join two sessions into one.

    New ticks are merged with their markets' sessions, never with the ticks behind those.
    """

    def extend(draft: Transaction, arrived: DataFrame) -> None:
        days = QUOTE_SESSIONS.partitioning
        new, (first_day,) = checkpoint_with_metrics(
            _filter_new_ticks(
                draft, _SESSION_TICKS, _deduplicate_ticks(arrived, tables)
            ),
            F.min(days.at(add_duration("last_update", -max_pause))),
        )
        if first_day is None:
            return
        recent = draft.read(QUOTE_SESSIONS, periods_since(first_day))
        grown, replaced = extend_sessions(recent, new, max_pause)
        replaced, (count, old_days) = checkpoint_with_metrics(
            replaced, F.count("*"), days.touched()
        )
        upsert(
            draft,
            QUOTE_SESSIONS,
            grown,
            build_key_lookup(QUOTE_SESSIONS, replaced, count),
            old_days,
        )
        _append_state(draft, _SESSION_TICKS, new)

    return start(output, QUOTE_SESSIONS.name, lines, extend, every)


def raise_alerts(
    lines: DataFrame,
    tables: TableSource,
    output: Store,
    every: timedelta | None = None,
    max_apart: timedelta = MINUTE,
    min_spread_pct: Decimal = Decimal("0.5"),
) -> StreamingQuery:
    """Append to `spread_alerts` in `output`, in the trigger that brings an alert's second tick.

    Alerts are never withdrawn, so of two lines for one tick the one from the earlier trigger wins.
    """
    if max_apart > DAY:
        raise ValueError("ticks can be at most a day apart")
    period = period_number("last_update", max_apart)
    window = add_duration("last_update", -max_apart), add_duration(
        "last_update", max_apart
    )

    def alert(draft: Transaction, arrived: DataFrame) -> None:
        new, (hours,) = checkpoint_with_metrics(
            _filter_new_ticks(draft, _ALERT_TICKS, _deduplicate_ticks(arrived, tables)),
            _HOURLY_PARTITIONING.spanned(*window),
        )
        held = _find_stored_hours(draft, _ALERT_TICKS, hours)
        earlier = draft.read(_ALERT_TICKS, held)
        if held:
            nearby = F.explode(F.sequence(period - 1, period + 1)).alias("period")
            wanted = new.filter(_HOURLY_PARTITIONING.reaches(*window, held)).select(
                "token_id", nearby
            )
            earlier = checkpoint(_semi_join_by_period(earlier, period, wanted))
        _append_state(
            draft,
            SPREAD_ALERTS,
            find_wide_spreads(new, earlier, max_apart, min_spread_pct),
        )
        _append_state(draft, _ALERT_TICKS, new)

    return start(output, SPREAD_ALERTS.name, lines, alert, every)


def _semi_join_by_period(
    ticks: DataFrame, period: Column, wanted: DataFrame
) -> DataFrame:
    """The `ticks` that agree with a row of `wanted` on its columns, one of which is `period`."""
    lookup = Lookup.computed(wanted.distinct(), *wanted.columns)
    ticks = ticks.withColumn("period", period)
    return lookup.join(lookup.sifted(ticks), like=ticks).drop("period")


def _deduplicate_ticks(lines: DataFrame, tables: TableSource) -> DataFrame:
    ticks = extract_valid_ticks(lines, build_market_lookup(tables.catch_up()))
    return first_per_key(ticks, TICK_KEY, "line_id")


def _filter_new_ticks(draft: Transaction, seen: Table, ticks: DataFrame) -> DataFrame:
    """The `ticks` that the table `seen` lacks. Only those in hours that it holds are looked up."""
    if not draft.has(seen):
        return ticks
    ticks, (hours,) = checkpoint_with_metrics(ticks, _HOURLY_PARTITIONING.touched())
    is_late = _HOURLY_PARTITIONING.within(_find_stored_hours(draft, seen, hours))
    late = ticks.filter(is_late)
    rivals = Lookup.of(late, *TICK_KEY).sifted(
        find_conflict_candidates(draft, seen, late)
    )
    return late.join(rivals, TICK_KEY, "left_anti").unionByName(ticks.filter(~is_late))


def _find_stored_hours(
    draft: Transaction, seen: Table, hours: Iterable[int]
) -> set[int]:
    """Those of `hours` in which the table `seen` has ticks."""
    return set(hours).intersection(draft.folder_periods(seen))


def _append_state(draft: Transaction, table: Table, rows: DataFrame) -> None:
    draft.add(table, rows)
    gather(draft, table)
