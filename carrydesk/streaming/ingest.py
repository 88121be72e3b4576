"""Streaming ingestion into the stored tables.

These queries use no watermark, because late data belongs in the history however late it arrives.
Their state is kept in the store, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrydesk.functions.clock import EPOCH, MICROSECOND, timestamp_literal, now, utc
from carrydesk.jobs.changes import gather
from carrydesk.jobs.history import merge_observations
from carrydesk.jobs.loads import append_records
from carrydesk.jobs.refresh import append_snapshot, ingest_feeds
from carrydesk.plans.feeds import (
    validate_price_lines,
    build_market_lookup,
    extract_rate_observations,
)
from carrydesk.plans.loading import select_lines_to_insert, find_conflict_candidates
from carrydesk.session import checkpoint, checkpoint_with_metrics, run_concurrently
from carrydesk.sources.catalog import OPPORTUNITIES, PRICE_FEED, PRICES, TEXT
from carrydesk.sources.partitions import Partitioning
from carrydesk.sources.schema import Field, Table
from carrydesk.sources.store import Transaction, Store
from carrydesk.streaming.triggers import start

QUARANTINED_PRICE_LINES = Table(
    "unusable_price_lines",
    description="Streamed price lines that gave no tick, and why.",
    fields=(*PRICE_FEED.fields, Field("reason", TEXT)),
    partitioning=Partitioning("loaded_at"),
)

_LAST_SNAPSHOT_KEY = "stream/refresh/snapshot"


def ingest_prices(
    lines: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append deduplicated ticks to the price history and quarantine invalid lines.

    Stored ticks are immutable, so for duplicate ticks the line from the earlier micro-batch wins.
    """
    return start(store, "price_ingest", lines, _append_ticks, every)


def _append_ticks(draft: Transaction, lines: DataFrame) -> None:
    is_invalid = F.isnotnull("reason")
    validated_df, (quarantine_days,) = checkpoint_with_metrics(
        validate_price_lines(lines, build_market_lookup(draft)),
        QUARANTINED_PRICE_LINES.partitioning.touched(is_invalid),
    )

    def append_new_ticks() -> None:
        ticks_df = validated_df.filter(~is_invalid).select(
            "line_id", *PRICES.columns[1:]
        )
        existing_df = find_conflict_candidates(draft, PRICES, ticks_df)
        append_records(
            draft, PRICES, select_lines_to_insert(ticks_df, existing_df, PRICES)
        )
        gather(draft, PRICES)

    def quarantine_invalid_lines() -> None:
        invalid_df = (
            validated_df.filter(is_invalid)
            .select(*QUARANTINED_PRICE_LINES.columns)
            .distinct()
        )
        quarantined_df = draft.read(QUARANTINED_PRICE_LINES, quarantine_days)
        draft.add(
            QUARANTINED_PRICE_LINES,
            invalid_df.join(quarantined_df, "line_id", "left_anti"),
        )
        gather(draft, QUARANTINED_PRICE_LINES)

    run_concurrently(draft.spark, [append_new_ticks, quarantine_invalid_lines])


def ingest_rates(
    lines: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Merge streamed rate observations into the history. Late ones split existing versions."""

    def merge_batch(draft: Transaction, batch_df: DataFrame) -> None:
        merge_observations(
            draft, extract_rate_observations(batch_df, build_market_lookup(draft))
        )

    return start(store, "rate_history", lines, merge_batch, every)


def refresh_continuously(
    rate_lines: DataFrame,
    price_lines: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest new rates and prices and append one full snapshot per micro-batch.

    The snapshot timestamp is the batch's latest `loaded_at`, advanced if necessary to keep
    snapshot timestamps strictly increasing.
    """
    combined_df = rate_lines.withColumn("is_rate", F.lit(True)).unionByName(
        price_lines.withColumn("is_rate", F.lit(False)), allowMissingColumns=True
    )
    return start(store, "refresh", combined_df, _ingest_and_snapshot, every)


def _ingest_and_snapshot(draft: Transaction, lines: DataFrame) -> None:
    lines = checkpoint(lines)
    prices = ingest_feeds(draft, lines.filter("is_rate"), lines.filter("not is_rate"))
    snapshot_time = _snapshot_time(draft, lines)
    append_snapshot(draft, snapshot_time, prices)
    draft.marks[_LAST_SNAPSHOT_KEY] = snapshot_time.isoformat()


def _snapshot_time(draft: Transaction, lines: DataFrame) -> datetime:
    if _LAST_SNAPSHOT_KEY in draft.marks:
        last_run = utc(draft.marks[_LAST_SNAPSHOT_KEY])
    else:
        last_run = _max_timestamp(draft.opportunities, "calculated_at")
    candidates = (
        last_run and last_run + MICROSECOND,
        _max_timestamp(lines, "loaded_at"),
    )
    return max(filter(None, candidates), default=now())


def _max_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    max_micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return None if max_micros is None else EPOCH + max_micros * MICROSECOND


def read_latest_snapshot(store: Store) -> DataFrame:
    """Return the pairs from the latest `refresh_continuously` micro-batch, which may be empty."""
    store.catch_up()
    if _LAST_SNAPSHOT_KEY not in store.marks:
        return store.read(OPPORTUNITIES, periods=[])
    snapshot_time = utc(store.marks[_LAST_SNAPSHOT_KEY])
    partition_df = store.read(
        OPPORTUNITIES, OPPORTUNITIES.partitioning.between(snapshot_time, snapshot_time)
    )
    return partition_df.filter(
        F.col("calculated_at") == timestamp_literal(snapshot_time)
    )
