"""Validation and deduplication that decide which feed lines are rejected, skipped or inserted.

A load behaves as if lines were processed sequentially in `line_id` order. A line that fails
validation rejects its whole batch. A line that conflicts on a unique key with an existing or
previously inserted row is skipped, and cannot cause conflicts for later lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.functions.rules import row_violation_conditions
from carrydesk.operators.claims import allocate_greedily
from carrydesk.operators.latest import first_per_key
from carrydesk.operators.lookup import Lookup, max_broadcast_rows
from carrydesk.plans.audits import findings, matched_condition_names
from carrydesk.plans.feeds import (
    any_of,
    conform_lines,
    build_market_lookup,
    resolve_foreign_keys,
)
from carrydesk.session import checkpoint
from carrydesk.sources.catalog import RATES
from carrydesk.sources.partitions import OPEN_PERIOD, periods_since
from carrydesk.sources.schema import Table, UniqueKey
from carrydesk.sources.tables import TableSource


def validate_lines(lines: DataFrame, table: Table, tables: TableSource) -> DataFrame:
    """Convert conformed lines to rows of `table`, listing any failed rules in `violations`.

    Lines that reference an unknown parent are dropped first, so they cannot reject their batch.
    """
    violation_conditions = row_violation_conditions(table, lines.columns)
    violations = F.when(
        any_of(violation_conditions), matched_condition_names(violation_conditions)
    ).alias("violations")
    resolved = resolve_foreign_keys(lines, table, tables)
    return resolved.select("batch_id", "line_id", *table.columns[1:], violations)


def find_conflict_candidates(
    tables: TableSource, table: Table, lines: DataFrame
) -> DataFrame:
    """Return a superset of the existing rows of `table` that could conflict with `lines`.

    An anti-join shuffles its entire right side, so the history is pruned first. Partitions with no
    incoming lines are skipped, and those with only a few late lines are filtered to matching
    timestamps. For rates, partitions of versions that ended before the earliest line are skipped.
    """
    partitioning = table.partitioning
    if partitioning is None:
        return tables.read(table)
    if table is RATES:
        first_day_expr = F.coalesce(
            F.min(partitioning.at("effective_from")), F.lit(OPEN_PERIOD)
        )
        (first_day,) = lines.dropna(subset="effective_from").agg(first_day_expr).first()
        return tables.read(table, periods_since(first_day))
    period_counts = (
        lines.dropna(subset=partitioning.time)
        .groupBy(partitioning.of_row())
        .count()
        .collect()
    )
    sparse_periods = set()
    dense_periods = set()
    broadcast_budget = max_broadcast_rows(tables.spark)
    for period, line_count in sorted(period_counts, key=lambda row: row["count"]):
        broadcast_budget -= line_count
        (sparse_periods if broadcast_budget >= 0 else dense_periods).add(period)
    timestamps = F.broadcast(
        table.within(lines, sparse_periods).select(partitioning.time)
    )
    sparse_matches = tables.read(table, sparse_periods).join(
        timestamps, partitioning.time, "left_semi"
    )
    return tables.read(table, dense_periods).unionByName(sparse_matches)


def find_delivery_violations(
    df: DataFrame, table: Table, tables: TableSource
) -> DataFrame:
    """Report which keys in `df` cannot be appended, and why. `table` must have one unique key."""
    (key,) = table.unique_keys
    key_columns = list(key.columns)
    row_conditions = row_violation_conditions(table, df.columns)
    violation_flags = (
        F.bool_or(condition).alias(name) for name, condition in row_conditions.items()
    )
    key_stats = df.groupBy(*key_columns).agg(
        F.count("*").alias("copies"), *violation_flags
    )
    existing_keys = find_conflict_candidates(tables, table, df).select(
        *key_columns, F.lit(True).alias("is_stored")
    )
    key_stats = key_stats.join(existing_keys, key_columns, "left")
    violation_conditions = {name: F.col(name) for name in row_conditions}
    violation_conditions[key.name] = (F.col("copies") > 1) | F.col("is_stored")
    for column, parent in table.parents.items():
        parent_ids = (
            tables.read(parent)
            .select(parent.id_column, F.lit(True))
            .toDF(column, f"_{column}")
        )
        key_stats = Lookup.of(parent_ids, column).join(key_stats, "left", like=df)
        violation_conditions[f"{column}_unknown"] = F.isnull(f"_{column}")
    return findings(key_stats, key_columns, violation_conditions)


def exclude_existing_rows(
    df: DataFrame, existing: DataFrame, *keys: UniqueKey
) -> DataFrame:
    """Drop rows of `df` that conflict with an `existing` row on any of `keys`."""
    for key in keys:
        df = df.join(key.holders(existing), list(key.columns), "left_anti")
    return df


def select_lines_to_insert(
    lines: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Deduplicate valid `lines` against each other and `existing` on the table's unique keys."""
    keys = table.unique_keys
    if keys[-1].among:
        return _deduplicate_with_partial_key(lines, existing, *keys)
    # Among lines that match on every key, only the first is eligible. This also drops redeliveries.
    key_columns = list(dict.fromkeys(name for key in keys for name in key.columns))
    lines = exclude_existing_rows(
        first_per_key(lines, key_columns, "line_id"), existing, *keys
    )
    if len(keys) == 1:
        return lines
    shared_columns = [
        name for name in key_columns if all(name in key.columns for key in keys)
    ]
    conflict_group = F.xxhash64(F.lit(table.name), *shared_columns)
    return allocate_greedily(
        lines, conflict_group, [_claim(key) for key in keys], [F.col("line_id")]
    )


def _claim(key: UniqueKey) -> Column:
    return F.concat(F.lit(key.name), F.to_json(F.struct(*key.columns)))


def _deduplicate_with_partial_key(
    lines: DataFrame, existing: DataFrame, key: UniqueKey, partial_key: UniqueKey
) -> DataFrame:
    """Deduplicate on `key` and on a coarser `partial_key` that applies only to flagged rows.

    No iteration is needed. Until a flagged line is inserted, every unflagged line that is first
    for its `key` is inserted. The inserted flagged line is therefore the earliest one that is
    first for its own `key`, and it is the only line that can block an unflagged one.
    """
    is_flagged = F.col(partial_key.among)
    deduplicated = first_per_key(lines, [*key.columns, partial_key.among], "line_id")
    # Each value of `key` now has at most two lines: one flagged and one unflagged.
    is_first = F.col("line_id") == F.min("line_id").over(
        Window.partitionBy(*key.columns)
    )
    lines = checkpoint(
        exclude_existing_rows(deduplicated.withColumn("leads", is_first), existing, key)
    )
    earliest_flagged = first_per_key(
        lines.filter(is_flagged & F.col("leads")), partial_key.columns, "line_id"
    )
    flagged = exclude_existing_rows(earliest_flagged, existing, partial_key)
    unflagged = lines.filter(~is_flagged).join(flagged, list(key.columns), "left_anti")
    return unflagged.unionByName(flagged).drop("leads")


def listing_candidates(
    exchanges: DataFrame,
    tokens: DataFrame,
    codes: Sequence[str],
    quote_currency: str,
    funding_interval: int,
) -> DataFrame:
    """Generate a candidate market for every token on each exchange in `codes`."""
    exploded_codes = F.explode(F.lit(sorted(set(codes))).cast("array<string>"))
    selected_exchanges = F.broadcast(exchanges.filter(F.col("code").isin(list(codes))))
    return (
        tokens.select("token_id", "symbol", exploded_codes.alias("code"))
        .join(selected_exchanges, "code")
        .select(
            "exchange_id",
            "token_id",
            F.concat("symbol", F.lit(quote_currency)).alias("symbol"),
            F.lit(funding_interval).alias("funding_interval"),
        )
    )


def build_load_summary(feed: DataFrame, table: Table, tables: TableSource) -> DataFrame:
    """Count line outcomes per batch for a dry-run load of a rate or price `feed` into `table`."""
    conformed = conform_lines(feed, table)
    key_columns = {
        name for key in table.unique_keys for name in (*key.columns, key.among) if name
    }
    lines = checkpoint(
        build_market_lookup(tables)
        .join(conformed, "left")
        .withColumn(
            "is_faulty", any_of(row_violation_conditions(table, conformed.columns))
        )
        .groupBy("line_id", "batch_id", "is_faulty", *sorted(key_columns))
        .agg(F.count("*").alias("copies"))
    )
    is_matched = F.isnotnull("market_id")
    is_invalid = F.col("is_faulty")
    batch_counts = lines.groupBy("batch_id").agg(
        F.sum("copies").alias("delivered_count"),
        F.count("*").alias("line_count"),
        F.count_if(~is_matched).alias("unmatched_count"),
        F.count_if(is_matched & is_invalid).alias("invalid_count"),
        F.count_if(is_matched & ~is_invalid).alias("valid_count"),
    )
    rejected_batches = (
        lines.filter(is_matched & is_invalid).select("batch_id").distinct()
    )
    candidates = Lookup.of(rejected_batches, "batch_id").join(
        lines.filter(is_matched), "left_anti"
    )
    inserted = select_lines_to_insert(
        candidates, find_conflict_candidates(tables, table, lines), table
    )

    is_rejected = F.col("invalid_count") > 0
    rejected_count = F.when(is_rejected, F.col("valid_count")).otherwise(0)
    inserted_count = F.zeroifnull("count")
    return batch_counts.join(
        inserted.groupBy("batch_id").count(), "batch_id", "left"
    ).select(
        "batch_id",
        "delivered_count",
        "line_count",
        "unmatched_count",
        "invalid_count",
        rejected_count.alias("refused_count"),
        inserted_count.alias("inserted_count"),
        (F.col("valid_count") - rejected_count - inserted_count).alias("skipped_count"),
        is_rejected.alias("is_refused"),
    )
