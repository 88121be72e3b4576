"""Read-only data quality audits of the feeds and stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from carrydesk.plans import audits
from carrydesk.plans.feeds import (
    with_last_update,
    conform_lines,
    build_market_lookup,
    resolve_foreign_keys,
)
from carrydesk.plans.loading import find_conflict_candidates
from carrydesk.plans.markets import compute_coverage, market_labels
from carrydesk.plans.rate_history import find_gaps
from carrydesk.queries import defaults
from carrydesk.sources.catalog import (
    FEED_TARGETS,
    OPPORTUNITIES,
    PRICE_FEED,
    PRICES,
    RATE_FEED,
    RATES,
    STORED_TABLES,
)
from carrydesk.sources.store import open_tables
from carrydesk.sources.tables import Export


def audit_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in the five feeds that violate the target schema: null, too long or too large."""
    export = Export(spark, folder)
    return audits.union_with_table_name(
        (feed, audits.find_column_violations(export.read(feed), target))
        for feed, target in FEED_TARGETS.items()
    )


def audit_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines and stored opportunities that violate a check constraint."""
    export = Export(spark, folder)
    feed_violations = [
        (
            feed,
            audits.find_check_violations(
                conform_lines(export.read(feed), target), "line_id", target
            ),
        )
        for feed, target in FEED_TARGETS.items()
        if target.checks
    ]
    archive_violations = audits.find_check_violations(
        export.opportunities, OPPORTUNITIES.id_column, OPPORTUNITIES
    )
    return audits.union_with_table_name(
        [*feed_violations, (OPPORTUNITIES, archive_violations)]
    )


def audit_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the unique key violations that appending the feeds without validation would cause."""
    export = Export(spark, folder)
    collisions = []
    for feed, target in FEED_TARGETS.items():
        lines = (
            with_last_update(export.read(feed))
            if target is PRICES
            else export.read(feed)
        )
        existing_rows = find_conflict_candidates(export, target, lines)
        lines = resolve_foreign_keys(lines, target, export)
        keys = (key for key in target.unique_keys if key.among is None)
        collisions += [
            audits.find_key_collisions(lines, existing_rows, key) for key in keys
        ]
    return reduce(DataFrame.union, collisions)


def audit_one_current(spark: SparkSession, folder: str) -> DataFrame:
    """Find markets that would have multiple current rates if the feed were appended as is."""
    export = Export(spark, folder)
    lines = resolve_foreign_keys(export.read(RATE_FEED), RATES, export)
    return audits.find_multiple_current_rates(lines, export.rates)


def audit_missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned stored rows, and unresolved feed lines that a load would silently drop."""
    export = Export(spark, folder)
    orphans = [
        (table, audits.find_orphans(export, table, column))
        for table in STORED_TABLES
        for column in table.parents
    ]
    unresolved_lines = [
        (
            feed,
            audits.find_unresolved_lines(
                export.read(feed), export, "market_id" in target.parents
            ),
        )
        for feed, target in FEED_TARGETS.items()
        if target.parents
    ]
    return audits.union_with_table_name([*orphans, *unresolved_lines])


def misspelt_market_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find market names that mismatch only in case or padding, for the feed provider to fix."""
    export = Export(spark, folder)
    market_lookup = build_market_lookup(export)
    return audits.union_with_table_name(
        (feed, audits.find_misspelt_names(export.read(feed), market_lookup))
        for feed in (RATE_FEED, PRICE_FEED)
    )


def funding_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each market's rate history, during which a backfill cannot pair the market."""
    return find_gaps(open_tables(spark, folder).rates)


def audit_documented_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find issues loads allow: flag/end-time mismatches, version overlaps and mixed-token pairs."""
    tables = open_tables(spark, folder)
    return audits.union_with_table_name(
        [
            (RATES, audits.find_inconsistent_versions(tables.rates)),
            (
                OPPORTUNITIES,
                audits.find_mixed_token_pairs(tables.opportunities, tables.markets),
            ),
        ]
    )


def market_coverage(
    spark: SparkSession,
    folder: str,
    as_of: datetime = defaults.HISTORY_END,
    max_age: timedelta = defaults.STALE_AFTER,
) -> DataFrame:
    """Report which markets lack the data for pair scoring and which are scored on stale prices."""
    tables = open_tables(spark, folder)
    return compute_coverage(
        market_labels(tables), tables.rates, tables.prices, as_of, max_age
    )
