"""Data quality audits that check table constraints over entire feeds and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.clock import end_micros
from carrydesk.functions.rules import (
    column_violation_conditions,
    check_violation_conditions,
    row_violation_conditions,
)
from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.operators.timeline import Timeline, preceding_max
from carrydesk.plans.feeds import (
    MARKET_NAME_KEY,
    any_of,
    conform_lines,
    build_market_lookup,
    with_parent_ids,
)
from carrydesk.session import checkpoint_with_metrics
from carrydesk.sources.catalog import STORED_TABLES
from carrydesk.sources.schema import Table, UniqueKey
from carrydesk.sources.tables import TableSource


def findings(
    df: DataFrame, id_cols: Sequence[Column | str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row's `id_cols` once per matched condition, with its name in `violation`."""
    violation = F.explode(matched_condition_names(conditions)).alias("violation")
    return df.filter(any_of(conditions)).select(*id_cols, violation)


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that a row matches."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def union_with_table_name(
    table_results: Iterable[tuple[Table, DataFrame]],
) -> DataFrame:
    """Union per-table results, adding a leading `table_name` column."""
    labelled_dfs = (
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in table_results
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def find_column_violations(feed: DataFrame, target: Table) -> DataFrame:
    """Find values in `feed` that are missing, too long or too large for their column in `target`."""
    lines = conform_lines(feed, target)
    conditions = column_violation_conditions(target, feed.columns)
    if "delay_ms" in feed.columns:
        conditions["delay_ms", "missing"] = F.isnull("delay_ms")
    column_name, violation = (
        F.split_part("violation", F.lit(" "), F.lit(part)) for part in (1, 2)
    )
    return (
        findings(
            lines,
            ["line_id"],
            {" ".join(name): cond for name, cond in conditions.items()},
        )
        .distinct()
        .select(
            "line_id", column_name.alias("column_name"), violation.alias("violation")
        )
    )


def find_check_violations(df: DataFrame, id_column: str, target: Table) -> DataFrame:
    """Find conformed rows in `df` that fail a check constraint of `target`, once per row and check."""
    return findings(
        df, [F.col(id_column).alias("row_id")], check_violation_conditions(target)
    ).distinct()


def find_key_collisions(
    lines: DataFrame, stored_df: DataFrame, key: UniqueKey
) -> DataFrame:
    """Find values of `key` that would be duplicated if `lines` were appended without validation."""
    key_cols = list(key.columns)
    incoming_keys = (
        key.holders(lines)
        .groupBy(*key_cols)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )
    stored_keys = key.holders(stored_df).select(
        *key_cols, F.lit(1).cast("long").alias("stored_count")
    )
    return (
        incoming_keys.join(stored_keys, key_cols, "left")
        .fillna(0, "stored_count")
        .filter(F.col("line_count") + F.col("stored_count") > 1)
        .select(
            F.lit(key.name).alias("key_name"),
            "first_line_id",
            "line_count",
            "stored_count",
        )
    )


def find_multiple_current_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Find markets that would have more than one current rate if `lines` were appended."""
    incoming_rates = (
        lines.filter("is_current")
        .select("market_id", "effective_from", "line_id")
        .distinct()
    )
    stored_rates = rates.filter("is_current").select("market_id", "effective_from")
    return (
        incoming_rates.unionByName(stored_rates, allowMissingColumns=True)
        .groupBy("market_id")
        .agg(
            F.count_if(F.isnull("line_id")).alias("stored_count"),
            F.count("line_id").alias("line_count"),
            F.min("effective_from").alias("first_from"),
            F.max("effective_from").alias("last_from"),
        )
        .filter(F.col("stored_count") + F.col("line_count") > 1)
    )


def find_orphans(
    tables: TableSource, table: Table, fk_col: str, fk_values: DataFrame | None = None
) -> DataFrame:
    """Find stored rows of `table` whose foreign key `fk_col` has no matching parent row.

    Each distinct key is looked up once, and the table is rescanned only if one is missing. Pass
    `fk_values` to read the keys from a cheaper DataFrame that contains the same values.
    """
    parent = table.parents[fk_col]
    df = tables.read(table)
    parent_keys = tables.read(parent).select(F.col(parent.id_column).alias(fk_col))
    referenced_keys = (df if fk_values is None else fk_values).select(fk_col).distinct()
    unmatched_keys = Lookup.of(
        parent_keys, fk_col, expects=FactTableHint.ONE_PER_KEY
    ).join(referenced_keys, "left_anti")
    flagged_keys = unmatched_keys.withColumn("is_lost", F.lit(True))
    orphan_lookup = Lookup.computed(flagged_keys, fk_col, expects=FactTableHint.MANY)
    joined_df = orphan_lookup.join(
        df if orphan_lookup.row_count else df.limit(0), "left"
    )
    orphans = joined_df.filter(F.col("is_lost") | F.isnull(fk_col))
    return orphans.select(
        F.col(table.id_column).alias("row_id"), F.lit(fk_col).alias("violation")
    )


def find_unresolved_lines(
    feed: DataFrame, tables: TableSource, needs_market: bool
) -> DataFrame:
    """Find lines with an unknown exchange or token or, if `needs_market`, no matching market."""
    lines = feed.select(F.col("line_id").alias("row_id"), *MARKET_NAME_KEY)
    conditions = {
        "exchange_code": F.isnull("exchange_id"),
        "token_symbol": F.isnull("token_id"),
    }
    if needs_market:
        # One anti join eliminates most lines; only the rest need exchange and token lookups.
        lines = build_market_lookup(tables).join(lines, "left_anti")
        conditions["market"] = ~any_of(conditions)
    return findings(
        with_parent_ids(lines, tables, "left"), ["row_id"], conditions
    ).distinct()


def find_misspelt_names(lines: DataFrame, market_lookup: Lookup) -> DataFrame:
    """Find unknown names in `lines` that match exactly one market after trimming and uppercasing."""
    normalized_cols = {
        f"loose_{name}": F.upper(F.trim(name)) for name in MARKET_NAME_KEY
    }
    unambiguous_markets = (
        market_lookup.rows.withColumns(normalized_cols)
        .groupBy(*normalized_cols)
        .agg(F.min("market_id").alias("market_id"), F.count("*").alias("markets"))
        .filter(F.col("markets") == 1)
    )
    return (
        market_lookup.join(lines, "left_anti")
        .groupBy(*MARKET_NAME_KEY)
        .agg(F.count_distinct("line_id").alias("line_count"))
        .withColumns(normalized_cols)
        .join(unambiguous_markets, list(normalized_cols))
        .select(*MARKET_NAME_KEY, "market_id", "line_count")
    )


def find_duplicate_rows(df: DataFrame, table: Table, key: UniqueKey) -> DataFrame:
    """Return the lowest row id for each duplicated value of `key`."""
    duplicates = (
        key.holders(df)
        .groupBy(*key.columns)
        .agg(F.count("*").alias("count"), F.min(table.id_column).alias("row_id"))
        .filter(F.col("count") > 1)
    )
    return duplicates.select("row_id", F.lit(key.name).alias("violation"))


def find_constraint_violations(tables: TableSource) -> DataFrame:
    """Find all column, check, unique key and foreign key violations in the stored tables."""
    table_results = []
    for table in STORED_TABLES:
        df = tables.read(table)
        row_id = F.col(table.id_column).alias("row_id")
        keys = (UniqueKey("primary_key", (table.id_column,)), *table.unique_keys)
        conditions = row_violation_conditions(table, table.columns)
        fk_values, all_rows_valid = (
            _scan_foreign_keys(df, table, conditions)
            if table.parents
            else (None, False)
        )
        violation_dfs = [
            findings(df.limit(0) if all_rows_valid else df, [row_id], conditions),
            *(find_duplicate_rows(df, table, key) for key in keys),
            *(
                find_orphans(tables, table, fk_col, fk_values)
                for fk_col in table.parents
            ),
        ]
        table_results.append((table, reduce(DataFrame.unionByName, violation_dfs)))
    return union_with_table_name(table_results)


def _scan_foreign_keys(
    df: DataFrame, table: Table, conditions: Mapping[str, Column]
) -> tuple[DataFrame, bool]:
    """In one scan, return the distinct foreign keys in `df` and whether no row matches `conditions`."""
    fk_values = df.groupBy(*table.parents).agg(
        F.bool_or(any_of(conditions)).alias("has_fault")
    )
    fk_values, (invalid_count,) = checkpoint_with_metrics(
        fk_values, F.count_if("has_fault")
    )
    return fk_values, not invalid_count


def find_inconsistent_versions(rates: DataFrame) -> DataFrame:
    """Find rate versions whose `is_current` contradicts `effective_to`, or that overlap an earlier one."""
    versions = Timeline.of(rates, ["market_id"], "effective_from")
    return findings(
        versions.add(covered_until=preceding_max(end_micros("effective_to"))).rows,
        [F.col("funding_rate_id").alias("row_id")],
        {
            "flag_mismatch": F.col("is_current") != F.isnull("effective_to"),
            "overlap": F.unix_micros("effective_from") < F.col("covered_until"),
        },
    )


def find_mixed_token_pairs(opportunities: DataFrame, markets: DataFrame) -> DataFrame:
    """Find stored opportunities whose legs belong to different tokens."""
    for leg in (1, 2):
        tokens = markets.select("market_id", "token_id").toDF(
            f"market{leg}_id", f"token{leg}"
        )
        opportunities = opportunities.join(tokens, f"market{leg}_id")
    return findings(
        opportunities,
        [F.col("arbitrage_id").alias("row_id")],
        {"token_mismatch": F.col("token1") != F.col("token2")},
    )
