"""Tests for the reset, import, delisting, publishing and history maintenance jobs.

Covers idempotency, recovery after interruption and rejection of invalid input.
"""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carrydesk.errors import RuleViolation, SchemaMismatch
from carrydesk.functions.clock import DAY, HOUR, day_number, utc
from carrydesk.jobs import history, lifecycle
from carrydesk.jobs.loads import load_feed
from carrydesk.jobs.publish import publish_reports
from carrydesk.plans.audits import find_constraint_violations
from carrydesk.plans.inventory import control_totals
from carrydesk.plans.markets import current_prices, newest_prices
from carrydesk.plans.rate_history import compact_versions
from carrydesk.queries import defaults, reports_sql, upkeep_sql
from carrydesk.queries.upkeep import reset_store
from carrydesk.sources import catalog
from carrydesk.sources.catalog import (
    DELISTINGS,
    PRICE_FEED,
    RATE_FEED,
    RATES,
    STORED_TABLES,
)
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.store import Store
from carrydesk.sources.tables import CsvExport, Export
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.files import opened_folders, parquet_sizes
from tests.support.settings import LARGE_DATA_SETTINGS
from tests.support.stops import stopped_at_commit, stopped_at_move
from tests.support.tables import write_folder
from tests.support.work import work_done

NOON = utc("2024-01-28 12:00")
ONE = Decimal(1)

# Synthetic data that violates each type of declared constraint once.
INVALID_TABLES = {
    catalog.EXCHANGES: [(1, "A", "a", None), (2, "A", "elevenchars", None)],
    catalog.TOKENS: [(1, "T", None, "nft"), (1, "U", "u", None)],
    catalog.MARKETS: [(1, 1, 1, "TUSDT", 8), (2, 9, 1, "TUSDT", 6)],
    RATES: [
        (1, 1, ONE, NOON, NOON, True),
        (2, 1, Decimal("1.000001"), NOON + HOUR, None, True),
    ],
    catalog.PRICES: [(1, 1, Decimal(0), NOON), (2, 7, ONE, NOON)],
    catalog.OPPORTUNITIES: [(1, 1, 1, NOON, *[ONE] * 7)],
}


def test_reset_creates_empty_tables_with_descriptions_from_any_state(
    store, awkward_store
):
    for target_store in (store, store, awkward_store):
        lifecycle.reset(target_store)
        assert list(target_store.listings) == [table.name for table in STORED_TABLES]
        assert all(listing.description for listing in target_store.listings.values())
        assert set(collect_tuples(control_totals(target_store), "row_count")) == {(0,)}


def test_import_is_idempotent_after_interruption(awkward, store):
    with stopped_at_commit(committed=True):
        lifecycle.import_tables(store, awkward)
    assert lifecycle.import_tables(store, awkward, strict=True).isEmpty()
    for table in STORED_TABLES:
        assert not store.listings[table.name].exports
        assert_same_rows(store.read(table), awkward.read(table))


def test_import_reports_all_violations_and_fails_in_strict_mode(spark, store, tmp_path):
    export = Export(spark, write_folder(tmp_path / "broken", INVALID_TABLES))
    with pytest.raises(RuleViolation):
        lifecycle.import_tables(store, export, strict=True)
    assert store.catch_up().version == 0

    assert set(collect_tuples(lifecycle.import_tables(store, export))) == {
        ("exchanges", 1, "exchange_name"),
        ("exchanges", 2, "code_too_long"),
        ("tokens", 1, "primary_key"),
        ("tokens", 1, "name_missing"),
        ("tokens", 1, "asset_type"),
        ("markets", 2, "exchange_id"),
        ("markets", 2, "funding_interval"),
        ("funding_rates", 1, "period"),
        ("funding_rates", 1, "one_current"),
        ("funding_rates", 2, "rate_range"),
        ("market_prices", 1, "positive_price"),
        ("market_prices", 2, "market_id"),
        ("arbitrage_opportunities", 1, "different_markets"),
    }


@pytest.mark.usefixtures("as_if_huge")
def test_valid_prices_are_checked_in_three_scans(spark, tmp_path):
    rows_by_table = {
        catalog.EXCHANGES: [(1, "A", "a", None)],
        catalog.TOKENS: [(1, "T", "t", None)],
        catalog.MARKETS: [(1, 1, 1, "TUSDT", 8)],
        catalog.PRICES: [(i, 1, ONE, NOON + i * HOUR) for i in range(5000)],
    }
    with work_done(spark) as metrics:
        assert not collect_tuples(
            find_constraint_violations(
                Export(spark, write_folder(tmp_path, rows_by_table))
            )
        )
    assert metrics["read_rows"] < 3.5 * 5000


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_violations_are_reported_for_null_keys_and_duplicate_rows(
    spark, configure, tmp_path, settings
):
    configure(settings)
    # Synthetic data: a duplicated orphan row with an invalid price, an orphan row with a null ID,
    # and rows with a null market_id.
    rows_by_table = {
        catalog.TOKENS: [(1, "T", "t", None)],
        catalog.MARKETS: [(1, None, 1, "TUSDT", 8), (None, None, 1, "TUSDC", 8)],
        RATES: [(1, None, ONE, NOON, None, True), (2, 1, ONE, NOON, None, True)],
        catalog.PRICES: [
            *[(1, 7, -ONE, NOON)] * 2,
            (None, 8, ONE, NOON),
            (2, 1, ONE, NOON),
        ],
    }
    violations_df = find_constraint_violations(
        Export(spark, write_folder(tmp_path, rows_by_table))
    )
    assert Counter(collect_tuples(violations_df)) == {
        ("markets", 1, "exchange_id"): 1,
        ("markets", 1, "exchange_id_missing"): 1,
        ("markets", None, "exchange_id"): 1,
        ("markets", None, "exchange_id_missing"): 1,
        ("markets", None, "market_id_missing"): 1,
        ("funding_rates", 1, "market_id"): 1,
        ("funding_rates", 1, "market_id_missing"): 1,
        ("market_prices", 1, "market_id"): 2,
        ("market_prices", 1, "positive_price"): 2,
        ("market_prices", 1, "primary_key"): 1,
        ("market_prices", 1, "price_time"): 1,
        ("market_prices", None, "market_id"): 1,
        ("market_prices", None, "price_id_missing"): 1,
    }


def as_csv_field(value):
    """Format a value as in a database CSV dump: quoted strings, `t`/`f` booleans, empty nulls."""
    if isinstance(value, str):
        return '"{}"'.format(value.replace('"', '""'))
    if isinstance(value, bool):
        return "t" if value else "f"
    return "" if value is None else str(value).replace("+00:00", "+00")


def test_csv_dump_import_is_lossless(spark, store, tmp_path):
    rows_by_table = generate_edge_case_tables(0)
    rows_by_table[catalog.TOKENS].append((0, "two\nlines", "back\\slash\\", None))
    for table in STORED_TABLES:
        lines = [
            table.columns,
            *(map(as_csv_field, row) for row in rows_by_table[table]),
        ]
        (tmp_path / f"{table.name}.csv").write_text(
            "\n".join(map(",".join, lines)), "utf-8"
        )
    lifecycle.import_tables(store, CsvExport(spark, str(tmp_path)), strict=True)
    for table in STORED_TABLES:
        assert sorted(collect_tuples(store.read(table))) == sorted(rows_by_table[table])


def test_import_rejects_missing_columns_and_type_mismatches(spark, store, tmp_path):
    export = Export(spark, write_folder(tmp_path / "mistyped", {}))
    pq.write_table(
        pa.table({"token_id": ["1"], "symbol": ["T"]}), export.path(catalog.TOKENS)
    )
    with pytest.raises(
        SchemaMismatch, match="token_id should be bigint.*name .* missing"
    ):
        lifecycle.import_tables(store, export)


def test_delisting_leaves_no_orphans_and_is_idempotent(awkward, awkward_store):
    history.build_latest_prices(awkward_store)
    delistings_df = awkward.read(DELISTINGS)
    with stopped_at_commit():
        lifecycle.delist(awkward_store, delistings_df)
    deleted_rows = collect_tuples(lifecycle.delist(awkward_store, delistings_df))

    for table in STORED_TABLES:
        deleted_ids = [
            row_id for table_name, row_id in deleted_rows if table_name == table.name
        ]
        expected_df = awkward.read(table).filter(
            ~F.col(table.id_column).isin(deleted_ids)
        )
        assert_same_rows(awkward_store.read(table), expected_df)
    assert find_constraint_violations(awkward_store).isEmpty()
    assert_same_rows(
        awkward_store.read(catalog.LATEST_PRICES), newest_prices(awkward_store.prices)
    )
    assert lifecycle.delist(awkward_store, delistings_df).isEmpty()


def test_delisted_id_is_not_reused(spark, tmp_path):
    rows_by_table = {
        catalog.TOKENS: [(40, "OLD", "Old", None)],
        DELISTINGS: [(1, "token", None, "OLD")],
    }
    export = Export(spark, write_folder(tmp_path / "export", rows_by_table))
    store = Store.starting_as(export, str(tmp_path / "store"))
    lifecycle.delist(store, export.read(DELISTINGS))
    feed = catalog.TOKEN_FEED
    load_feed(
        store, feed, create_literal_df(spark, [(1, 1, "NEW", "New", None)], feed.schema)
    )
    assert collect_tuples(store.tokens, "token_id", "symbol") == [(41, "NEW")]


def make_out_of_order_batches(feed_df):
    median_id = feed_df.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    return (
        feed_df.filter(F.col("line_id") > median_id),
        feed_df.filter(F.col("line_id") <= median_id),
        feed_df,
    )


def test_merging_rate_batches_out_of_order_gives_same_history(awkward, awkward_store):
    for batch_df in make_out_of_order_batches(awkward.read(RATE_FEED)):
        history.merge_rate_feed(awkward_store, batch_df)
    expected = run_sql(awkward.location, upkeep_sql.MERGE_RATE_HISTORY)
    merged_df = awkward_store.read_traced(RATES)
    assert_same_rows(
        merged_df.drop(RATES.id_column), expected.drop_columns(RATES.id_column)
    )
    assert merged_df.select(RATES.id_column).distinct().count() == expected.num_rows


def test_merging_price_batches_out_of_order_gives_same_latest_prices(
    awkward, awkward_store
):
    for batch_df in make_out_of_order_batches(awkward.read(PRICE_FEED)):
        history.merge_price_feed(awkward_store, batch_df)
    expected = run_sql(awkward.location, upkeep_sql.UPSERT_LATEST_PRICES).drop_columns(
        "outcome"
    )
    assert_same_rows(awkward_store.read(catalog.LATEST_PRICES), expected)
    assert_same_rows(current_prices(awkward_store), newest_prices(awkward.prices))


def test_rate_compaction_is_idempotent(awkward_store):
    compacted_df = history.compact_rates(awkward_store)
    assert compacted_df.count() < awkward_store.rates.count()
    assert_same_rows(
        compact_versions(compacted_df).drop("version_count"),
        compacted_df.drop("version_count"),
    )


def test_downsampling_is_atomic_and_idempotent_and_keeps_latest_prices(
    awkward, awkward_store
):
    cutoff = utc("2024-03-01 00:20")
    with stopped_at_commit():
        history.downsample_prices(awkward_store, cutoff)
    assert_same_rows(awkward_store.catch_up().prices, awkward.prices)

    history.downsample_prices(awkward_store, cutoff)
    downsampled_df = awkward_store.prices
    history.downsample_prices(awkward_store, cutoff)
    assert_same_rows(awkward_store.prices, downsampled_df)
    assert_same_rows(newest_prices(downsampled_df), newest_prices(awkward.prices))


def test_downsampling_does_not_rewrite_recent_partitions(awkward, awkward_store):
    lifecycle.compact(awkward_store, catalog.PRICES)
    recent_partitions = [day_number(defaults.DOWNSAMPLE_CUTOFF)]
    original_files = awkward_store.read(catalog.PRICES, recent_partitions).inputFiles()
    history.downsample_prices(awkward_store, defaults.DOWNSAMPLE_CUTOFF)
    assert set(
        awkward_store.read(catalog.PRICES, recent_partitions).inputFiles()
    ) == set(original_files)
    assert_same_rows(
        awkward_store.prices, run_sql(awkward.location, upkeep_sql.THIN_PRICE_HISTORY)
    )


REPORT_ORDERS = {
    "market_catalog": lambda row: (row["token"], row["exchange"]),
    "current_funding_rates": lambda row: (row["token"], -row["rate_value"]),
    "latest_prices": lambda row: (row["token"], row["exchange"]),
    "funding_spread_pairs": lambda row: -row["funding_spread"],
    "price_spread_pairs": lambda row: -abs(
        Fraction(row["price2"]) / Fraction(row["price1"]) - 1
    ),
    "ranked_opportunities": lambda row: -row["expected_profit_pct"],
}


def test_publish_overwrites_reports_with_sorted_output_after_interruption(
    spark, small_folder, awkward, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_path = str(tmp_path / "reports")
    publish_reports(Export(spark, small_folder), output_path)
    with stopped_at_move(4):
        publish_reports(awkward, output_path)
    publish_reports(awkward, output_path)

    for name, sort_key in REPORT_ORDERS.items():
        files = sorted(Path(output_path, name).rglob("*.parquet"))
        rows = [
            row for file in files for row in collect_dicts(pq.ParquetFile(file).read())
        ]
        assert len(files) > 1
        assert rows == sorted(rows, key=sort_key)
        expected = run_sql(awkward.location, getattr(reports_sql, name.upper()))
        assert_same_rows(spark.read.parquet(f"{output_path}/{name}"), expected)


def test_maintenance_reclaims_space_without_modifying_input(awkward, store):
    input_sizes = parquet_sizes(awkward.location)
    lifecycle.copy_tables(store, awkward)
    store_sizes = [sum(parquet_sizes(store.location).values())]
    for step in (
        lambda: history.downsample_prices(store, defaults.DOWNSAMPLE_CUTOFF),
        lambda: lifecycle.delist(store, awkward.read(DELISTINGS)),
        lambda: lifecycle.reset(store),
    ):
        step()
        store.free_space()
        store_sizes.append(sum(parquet_sizes(store.location).values()))
        assert store_sizes[-1] < store_sizes[-2] and store.unused_folders() == []
    assert store_sizes[-1] == 0 and parquet_sizes(awkward.location) == input_sizes


def test_reset_fails_on_missing_input_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reset_store(spark, str(tmp_path / "nowhere"))


def test_rate_merge_prunes_unaffected_partitions(spark, store):
    def merge_rates(*days):
        rows = [(1, ONE, NOON + day * DAY, round(10 * day)) for day in days]
        schema = "market_id long, rate_value decimal(9,6), effective_from timestamp, line_id long"
        with store.transaction() as txn:
            history.merge_observations(txn, create_literal_df(spark, rows, schema))

    merge_rates(*range(10))
    original_folders = set(store.listings[RATES.name].folders)
    with opened_folders() as opened:
        merge_rates(7.2)

    def get_day_offsets(folders):
        return {int(folder.rpartition("=")[2]) - day_number(NOON) for folder in folders}

    assert (
        min(get_day_offsets(name for name in opened if name.startswith(RATES.name)))
        == 7
    )
    assert get_day_offsets(
        original_folders - set(store.listings[RATES.name].folders)
    ) == {8}
    intervals = sorted(collect_tuples(store.rates, "effective_from", "effective_to"))
    assert len(intervals) == 11 and all(
        a[1] == b[0] for a, b in zip(intervals, intervals[1:])
    )
