"""Tests for store commits, upserts and reads."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from carrydesk.errors import ConcurrentCommit, SchemaMismatch
from carrydesk.functions.clock import DAY, EPOCH, MIN_TIMESTAMP, MAX_TIMESTAMP, utc
from carrydesk.jobs.changes import gather, build_key_lookup, upsert
from carrydesk.jobs.lifecycle import compact
from carrydesk.session import new_temp_path, get_shared_folder
from carrydesk.sources.catalog import PRICES, TEXT, LONG
from carrydesk.sources.literals import create_literal_df
from carrydesk.sources.schema import Field, Table
from carrydesk.sources.store import Store
from carrydesk.sources.tables import CsvExport
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopped_at_commit

NOTES = Table("notes", (Field("key", LONG), Field("text", TEXT)), row_key=("key",))


def notes(store, **text_by_key):
    rows = [(int(key.removeprefix("k")), text) for key, text in text_by_key.items()]
    return create_literal_df(store.spark, rows, NOTES.schema)


def upsert_notes(txn, updates_df, replaced_df=None):
    upsert(
        txn,
        NOTES,
        updates_df,
        build_key_lookup(NOTES, replaced_df or updates_df, 4),
        None,
    )


def read_committed_notes(store):
    return sorted(collect_tuples(Store(store.spark, store.location).read(NOTES)))


def test_changes_are_visible_only_inside_transaction_until_commit(store):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store, k1="a"))
        txn.marks["position"] = 7
        assert collect_tuples(txn.read(NOTES)) == [(1, "a")]
        assert read_committed_notes(store) == []
    assert read_committed_notes(store) == [(1, "a")]
    assert store.marks == {"position": 7}


def test_interrupted_transaction_leaves_only_an_unreferenced_folder(store):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store, k1="a"))
    with stopped_at_commit(), store.transaction() as txn:
        txn.replace(NOTES, notes(store, k2="b"))
    assert read_committed_notes(store) == [(1, "a")]
    assert len(store.unused_folders()) == 1


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(ConcurrentCommit), store.transaction() as slow_txn:
        slow_txn.append(NOTES, notes(store, k1="slow"))
        with Store(store.spark, store.location).transaction() as quick_txn:
            quick_txn.append(NOTES, notes(store, k1="quick"))
    assert read_committed_notes(store) == [(1, "quick")]


def test_last_write_wins_per_key(store):
    with store.transaction() as txn:
        upsert_notes(txn, notes(store, k1="a", k2="b", k3="c", k4="d"))
        upsert_notes(
            txn, notes(store, k1="x", k5="new"), notes(store, k1="", k2="", k3="")
        )
        txn.append(NOTES, notes(store, k2="back"))
        upsert_notes(txn, notes(store, k1=None))
    expected = [(1, None), (2, "back"), (4, "d"), (5, "new")]
    assert read_committed_notes(store) == expected

    compact(store, NOTES)
    assert read_committed_notes(store) == expected
    assert len(store.listings[NOTES.name].folders) == 1


def test_store_opens_at_latest_commit(store):
    for commit_number in range(1, 20):
        with store.transaction() as txn:
            txn.marks["number"] = commit_number
        assert Store(store.spark, store.location).marks == {"number": commit_number}


def test_vacuum_deletes_only_unreferenced_folders_written_by_current_run(store):
    with Store(store.spark, store.location).transaction() as earlier_txn:
        earlier_txn.append(NOTES, notes(store, k1="earlier"))
    for text in ("old", "previous", "newest"):
        with store.transaction() as txn:
            txn.replace(NOTES, notes(store, k1=text))

    def read_texts_on_disk():
        return {text for _, text in collect_tuples(store.read_every_file(NOTES))}

    store.free_space(keep_commits=1)
    assert read_texts_on_disk() == {"earlier", "previous", "newest"}
    with stopped_at_commit(), store.transaction() as txn:
        txn.append(NOTES, notes(store, k2="stopped"))
    with stopped_at_commit(committed=True), store.transaction() as txn:
        txn.append(NOTES, notes(store, k3="committed"))
    store.free_space()
    assert read_texts_on_disk() == {"earlier", "newest", "committed"}
    assert len(store.unused_folders()) == 1


def test_read_rejects_mismatched_schema(store):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store, k1="a"))
    with pytest.raises(SchemaMismatch):
        store.read(Table(NOTES.name, NOTES.fields[:1]))


def test_replace_and_drop_do_not_delete_files(store):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store, k1="a"))
    original_df = store.read(NOTES)
    original_paths = set(Path(store.location).rglob("*"))
    with store.transaction() as txn:
        txn.replace(NOTES, notes(store, k2="b"))
        txn.drop_all()
    assert original_paths <= set(Path(store.location).rglob("*"))
    assert collect_tuples(original_df) == [(1, "a")]


def test_boundary_values_round_trip_and_match_partition_filters(store):
    rows = [
        (-(2**63), 1, Decimal("0.00000001"), MIN_TIMESTAMP),
        (0, 1, Decimal("1.5"), utc("1969-12-31 23:59:59.999999")),
        (1, 1, Decimal("1.5"), utc("2024-01-31 23:59:59.999999")),
        (2**63 - 1, 1, Decimal("999999999999.99999999"), MAX_TIMESTAMP),
    ]
    with store.transaction() as txn:
        txn.append(PRICES, create_literal_df(store.spark, rows, PRICES.schema))
    for row, expected in zip(
        rows, [rows[:2], rows[:2], rows[2:3], rows[3:]], strict=True
    ):
        partitions = PRICES.partitioning.between(row[-1], row[-1])
        assert sorted(collect_tuples(store.read(PRICES, partitions))) == expected
        assert (
            sorted(collect_tuples(PRICES.within(store.prices, partitions))) == expected
        )


def test_compaction_rewrites_only_fragmented_partitions(store):
    def make_ticks(market_id, price, *days):
        rows = [
            (10 * market_id + day, market_id, Decimal(price), EPOCH + day * DAY)
            for day in days
        ]
        return create_literal_df(store.spark, rows, PRICES.schema)

    with store.transaction() as txn:
        txn.append(PRICES, make_ticks(1, 5, 0, 1, 2))
        txn.append(PRICES, make_ticks(2, 6, 1))
    original_df, (unfragmented_folder, *_) = (
        store.prices,
        store.listings[PRICES.name].folders,
    )

    compact(store, PRICES)
    assert_same_rows(store.prices, original_df)
    assert unfragmented_folder in store.listings[PRICES.name].folders
    assert sorted(store.folder_periods(PRICES)) == [0, 1, 2]
    assert len(store.unused_folders()) == 2


def test_compacting_appends_does_not_copy_exported_history(awkward, awkward_store):
    with awkward_store.transaction() as txn:
        for market_id in (1, 2):
            tick = (-market_id, market_id, Decimal(1), EPOCH)
            txn.add(PRICES, create_literal_df(txn.spark, [tick], PRICES.schema))
        gather(txn, PRICES, limit=1)
    assert awkward_store.folder_periods(PRICES) == [0]
    assert awkward_store.prices.count() == awkward.prices.count() + 2


def test_store_cannot_be_initialized_from_csv_export(spark, store, tmp_path):
    with pytest.raises(TypeError, match="import them"):
        Store.starting_as(CsvExport(spark, str(tmp_path)), store.location)


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "store").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
