"""Test load validation, rejected-row reporting and idempotency."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrydesk.errors import RuleViolation, SchemaMismatch
from carrydesk.functions.clock import now, utc
from carrydesk.jobs.history import build_latest_prices
from carrydesk.jobs.loads import generate_markets, load_feed, load_opportunities
from carrydesk.plans.audits import find_constraint_violations
from carrydesk.plans.feeds import union_rate_deliveries
from carrydesk.plans.markets import newest_prices
from carrydesk.sources import catalog
from carrydesk.sources.catalog import (
    EXCHANGE_FEED,
    FEED_TARGETS,
    PRICE_FEED,
    RATE_FEED,
    TOKEN_FEED,
)
from carrydesk.sources.literals import create_literal_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopped_at_commit

LATER = utc("2030-01-01")


def load(store, feed, *rows):
    return load_feed(store, feed, create_literal_df(store.spark, rows, feed.schema))


def test_skipped_duplicate_does_not_block_later_rows(store):
    rows = [(1, 1, "A", "x", None), (2, 1, "A", "y", None), (3, 1, "B", "y", None)]
    inserted_df = load(store, EXCHANGE_FEED, *rows).inserted
    assert sorted(collect_tuples(inserted_df, "name", "code")) == [
        ("A", "x"),
        ("B", "y"),
    ]


def test_invalid_row_rejects_its_batch_and_is_reported_once(store):
    rows = [
        (1, 1, "A", "a", "coin"),
        (2, 1, "B", None, "nft"),
        (3, 2, "A", "other", None),
    ]
    for _ in range(2):
        load(store, TOKEN_FEED, *rows)
    assert collect_tuples(store.tokens, "symbol", "name") == [("A", "other")]
    assert sorted(collect_tuples(store.read(catalog.REJECTED_LINES))) == [
        ("tokens", 1, 2, "asset_type"),
        ("tokens", 1, 2, "name_missing"),
    ]


@pytest.mark.parametrize(
    "line_ids", [(5, 6, 9), (1, 500, 3001), (-(2**63), 0, 2**63 - 1)]
)
def test_ids_follow_line_order_without_gaps_after_rerun(store, line_ids):
    for symbols in ("CBA", "CBA", "FED"):
        load(
            store,
            TOKEN_FEED,
            *((line_id, 1, s, s, None) for line_id, s in zip(line_ids, symbols))
        )
    assert sorted(collect_tuples(store.tokens, "token_id", "symbol")) == list(
        enumerate("CBAFED", 1)
    )


@pytest.fixture
def one_pair(awkward):
    return awkward.opportunities.orderBy("arbitrage_id").limit(1).drop("arbitrage_id")


def test_omitted_calculated_at_defaults_to_load_time(awkward, awkward_store, one_pair):
    started_at = now()
    inserted_df = load_opportunities(awkward_store, one_pair.drop("calculated_at"))
    ((new_id, calculated_at),) = collect_tuples(
        inserted_df, "arbitrage_id", "calculated_at"
    )
    assert started_at <= calculated_at <= now()
    assert (new_id,) > max(collect_tuples(awkward.opportunities, "arbitrage_id"))


@pytest.mark.parametrize(
    ("spoil", "reason"),
    [
        (lambda df: df, "pair_time"),
        (lambda df: df.union(df).drop("calculated_at"), "pair_time"),
        (
            lambda df: df.withColumn("calculated_at", F.expr("timestamp(null)")),
            "at_missing",
        ),
        (
            lambda df: df.withColumn("market2_id", F.col("market1_id")),
            "different_markets",
        ),
        (
            lambda df: df.withColumn("market1_id", F.lit(2**40 + 1)),
            "market1_id_unknown",
        ),
        (
            lambda df: df.withColumn("arbitrage_id", F.lit(1)),
            "arbitrage_id is generated",
        ),
    ],
)
def test_rejects_opportunities_that_violate_constraints(
    awkward_store, one_pair, spoil, reason
):
    version = awkward_store.version
    with pytest.raises((RuleViolation, SchemaMismatch), match=reason):
        load_opportunities(awkward_store, spoil(one_pair))
    assert awkward_store.catch_up().version == version


@pytest.mark.parametrize("feed", FEED_TARGETS, ids=lambda feed: feed.name)
def test_load_is_idempotent_after_interrupted_commit(awkward, awkward_store, feed):
    table = FEED_TARGETS[feed]
    with stopped_at_commit():
        load_feed(awkward_store, feed, awkward.read(feed))
    inserted_count = load_feed(awkward_store, feed, awkward.read(feed)).inserted.count()
    assert load_feed(awkward_store, feed, awkward.read(feed)).inserted.isEmpty()
    assert (
        awkward_store.read(table).count() - awkward.read(table).count()
        == inserted_count
        > 0
    )


def test_loads_preserve_constraints_and_update_latest_prices(awkward, awkward_store):
    build_latest_prices(awkward_store)
    for feed in FEED_TARGETS:
        load_feed(awkward_store, feed, awkward.read(feed))
    assert collect_tuples(find_constraint_violations(awkward_store)) == []
    assert_same_rows(
        awkward_store.read(catalog.LATEST_PRICES), newest_prices(awkward_store.prices)
    )


def test_is_current_defaults_to_true_but_explicit_null_is_preserved(spark):
    values = (1, LATER, "X", "Y", Decimal(0), LATER, None, None)
    full_df, short_df = (
        create_literal_df(spark, [(n, *values)] * 2, RATE_FEED.schema) for n in (1, 2)
    )
    short_df = short_df.drop("effective_to", "is_current")
    union_df = union_rate_deliveries({"full": full_df, "short": short_df})
    assert sorted(
        collect_tuples(union_df, "layout", "effective_to", "is_current", "flag_missing")
    ) == [
        ("full", None, None, True),
        ("short", None, True, False),
    ]


def test_rate_feed_may_omit_effective_to_and_is_current(spark, awkward_store):
    generate_markets(awkward_store, ["NO_MARKETS"])
    row = (1, 1, LATER, "NO_MARKETS", "AAA", Decimal("0.0000005"), LATER, None, None)
    feed_df = create_literal_df(spark, [row], RATE_FEED.schema).drop(
        "effective_to", "is_current"
    )
    inserted_df = load_feed(awkward_store, RATE_FEED, feed_df).inserted
    assert collect_tuples(inserted_df, "rate_value", "is_current") == [
        (Decimal("0.000001"), True)
    ]


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.withColumn("price_id", F.lit(1)), "price_id is generated"),
        (lambda df: df.drop("delay_ms"), "delay_ms should be bigint but is missing"),
        (lambda df: df.withColumn("price", F.lit(1.5)), "but is double"),
    ],
)
def test_rejects_feed_with_schema_mismatch(awkward, store, spoil, message):
    with pytest.raises(SchemaMismatch, match=message):
        load_feed(store, PRICE_FEED, spoil(awkward.read(PRICE_FEED)))
    assert store.version == 0


@pytest.mark.parametrize("wrong", [{"interval": 6}, {"quote": "Q" * 11}])
def test_generate_markets_rejects_constraint_violations(awkward_store, wrong):
    version = awkward_store.version
    with pytest.raises(RuleViolation):
        generate_markets(awkward_store, ["NO_MARKETS"], **wrong)
    assert awkward_store.catch_up().version == version


@pytest.mark.parametrize("codes", [[], ["UNKNOWN"]])
def test_generate_markets_returns_empty_without_known_exchanges(awkward_store, codes):
    assert generate_markets(awkward_store, codes).isEmpty()
