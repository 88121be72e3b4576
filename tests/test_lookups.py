"""Test that non-broadcast lookup joins avoid sorting and, where possible, shuffling the facts."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrydesk.operators.lookup import FactTableHint, Lookup
from carrydesk.plans.spreads import find_off_market_ticks
from carrydesk.session import TASK_ROWS_SETTING
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.work import work_done

LOW_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": 1000}


@pytest.mark.parametrize("rows_per_task", [100, 10**6])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_does_not_sort_fact_table(
    spark, configure, capsys, how, rows_per_task
):
    configure(LOW_BROADCAST_SETTINGS | {TASK_ROWS_SETTING: rows_per_task})
    fact_df = spark.range(2000).selectExpr("if(id < 1000, 0, id % 90) as key")
    lookup_df = spark.range(60).selectExpr(
        "id as key", "hex(id) as name", "bin(id) as bits"
    )
    joined_df = Lookup.of(lookup_df, "key").join(fact_df, how)
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("expects", "passes"), [(FactTableHint.MANY, 2), (FactTableHint.ONE_PER_KEY, 1)]
)
@pytest.mark.parametrize(
    ("how", "size"), [("inner", 900), ("left_anti", 900), ("inner", 0)]
)
def test_fact_table_hints_reduce_scans_and_handle_null_and_duplicate_keys(
    spark, expects, passes, how, size
):
    fact_df = spark.range(size).selectExpr(
        "if(id < 300, null, if(id < 600, 0, id % 90)) as key"
    )
    lookup_df = spark.range(70).selectExpr(
        "nullif(id % 60, 5) as key", "hex(id) as name"
    )
    lookup = Lookup.computed(lookup_df, "key", expects=expects)
    with work_done(spark) as metrics:
        actual = collect_tuples(lookup.join(fact_df, how))
    assert Counter(actual) == Counter(
        collect_tuples(fact_df.join(lookup_df, "key", how))
    )
    assert metrics["read_rows"] <= passes * size


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("key", "is_hot"), [("id % 200", False), ("if(id % 5 = 0, 0, id)", True)]
)
def test_fact_table_of_unknown_size_is_salted_only_when_skewed(
    spark, capsys, key, is_hot
):
    lookup = Lookup(spark.range(200).toDF("key"), ["key"], 200, FactTableHint.MANY)
    lookup.join(spark.range(20_000).selectExpr(f"{key} as key")).explain()
    assert ("_salt" in capsys.readouterr().out) == is_hot


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("keys", "most"), [(0, 0), (1000, 1500), (30_000, 50_000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(spark, keys, most):
    filtered_df = (
        Lookup.of(spark.range(keys), "id")
        .sieve(spark.range(50_000), "passes")
        .filter("passes")
    )
    assert filtered_df.filter(F.col("id") < keys).count() == keys
    assert filtered_df.count() <= most


def test_ticks_in_stable_price_hours_are_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    markets = spark.range(60).selectExpr("id as market_id", "id div 3 as token_id")
    prices = spark.range(30_000).selectExpr(
        "id as price_id",
        "id % 60 as market_id",
        "cast(if(id < 30, 2, 1) as decimal(20,8)) as price",
        "timestamp_seconds(id) as last_update",
    )
    with work_done(spark) as metrics:
        actual = collect_tuples(
            find_off_market_ticks(markets, prices, 3, Decimal(2)), "price_id"
        )
    assert sorted(actual) == list(zip(range(30)))
    assert metrics["shuffled_rows"] < 1.5 * 30_000
