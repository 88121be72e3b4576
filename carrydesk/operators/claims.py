"""Greedy allocation among rows that each claim several resources at once.

Rows are processed in order. A row is accepted unless an accepted row already holds any of its
claims. Rejected rows hold nothing: of (A, x), (A, y), (B, y), the first and third are accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.operators.lookup import Lookup
from carrydesk.operators.numbering import number_rows
from carrydesk.session import checkpoint, checkpoint_with_metrics, task_rows


def allocate_greedily(
    df: DataFrame, scope: Column, claims: Sequence[Column], order: Sequence[Column]
) -> DataFrame:
    """Return the rows accepted by greedy allocation.

    Rows that rank first for all their claims are accepted by aggregation, and rows that conflict
    with them are dropped. Only the remaining rows are processed sequentially. While any scope has
    too many of these for one task, further passes reduce it. Each pass also processes the first
    block of every scope sequentially, so even one long conflict chain advances by a task's worth
    of rows.

    Args:
        scope: Grouping expression. Rows conflict only with rows that have the same value.
        claims: The resources that a row requires. Must be non-null and all of the same type.
        order: Ascending sort keys. Must uniquely order the rows within a scope.
    """
    claim_cols = [f"_claim{index}" for index in range(len(claims))]
    order_cols = [f"_order{index}" for index in range(len(order))]
    helper_cols = dict(zip([*claim_cols, *order_cols], [*claims, *order]), _scope=scope)
    pending = checkpoint(df.withColumns(helper_cols))
    row_limit = task_rows(df.sparkSession)

    accepted = [checkpoint(_first_for_all_claims(pending, claim_cols, order_cols))]
    pending, (pending_count,) = checkpoint_with_metrics(
        _drop_conflicting_rows(pending, accepted[-1], claim_cols), F.count("*")
    )
    while pending_count > row_limit and _max_scope_size(pending) > row_limit:
        if "_rank" not in pending.columns:
            pending = number_rows(pending, ["_scope", *order_cols], "_rank").rows
        accepted.append(
            checkpoint(_select_guaranteed_winners(pending, claim_cols, row_limit))
        )
        pending, (pending_count,) = checkpoint_with_metrics(
            _drop_conflicting_rows(pending, accepted[-1], claim_cols), F.count("*")
        )
    if pending_count:
        accepted.append(_allocate_sequentially(pending, claim_cols, order_cols))
    return reduce(
        DataFrame.unionByName, (part.select(*df.columns) for part in accepted)
    )


def _max_scope_size(pending: DataFrame) -> int:
    return pending.groupBy("_scope").count().agg(F.max("count")).first()[0]


def _first_for_all_claims(
    pending: DataFrame, claims: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that rank first for all their claims, so no earlier row can conflict."""
    winner_keys = (
        pending.select("_scope", *order, F.explode(F.array(*claims)).alias("_claim"))
        .groupBy("_scope", "_claim")
        .agg(F.min(F.struct(*order)).alias("_turn"))
        .groupBy("_scope", "_turn")
        .count()
        .filter(F.col("count") == len(claims))
    )
    return pending.join(
        winner_keys.select("_scope", "_turn.*"), ["_scope", *order], "left_semi"
    )


def _select_guaranteed_winners(
    pending: DataFrame, claims: Sequence[str], block_size: int
) -> DataFrame:
    """Return rows that rank first for all their claims or are accepted in a scope's first block."""
    # Ranks are consecutive within a scope, so its first block is a prefix of at most `block_size` rows.
    blocks = pending.withColumn(
        "_block", F.call_function("div", "_rank", F.lit(block_size))
    )
    first_blocks = blocks.groupBy("_scope").agg(F.min("_block").alias("_block"))
    first_block_rows = Lookup.computed(first_blocks, "_scope", "_block").join(blocks)
    winners = _first_for_all_claims(pending, claims, ["_rank"]), _allocate_sequentially(
        first_block_rows, claims, ["_rank"]
    )
    winner_ranks = reduce(DataFrame.union, (part.select("_rank") for part in winners))
    return pending.join(winner_ranks, "_rank", "left_semi")


def _drop_conflicting_rows(
    pending: DataFrame, winners: DataFrame, claims: Sequence[str]
) -> DataFrame:
    """Drop the rows that share a claim with a winner in the same scope."""
    for claim in claims:
        allocated = winners.select("_scope", F.explode(F.array(*claims)).alias(claim))
        pending = pending.join(allocated, ["_scope", claim], "left_anti")
    return pending


def _allocate_sequentially(
    df: DataFrame, claims: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Allocate claims row by row. Callers must ensure that each scope fits in one task."""

    def accept_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_scope, allocated = None, set()
        for batch in batches:
            is_accepted = []
            for scope, *requested in zip(
                *(batch[name].to_pylist() for name in ("_scope", *claims))
            ):
                if scope != current_scope:
                    current_scope, allocated = scope, set()
                is_accepted.append(allocated.isdisjoint(requested))
                if is_accepted[-1]:
                    allocated.update(requested)
            yield batch.filter(pa.array(is_accepted))

    sorted_df = df.repartition("_scope").sortWithinPartitions("_scope", *order)
    return sorted_df.mapInArrow(accept_in_order, df.schema)
