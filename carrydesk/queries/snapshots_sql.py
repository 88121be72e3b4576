"""DuckDB SQL equivalents of the snapshot queries."""

from __future__ import annotations

from carrydesk.queries import loads_sql
from carrydesk.queries.shared_sql import (
    PROFIT_DESC_ORDER,
    FEEDS_END,
    HISTORY_END,
    HISTORY_START,
    LEG_LABEL_JOINS,
    SNAPSHOT_VALUES,
    CURRENT_STATE,
    merged_state_as_of_sql,
    time_grid_sql,
    prices_as_of_sql,
    rates_as_of_sql,
    scored_pairs_sql,
)

_SECOND_REFRESH_TIME = "timestamptz '2024-02-01 08:00:00+00'"

REFRESH_OPPORTUNITIES = f"""
select {loads_sql.next_id("arbitrage_opportunities", "arbitrage_id", PROFIT_DESC_ORDER)} as arbitrage_id,
    market1_id, market2_id, {HISTORY_END} as calculated_at, {SNAPSHOT_VALUES}
from {scored_pairs_sql(CURRENT_STATE)} where gain > 0
"""

REFRESH_RERUNS = f"""
with offered as ({REFRESH_OPPORTUNITIES}), attempts as (
    select *, (attempt = 2 and pair_count > 0) or moment in (
        select a.calculated_at
        from arbitrage_opportunities a semi join offered using (market1_id, market2_id)
    ) as fails
    from (values (1, {HISTORY_END}), (2, {HISTORY_END}), (3, {_SECOND_REFRESH_TIME})) v(attempt, moment),
        (select count(*) as pair_count from offered)
)
select attempt, moment as calculated_at, if(fails, 'failed', 'stored') as status,
    if(fails, 0, pair_count) as rows_added,
    (select count(*) from arbitrage_opportunities) + sum(rows_added) over (order by attempt)::bigint
        as rows_total
from attempts
"""

SCHEDULED_REFRESH = f"""
select moment as calculated_at, market1_id, market2_id, {SNAPSHOT_VALUES}
from {scored_pairs_sql(merged_state_as_of_sql(time_grid_sql(_SECOND_REFRESH_TIME, FEEDS_END, 8)), "token_id, moment")} where gain > 0
"""

BACKFILL_TIMESTAMPS = time_grid_sql(HISTORY_START, HISTORY_END, 8)

_HISTORICAL_STATE = f"""(
    from {rates_as_of_sql(BACKFILL_TIMESTAMPS)} join {prices_as_of_sql(BACKFILL_TIMESTAMPS)} using (market_id, moment)
    join markets using (market_id)
)"""

BACKFILL_SNAPSHOTS = f"""
select moment as calculated_at, market1_id, market2_id, {SNAPSHOT_VALUES}
from {scored_pairs_sql(_HISTORICAL_STATE, "token_id, moment")} where gain > 0
"""


def _with_loaded_table(
    table: str, load_sql: str, excluded_column: str, query: str
) -> str:
    """Wrap `query` so that `table` is shadowed by the result of `load_sql` on an empty table."""
    return f"""
    with loaded_{table} as materialized (
        with {table} as (from main.{table} where false)
        select * exclude {excluded_column} from ({load_sql})
    )
    from (with {table} as (from loaded_{table}) from ({query}))
    """


def _with_tables_from_feeds(query: str) -> str:
    for stage in (
        ("market_prices", loads_sql.LOAD_PRICES, "line_id"),
        ("funding_rates", loads_sql.LOAD_FUNDING_RATES, "line_id"),
        ("markets", loads_sql.GENERATE_MARKETS, "is_new"),
        ("tokens", loads_sql.LOAD_TOKENS, "line_id"),
        ("exchanges", loads_sql.LOAD_EXCHANGES, "line_id"),
    ):
        query = _with_loaded_table(*stage, query)
    return query


FULL_RUN = _with_tables_from_feeds(f"""
    select row_number() over (order by {PROFIT_DESC_ORDER}) as arbitrage_id, l1.token,
        l1.exchange as market1_exchange, l2.exchange as market2_exchange, funding_spread,
        price_spread_pct::decimal(12,6) as price_spread_pct,
        expected_profit_pct::decimal(12,6) as expected_profit_pct, {FEEDS_END} as calculated_at
    from {scored_pairs_sql(CURRENT_STATE)} {LEG_LABEL_JOINS} where gain > 0
    """)
