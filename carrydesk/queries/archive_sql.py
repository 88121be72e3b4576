"""DuckDB reference SQL for the archive queries."""

from carrydesk.queries.shared_sql import LEG_LABEL_JOINS, REFRESH_RUNS, greedy_dedup_sql

SNAPSHOT_CHANGES = f"""
with stored as (from arbitrage_opportunities join {REFRESH_RUNS} using (calculated_at))
select own.calculated_at, market1_id, market2_id, earlier.calculated_at as previous_at,
    case when profit_before is null then 'opened' when profit_after is null then 'closed'
        else 'kept' end as status,
    profit_before, profit_after
from (
    from (select run, market1_id, market2_id, expected_profit_pct as profit_after from stored)
    full join (
        select run + 1 as run, market1_id, market2_id, expected_profit_pct as profit_before
        from stored
    ) using (run, market1_id, market2_id)
) c join {REFRESH_RUNS} own on own.run = c.run join {REFRESH_RUNS} earlier on earlier.run = c.run - 1
"""

OPPORTUNITY_EPISODES = f"""
select market1_id, market2_id, min(calculated_at) as first_at, max(calculated_at) as last_at,
    count(*) as run_count, max(expected_profit_pct) as peak_profit_pct,
    first(calculated_at order by expected_profit_pct desc, calculated_at) as peak_at,
    last_at = (select max(calculated_at) from arbitrage_opportunities) as is_open
from (
    select *, run - row_number() over (partition by market1_id, market2_id order by run) as episode
    from arbitrage_opportunities join {REFRESH_RUNS} using (calculated_at)
) group by market1_id, market2_id, episode
"""

TOP_OPPORTUNITIES_PER_RUN = f"""
select calculated_at,
    row_number() over (
        partition by calculated_at order by expected_profit_pct desc, arbitrage_id
    )::int as profit_rank,
    arbitrage_id, l1.token, l1.exchange as market1_exchange, l2.exchange as market2_exchange,
    expected_profit_pct
from arbitrage_opportunities {LEG_LABEL_JOINS} qualify profit_rank <= 20
"""

_ALLOCATED = greedy_dedup_sql(
    "arbitrage_opportunities",
    scope="calculated_at",
    claims="[market1_id::varchar, market2_id::varchar]",
    order="expected_profit_pct desc, arbitrage_id",
)

ALLOCATE_DISJOINT_PAIRS = f"""
select arbitrage_id, calculated_at, market1_id, market2_id, expected_profit_pct from {_ALLOCATED}
"""

EXCHANGE_PAIR_SUMMARY = f"""
select coalesce(l1.exchange, '(all exchanges)') as long_exchange,
    coalesce(l2.exchange, '(all exchanges)') as short_exchange,
    count(*) as opportunity_count, count(distinct l1.token_id) as token_count,
    count(distinct calculated_at) as run_count,
    sum(expected_profit_pct)::double / count(*) as mean_profit_pct,
    median(expected_profit_pct::decimal(14,7))::double as median_profit_pct,
    max(expected_profit_pct) as max_profit_pct
from arbitrage_opportunities {LEG_LABEL_JOINS}
group by cube (l1.exchange, l2.exchange) having count(*) > 0
"""

EXACT_PROFITS = """
select calculated_at, list(expected_profit_pct order by expected_profit_pct) as profits
from arbitrage_opportunities group by calculated_at
"""
