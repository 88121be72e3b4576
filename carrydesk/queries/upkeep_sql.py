"""DuckDB SQL for the results of the store maintenance queries."""

from carrydesk.queries.loads_sql import next_id
from carrydesk.queries.shared_sql import (
    FEED_TICKS,
    HOUR_US,
    MARKET_LABELS,
    LATEST_TICKS,
    RATE_OBSERVATIONS,
    period,
)

# One entry per stored table: (name, id column, column summed for the control total).
_TABLES = (
    ("exchanges", "exchange_id", "null"),
    ("tokens", "token_id", "null"),
    ("markets", "market_id", "null"),
    ("funding_rates", "funding_rate_id", "rate_value"),
    ("market_prices", "price_id", "price"),
    ("arbitrage_opportunities", "arbitrage_id", "expected_profit_pct"),
)

RESET_STORE = " union all ".join(f"""
    select '{table}' as table_name, column_name, row_number() over ()::int as column_position,
        replace(replace(lower(column_type), 'varchar', 'string'), ' with time zone', '')
            as data_type,
        column_name not in ('api_url', 'asset_type', 'effective_to') as is_required,
        0::bigint as row_count
    from (describe {table})
    """ for table, _, _ in _TABLES)

IMPORT_STORE = " union all ".join(f"""
    select '{table}' as table_name, count(*) as row_count, min({id_column}) as min_id,
        max({id_column}) as max_id, sum({id_column})::decimal(38,0) as id_sum,
        sum({value_column}::decimal(38,8)) as value_sum
    from {table}
    """ for table, id_column, value_column in _TABLES)

CASCADE_DELETE = f"""
with gone_exchanges as (
    select exchange_id from exchanges
    where code in (select exchange_code from delistings where entity = 'exchange')
), gone_tokens as (
    select token_id from tokens
    where symbol in (select token_symbol from delistings where entity = 'token')
), gone as (
    select market_id from {MARKET_LABELS}
    where exchange_id in (from gone_exchanges) or token_id in (from gone_tokens) or exists (
        from delistings
        where entity = 'market' and exchange_code = exchange and token_symbol = token
    )
)
select 'exchanges' as table_name, exchange_id as row_id from gone_exchanges
union all select 'tokens', token_id from gone_tokens
union all select 'markets', market_id from gone
union all select 'funding_rates', funding_rate_id from funding_rates where market_id in (from gone)
union all select 'market_prices', price_id from market_prices where market_id in (from gone)
union all select 'arbitrage_opportunities', arbitrage_id from arbitrage_opportunities
where market1_id in (from gone) or market2_id in (from gone)
"""

MERGE_RATE_HISTORY = f"""
with gained as (
    from {RATE_OBSERVATIONS} anti join funding_rates using (market_id, effective_from)
    qualify line_id = min(line_id) over (partition by market_id, effective_from)
), versions as (
    select *, market_id in (select market_id from gained) as is_rechained,
        lead(effective_from) over (partition by market_id order by effective_from) as next_start
    from (
        from funding_rates union all by name
        select *, {next_id("funding_rates", "funding_rate_id", "line_id")} as funding_rate_id
        from gained
    )
)
select funding_rate_id, market_id, rate_value, effective_from,
    if(is_rechained, next_start, effective_to) as effective_to,
    if(is_rechained, next_start is null, is_current) as is_current, line_id
from versions
"""

COMPACT_RATE_HISTORY = """
with marked as (
    select *, (lag(rate_value) over w = rate_value and lag(effective_to) over w = effective_from)
        is not true as starts
    from funding_rates window w as (partition by market_id order by effective_from)
), numbered as (
    select *, sum(starts::int) over (partition by market_id order by effective_from) as stretch
    from marked
)
select market_id, min(effective_from) as effective_from,
    last(effective_to order by effective_from) as effective_to, rate_value,
    bool_or(is_current) as is_current, count(*) as version_count
from numbered group by market_id, stretch, rate_value
"""

UPSERT_LATEST_PRICES = f"""
with candidates as (
    select distinct on (market_id) * from {FEED_TICKS} order by last_update desc, line_id
)
select market_id, if(outcome = 'kept', old_price, new_price) as price,
    greatest(old_time, new_time) as last_update, outcome
from (
    select market_id, s.price as old_price, c.price as new_price, s.last_update as old_time,
        c.last_update as new_time,
        case when old_time is null then 'inserted' when new_time > old_time then 'updated'
            else 'kept' end as outcome
    from {LATEST_TICKS} s full join candidates c using (market_id)
)
"""

THIN_PRICE_HISTORY = f"""
select * from market_prices
qualify last_update >= timestamptz '2024-01-31 00:00:00+00'
    or last_update = max(last_update)
        over (partition by market_id, {period("last_update", HOUR_US)})
"""

_ROW_COUNTS = " union all ".join(f"""
    select '{table}' as table_name, count(*) as rows_before,
        count(*) filter (fate = 'delisted') as delisted_count,
        count(*) filter (fate = 'thinned') as thinned_count,
        count(*) filter (fate is null) as rows_after,
        (sum({id_column}) filter (fate is null))::decimal(38,0) as id_sum, rows_after as rows_on_disk
    from {table} left join fates on fates.table_name = '{table}' and row_id = {id_column}
    """ for table, id_column, _ in _TABLES)

MAINTAIN_STORE = f"""
with fates as materialized (
    select table_name, row_id, min(fate) as fate from (
        select *, 'delisted' as fate from ({CASCADE_DELETE})
        union all select 'market_prices', price_id, 'thinned'
        from market_prices anti join ({THIN_PRICE_HISTORY}) using (price_id)
    ) group by all
)
{_ROW_COUNTS}
"""
