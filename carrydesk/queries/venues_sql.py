"""DuckDB SQL equivalents of the exchange queries, with exact baselines for the approximate ones."""

from carrydesk.queries.shared_sql import HOURLY_CLOSES, HOUR_US, MARKET_LABELS, period

EXCHANGE_LISTING_OVERLAP = """
with listed as (
    select exchange_id, code, coalesce(list(token_id) filter (token_id is not null), []) as held
    from exchanges left join markets using (exchange_id) group by all
)
select a.code as exchange1, b.code as exchange2,
    len(list_intersect(a.held, b.held)) as shared_count,
    len(a.held) - shared_count as only1_count, len(b.held) - shared_count as only2_count,
    shared_count / nullif(shared_count + only1_count + only2_count, 0) as overlap_share
from listed a join listed b on a.exchange_id < b.exchange_id
"""

EXCHANGE_LEAD_LAG = f"""
with moves as (
    select code, own.token_id, own.hour_number, own.close_price > earlier.close_price as is_up
    from {HOURLY_CLOSES} own join exchanges using (exchange_id)
    join {HOURLY_CLOSES} earlier
        on earlier.market_id = own.market_id and earlier.hour_number = own.hour_number - 1
    where own.close_price != earlier.close_price
)
select a.code as leader_exchange, b.code as follower_exchange, count(*) as case_count,
    count(*) filter (a.is_up = b.is_up) as agree_count, agree_count / case_count as agree_share
from moves a join moves b on a.token_id = b.token_id and b.hour_number = a.hour_number + 1
where a.code != b.code group by a.code, b.code
"""

EXCHANGE_OUTAGES = f"""
select *, epoch_us(silent_to) - epoch_us(silent_from) as silent_micros
from (
    select exchange,
        lag(last_update) over (partition by exchange order by last_update) as silent_from,
        last_update as silent_to
    from market_prices join {MARKET_LABELS} using (market_id)
) where silent_micros > {HOUR_US}
"""

APPROX_BUSIEST_MARKETS = f"""
select market_id, exchange, (sum(count(*)) over (partition by exchange))::bigint as exchange_ticks,
    count(*) as estimated_ticks
from market_prices join {MARKET_LABELS} using (market_id) group by market_id, exchange
qualify estimated_ticks * 100 >= exchange_ticks
"""

EXACT_QUOTE_GAPS = f"""
select exchange, list(gap order by gap) as gaps
from (
    select exchange, epoch_us(last_update)
        - lag(epoch_us(last_update)) over (partition by market_id order by last_update) as gap
    from market_prices join {MARKET_LABELS} using (market_id)
) where gap is not null group by exchange
"""

EXACT_ACTIVE_MARKETS = f"""
with quoted as (
    select exchange, market_id, {period("last_update", HOUR_US)} as hour_number, count(*) as ticks
    from market_prices join {MARKET_LABELS} using (market_id) group by all
), hourly as (
    select exchange, hour_number, sum(ticks)::bigint as tick_count, count(*) as markets_1h
    from quoted group by all
)
select exchange, make_timestamptz(h.hour_number * {HOUR_US}) as hour_start, tick_count, markets_1h,
    count(distinct market_id) as markets_24h
from hourly h join quoted q using (exchange) where h.hour_number - q.hour_number between 0 and 23
group by all
"""
