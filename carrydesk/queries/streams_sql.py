"""DuckDB SQL for the final results of the streaming queries."""

from carrydesk.queries.history_sql import BAR_AGGREGATES
from carrydesk.queries.loads_sql import next_id
from carrydesk.queries.shared_sql import (
    DISTINCT_TICKS,
    FEED_TICKS,
    HOUR_US,
    MARKET_LABELS,
    RATE_OBSERVATIONS,
    SNAPSHOT_VALUES,
    change_pct,
    merged_state_as_of_sql,
    period,
    scored_pairs_sql,
)

_QUARTER_HOUR_US = HOUR_US // 4

STREAM_PRICE_INGEST = f"""
select {next_id("market_prices", "price_id", "line_id")} as price_id, market_id, price, last_update,
    line_id
from {DISTINCT_TICKS} anti join market_prices using (market_id, last_update)
"""

STREAM_RATE_HISTORY = f"""
select market_id, effective_from,
    lead(effective_from) over (partition by market_id order by effective_from) as effective_to,
    arg_min(rate_value, line_id) as rate_value, effective_to is null as is_current,
    min(line_id) as line_id
from {RATE_OBSERVATIONS} group by market_id, effective_from
"""

_LAST_ARRIVAL = """(
    select max(loaded_at) as moment
    from (select loaded_at from rate_feed union all select loaded_at from price_feed)
)"""

STREAM_REFRESH = f"""
select market1_id, market2_id, moment as calculated_at, {SNAPSHOT_VALUES}
from {scored_pairs_sql(merged_state_as_of_sql(_LAST_ARRIVAL), "token_id, moment")} where gain > 0
"""

STREAM_LATEST_PRICES = f"""
select distinct on (market_id) exchange, token, price, last_update, line_id
from {FEED_TICKS} join {MARKET_LABELS} using (market_id) order by last_update desc, line_id
"""

STREAM_FEED_HEALTH = f"""
select coalesce(code, '(unknown code)') as exchange,
    make_timestamptz(({period("loaded_at", _QUARTER_HOUR_US)} - back) * {_QUARTER_HOUR_US}) as window_start,
    count(*) as row_count, count(*) filter (price is null or delay_ms is null) as incomplete_count,
    count(*) filter (delay_ms > 300000) as late_count,
    count(*) filter (delay_ms < 0) as ahead_count, max(delay_ms) as max_delay_ms
from price_feed left join exchanges on code = exchange_code, range(4) r(back) group by all
"""

STREAM_PRICE_BARS = f"""
select market_id,
    make_timestamptz({period("last_update", _QUARTER_HOUR_US)} * {_QUARTER_HOUR_US}) as window_start,
    {BAR_AGGREGATES}
from {DISTINCT_TICKS} group by all
"""

STREAM_QUOTE_SESSIONS = f"""
with pauses as (
    select market_id, last_update, epoch_us(last_update)
        - lag(epoch_us(last_update)) over (partition by market_id order by last_update) as pause
    from {DISTINCT_TICKS}
), numbered as (
    select *, count(*) filter (pause > {HOUR_US // 2})
        over (partition by market_id order by last_update) as session_number
    from pauses
)
select market_id, min(last_update) as first_update, max(last_update) as last_update,
    count(*) as tick_count
from numbered group by market_id, session_number
"""

STREAM_SPREAD_ALERTS = f"""
with ticks as {DISTINCT_TICKS}
select a.market_id as market1_id, b.market_id as market2_id, a.last_update as last_update1,
    b.last_update as last_update2, a.price as price1, b.price as price2,
    {change_pct("a.price", "b.price")} as price_spread_pct
from ticks a join ticks b using (token_id)
where a.market_id < b.market_id and abs(b.price - a.price) * 200 > a.price
    and abs(epoch_us(a.last_update) - epoch_us(b.last_update)) <= 60000000
"""
