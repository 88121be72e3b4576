"""DuckDB SQL equivalents of the spread queries."""

from carrydesk.queries.shared_sql import (
    HOURLY_CLOSES,
    HISTORY_START,
    HOUR_US,
    change_pct,
    time_grid_sql,
    period,
    rate_to_units,
    rates_as_of_sql,
    rounded,
)

_HOURLY_GRID = time_grid_sql(HISTORY_START, "timestamptz '2024-01-31 23:00:00+00'", 1)

PAIR_FUNDING_STABILITY = f"""
with legs as (
    select token_id, market_id, moment, {rate_to_units("rate_value")} as r
    from {rates_as_of_sql(_HOURLY_GRID)} join markets using (market_id)
), spreads as (
    select a.market_id as market1_id, b.market_id as market2_id, b.r - a.r as spread,
        lag(nullif(b.r - a.r, 0) ignore nulls)
            over (partition by a.market_id, b.market_id order by moment) as earlier
    from legs a join legs b using (token_id, moment) where a.market_id < b.market_id
)
select market1_id, market2_id, count(*) as hour_count,
    count(*) filter (spread > 0) as positive_count,
    count(*) filter (spread < 0) as negative_count,
    {rounded("sum(spread) * 10000", "count(*)", 13, 10)} as mean_spread,
    count(*) filter (spread * earlier < 0) as flip_count
from spreads group by all
"""

CROSS_EXCHANGE_RANGE_HISTORY = f"""
with wanted as (
    select token_id, quote_time, market_id from markets join (
        select distinct token_id, last_update as quote_time
        from market_prices join markets using (market_id)
    ) using (token_id)
)
select token_id, quote_time, count(*) as market_count, min(price) as low_price,
    max(price) as high_price, {change_pct("min(price)", "max(price)")} as range_pct
from wanted w asof join market_prices p on p.market_id = w.market_id and quote_time >= last_update
where epoch_us(quote_time) - epoch_us(last_update) <= {HOUR_US}
group by all having count(*) >= 2
"""

OFF_MARKET_PRICES = f"""
with consensus as (
    select token_id, hour_number, count(*) as market_count,
        list(close_price order by close_price) as closes,
        ((closes[(market_count + 1) // 2] + closes[market_count // 2 + 1]) * 0.5)::decimal(21,9)
            as consensus_price
    from {HOURLY_CLOSES} group by token_id, hour_number having count(*) >= 3
)
select p.*, consensus_price, market_count,
    (price - consensus_price)::double * 100 / consensus_price::double as deviation_pct
from market_prices p join markets m using (market_id)
join consensus c on c.token_id = m.token_id and hour_number = {period("last_update", HOUR_US)}
where abs(price - consensus_price) * 50 > consensus_price
"""
