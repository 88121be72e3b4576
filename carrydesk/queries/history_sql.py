"""DuckDB reference SQL for the time series queries."""

from carrydesk.queries.shared_sql import (
    DAY_US,
    HISTORY_END,
    HISTORY_START,
    HOUR_US,
    MARKET_LABELS,
    change_pct,
    time_grid_sql,
    period,
    prices_as_of_sql,
    rate_to_units,
    rates_as_of_sql,
    rounded,
)
from carrydesk.queries.snapshots_sql import BACKFILL_SNAPSHOTS, BACKFILL_TIMESTAMPS

_AS_OF_TIME = "(select timestamptz '2024-01-29 12:00:00+00' as moment)"

MARKET_STATE_AS_OF = f"""
select market_id, exchange, token, rate_value, effective_from, price, last_update
from {MARKET_LABELS} left join {rates_as_of_sql(_AS_OF_TIME)} using (market_id)
left join {prices_as_of_sql(_AS_OF_TIME)} using (market_id)
"""

PRICES_WITH_RATE_IN_FORCE = """
select p.*, if(effective_to <= last_update, null, funding_rate_id) as funding_rate_id,
    if(effective_to <= last_update, null, rate_value) as rate_value
from market_prices p
asof left join funding_rates r on p.market_id = r.market_id and last_update >= effective_from
"""

REALIZED_PAIR_RETURNS = f"""
with exits as (
    select market_id, moment - interval 8 hour as opened, price as exit_price, (
        select coalesce(sum(rate_value), 0) from funding_rates r
        where r.market_id = x.market_id and effective_to <= moment
            and effective_to > moment - interval 8 hour
    ) as paid
    from {prices_as_of_sql(BACKFILL_TIMESTAMPS)} x
)
select calculated_at, market1_id, market2_id, expected_profit_pct,
    {change_pct("price1", "a.exit_price")} as long_return_pct,
    -{change_pct("price2", "b.exit_price")} as short_return_pct,
    (100 * (b.paid - a.paid))::decimal(32,6) as funding_pct,
    (long_return_pct + short_return_pct + funding_pct)::decimal(32,6) as realized_pct
from ({BACKFILL_SNAPSHOTS})
join exits a on a.market_id = market1_id and a.opened = calculated_at
join exits b on b.market_id = market2_id and b.opened = calculated_at
"""

BACKTEST_CARRY_STRATEGY = f"""
with recursive rated as materialized (from {rates_as_of_sql(BACKFILL_TIMESTAMPS)}),
priced as materialized (from {prices_as_of_sql(BACKFILL_TIMESTAMPS)}),
best as (
    select s.*, token_id from ({BACKFILL_SNAPSHOTS}) s join markets on market_id = market1_id
    where calculated_at < (select max(moment) from {BACKFILL_TIMESTAMPS})
    qualify 1 = row_number() over (
        partition by token_id, calculated_at
        order by expected_profit_pct desc, market1_id, market2_id
    )
), offers as materialized (
    select best.*, min(i.moment) as closed_at
    from best join {BACKFILL_TIMESTAMPS} i on i.moment > calculated_at
    left join rated a on a.market_id = market1_id and a.moment = i.moment
    left join rated b on b.market_id = market2_id and b.moment = i.moment
    where coalesce(b.rate_value <= a.rate_value, true)
        or i.moment = (select max(moment) from {BACKFILL_TIMESTAMPS})
    group by all
), taken(token_id, calculated_at) as (
    select token_id, min(calculated_at) from offers group by all
    union all
    select token_id, min(later.calculated_at)
    from taken join offers held using (token_id, calculated_at) join offers later using (token_id)
    where later.calculated_at >= held.closed_at group by all
), trades as (
    select token_id, calculated_at as opened_at, closed_at, market1_id, market2_id,
        expected_profit_pct, {change_pct("price1", "a.price")} as long_return_pct,
        -{change_pct("price2", "b.price")} as short_return_pct, (
            select 100 * coalesce(sum(if(r.market_id = market2_id, rate_value, -rate_value)), 0)
            from funding_rates r where r.market_id in (market1_id, market2_id)
                and effective_to > calculated_at and effective_to <= closed_at
        )::decimal(32,6) as funding_pct
    from taken join offers using (token_id, calculated_at)
    join priced a on a.market_id = market1_id and a.moment = closed_at
    join priced b on b.market_id = market2_id and b.moment = closed_at
)
select *, (long_return_pct + short_return_pct + funding_pct)::decimal(32,6) as realized_pct,
    (sum(realized_pct) over (partition by token_id order by opened_at))::decimal(32,6)
        as cumulative_pct
from trades
"""

MARKET_HISTORY = """
from (
    select market_id, 'rate' as kind, funding_rate_id as row_id, effective_from as event_time,
        rate_value, effective_to, is_current
    from funding_rates
    union all by name
    select market_id, 'price' as kind, price_id as row_id, last_update as event_time, price
    from market_prices
) where market_id in (
    select unnest([market1_id, market2_id]) from arbitrage_opportunities
    qualify 1 = row_number()
        over (partition by calculated_at order by expected_profit_pct desc, arbitrage_id)
)
"""

BAR_AGGREGATES = """arg_min(price, last_update) as open_price, max(price) as high_price,
    min(price) as low_price, arg_max(price, last_update) as close_price, count(*) as tick_count"""

HOURLY_PRICE_BARS = f"""
select market_id, make_timestamptz({period("last_update", HOUR_US)} * {HOUR_US}) as hour_start,
    {BAR_AGGREGATES}
from market_prices group by all
"""

HOURLY_PRICE_GRID = f"""
select market_id, moment as grid_time, price, last_update,
    epoch_us(moment) - epoch_us(last_update) > {HOUR_US} as is_stale
from {prices_as_of_sql(time_grid_sql(HISTORY_START, HISTORY_END, 1))}
"""

DAILY_PRICE_RISK = f"""
select market_id, utc_date, count(*) as tick_count,
    sqrt(coalesce(sum(step * step), 0)) as volatility,
    max((peak - price)::double / peak::double) as max_fall,
    max((price - trough)::double / trough::double) as max_rise
from (
    select *, ln(price::double / lag(price::double) over w) as step, max(price) over w as peak,
        min(price) over w as trough
    from (
        select *, date '1970-01-01' + {period("last_update", DAY_US)}::int as utc_date
        from market_prices
    ) window w as (partition by market_id, utc_date order by last_update)
) group by all
"""

DAILY_FUNDING_ACCRUAL = f"""
with spans as (
    select market_id, {rate_to_units("rate_value")} as r, effective_from as starts, least(
        effective_to, lead(effective_from) over (partition by market_id order by effective_from),
        {HISTORY_END}
    ) as ends
    from funding_rates
), pieces as (
    select *, least(epoch_us(ends), (day_number + 1) * {DAY_US})
        - greatest(epoch_us(starts), day_number * {DAY_US}) as covered
    from (
        select *, unnest(generate_series({period("starts", DAY_US)}, {period("ends", DAY_US)}))
            as day_number
        from spans
    )
)
select market_id, date '1970-01-01' + day_number::int as utc_date,
    sum(covered)::bigint as covered_micros,
    {rounded("sum(r * covered) * 10000", "sum(covered)", 13, 10)} as mean_rate,
    {rounded("sum(r * covered) * 10000", f"funding_interval * {HOUR_US}", 13, 10)} as accrued_rate
from pieces join markets using (market_id) where covered > 0
group by market_id, day_number, funding_interval
"""

FUNDING_RATE_SPIKES = f"""
with versions as (select *, {rate_to_units("rate_value")} as r from funding_rates), judged as (
    select v.funding_rate_id, v.market_id, v.effective_from, v.rate_value, count(*) as n,
        sum(v.r - e.r) as distance, count(*) * sum(e.r * e.r) - sum(e.r) * sum(e.r) as scatter
    from versions v join versions e on e.market_id = v.market_id
        and epoch_us(v.effective_from) - epoch_us(e.effective_from) between 1 and {72 * HOUR_US}
    group by all
)
select funding_rate_id, market_id, effective_from, rate_value, n as baseline_count,
    distance::double / sqrt(scatter::double * n / (n - 1)) as z_score
from judged where n >= 5 and scatter > 0 and distance * distance * (n - 1) > 9 * n * scatter
"""

SMOOTHED_FUNDING_RATES = """
select funding_rate_id, market_id, effective_from, rate_value, list_reduce(
    list(rate_value::double) over (partition by market_id order by effective_from),
    lambda smoothed, rate: 0.25 * rate + 0.75 * smoothed
) as smoothed_rate
from funding_rates
"""
