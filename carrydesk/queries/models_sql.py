"""DuckDB reference SQL: results for models with a unique solution, expected rows for the rest."""

from carrydesk.queries.shared_sql import (
    HOURLY_CLOSES,
    CURRENT_RATES,
    REFRESH_RUNS,
    change_pct,
)

EXCHANGE_FUNDING_BIAS = f"""
with recursive fit(sweep, exchange_id, token_id, daily, bias) as (
    select 0, exchange_id, token_id, rate_value::double * 24 / funding_interval, 0::double
    from markets join {CURRENT_RATES} using (market_id)
    union all
    select sweep + 1, exchange_id, token_id, daily,
        avg(daily - token_level) over (partition by exchange_id)
    from (
        select *, avg(daily - bias) over (partition by token_id) as token_level
        from fit where sweep < 20
    )
)
select code as exchange, count(*) as market_count, any_value(bias) as bias
from fit join exchanges using (exchange_id) where sweep = 20 group by code
"""

FIT_SPREAD_REVERSION = f"""
with spreads as (
    select a.market_id as market1_id, b.market_id as market2_id, hour_number,
        {change_pct("a.close_price", "b.close_price")} as spread
    from {HOURLY_CLOSES} a join {HOURLY_CLOSES} b using (token_id, hour_number)
    where a.market_id < b.market_id and abs(spread) <= 2
)
select market1_id, market2_id, count(*) as sample_count, regr_slope(y.spread, x.spread) as slope,
    regr_intercept(y.spread, x.spread) as intercept
from spreads x join spreads y using (market1_id, market2_id) where y.hour_number = x.hour_number + 1
group by all having count(*) >= 10 and count(distinct x.spread) > 1
"""

VERSIONS_TO_FORECAST = """
select funding_rate_id, market_id, effective_from, rate_value,
    lag(rate_value) over (partition by market_id order by effective_from) as previous_rate
from funding_rates
qualify previous_rate is not null and effective_from >= timestamptz '2024-01-30 00:00:00+00'
"""

SURVIVAL_OUTCOMES = f"""
with stored as (
    select *, max(run) over () as last_run
    from arbitrage_opportunities join {REFRESH_RUNS} using (calculated_at)
)
select arbitrage_id, calculated_at, if(run < last_run, exists (
    from stored n
    where n.market1_id = s.market1_id and n.market2_id = s.market2_id and n.run = s.run + 1
), null) as survived
from stored s where run > last_run - 5
"""

FUNDING_PROFILES = """
select market_id, avg(daily) as mean_pct, stddev_pop(daily) as stddev_pct
from (
    select market_id, greatest(-1, least(1, rate_value::double * 2400 / funding_interval)) as daily
    from funding_rates join markets using (market_id)
) group by market_id having count(*) >= 3
"""
