"""DuckDB reference SQL for the screening queries."""

from carrydesk.queries.shared_sql import (
    CURRENT_RATES,
    HISTORY_END,
    MARKET_LABELS,
    LEG_LABEL_JOINS,
    CURRENT_STATE,
    rounded,
    scored_pairs_sql,
)

BEST_PAIR_PER_TOKEN = f"""
select l1.token, l1.exchange as market1_exchange, l2.exchange as market2_exchange,
    expected_profit_pct, count(*) over same_token as pair_count,
    count(*) filter (gain > 0) over same_token as profitable_count
from {scored_pairs_sql(CURRENT_STATE)} {LEG_LABEL_JOINS} window same_token as (partition by l1.token)
qualify row_number() over (same_token order by expected_profit_pct desc, market1_id, market2_id) = 1
"""

DAILY_CARRY_PAIRS = f"""
with legs as (select *, rate_value * (24 // funding_interval) as daily from {CURRENT_STATE})
select token, a.exchange as long_exchange, b.exchange as short_exchange,
    (b.daily - a.daily)::decimal(9,6) as daily_spread,
    abs(b.price - a.price)::double / a.price::double / daily_spread::double as breakeven_days,
    a.rate_value > b.rate_value as is_reversed
from legs a join legs b using (token) where a.daily < b.daily
"""

_STATE_BY_SCENARIO = f"""(
    from {CURRENT_STATE}, (
        values ('base', 0, null), ('low_fee', 20000, 60), ('high_fee', 100000, 60),
            ('fresh', 20000, 3)
    ) v(scenario, fee_millionths, minutes)
    where minutes is null or last_update >= {HISTORY_END} - to_minutes(minutes)
)"""

FEE_AND_AGE_SCENARIOS = f"""
select scenario, token, count(*) as pair_count,
    max({rounded("gain - fee_millionths * p1", "p1", 12)}) as best_net_pct
from {scored_pairs_sql(_STATE_BY_SCENARIO, "token, scenario, fee_millionths")}
where gain > fee_millionths * p1 group by all
"""

FUNDING_RATE_MATRIX = f"""
select token, max(rate_value) filter (exchange = 'ORVANTH') as rate_orvanth,
    max(rate_value) filter (exchange = 'KELMUTH') as rate_kelmuth,
    max(rate_value) filter (exchange = 'DRAVELK') as rate_dravelk,
    count(*) as market_count, min(rate_value) as low_rate,
    first(exchange order by rate_value, market_id) as low_exchange, max(rate_value) as high_rate,
    first(exchange order by rate_value desc, market_id) as high_exchange
from {MARKET_LABELS} join {CURRENT_RATES} using (market_id) group by token
"""
