"""DuckDB reference SQL for the standard reports."""

from carrydesk.queries.shared_sql import (
    CURRENT_RATES,
    MARKET_LABELS,
    LEG_LABEL_JOINS,
    LATEST_TICKS,
    CURRENT_STATE,
    change_pct,
    scored_pairs_sql,
)

MARKET_CATALOG = (
    f"select exchange, token, market_symbol, funding_interval from {MARKET_LABELS}"
)

CURRENT_FUNDING_RATES = f"""
select exchange, token, market_symbol, rate_value, effective_from
from {MARKET_LABELS} join {CURRENT_RATES} using (market_id)
"""

LATEST_PRICES = f"""
select exchange, token, price, last_update from {MARKET_LABELS} join {LATEST_TICKS} using (market_id)
"""

FUNDING_SPREAD_PAIRS = f"""
with legs as (from {MARKET_LABELS} join {CURRENT_RATES} using (market_id))
select token, a.exchange as long_exchange, b.exchange as short_exchange,
    a.rate_value as long_funding_rate, b.rate_value as short_funding_rate,
    (short_funding_rate - long_funding_rate)::decimal(9,6) as funding_spread
from legs a join legs b using (token)
where a.market_id < b.market_id and abs(funding_spread) > 0.00005
"""

PRICE_SPREAD_PAIRS = f"""
with legs as (from {MARKET_LABELS} join {LATEST_TICKS} using (market_id))
select token, a.exchange as exchange1, b.exchange as exchange2, a.price as price1,
    b.price as price2, {change_pct("price1", "price2")} as price_spread_pct
from legs a join legs b using (token) where a.market_id < b.market_id
"""

MARKET_STATE = (
    f"select market_id, exchange, token, rate_value, price from {CURRENT_STATE}"
)

RANKED_OPPORTUNITIES = f"""
select l1.token, l1.exchange as market1_exchange, l2.exchange as market2_exchange, funding_rate1,
    funding_rate2, price1, price2, funding_spread, price_spread_pct, expected_profit_pct
from {scored_pairs_sql(CURRENT_STATE)} {LEG_LABEL_JOINS}
"""

OPPORTUNITY_REPORT = f"""
select arbitrage_id, l1.token, l1.exchange as market1_exchange, l2.exchange as market2_exchange,
    funding_spread, price_spread_pct, expected_profit_pct, calculated_at
from arbitrage_opportunities {LEG_LABEL_JOINS}
"""

PUBLISH_REPORTS = " union all ".join(
    f"""
    select '{name}' as report, count(*) as row_count, count(distinct token) as token_count,
        sum({column})::decimal(38,8) as value_sum
    from ({query})
    """
    for name, query, column in (
        ("market_catalog", MARKET_CATALOG, "funding_interval"),
        ("current_funding_rates", CURRENT_FUNDING_RATES, "rate_value"),
        ("latest_prices", LATEST_PRICES, "price"),
        ("funding_spread_pairs", FUNDING_SPREAD_PAIRS, "funding_spread"),
        ("price_spread_pairs", PRICE_SPREAD_PAIRS, "price_spread_pct"),
        ("ranked_opportunities", RANKED_OPPORTUNITIES, "expected_profit_pct"),
    )
)
