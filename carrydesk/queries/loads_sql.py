"""DuckDB reference SQL for the load queries."""

from __future__ import annotations

from carrydesk.queries.shared_sql import (
    MARKET_LOOKUP,
    IS_VALID_PRICE,
    PRICE_LINES,
    RATE_LINES,
    greedy_dedup_sql,
)


def next_id(table: str, id_column: str, order_by: str) -> str:
    """Return SQL that assigns consecutive IDs, starting after the highest ID in `table`."""
    max_existing_id = f"(select coalesce(max({id_column}), 0) from {table})"
    return f"({max_existing_id} + row_number() over (order by {order_by}))"


def _fits_length(column: str, max_length: int) -> str:
    return f"length(rtrim({column}, ' ')) <= {max_length}"


def _filter_valid_batches(lines: str, is_valid: str) -> str:
    return f"(from {lines} qualify bool_and(({is_valid}) is true) over (partition by batch_id))"


_VALID_EXCHANGES = _filter_valid_batches(
    "exchange_feed",
    f"""{_fits_length("name", 100)} and {_fits_length("code", 10)}
    and (api_url is null or {_fits_length("api_url", 255)})""",
)

_CANDIDATE_EXCHANGES = f"""(
    from (
        select distinct line_id, name[:100] as name, code[:10] as code, api_url[:255] as api_url
        from {_VALID_EXCHANGES}
    ) anti join exchanges a using (name) anti join exchanges b using (code)
)"""

LOAD_EXCHANGES = f"""
select *, null::bigint as line_id from exchanges union all
select {next_id("exchanges", "exchange_id", "line_id")}, name, code, api_url, line_id
from {greedy_dedup_sql(_CANDIDATE_EXCHANGES, "true", "['name' || name, 'code' || code]", "line_id")}
"""

_VALID_TOKENS = _filter_valid_batches(
    "token_feed",
    f"""{_fits_length("symbol", 10)} and {_fits_length("name", 50)}
    and coalesce(asset_type in ('coin', 'stablecoin', 'token'), true)""",
)

LOAD_TOKENS = f"""
select *, null::bigint as line_id from tokens union all
select {next_id("tokens", "token_id", "line_id")}, symbol, name, asset_type, line_id
from (
    select distinct on (symbol[:10]) symbol[:10] as symbol, name[:50] as name, asset_type, line_id
    from {_VALID_TOKENS} order by line_id
) anti join tokens using (symbol)
"""

GENERATE_MARKETS = f"""
select *, false as is_new from markets union all
select {next_id("markets", "market_id", "exchange_id, token_id")}, *, 8::smallint, true
from (
    select exchange_id, token_id, concat(symbol, 'USDT') as symbol from exchanges, tokens
    where code in ('ORVANTH', 'KELMUTH', 'DRAVELK')
) anti join markets a using (exchange_id, token_id) anti join markets b using (exchange_id, symbol)
"""

MARKET_LINES = """(
    select distinct f.*, exchange_id, token_id from market_feed f
    join exchanges on code = exchange_code join tokens on tokens.symbol = token_symbol
)"""

_VALID_MARKETS = _filter_valid_batches(
    MARKET_LINES,
    f"{_fits_length('symbol', 20)} and funding_interval in (1, 4, 8, 12, 24)",
)

_CANDIDATE_MARKETS = f"""(
    from (select * replace (symbol[:20] as symbol) from {_VALID_MARKETS})
    anti join markets a using (exchange_id, token_id)
    anti join markets b using (exchange_id, symbol)
)"""

LOAD_MARKETS = f"""
select {next_id("markets", "market_id", "line_id")} as market_id, exchange_id, token_id,
    symbol, funding_interval, line_id
from {greedy_dedup_sql(_CANDIDATE_MARKETS, "exchange_id", "['t' || token_id, 's' || symbol]", "line_id")}
"""

_IS_VALID_RATE = """abs(rate_value) <= 1 and effective_from is not null and is_current is not null
    and coalesce(effective_to > effective_from, true)"""

_VALID_RATES = _filter_valid_batches(
    f"{RATE_LINES} join {MARKET_LOOKUP} using (exchange_code, token_symbol)",
    _IS_VALID_RATE,
)

_CANDIDATE_RATES = f"""(
    from {_VALID_RATES} anti join funding_rates using (market_id, effective_from)
    where not (is_current and market_id in (select market_id from funding_rates where is_current))
)"""

_RATE_CLAIMS = "[epoch_us(effective_from)::varchar] || if(is_current, ['current'], [])"

LOAD_FUNDING_RATES = f"""
select {next_id("funding_rates", "funding_rate_id", "line_id")} as funding_rate_id, market_id,
    rate_value::decimal(9,6) as rate_value, effective_from, effective_to, is_current, line_id
from {greedy_dedup_sql(_CANDIDATE_RATES, "market_id", _RATE_CLAIMS, "line_id")}
"""

_VALID_PRICES = _filter_valid_batches(
    f"{PRICE_LINES} join {MARKET_LOOKUP} using (exchange_code, token_symbol)",
    IS_VALID_PRICE,
)

LOAD_PRICES = f"""
select {next_id("market_prices", "price_id", "line_id")} as price_id, market_id,
    price::decimal(20,8) as price, last_update, line_id
from (
    from {_VALID_PRICES} qualify line_id = min(line_id) over (partition by market_id, last_update)
) anti join market_prices using (market_id, last_update)
"""


def _build_load_summary_query(
    feed: str, lines: str, is_valid: str, load_query: str
) -> str:
    return f"""
    with outcomes as (
        select batch_id, case
            when market_id is null then 'unmatched'
            when ({is_valid}) is not true then 'invalid'
            when bool_or(market_id is not null and ({is_valid}) is not true)
                over (partition by batch_id) then 'refused'
            when line_id in (select line_id from ({load_query})) then 'inserted'
            else 'skipped' end as outcome
        from {lines} left join {MARKET_LOOKUP} using (exchange_code, token_symbol)
    )
    select batch_id, delivered_count, count(*) as line_count,
        count(*) filter (outcome = 'unmatched') as unmatched_count,
        count(*) filter (outcome = 'invalid') as invalid_count,
        count(*) filter (outcome = 'refused') as refused_count,
        count(*) filter (outcome = 'inserted') as inserted_count,
        count(*) filter (outcome = 'skipped') as skipped_count,
        invalid_count > 0 as is_refused
    from outcomes
    join (select batch_id, count(*) as delivered_count from {feed} group by all) using (batch_id)
    group by batch_id, delivered_count
    """


PRICE_LOAD_LEDGER = _build_load_summary_query(
    "price_feed", PRICE_LINES, IS_VALID_PRICE, LOAD_PRICES
)

RATE_LOAD_LEDGER = _build_load_summary_query(
    "rate_feed", RATE_LINES, _IS_VALID_RATE, LOAD_FUNDING_RATES
)

ASSIGN_PRICE_IDS = f"""
select *, {next_id("market_prices", "price_id", "loaded_at, line_id")} as price_id
from (select distinct line_id, loaded_at from price_feed)
"""
