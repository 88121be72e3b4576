"""DuckDB reference SQL for the audit queries."""

from carrydesk.queries.loads_sql import MARKET_LINES
from carrydesk.queries.shared_sql import (
    CURRENT_RATES,
    MARKET_LOOKUP,
    HISTORY_END,
    HOUR_US,
    MARKET_LABELS,
    LEG_LABEL_JOINS,
    PRICE_LINES,
    RATE_LINES,
    CURRENT_STATE,
)

_REQUIRED_COLUMNS = {
    "exchange_feed": ("name", "code"),
    "token_feed": ("symbol", "name"),
    "market_feed": ("symbol", "funding_interval"),
    "rate_feed": ("rate_value", "effective_from", "is_current"),
    "price_feed": ("price", "delay_ms"),
}
_MAX_LENGTHS = {
    "exchange_feed": {"name": 100, "code": 10, "api_url": 255},
    "token_feed": {"symbol": 10, "name": 50, "asset_type": 20},
    "market_feed": {"symbol": 20},
}
_COLUMN_VIOLATIONS = (
    *(
        (feed, column, "missing", f"{column} is null")
        for feed, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        (feed, column, "too_long", f"length(rtrim({column}, ' ')) > {limit}")
        for feed, limits in _MAX_LENGTHS.items()
        for column, limit in limits.items()
    ),
    ("rate_feed", "rate_value", "overflow", "abs(rate_value) >= 999.9999995"),
    ("price_feed", "price", "overflow", "abs(price) >= 999999999999.999999995"),
)

AUDIT_FEED_COLUMNS = " union ".join(f"""
    select '{feed}' as table_name, line_id, '{column}' as column_name, '{violation}' as violation
    from {feed} where {condition}
    """ for feed, column, violation, condition in _COLUMN_VIOLATIONS)


def _build_violations_query(*checks: tuple[str, str, str, str]) -> str:
    return " union ".join(f"""
        select '{table}' as table_name, {row_id} as row_id, '{violation}' as violation
        from {table} t where {condition}
        """ for table, row_id, violation, condition in checks)


AUDIT_ROW_CHECKS = _build_violations_query(
    (
        "token_feed",
        "line_id",
        "asset_type",
        "asset_type not in ('coin', 'stablecoin', 'token')",
    ),
    (
        "market_feed",
        "line_id",
        "funding_interval",
        "funding_interval not in (1, 4, 8, 12, 24)",
    ),
    ("rate_feed", "line_id", "period", "effective_to <= effective_from"),
    ("rate_feed", "line_id", "rate_range", "abs(rate_value) >= 1.0000005"),
    ("price_feed", "line_id", "positive_price", "price < 0.000000005"),
    (
        "arbitrage_opportunities",
        "arbitrage_id",
        "different_markets",
        "market1_id = market2_id",
    ),
)

_JOIN_BY_NAME = f"join {MARKET_LOOKUP} using (exchange_code, token_symbol)"

AUDIT_UNIQUE_KEYS = " union all ".join(
    f"""
    select '{name}' as key_name, min(line_id) as first_line_id, count(line_id) as line_count,
        count(*) - count(line_id) as stored_count
    from (select distinct line_id, {key} from {source} union all select null, {key} from {target})
    where columns(* exclude line_id) is not null
    group by {key} having count(*) > 1 and count(line_id) > 0
    """
    for name, key, source, target in (
        ("exchange_name", "name", "exchange_feed", "exchanges"),
        ("exchange_code", "code", "exchange_feed", "exchanges"),
        ("token_symbol", "symbol", "token_feed", "tokens"),
        ("market_token", "exchange_id, token_id", MARKET_LINES, "markets"),
        ("market_symbol", "exchange_id, symbol", MARKET_LINES, "markets"),
        (
            "rate_start",
            "market_id, effective_from",
            f"rate_feed {_JOIN_BY_NAME}",
            "funding_rates",
        ),
        (
            "price_time",
            "market_id, last_update",
            f"{PRICE_LINES} {_JOIN_BY_NAME}",
            "market_prices",
        ),
    )
)

AUDIT_ONE_CURRENT = f"""
select market_id, count(*) - count(line_id) as stored_count, count(line_id) as line_count,
    min(effective_from) as first_from, max(effective_from) as last_from
from (from funding_rates union all by name from {RATE_LINES} {_JOIN_BY_NAME})
where is_current group by market_id having count(*) > 1
"""

_KNOWN_CODE = "exists (from exchanges where code = t.exchange_code)"
_KNOWN_SYMBOL = "exists (from tokens where tokens.symbol = t.token_symbol)"
_KNOWN_MARKET = f"""exists (
    from {MARKET_LABELS} where exchange = t.exchange_code and token = t.token_symbol
)"""

AUDIT_MISSING_PARENTS = _build_violations_query(
    *(
        (feed, "line_id", violation, f"not {is_known}")
        for feed in ("market_feed", "rate_feed", "price_feed")
        for violation, is_known in (
            ("exchange_code", _KNOWN_CODE),
            ("token_symbol", _KNOWN_SYMBOL),
        )
    ),
    *(
        (
            feed,
            "line_id",
            "market",
            f"{_KNOWN_CODE} and {_KNOWN_SYMBOL} and not {_KNOWN_MARKET}",
        )
        for feed in ("rate_feed", "price_feed")
    ),
    *(
        (
            table,
            row_id,
            column,
            f"not exists (from {parent} p where p.{parent_id} = t.{column})",
        )
        for table, row_id, column, parent, parent_id in (
            ("markets", "market_id", "exchange_id", "exchanges", "exchange_id"),
            ("markets", "market_id", "token_id", "tokens", "token_id"),
            ("funding_rates", "funding_rate_id", "market_id", "markets", "market_id"),
            ("market_prices", "price_id", "market_id", "markets", "market_id"),
            (
                "arbitrage_opportunities",
                "arbitrage_id",
                "market1_id",
                "markets",
                "market_id",
            ),
            (
                "arbitrage_opportunities",
                "arbitrage_id",
                "market2_id",
                "markets",
                "market_id",
            ),
        )
    ),
)

MISSPELT_MARKET_NAMES = " union all ".join(f"""
    select '{feed}' as table_name, exchange_code, token_symbol, min(market_id) as market_id,
        count(distinct line_id) as line_count
    from (from {feed} t where not {_KNOWN_MARKET}) join {MARKET_LABELS}
        on upper(trim(exchange, ' ')) = upper(trim(exchange_code, ' '))
        and upper(trim(token, ' ')) = upper(trim(token_symbol, ' '))
    group by all having count(distinct market_id) = 1
    """ for feed in ("rate_feed", "price_feed"))

FUNDING_RATE_GAPS = """
select a.market_id, a.effective_to as gap_from, min(b.effective_from) as gap_to,
    epoch_us(gap_to) - epoch_us(gap_from) as gap_micros
from funding_rates a join funding_rates b using (market_id)
where b.effective_from > a.effective_from
group by a.funding_rate_id, a.market_id, a.effective_to having gap_micros > 0
"""

_OVERLAPS_EARLIER_VERSION = """exists (
    from funding_rates e where e.market_id = t.market_id and e.effective_from < t.effective_from
        and (e.effective_to is null or e.effective_to > t.effective_from)
)"""
_HAS_MIXED_TOKENS = f"""arbitrage_id in (
    select arbitrage_id from arbitrage_opportunities {LEG_LABEL_JOINS} where l1.token_id != l2.token_id
)"""

AUDIT_DOCUMENTED_RULES = _build_violations_query(
    (
        "funding_rates",
        "funding_rate_id",
        "flag_mismatch",
        "is_current != (effective_to is null)",
    ),
    ("funding_rates", "funding_rate_id", "overlap", _OVERLAPS_EARLIER_VERSION),
    ("arbitrage_opportunities", "arbitrage_id", "token_mismatch", _HAS_MIXED_TOKENS),
)

MARKET_COVERAGE = f"""
select market_id, exchange, token, coalesce(ticks, 0) as tick_count, last_update,
    case when rate_value is null and ticks is null then 'no_data'
        when rate_value is null then 'no_rate'
        when ticks is null then 'no_price'
        when epoch_us({HISTORY_END}) - epoch_us(last_update) > {HOUR_US} then 'stale'
        else 'ok' end as status,
    (select count(*) from {CURRENT_STATE} s where s.token_id = l.token_id and s.market_id != l.market_id)
        as partner_count
from {MARKET_LABELS} l left join {CURRENT_RATES} using (market_id) left join (
    select market_id, count(*) as ticks, max(last_update) as last_update
    from market_prices group by all
) using (market_id)
"""
