"""Building blocks of the DuckDB statements that the tests compare the queries with.

DuckDB divides decimals as doubles, so exact measures are worked out on 128-bit whole numbers:
`r` is a rate in millionths and `p` a price in hundred-millionths.
"""

from __future__ import annotations

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

HISTORY_START = "timestamptz '2024-01-25 00:00:00+00'"
HISTORY_END = "timestamptz '2024-02-01 00:00:00+00'"
FEEDS_END = "timestamptz '2024-02-03 00:00:00+00'"


def rounded(
    numerator: str, denominator: str, precision: int = 32, scale: int = 6
) -> str:
    """A quotient of whole numbers, in units of the last place, rounded halves away from zero."""
    top = f"({numerator})::hugeint"
    bottom = f"({denominator})::hugeint"
    units = f"sign({top}) * ((2 * abs({top}) + {bottom}) // (2 * {bottom}))"
    return (
        f"(({units})::decimal(30,0) * 0.{'1':0>{scale}})::decimal({precision},{scale})"
    )


def price_to_units(price: str) -> str:
    """A price as a whole number."""
    return f"({price}::decimal(28,8) * 100000000)::hugeint"


def rate_to_units(rate: str) -> str:
    """A rate as a whole number."""
    return f"({rate}::decimal(28,6) * 1000000)::hugeint"


def change_pct(base: str, other: str, precision: int = 32) -> str:
    """The change from one price to another, in percent."""
    difference = f"({price_to_units(other)} - {price_to_units(base)}) * 100000000"
    return rounded(difference, price_to_units(base), precision)


def period(time: str, length: int) -> str:
    """The number of the period of `length` microseconds that holds `time`."""
    return f"(epoch_us({time}) // {length} - (epoch_us({time}) % {length} < 0)::int)"


def time_grid_sql(start: str, end: str, hours: int) -> str:
    """A column `moment` of evenly spaced instants."""
    series = f"generate_series(epoch_us({start}), epoch_us({end}), {hours * HOUR_US})"
    return f"(select make_timestamptz(us) as moment from {series} s(us))"


def greedy_dedup_sql(rows: str, scope: str, claims: str, order: str) -> str:
    """The `rows` that are accepted when taken strictly one by one."""
    return f"""(
        with recursive turns as (
            select *, {scope} as scope, {claims} as claims,
                row_number() over (partition by {scope} order by {order}) as turn
            from {rows}
        ), walk(scope, turn, held, is_accepted) as (
            select distinct scope, 0::bigint, []::varchar[], false from turns
            union all
            select t.scope, t.turn, if(list_has_any(held, claims), held, held || claims),
                not list_has_any(held, claims)
            from walk w join turns t on t.scope = w.scope and t.turn = w.turn + 1
        )
        select turns.* from turns join walk using (scope, turn) where is_accepted
    )"""


def scored_pairs_sql(state: str, group: str = "token_id") -> str:
    """The long/short pairs of `state`. `gain` is the profit times leg 1's price."""
    legs = f"(select *, {rate_to_units('rate_value')} as r, {price_to_units('price')} as p from {state})"
    return f"""(
        select {group}, a.market_id as market1_id, b.market_id as market2_id,
            a.rate_value as funding_rate1, b.rate_value as funding_rate2,
            a.price as price1, b.price as price2, a.p as p1,
            (b.rate_value - a.rate_value)::decimal(9,6) as funding_spread,
            {change_pct("a.price", "b.price")} as price_spread_pct,
            100 * (b.r - a.r) * a.p - abs(b.p - a.p) * 100000000 as gain,
            {rounded("gain", "a.p")} as expected_profit_pct
        from {legs} a join {legs} b using ({group}) where a.r < b.r
    )"""


def rates_as_of_sql(moments: str) -> str:
    """Each market's rate in force at each of `moments`."""
    return f"""(
        from (
            from funding_rates join {moments} on effective_from <= moment
            qualify effective_from = max(effective_from) over (partition by market_id, moment)
        ) where effective_to is null or effective_to > moment
    )"""


def prices_as_of_sql(moments: str) -> str:
    """Each market's last tick at each of `moments`."""
    return f"""(
        select market_id, moment, arg_max(price, last_update) as price,
            max(last_update) as last_update
        from market_prices join {moments} on last_update <= moment group by all
    )"""


SNAPSHOT_VALUES = """funding_rate1, funding_rate2, price1, price2, funding_spread,
    price_spread_pct::decimal(12,6) as price_spread_pct,
    expected_profit_pct::decimal(12,6) as expected_profit_pct"""

PROFIT_DESC_ORDER = "(gain * 2000000 + p1) // (2 * p1) desc, market1_id, market2_id"

MARKET_LABELS = """(
    select market_id, exchange_id, token_id, code as exchange, tokens.symbol as token,
        markets.symbol as market_symbol, funding_interval
    from markets join exchanges using (exchange_id) join tokens using (token_id)
)"""

LEG_LABEL_JOINS = f"""join {MARKET_LABELS} l1 on l1.market_id = market1_id
    join {MARKET_LABELS} l2 on l2.market_id = market2_id"""

MARKET_LOOKUP = f"""(
    select exchange as exchange_code, token as token_symbol, market_id, token_id from {MARKET_LABELS}
)"""

CURRENT_RATES = (
    "(select market_id, rate_value, effective_from from funding_rates where is_current)"
)

LATEST_TICKS = """(
    select market_id, arg_max(price, last_update) as price, max(last_update) as last_update
    from market_prices group by all
)"""

CURRENT_STATE = f"(from {MARKET_LABELS} join {CURRENT_RATES} using (market_id) join {LATEST_TICKS} using (market_id))"

HOURLY_CLOSES = f"""(
    select market_id, token_id, exchange_id, {period("last_update", HOUR_US)} as hour_number,
        arg_max(price, last_update) as close_price
    from market_prices join markets using (market_id) group by all
)"""

REFRESH_RUNS = """(
    select calculated_at, row_number() over (order by calculated_at) as run
    from arbitrage_opportunities group by calculated_at
)"""

PRICE_LINES = """(
    select distinct * replace (round(price, 8) as price),
        epoch_us(loaded_at) - delay_ms::hugeint * 1000 as us,
        make_timestamptz(
            (case when us between -62135596800000000 and 253402300799999999 then us end)::bigint
        ) as last_update
    from price_feed
)"""

IS_VALID_PRICE = (
    "coalesce(price > 0 and price < 1000000000000 and last_update is not null, false)"
)

RATE_LINES = (
    "(select distinct * replace (round(rate_value, 6) as rate_value) from rate_feed)"
)

FEED_TICKS = f"""(
    select market_id, token_id, price::decimal(20,8) as price, last_update, line_id, loaded_at
    from {PRICE_LINES} join {MARKET_LOOKUP} using (exchange_code, token_symbol)
    where {IS_VALID_PRICE}
)"""

DISTINCT_TICKS = f"""(
    from {FEED_TICKS} qualify line_id = min(line_id) over (partition by market_id, last_update)
)"""

RATE_OBSERVATIONS = f"""(
    select market_id, rate_value::decimal(9,6) as rate_value, effective_from, line_id, loaded_at
    from {RATE_LINES} join {MARKET_LOOKUP} using (exchange_code, token_symbol)
    where abs(rate_value) <= 1 and effective_from is not null
)"""


def merged_state_as_of_sql(moments: str) -> str:
    """Each market's rate and price once the lines that arrived by each moment are merged in."""
    return f"""(
        with gained as (
            select moment, market_id, effective_from, arg_min(rate_value, line_id) as rate_value
            from {RATE_OBSERVATIONS} anti join funding_rates using (market_id, effective_from)
            join {moments} on loaded_at <= moment group by all
        ), versions as (
            from gained union all
            select moment, market_id, effective_from, rate_value from funding_rates f, {moments} m
            where is_current
                or exists (from gained g where g.market_id = f.market_id and g.moment = m.moment)
        ), rates as (
            select moment, market_id, arg_max(rate_value, effective_from) as rate_value
            from versions group by all
        ), ticks as (
            from (from {LATEST_TICKS} union all by name from {FEED_TICKS}), {moments}
            where coalesce(loaded_at <= moment, true)
            qualify 1 = row_number() over (
                partition by moment, market_id order by last_update desc, line_id nulls first
            )
        )
        select moment, market_id, markets.token_id, rate_value, price
        from rates join ticks using (moment, market_id) join markets using (market_id)
    )"""
