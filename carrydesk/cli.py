"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carrydesk import queries
from carrydesk.errors import CarrydeskError
from carrydesk.functions.clock import HOUR, now, utc
from carrydesk.jobs import history, lifecycle, loads, publish, rebuild, refresh
from carrydesk.operators.grid import Grid
from carrydesk.plans.inventory import control_totals
from carrydesk.plans.market_history import get_market_history
from carrydesk.session import build_session
from carrydesk.sources.arrivals import read_feed_stream
from carrydesk.sources.catalog import (
    DELISTINGS,
    FEED_TARGETS,
    OPPORTUNITIES,
    PRICE_FEED,
    RATE_FEED,
    STORED_TABLES,
)
from carrydesk.sources.schema import Table
from carrydesk.sources.store import Store, open_tables
from carrydesk.sources.tables import CsvExport, Export
from carrydesk.streaming import ingest, monitors, ticks

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_FEEDS_BY_NAME = {feed.name: feed for feed in FEED_TARGETS}
_TABLES_BY_NAME = {table.name: table for table in STORED_TABLES}
_MONITORS = {
    "board": monitors.keep_price_board,
    "health": monitors.watch_feed_health,
    "bars": ticks.build_bars,
    "sessions": ticks.track_sessions,
    "alerts": ticks.raise_alerts,
}


def available_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{topic}")
        for topic in queries.TOPICS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if it is rejected or its input is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("carrydesk").setLevel(logging.INFO)
    store = Store(SparkSession.getActiveSession() or build_session(), args.store)
    if store.version == 0 and args.run not in _STORE_OPTIONAL_COMMANDS:
        log.error(
            "there is no store at %s; make one with reset, import or rebuild",
            args.store,
        )
        return 1
    try:
        args.run(store, args)
    except (CarrydeskError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _reset(store: Store, _: Namespace) -> None:
    """Drop everything in the store and create the six empty tables."""
    lifecycle.reset(store)


def _import(store: Store, args: Namespace) -> None:
    """Overwrite the store with a validated copy of the six exported tables."""
    lifecycle.import_tables(store, _open_export(store, args), args.strict)
    control_totals(store).show(truncate=False)


def _load(store: Store, args: Namespace) -> None:
    """Load a feed into its target table, skipping existing rows."""
    feed = _FEEDS_BY_NAME[args.feed]
    result = loads.load_feed(store, feed, _open_export(store, args).as_delivered(feed))
    log.info("inserted %d rows", result.inserted.count())


def _load_opportunities(store: Store, args: Namespace) -> None:
    """Atomically append externally computed opportunities."""
    source_df = _open_export(store, args).as_delivered(OPPORTUNITIES)
    log.info(
        "inserted %d rows", loads.load_opportunities(store, source_df, args.at).count()
    )


def _generate_markets(store: Store, args: Namespace) -> None:
    """Create a market for every token on each of the given exchanges."""
    new_markets = loads.generate_markets(
        store, args.exchanges, args.quote, args.interval
    )
    log.info("listed %d markets", new_markets.count())


def _merge_rates(store: Store, args: Namespace) -> None:
    """Merge the rate feed into the history, closing superseded versions."""
    history.merge_rate_feed(store, _open_export(store, args).checked(RATE_FEED))


def _refresh(store: Store, args: Namespace) -> None:
    """Append a snapshot of the profitable pairs."""
    refresh.refresh(store, args.at)


def _scheduled_run(store: Store, args: Namespace) -> None:
    """Ingest the rates and prices that arrived since the last run, then append a snapshot."""
    feeds = _open_export(store, args)
    rate_feed = feeds.checked(RATE_FEED)
    price_feed = feeds.checked(PRICE_FEED)
    refresh.refresh_from_feeds(store, rate_feed, price_feed, args.at or now())


def _backfill(store: Store, args: Namespace) -> None:
    """Backfill the historical snapshots that are missing from the archive."""
    refresh.backfill(store, Grid(args.start, args.end, args.hours * HOUR))


def _publish(store: Store, args: Namespace) -> None:
    """Write the six standard reports."""
    publish.publish_reports(open_tables(store.spark, store.location), args.output)


def _rebuild(store: Store, args: Namespace) -> None:
    """Reset the store, load it from the feeds, refresh, publish and show the best pairs."""
    feeds = _open_export(store, args)
    rebuild.rebuild_from_feeds(feeds, store, args.exchanges, args.at).show(
        truncate=False
    )


def _delist(store: Store, args: Namespace) -> None:
    """Delete the delisted exchanges, tokens and markets, cascading to dependent rows."""
    deleted_df = lifecycle.delist(store, _open_export(store, args).checked(DELISTINGS))
    deleted_df.groupBy("table_name").count().show(truncate=False)


def _thin(store: Store, args: Namespace) -> None:
    """Downsample prices before a cutoff to one tick per market and hour."""
    history.downsample_prices(store, args.cutoff)


def _compact(store: Store, args: Namespace) -> None:
    """Compact a fragmented table and print the folders that the store no longer uses."""
    lifecycle.compact(store, _TABLES_BY_NAME[args.table])
    _unused(store, args)


def _maintain(store: Store, args: Namespace) -> None:
    """Apply delistings and downsample prices, then print unused folders from earlier runs."""
    lifecycle.maintain(
        store, _open_export(store, args).checked(DELISTINGS), args.cutoff
    ).show()
    _unused(store, args)


def _unused(store: Store, _: Namespace) -> None:
    """Print the folders that the store no longer uses, one per line, so they can be deleted."""
    for folder in store.unused_folders():
        print(folder)


def _history(store: Store, args: Namespace) -> None:
    """Look up all rates and ticks of the given markets; show the latest or write them all."""
    _write_or_show(
        get_market_history(open_tables(store.spark, store.location), args.market_id),
        args,
    )


def _query(store: Store, args: Namespace) -> None:
    """Run a query on a store or a folder of exports; show its first rows or write them all."""
    _write_or_show(available_queries()[args.name](store.spark, store.location), args)


def _sql(store: Store, args: Namespace) -> None:
    """Run a Spark SQL statement over the six tables; show its first rows or write them all."""
    open_tables(store.spark, store.location).create_views()
    _write_or_show(store.spark.sql(args.statement), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _stream(store: Store, args: Namespace) -> None:
    """Stream the feeds into the store to update its prices, rates or snapshots."""
    if args.keep == "prices":
        query = ingest.ingest_prices(
            _read_feed_stream(store, args, PRICE_FEED), store, args.every
        )
    elif args.keep == "rates":
        query = ingest.ingest_rates(
            _read_feed_stream(store, args, RATE_FEED), store, args.every
        )
    else:
        streams = (
            _read_feed_stream(store, args, feed) for feed in (RATE_FEED, PRICE_FEED)
        )
        query = ingest.refresh_continuously(*streams, store, args.every)
    query.awaitTermination()


def _watch(store: Store, args: Namespace) -> None:
    """Maintain a live view of the price feed in a separate store."""
    tables = open_tables(store.spark, store.location)
    output_store = Store(store.spark, args.output)
    start_monitor = _MONITORS[args.view]
    start_monitor(
        _read_feed_stream(store, args, PRICE_FEED), tables, output_store, args.every
    ).awaitTermination()


def _open_export(store: Store, args: Namespace) -> Export:
    return (CsvExport if args.csv else Export)(store.spark, args.input)


def _read_feed_stream(store: Store, args: Namespace, feed: Table) -> DataFrame:
    return read_feed_stream(
        store.spark, feed, Export(store.spark, args.input).path(feed)
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGUMENTS = {
    "store": {"help": "the store's location"},
    "input": {"help": "a folder that holds <name>.parquet for each table or feed"},
    "output": {"help": "where to write"},
    "feed": {"choices": _FEEDS_BY_NAME},
    "table": {"choices": _TABLES_BY_NAME},
    "name": {
        "choices": available_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "market_id": {"type": int, "nargs": "+"},
    "statement": {"help": "for example: select count(*) from markets"},
    "keep": {"choices": ("prices", "rates", "snapshots")},
    "view": {"choices": _MONITORS},
    "start": {"type": utc, "help": "the first instant"},
    "end": {"type": utc, "help": "the last instant"},
    "cutoff": {"type": utc, "help": "ticks from this instant on all stay"},
    "--at": {
        "type": utc,
        "help": "the run's instant, UTC unless stated; by default now",
    },
    "--hours": {"type": int, "default": 8, "help": "the time between instants"},
    "--every": {
        "type": _seconds,
        "help": "seconds between triggers; by default catch up and stop",
    },
    "--exchanges": {"nargs": "+", "required": True, "metavar": "CODE"},
    "--quote": {"default": loads.DEFAULT_QUOTE},
    "--interval": {"type": int, "default": loads.DEFAULT_INTERVAL, "help": "in hours"},
    "--strict": {"action": "store_true", "help": "refuse tables that break a rule"},
    "--csv": {"action": "store_true", "help": "read <name>.csv instead"},
    "--output": {"help": "a new Parquet folder"},
}

_COMMANDS = {
    "reset": (_reset, []),
    "import": (_import, ["input", "--csv", "--strict"]),
    "load": (_load, ["input", "feed", "--csv"]),
    "load-opportunities": (_load_opportunities, ["input", "--csv", "--at"]),
    "generate-markets": (_generate_markets, ["--exchanges", "--quote", "--interval"]),
    "merge-rates": (_merge_rates, ["input", "--csv"]),
    "refresh": (_refresh, ["--at"]),
    "scheduled-run": (_scheduled_run, ["input", "--csv", "--at"]),
    "backfill": (_backfill, ["start", "end", "--hours"]),
    "publish": (_publish, ["output"]),
    "rebuild": (_rebuild, ["input", "--csv", "--exchanges", "--at"]),
    "delist": (_delist, ["input", "--csv"]),
    "thin": (_thin, ["cutoff"]),
    "compact": (_compact, ["table"]),
    "maintain": (_maintain, ["input", "cutoff", "--csv"]),
    "unused": (_unused, []),
    "history": (_history, ["market_id", "--output"]),
    "query": (_query, ["name", "--output"]),
    "sql": (_sql, ["statement", "--output"]),
    "stream": (_stream, ["input", "keep", "--every"]),
    "watch": (_watch, ["input", "output", "view", "--every"]),
}

# These commands create the store, or can read a folder of exports instead.
_STORE_OPTIONAL_COMMANDS = (
    _reset,
    _import,
    _rebuild,
    _publish,
    _history,
    _query,
    _sql,
    _watch,
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "carrydesk", description="Compare perpetual futures across exchanges."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("store", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
