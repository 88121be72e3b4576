"""End-to-end CLI tests, from the initial load to a scheduled run."""

from carrydesk.cli import main
from carrydesk.functions.clock import utc
from carrydesk.sources.store import Store
from carrydesk.streaming.monitors import PRICE_BOARD
from tests.support.example import LISTING_EXCHANGES, example_feeds
from tests.support.tables import write_folder


def run(*commands):
    for command in commands:
        assert main([str(arg) for arg in command]) == 0


def test_loads_store_and_publishes_reports(spark, tmp_path, capsys):
    feeds = write_folder(tmp_path / "feeds", example_feeds(utc("2024-02-01")))
    store = tmp_path / "store"
    run(
        ("reset", store),
        ("load", store, feeds, "exchange_feed"),
        ("load", store, feeds, "token_feed"),
        (
            "generate-markets",
            store,
            "--exchanges",
            *LISTING_EXCHANGES,
            "--quote",
            "USD",
        ),
        ("merge-rates", store, feeds),
        ("stream", store, feeds, "prices"),
        ("watch", store, feeds, tmp_path / "live", "board"),
        ("publish", store, tmp_path / "reports"),
        ("query", store, "latest_prices", "--output", tmp_path / "prices"),
        ("query", store, "market_catalog"),
        ("history", store, 1, 2),
        (
            "sql",
            store,
            "select max(rate_value) from funding_rate join markets using (market_id)",
        ),
    )
    stdout = capsys.readouterr().out
    assert "|BTCUSD " in stdout and "|0.000210 " in stdout
    assert spark.read.parquet(str(tmp_path / "prices")).count() == 12
    assert Store(spark, str(tmp_path / "live")).read(PRICE_BOARD).count() == 12
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "ranked_opportunities")).count()
        == 12
    )


def test_backfills_and_maintains_imported_store(awkward, store):
    run(
        ("import", store.location, awkward.location, "--strict"),
        ("backfill", store.location, "2024-01-27", "2024-01-28", "--hours", 24),
        ("scheduled-run", store.location, awkward.location, "--at", "2024-02-02"),
        ("thin", store.location, "2024-01-31"),
        ("compact", store.location, "funding_rates"),
        ("maintain", store.location, awkward.location, "2024-01-31"),
    )
    runs = store.catch_up().opportunities.select("calculated_at")
    assert runs.subtract(awkward.opportunities.select("calculated_at")).count() == 3
    assert store.prices.count() < awkward.prices.count()


def test_rejects_duplicate_opportunity_load(awkward, awkward_store, tmp_path):
    input_df = awkward.opportunities.limit(1).drop("arbitrage_id", "calculated_at")
    input_df.write.parquet(str(tmp_path / "arbitrage_opportunities.parquet"))
    command = [
        "load-opportunities",
        awkward_store.location,
        str(tmp_path),
        "--at",
        "2030-01-01",
    ]
    assert [main(command), main(command)] == [0, 1]


def test_rejected_job_exits_with_status_one(awkward_store):
    command = ["refresh", awkward_store.location, "--at", "2024-02-01T05:45+05:45"]
    assert [main(command), main(command)] == [0, 1]


def test_unknown_location_does_not_create_store(store):
    assert main(["refresh", store.location]) == 1
    assert store.catch_up().version == 0


def test_missing_input_is_reported_without_a_traceback(awkward_store, tmp_path, caplog):
    assert (
        main(["load", awkward_store.location, str(tmp_path / "nowhere"), "price_feed"])
        == 1
    )
    assert "nowhere/price_feed.parquet" in caplog.text


def test_backfill_rejects_end_before_start(awkward_store):
    assert main(["backfill", awkward_store.location, "2024-02-01", "2024-01-01"]) == 1


def test_every_table_has_view_with_singular_name(awkward):
    names = (
        "exchange token market funding_rate market_price arbitrage_opportunity".split()
    )
    run(
        (
            "sql",
            awkward.location,
            " union ".join(f"select count(*) from {name}" for name in names),
        )
    )
