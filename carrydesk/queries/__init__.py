"""Entry points for all jobs and reports. Each `query(spark, folder)` returns a DataFrame.

`folder` contains the tables and feeds as `<name>.parquet`. Queries that only read stored tables
also accept a store path. Inputs are never modified: a query that writes uses its own store in the
cluster's shared directory. Keyword argument defaults come from `queries.defaults`.

Each module has a matching `<module>_sql` with DuckDB reference queries used by the tests.
"""

TOPICS = (
    "reports",
    "upkeep",
    "loads",
    "audits",
    "snapshots",
    "archive",
    "screening",
    "history",
    "spreads",
    "venues",
    "streams",
    "models",
)
