"""Temporary Spark configuration overrides for tests and fixtures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from carrydesk.session import TASK_ROWS_SETTING

# Force the large-data code paths on small tables: hot-key splitting and shuffle joins.
LARGE_DATA_SETTINGS = {TASK_ROWS_SETTING: 8, "spark.sql.autoBroadcastJoinThreshold": -1}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the original values on exit."""
    originals = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in originals.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
