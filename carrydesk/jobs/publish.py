"""Publish the six standard reports as plain Parquet folders."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame

from carrydesk.functions.clock import now
from carrydesk.plans.markets import current_prices, current_rates, market_labels
from carrydesk.plans.reports import standard_reports
from carrydesk.session import checkpoint, run_concurrently
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.tables import TableSource


def publish_reports(tables: TableSource, output_dir: str) -> dict[str, DataFrame]:
    """Write each report to `<output_dir>/<report>` and return the published DataFrames.

    Reading a report's files in name order preserves its row order. All six reports are staged and
    then moved into place, so a folder never holds a partial version or a mix of versions. Replaced
    versions are kept under `<output_dir>/_editions`. The histories are read once for all reports.
    """
    spark = tables.spark
    fs = HadoopFileSystem(tables.spark, output_dir)
    shared_inputs = (
        market_labels(tables),
        current_rates(tables.open_rates),
        current_prices(tables),
    )
    reports = standard_reports(
        *run_concurrently(spark, [partial(checkpoint, df) for df in shared_inputs])
    )
    staging_dir = f"{output_dir}/_editions/{now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    writes = [
        partial(df.write.parquet, f"{staging_dir}/{name}")
        for name, df in reports.items()
    ]
    run_concurrently(spark, writes)

    published = {}
    for name, df in reports.items():
        if fs.exists(report_dir := f"{output_dir}/{name}"):
            fs.move(report_dir, f"{staging_dir}/replaced_{name}")
        fs.move(f"{staging_dir}/{name}", report_dir)
        published[name] = spark.read.schema(df.schema).parquet(report_dir)
    return published
