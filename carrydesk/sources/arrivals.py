"""Streaming Parquet file sources for feeds."""

from __future__ import annotations

import math
import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.session import new_temp_path, get_shuffle_partitions
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.schema import Table
from carrydesk.sources.tables import Export

BYTES_PER_TASK = 128 * 2**20


def read_feed_stream(
    spark: SparkSession, feed: Table, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream `feed` from the file or landing folder at `path`, oldest file first.

    A backlog is processed in micro-batches of `files_per_trigger` files or, by default, of about
    `BYTES_PER_TASK` bytes per shuffle partition.
    """
    reader = spark.readStream.schema(feed.schema)
    if files_per_trigger is None:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_TASK * get_shuffle_partitions(spark)
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source accepts a single file only if its path is a glob pattern.
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(folder, f"{{{name}}}"))


def replay_in_line_order(export: Export, feed: Table, max_triggers: int) -> DataFrame:
    """Replay an unordered feed export as a stream in ascending `line_id` order.

    The records are range-partitioned by id into files with increasing modification times, which
    are then read in at most `max_triggers` micro-batches.
    """
    spark = export.spark
    folder = new_temp_path(spark, feed.name)
    file_count = max(max_triggers, get_shuffle_partitions(spark))
    # Salt with the source partition id so a heavily duplicated `line_id` can span adjacent files.
    salted_df = export.read(feed).withColumn("origin", F.spark_partition_id())
    salted_df.repartitionByRange(file_count, "line_id", "origin").drop(
        "origin"
    ).write.parquet(folder)

    fs = HadoopFileSystem(spark, folder)
    file_names = fs.names(folder)
    start_seconds = int(time.time()) - len(file_names)
    for mtime_seconds, name in enumerate(file_names, start_seconds):
        fs.set_modified(f"{folder}/{name}", mtime_seconds * 1000)
    return read_feed_stream(
        spark, feed, folder, math.ceil(len(file_names) / max_triggers)
    )
