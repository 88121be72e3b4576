"""Shared DataFrame helpers for column expressions, intermediate tables and training samples."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.session import new_temp_path, get_shuffle_partitions, task_rows

# A sample of n is drawn from about 2n + this many candidates; the odds of a shortfall are 1e-20.
SAMPLE_MARGIN = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def middle_substring(text: Column, length: int) -> Column:
    """Return up to `length` characters from the middle of `text`, to avoid headers and footers."""
    start = F.greatest((F.length(text) - length) / 2, F.lit(0)).cast("int") + 1
    return text.substr(start, F.lit(length))


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Embed `values` in the plan as a single constant rather than one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unused_column_name(df, name) if name in existing_names else name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a column, replacing any column of the same name.

    `struct` is evaluated once per row. Spark would inline a plain column into a later filter on one
    of its fields, running its UDF twice and in two Python workers per task. Generator output is
    not inlined, and filters on the other columns are still pushed down to the scan.
    """
    temp_name = unused_column_name(df, "fields")
    df = df.withColumn(temp_name, F.explode_outer(F.array(struct)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def materialize_to_parquet(
    df: DataFrame, purpose: str, bucket_by: str | None = None
) -> DataFrame:
    """Write `df` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. With `bucket_by`,
    later joins on that column do not shuffle it.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, purpose)
    if bucket_by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Bucketing requires a catalog table. Dropping an external table leaves its files in place.
    table_name = f"carrydesk_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), bucket_by)
    writer.saveAsTable(table_name, format="parquet", path=path)
    table = spark.table(table_name)
    spark.sql(f"drop table {table_name}")
    return table


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `df` to at most the number of partitions needed for `row_count` narrow rows.

    Every task costs driver memory, however few rows it has, and a checkpoint passes its shuffle
    partition count on to all downstream readers. Do not use this on the result of a shuffled hash
    join, where a task would retain the hash tables of all its partitions until it finishes.
    """
    return df.coalesce(row_count // task_rows(df.sparkSession) + 1)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per id with `quality` 0 or 1, dropping ids that have both."""
    binary_labels = labels.select(doc_id(), F.col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    min_max = F.min("quality").alias("label"), F.max("quality").alias("highest")
    return (
        binary_labels.dropna()
        .groupBy("doc_id")
        .agg(*min_max)
        .filter("label = highest")
        .drop("highest")
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    limit: int,
    class_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return (doc_id, label, text) for up to `limit` `labels` (doc_id, label), sampled by id hash.

    With `class_sizes`, the sample is balanced across classes as far as their sizes allow.
    The ids are sampled first and broadcast, so only sampled texts are shuffled. If several texts
    share an id, the last in byte order is kept.
    """
    if class_sizes is None:
        population = F.lit(labels.count())
    else:
        population = F.create_map(*map(F.lit, chain(*class_sizes.items())))[
            F.col("label")
        ]
    sampled = bottom_k_by_rank(
        labels.select((uniform("doc_id") * population).alias("rank"), "*"), limit
    )
    joined = documents.select(doc_id(), "text").join(
        F.broadcast(sampled.drop("rank")), "doc_id"
    )
    return joined.groupBy("doc_id", "label").agg(F.max(document_text()).alias("text"))


def bottom_k_by_rank(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` distinct rows with the lowest `rank`, which must be the first column.

    A rank is `uniform` times the row count, so the cutoff can be estimated up front. Pre-filtering
    on it bounds the rows sent to the single final task, regardless of the partition count.
    """
    candidates = df.filter(F.col("rank") < 2 * limit + SAMPLE_MARGIN).distinct()
    return candidates.orderBy(*df.columns).limit(limit)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
