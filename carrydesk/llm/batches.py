"""Process texts in Python in bounded batches, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carrydesk.llm.ragged import RaggedArray, chunk_row_ranges

# Processing a chunk allocates arrays many times its size, which should roughly fit in CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default-sized text batches are held in several copies outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH)


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield chunks of up to `max_rows` whole texts. Only a single text may exceed `CHUNK_BYTES`."""
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for start, end in chunk_row_ranges(
            RaggedArray.of_bytes(array).offsets, CHUNK_BYTES, max_rows
        ):
            yield array.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing each once it reaches `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would retain between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to chunks of texts. It must return one `return_type` value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in text_chunks(texts)])
        release_memory()
        return results

    return apply_in_chunks(text)
