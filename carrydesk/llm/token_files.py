"""Binary token files for training: flat token id arrays with Elias-Fano document boundaries.

A folder contains parts and a Parquet `manifest` that lists each part with its global token offset,
`start`. A part consists of two little-endian files:

- `<name>.bin` contains only the concatenated token ids of its documents and can be memory-mapped.
- `<name>.idx` contains a header and two Elias-Fano sequences: the document boundary offsets, and
  the `doc_id`s relative to the first. A 1,000-token document takes about 14 bits instead of 128.

Tasks write through `pyarrow.fs`, so the folder can be a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrydesk.llm.batches import coalesce_batches
from carrydesk.llm.corpus import doc_id, document_text
from carrydesk.llm.elias_fano import EliasFano
from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets, chunk_row_ranges
from carrydesk.llm.tokenizer import ID_TYPE, DocumentEncoder
from carrydesk.session import checkpoint, get_shuffle_partitions
from carrydesk.sources.files import HadoopFileSystem
from carrydesk.sources.literals import create_literal_df

MAGIC = b"TOKENEF1"
# Magic bytes, bytes per token id, number of leading null `doc_id`s, and first non-null `doc_id`.
HEADER = "<8sBIq"

PART_TOKENS = 1 << 28
PART_DOCUMENTS = 1 << 19
ENCODE_BYTES = 24 << 20
READ_TOKENS = 1 << 20
READ_DOCUMENTS = 1 << 13

PART_SCHEMA = "task long, name string, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

_EncodedBatch = tuple[pa.Array, RaggedArray]


@dataclass(frozen=True)
class TokenPart:
    """Random-access reader for the documents of one part. Only the index is held in memory."""

    location: str
    id_type: np.dtype
    unnamed: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, folder: str, name: str) -> TokenPart:
        """Load the index of the part listed as `name` in the manifest of `folder`."""
        filesystem, path = _resolve_filesystem(location := f"{folder}/{name}")
        with filesystem.open_input_stream(f"{path}.idx") as stream:
            magic, id_bytes, *doc_id_fields = struct.unpack(
                HEADER, stream.read(struct.calcsize(HEADER))
            )
            if magic != MAGIC:
                raise ValueError(f"{location}.idx is not a token index")
            sequences = EliasFano.read(stream), EliasFano.read(stream)
        return cls(location, np.dtype(f"<u{id_bytes}"), *doc_id_fields, *sequences)

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, first: int, end: int) -> np.ndarray:
        """Return the start offsets of documents in `[first, end)`, plus the final end offset."""
        return self.boundaries.values_at(np.arange(first, end + 1)).astype(np.int64)

    def doc_ids(self, first: int, end: int) -> pa.Array:
        """Return the `doc_id`s of documents in `[first, end)`."""
        non_null_indices = np.arange(max(first, self.unnamed), end) - self.unnamed
        doc_ids = pa.array(
            self.doc_id_steps.values_at(non_null_indices).view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(end - first - len(non_null_indices), pa.int64()), doc_ids]
        )

    def token_ids(self, first: int, end: int) -> RaggedArray:
        """Fetch the token ids of documents in `[first, end)` in a single read."""
        offsets = self.offsets(first, end)
        id_bytes = self.id_type.itemsize
        n_tokens = int(offsets[-1] - offsets[0])
        filesystem, path = _resolve_filesystem(self.location)
        with filesystem.open_input_file(f"{path}.bin") as token_file:
            data = token_file.read_at(n_tokens * id_bytes, int(offsets[0]) * id_bytes)
        return RaggedArray(
            np.frombuffer(data, self.id_type, n_tokens), offsets - offsets[0]
        )


def write_token_files(
    documents_df: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    part_tokens: int = PART_TOKENS,
) -> None:
    """Tokenize documents and write them in `doc_id` order to a folder that has no manifest yet.

    The texts are range-partitioned, and each task streams its token ids to parts of about
    `part_tokens` tokens. Each task attempt uses unique file names. The manifest is written last and
    lists only attempts that Spark accepted, so readers never see a lost executor's orphaned files.

    A null or empty text is encoded as just the end token. Null `doc_id`s sort first. Rows with
    duplicate `doc_id`s are all written, ordered by text hash, and spread across tasks if there are
    many. An empty DataFrame produces an empty manifest. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    filesystem = HadoopFileSystem(spark, folder)
    folder = filesystem.qualified(folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    encoder = encoder.remembering(spark)

    def write_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = _encode_batches(batches, encoder)
        for part_index, first_batch in enumerate(encoded_batches):
            name = f"part-{partition_id:06}-{part_index:06}-{uuid.uuid4().hex}"
            counts = _write_part(
                f"{folder}/{name}", chain([first_batch], encoded_batches), part_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "name": name, **counts}]
            )

    tiebreakers = {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts_df = documents_df.select(doc_id(), document_text()).withColumns(tiebreakers)
    sorted_df = texts_df.orderBy("doc_id", *tiebreakers).drop(*tiebreakers)
    parts_df = checkpoint(sorted_df.mapInArrow(write_parts, PART_SCHEMA))
    _with_start_offsets(parts_df).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as one (doc_id, start, n_tokens, token_ids) row per document.

    `start` is the document's global token offset, and `token_ids` holds its token ids as
    little-endian 32-bit integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    parts_df = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    repartitioned_df = parts_df.repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(
        partial(_read_parts, folder=folder), DOCUMENT_SCHEMA
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for `location`.

    The `file:` scheme is stripped because Hadoop leaves spaces and percent signs unescaped in
    local paths, which is not valid in a URI.
    """
    return fs.FileSystem.from_uri(
        location.removeprefix("file://").removeprefix("file:")
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[_EncodedBatch]:
    for batch in coalesce_batches(batches, ENCODE_BYTES):
        doc_ids = batch["doc_id"].combine_chunks()
        for token_ids in encoder.encode(batch["text"]):
            n_documents = len(token_ids.lengths)
            yield doc_ids[:n_documents], token_ids
            doc_ids = doc_ids[n_documents:]


def _write_part(
    location: str, encoded_batches: Iterator[_EncodedBatch], part_tokens: int
) -> dict[str, int]:
    """Write encoded batches until the part is full, and return its document and token counts."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}.bin") as stream:
        for batch_doc_ids, token_ids in encoded_batches:
            stream.write(token_ids.values.tobytes())
            doc_ids.append(batch_doc_ids)
            lengths.append(token_ids.lengths)
            n_documents, n_tokens = n_documents + len(batch_doc_ids), n_tokens + len(
                token_ids.values
            )
            if n_tokens >= part_tokens or n_documents >= PART_DOCUMENTS:
                break

    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    n_null_ids = n_documents - len(non_null_ids)
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with filesystem.open_output_stream(f"{path}.idx") as stream:
        stream.write(
            struct.pack(
                HEADER, MAGIC, token_ids.values.itemsize, n_null_ids, first_doc_id
            )
        )
        stream.write(
            EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        stream.write(
            EliasFano.of((non_null_ids - first_doc_id).view(np.uint64)).to_bytes()
        )
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _with_start_offsets(parts_df: DataFrame) -> DataFrame:
    """Add each part's global token offset. Only one total per shuffle partition is collected."""
    totals = sorted(parts_df.groupBy("task").sum("n_tokens").collect())
    task_offsets = zip(
        [task for task, _ in totals],
        lengths_to_offsets([total for _, total in totals]).tolist(),
    )
    offsets_df = create_literal_df(
        parts_df.sparkSession, task_offsets, "task long, before long"
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("name"))
    start = (F.col("before") + running_total - F.col("n_tokens")).alias("start")
    return parts_df.join(F.broadcast(offsets_df), "task").select(
        "name", start, "n_documents", "n_tokens"
    )


def _read_parts(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenPart.open(folder, manifest_entry["name"])
        for page_start in range(0, len(part), READ_DOCUMENTS):
            offsets = part.offsets(
                page_start, min(page_start + READ_DOCUMENTS, len(part))
            )
            for first, end in chunk_row_ranges(offsets, READ_TOKENS, READ_DOCUMENTS):
                token_ids = part.token_ids(page_start + first, page_start + end)
                yield pa.record_batch(
                    {
                        "doc_id": part.doc_ids(page_start + first, page_start + end),
                        "start": manifest_entry["start"] + offsets[first:end],
                        "n_tokens": token_ids.lengths,
                        "token_ids": token_ids.as_bytes(ID_TYPE),
                    }
                )
