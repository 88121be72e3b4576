"""Pack documents into training sequences of several lengths, grouped into balanced steps.

This follows hierarchical balance packing (Yao et al., 2025). Short documents use short context
windows, where attention is cheap, and attention cost is balanced across the devices in each step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.batches import coalesce_batches
from carrydesk.llm.corpus import doc_id, document_text, materialize_to_parquet
from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets
from carrydesk.llm.tiers import SequenceLayout, plan_layouts
from carrydesk.llm.tokenizer import ID_BYTES, ID_TYPE, DocumentEncoder
from carrydesk.operators.numbering import number_rows
from carrydesk.sources.literals import create_literal_df

WINDOW_SIZES = (512, 1024, 2048)
POOL_BYTES = 24 << 20
SEQUENCES_PER_BATCH = 256

SEQUENCE_SCHEMA = """
    window int, n_tokens int, cost long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class PackingResult(NamedTuple):
    """Two tables with join key `sequence_key`, kept separate to avoid shuffling the token ids.

    `sequences` has `window`, `n_tokens`, `token_ids` (little-endian 32-bit integers), the source
    `pieces`, and `cost`, the within-document attention cost (the sum of squared piece lengths).
    `schedule` has `sequence_id`, contiguous from 0, and the training `step` and `device` assigned
    to each sequence.
    """

    sequences: DataFrame
    schedule: DataFrame


class _TokenPool(NamedTuple):
    """Token spans to pack together, with the source document and start offset of each."""

    ids: RaggedArray
    doc_ids: pa.Array
    starts: np.ndarray
    doc_tokens: np.ndarray


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    windows: Sequence[int] = WINDOW_SIZES,
    n_devices: int = 8,
    device_tokens: int = 8192,
    pool_bytes: int = POOL_BYTES,
) -> PackingResult:
    """Pack each document token into exactly one sequence, and assign each sequence to a step.

    Each task tokenizes and packs its partition in pools of about `pool_bytes` of text. A pool
    leaves at most one partially filled sequence, and a second pass repacks these, so padding is
    minimal. Which documents share a sequence depends on the input partitioning. The sequences are
    materialized to shared storage, so losing an executor cannot change them afterwards.

    Each step uses one window size and has `device_tokens` tokens on each of `n_devices` devices.
    Only the last step for each window size may have fewer.

    A null or empty text yields only the end token, and texts longer than the largest window are
    split. Duplicate rows and rows with a null id are packed normally. Other columns are ignored.
    """
    windows = sorted(set(windows))
    if not windows or min(windows[0], n_devices, device_tokens) < 1:
        raise ValueError(
            "there must be a window and a device, and all sizes must be positive"
        )
    if any(device_tokens % window for window in windows):
        raise ValueError("device_tokens must be a multiple of every window")
    encoder = encoder.remembering(documents.sparkSession)

    def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, pool_bytes):
            ids = RaggedArray.concatenate(list(encoder.encode(rows["text"])))
            metadata = np.zeros(len(rows), np.int64), ids.lengths
            yield from _pack_pool(
                _TokenPool(ids, rows["doc_id"].combine_chunks(), *metadata), windows
            )

    def pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, pool_bytes):
            ids = RaggedArray.of_bytes(rows["token_ids"].combine_chunks(), ID_TYPE)
            metadata = rows["start"].to_numpy(), rows["doc_tokens"].to_numpy()
            yield from _pack_pool(
                _TokenPool(ids, rows["doc_id"].combine_chunks(), *metadata), windows
            )

    def materialize_with_keys(sequences: DataFrame, parity: int) -> DataFrame:
        key = 2 * F.monotonically_increasing_id() + parity
        return materialize_to_parquet(
            sequences.withColumn("sequence_key", key), "sequences"
        )

    texts = documents.select(doc_id(), document_text())
    packed = materialize_with_keys(texts.mapInArrow(pack_texts, SEQUENCE_SCHEMA), 0)
    is_full = F.col("n_tokens") == F.col("window")
    unfilled = packed.filter(~is_full)
    n_pools = unfilled.count() * windows[-1] * ID_BYTES // pool_bytes + 1
    repacked = (
        explode_pieces(unfilled)
        .repartition(n_pools)
        .mapInArrow(pack_pieces, SEQUENCE_SCHEMA)
    )
    sequences = packed.filter(is_full).unionByName(materialize_with_keys(repacked, 1))
    return PackingResult(
        sequences, _assign_balanced_steps(sequences, n_devices, device_tokens)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its slice of `token_ids`."""
    pieces = sequences.select("sequence_key", "window", "token_ids", F.inline("pieces"))
    piece_token_ids = F.col("token_ids").substr(
        (ID_BYTES * F.col("offset") + 1).cast("int"),
        (ID_BYTES * F.col("length")).cast("int"),
    )
    return pieces.withColumn("token_ids", piece_token_ids)


def _assign_balanced_steps(
    sequences: DataFrame, n_devices: int, device_tokens: int
) -> DataFrame:
    """Sort each window tier by cost, split it into steps, and assign devices in snake order."""
    costs = sequences.select("window", "cost", "sequence_key")
    counts = dict(costs.groupBy("window").count().coalesce(1).collect())
    total = sum(counts.values())
    numbered = number_rows(
        costs, costs.columns, "sequence_id", after=-1, row_count=total
    ).rows
    tiers, first_id, first_step = [], 0, 0
    for window, count in sorted(counts.items()):
        per_step = n_devices * device_tokens // window
        tiers.append((window, per_step, first_id, first_step))
        first_id = first_id + count
        first_step = first_step - (-count // per_step)
    schema = "window int, per_step long, first_id long, first_step long"
    joined = numbered.join(
        F.broadcast(create_literal_df(costs.sparkSession, tiers, schema)), "window"
    )
    cycle_index = (
        (F.col("sequence_id") - F.col("first_id")) % F.col("per_step") % (2 * n_devices)
    )
    return joined.select(
        "sequence_key",
        "sequence_id",
        F.expr("first_step + (sequence_id - first_id) div per_step").alias("step"),
        F.least(cycle_index, 2 * n_devices - 1 - cycle_index)
        .cast("int")
        .alias("device"),
    )


def _pack_pool(pool: _TokenPool, windows: Sequence[int]) -> Iterator[pa.RecordBatch]:
    layouts = plan_layouts(pool.ids.lengths.tolist(), windows)
    for start in range(0, len(layouts), SEQUENCES_PER_BATCH):
        yield _build_sequence_batch(pool, layouts[start : start + SEQUENCES_PER_BATCH])


def _build_sequence_batch(
    pool: _TokenPool, layouts: Sequence[SequenceLayout]
) -> pa.RecordBatch:
    lengths, indices, starts = np.array(
        [piece for layout in layouts for piece in layout.pieces]
    ).T
    bounds = lengths_to_offsets([len(layout.pieces) for layout in layouts])
    slices = RaggedArray.of_slices(
        pool.ids.values, pool.ids.offsets[indices] + starts, lengths
    )
    ids = slices.merged(bounds)
    pieces = {
        "doc_id": pool.doc_ids.take(indices),
        "start": pool.starts[indices] + starts,
        "length": lengths,
        "doc_tokens": pool.doc_tokens[indices],
        "offset": slices.offsets[:-1] - np.repeat(ids.offsets[:-1], np.diff(bounds)),
    }
    return pa.record_batch(
        {
            "window": pa.array([layout.window for layout in layouts], pa.int32()),
            "n_tokens": ids.lengths.astype(np.int32),
            "cost": np.add.reduceat(lengths**2, bounds[:-1]),
            "token_ids": ids.as_bytes(ID_TYPE),
            "pieces": pa.ListArray.from_arrays(
                bounds, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
