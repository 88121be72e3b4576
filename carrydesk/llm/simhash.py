"""Near-duplicate detection via connected components of SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrydesk.llm.batches import map_texts
from carrydesk.llm.components import connected_components
from carrydesk.llm.corpus import (
    doc_id,
    coalesce_by_row_count,
    unused_column_name,
    document_text,
)
from carrydesk.llm.covering_lsh import (
    BITS,
    BUCKET_LIMIT,
    mask_count,
    find_near_duplicate_edges,
)
from carrydesk.operators.lookup import Lookup
from carrydesk.session import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with
    fewer than `shingle_words` words is a single shingle, and a text without words hashes to zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Fingerprints within Hamming distance `radius` share an edge, and `component_id` is the smallest
    id in the connected component. Fingerprints are deduplicated before the search, so exact
    duplicates add no candidate pairs. `bucket_limit` affects performance but never the result.

    Texts without words have fingerprint zero and are matched normally. Rows with duplicate ids
    are each grouped by their own text. Rows with a null id also belong to and connect components;
    `component_id` is null only if every id in the component is null.
    """
    groups_df = _assign_representatives(documents, shingle_words, radius, bucket_limit)
    return groups_df.select(
        "own.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by hashes of the
    text and of the other columns, so the result is deterministic.
    """
    groups_df = _assign_representatives(documents, shingle_words, radius, BUCKET_LIMIT)
    key_col = unused_column_name(documents, "own")
    rank_col = unused_column_name(documents, "copy")
    representatives_df = groups_df.filter(F.col("own") == F.col("leader")).select(
        F.col("own").alias(key_col)
    )
    tiebreak_hash = F.xxhash64(F.to_json(F.struct(documents["*"]).dropFields("text")))
    return (
        documents.withColumns({key_col: _row_key(), rank_col: tiebreak_hash})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(representatives_df.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates duplicate ids by text hash."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), doc_id(), F.xxhash64("text").alias("text")
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's `fingerprint`, key (`own`) and group representative's key (`leader`)."""
    fingerprint = simhash(document_text(), shingle_words).alias("fingerprint")
    hashed_df, (num_rows,) = checkpoint_with_metrics(
        documents.select(_row_key().alias("own"), fingerprint), F.count("*")
    )
    min_keys_df = hashed_df.groupBy("fingerprint").agg(F.min("own").alias("first"))
    num_entries = num_rows * mask_count(radius)
    distinct_df = checkpoint(coalesce_by_row_count(min_keys_df, num_entries))

    edges_df = coalesce_by_row_count(
        find_near_duplicate_edges(distinct_df, radius, bucket_limit), num_entries
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = coalesce_by_row_count(
        components_df.join(distinct_df, "fingerprint"), num_rows
    )
    representatives_df = coalesce_by_row_count(
        members_df.groupBy("label").agg(F.min("first").alias("leader")), num_rows
    )
    matched_df = Lookup.computed(representatives_df, "label").join(components_df)
    assignments_df = distinct_df.join(matched_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return Lookup.computed(
        coalesce_by_row_count(assignments_df, num_rows), "fingerprint"
    ).join(hashed_df)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        fingerprint_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))
