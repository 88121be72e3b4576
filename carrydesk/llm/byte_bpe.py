"""Byte-level BPE: encode with a global shuffle of distinct words, and decode with a join.

Encoding applies the BPE merges once per distinct pre-token ("word") in the corpus:

1. Texts are split into words. Each block of documents is dictionary-encoded: it stores every
   distinct word once with a code, plus the code at each position.
2. The blocks' words are exploded and shuffled by word, and each distinct word is encoded.
3. The token ids are joined back to their blocks and ordered using the positions.

Even the most frequent word is therefore shuffled as one row per block, not one per occurrence.
The positions, which are most of the data, are written once to a bucketed table and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrydesk.llm.batches import coalesce_batches, text_chunks
from carrydesk.llm.corpus import doc_id, document_text, materialize_to_parquet
from carrydesk.llm.merges import merge_word
from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets
from carrydesk.llm.tokenizer import ID_TYPE
from carrydesk.llm.words import deduplicate_segments, partition_simple_words

# Pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 24 << 20
WORD_BATCH_BYTES = 8 << 20
TOKEN_BATCH_BYTES = 2 << 20

# Each row holds either part of a block's dictionary or the positions of some of its documents.
BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "first_code": pa.int32(),
        "words": pa.list_(pa.string()),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.binary(),
        "positions": pa.binary(),
    }
)
# Token ids for a subset of a block's words, with each word's dictionary code and token count.
ANSWER_SCHEMA = "block long, codes binary, lengths binary, ids binary"

EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_documents(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, token_ids, packed_ids) per row, encoding each `pattern` match separately.

    `token_ids` is an array, and `packed_ids` holds the same ids as little-endian 32-bit integers.
    There are no special tokens. Null or empty text produces no ids. Duplicate rows and rows with
    a null or shared id each get their own result. Other columns are ignored. `block_bytes` sets
    how much text a task buffers at a time; it affects performance but never the result.
    """
    if (splitter := regex.compile(pattern)).groups:
        raise ValueError("the split pattern may not have capturing groups")
    spark = documents.sparkSession
    split_partition = partial(
        _split_into_blocks, splitter=splitter, block_bytes=block_bytes
    )
    schema = spark.createDataFrame(BLOCK_SCHEMA.empty_table()).schema
    texts = documents.select(doc_id(), document_text())
    blocks = materialize_to_parquet(
        texts.mapInArrow(split_partition, schema), "word-blocks", bucket_by="block"
    )

    words = blocks.select(
        "block", "first_code", F.posexplode("words").alias("index", "word")
    )
    word_ids = (
        words.select(
            "word", "block", (F.col("first_code") + F.col("index")).alias("code")
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(partial(_encode_distinct, ranks=ranks), ANSWER_SCHEMA)
    )
    positions = blocks.filter(F.isnotnull("positions")).drop("first_code", "words")
    cogrouped = positions.groupBy("block").cogroup(word_ids.groupBy("block"))
    return cogrouped.applyInArrow(
        _reassemble, "doc_id long, token_ids array<int>, packed_ids binary"
    )


def token_table(spark: SparkSession, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return the vocabulary as a (token_id, token_bytes) DataFrame."""
    ids = pa.array(list(ranks.values()), pa.int32())
    return spark.createDataFrame(
        pa.table({"token_id": ids, "token_bytes": list(ranks)})
    )


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the `token_ids` array with a `decoded` column holding the decoded bytes.

    The ids are exploded and joined to the token table, which is only vocabulary-sized and so is
    broadcast. A document's tokens therefore stay contiguous and in order, with no shuffle. A null
    or empty array decodes to empty bytes, and an array with an unknown id decodes to null.
    """
    # Each column adds per-token overhead, so pack the others into one, set on the first token only.
    passthrough = encoded.drop("token_ids", "decoded")
    row_json = (
        F.to_json(F.struct(passthrough["*"]), EXACT_JSON)
        if passthrough.columns
        else F.lit("{}")
    )
    tokens = encoded.select(row_json.alias("row"), "token_ids").select(
        "row", F.posexplode_outer("token_ids").alias("position", "token_id")
    )
    vocabulary = F.broadcast(token_table(encoded.sparkSession, ranks))
    decoded_tokens = tokens.join(vocabulary, "token_id", "left").select(
        F.when(F.coalesce("position", F.lit(0)) == 0, F.col("row")).alias("row"),
        F.when(F.isnull("position"), F.lit(b""))
        .otherwise(F.col("token_bytes"))
        .alias("decoded"),
    )
    documents = decoded_tokens.mapInArrow(
        _concatenate_tokens, "row string, decoded binary"
    )
    row = F.from_json("row", passthrough.schema, EXACT_JSON)
    return documents.withColumn("row", row).select("row.*", "decoded")


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], splitter: regex.Pattern, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, rows in enumerate(
        coalesce_batches(batches, block_bytes), first_block_id
    ):
        for row in _block_rows(rows, splitter):
            yield pa.RecordBatch.from_pylist([{"block": block_id, **row}], BLOCK_SCHEMA)


def _block_rows(rows: pa.Table, splitter: regex.Pattern) -> Iterator[dict[str, object]]:
    words, index_chunks = _dictionary_encode_words(rows["text"], splitter)
    frequencies = np.zeros(len(words), np.int64)
    for indices in index_chunks:
        np.add.at(frequencies, indices.values, 1)
    # Give frequent words small codes and keep rare words sorted, so that both compress well.
    frequency_table = pa.table({"uses": frequencies, "word": words})
    order = pc.sort_indices(
        frequency_table, [("uses", "descending"), ("word", "ascending")]
    )
    word_codes = np.argsort(order.to_numpy())

    first_code = 0
    for chunk in text_chunks(words.take(order)):
        yield {"first_code": first_code, "words": chunk.to_numpy(zero_copy_only=False)}
        first_code += len(chunk)
    doc_ids = iter(rows["doc_id"].to_pylist())
    for indices in index_chunks:
        yield {
            "doc_ids": list(islice(doc_ids, len(indices.lengths))),
            "word_counts": _compress(indices.lengths),
            "positions": _compress(word_codes[indices.values]),
        }


def _dictionary_encode_words(
    texts: pa.ChunkedArray, splitter: regex.Pattern
) -> tuple[pa.Array, list[RaggedArray]]:
    """Return the distinct words and, per chunk of texts, the word index at each position."""
    is_default_pattern = splitter.pattern == SPLIT_PATTERN
    segments, index_chunks = deduplicate_segments(texts, cut=is_default_pattern)
    # With the default pattern a simple segment is a single word, so it can skip the regex.
    to_split, simple_words, order = (
        partition_simple_words(segments)
        if is_default_pattern
        else (segments, segments[:0], None)
    )
    matches = [
        pa.array(map(splitter.findall, chunk.to_pylist()), pa.list_(pa.string()))
        for chunk in text_chunks(to_split)
    ]
    word_lists = pa.concat_arrays(
        [
            *matches,
            pa.ListArray.from_arrays(np.arange(len(simple_words) + 1), simple_words),
        ]
    )
    encoded = word_lists.flatten().dictionary_encode()
    segment_words = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    if is_default_pattern:
        segment_words = segment_words.take(order)
    return encoded.dictionary, [
        segment_words.take(indices.values).merged(indices.offsets)
        for indices in index_chunks
    ]


def _encode_distinct(
    batches: Iterable[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode pre-sorted words, emitting one row per source block in each output batch."""
    # The input is sorted, so only the last word of a batch can recur in the next.
    encode_word = lru_cache(maxsize=1)(partial(merge_word, ranks=ranks))
    for rows in coalesce_batches(batches, WORD_BATCH_BYTES):
        words = rows["word"].cast(pa.binary()).dictionary_encode().combine_chunks()
        encoded_chunks = [
            RaggedArray.of_rows(
                list(map(encode_word, chunk.to_numpy(zero_copy_only=False))), ID_TYPE
            )
            for chunk in text_chunks(words.dictionary)
        ]
        ids_by_word = RaggedArray.concatenate(encoded_chunks)
        word_indices = words.indices.to_numpy()

        blocks = rows["block"].to_numpy()
        codes = rows["code"].to_numpy()
        order = np.lexsort((codes, blocks))
        results = []
        for row_indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            ids = ids_by_word.take(word_indices[row_indices])
            results.append(
                {
                    "block": blocks[row_indices[0]],
                    "codes": _compress(np.diff(codes[row_indices], prepend=0)),
                    "lengths": _compress(ids.lengths),
                    "ids": _compress(ids.values),
                }
            )
        yield pa.RecordBatch.from_pylist(results)


def _reassemble(positions: pa.Table, word_ids: pa.Table) -> pa.Table:
    """Reassemble one block's documents from its positions and per-word token ids."""
    empty = np.empty(0, ID_TYPE)
    codes = [empty]
    encoded_words = [RaggedArray(empty, lengths_to_offsets([]))]
    for result in word_ids.to_pylist():
        codes.append(np.cumsum(_decompress(result["codes"])))
        encoded_words.append(
            RaggedArray(
                _decompress(result["ids"]),
                lengths_to_offsets(_decompress(result["lengths"])),
            )
        )
    ids_by_code = RaggedArray.concatenate(encoded_words).take(
        np.argsort(np.concatenate(codes))
    )

    documents = []
    for row in positions.to_pylist():
        ids_by_position = ids_by_code.take(_decompress(row["positions"]))
        ids = ids_by_position.merged(
            lengths_to_offsets(_decompress(row["word_counts"]))
        )
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "token_ids": RaggedArray(ids.values.view(np.int32), ids.offsets).as_lists(
                np.int32
            ),
            "packed_ids": ids.as_bytes(ID_TYPE),
        }
        documents.append(pa.record_batch(columns))
    return pa.Table.from_batches(documents)


def _concatenate_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate tokens per document, buffering a batch's last document until the next starts."""
    pending: list[pa.Table] = []
    for tokens in coalesce_batches(batches, TOKEN_BATCH_BYTES):
        if len(starts := _document_starts(tokens)):
            yield _tokens_to_documents(
                pa.concat_tables([*pending, tokens[: starts[-1]]])
            )
            pending, tokens = [], tokens[starts[-1] :]
        pending.append(tokens)
    if pending:
        yield _tokens_to_documents(pa.concat_tables(pending))


def _document_starts(tokens: pa.Table) -> np.ndarray:
    return np.flatnonzero(tokens["row"].is_valid())


def _tokens_to_documents(tokens: pa.Table) -> pa.RecordBatch:
    starts = _document_starts(tokens)
    token_bytes = tokens["decoded"].combine_chunks()
    decoded = RaggedArray.of_bytes(token_bytes.fill_null(b"")).merged(
        np.append(starts, len(tokens))
    )
    is_decodable = np.logical_and.reduceat(np.asarray(token_bytes.is_valid()), starts)
    return pa.record_batch(
        {
            "row": tokens["row"].drop_null().combine_chunks(),
            "decoded": pc.if_else(is_decodable, decoded.as_bytes(), None),
        }
    )


def _compress(values: np.ndarray) -> bytes:
    """Encode 32-bit integers as varints (7 bits per byte) and compress them with zstd."""
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7, dtype=np.uint32)
    groups = values.astype(np.uint32)[:, None] >> shifts
    keep_mask = groups > 0
    keep_mask[:, 0] = True
    groups = groups.ravel().compress(keep_mask.ravel())
    return zstandard.compress(
        (groups & 127 | (groups > 127) << 7).astype(np.uint8).tobytes(), 1
    )


def _decompress(data: bytes) -> np.ndarray:
    groups = np.frombuffer(zstandard.decompress(data), np.uint8)
    offsets = np.append(0, np.flatnonzero(groups < 128) + 1)
    byte_positions = np.arange(len(groups)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat((groups & 127) << 7 * byte_positions, offsets[:-1]).astype(
        ID_TYPE
    )
