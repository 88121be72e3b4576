"""Tokenization using a `tokenizers` file, with a per-word cache to avoid repeated encoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from carrydesk.llm.batches import release_memory, text_chunks
from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets
from carrydesk.llm.words import (
    TRAILING_PUNCTUATION,
    deduplicate_segments,
    partition_simple_words,
)

# Binary columns of token ids hold little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Maximum bytes of words in each worker's token id cache. Frequent words tend to appear early, so
# the cache keeps its first entries and never evicts.
KNOWN_BYTES = 10 << 20

# Markers that vocabularies use for a word's leading space and for the end of a word.
WORD_OPENINGS = ("Ġ", "▁")
WORD_ENDING = "</w>"

# Sample text covering every kind of word boundary and the whitespace around it.
PROBE = "It's a Test, isn't it.  Twice...\n\n 12,345.6\tcafé é.   (a.b),'s \r\n x \n"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR, or pass the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each document as its tokenizer would without special tokens, then appends `end_id`.

    Attributes:
        definition: The tokenizer file's contents. Shipped with tasks, so executors need no copy.
        opens_word: Whether each token id starts a word.
        ends_word: Whether each token id ends a word.
        by_word: Whether the tokenizer encodes words independently of context. If not (for example,
            if it adds a space to each input), it is given whole texts instead.
        memory: A per-worker cache that persists across tasks; see `remembering`.
    """

    definition: str
    end_id: int
    opens_word: np.ndarray
    ends_word: np.ndarray
    by_word: bool
    memory: Broadcast | None = None

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        """Load a tokenizer and use a probe text to check whether it supports `by_word` encoding."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        vocabulary = tokenizer.get_vocab()
        boundary_flags = np.zeros((2, max(end_id, *vocabulary.values()) + 1), bool)
        for token, token_id in vocabulary.items():
            boundary_flags[:, token_id] = token.startswith(
                WORD_OPENINGS
            ), token.endswith(WORD_ENDING)
        encoder = cls(definition, end_id, *boundary_flags, by_word=True)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = PROBE + "".join(
            f"a {symbol} b{symbol}c"
            for symbol in [*TRAILING_PUNCTUATION, *added_tokens]
        )
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        # The encoder loads its own tokenizer, so free this one to avoid holding both in memory.
        del tokenizer, vocabulary
        (by_word_ids,) = encoder.encode(pa.array([probe]))
        encoder = replace(
            encoder, by_word=by_word_ids.values[:-1].tolist() == expected_ids
        )
        release_memory()
        return encoder

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if len(self.opens_word) <= 2**16 else ID_TYPE)

    def remembering(self, spark: SparkSession) -> DocumentEncoder:
        """Return a copy that caches the tokenizer and encoded words on each worker across tasks.

        Caching does not affect token ids, so it does not matter which worker runs or retries a task.
        """
        return replace(self, memory=spark.sparkContext.broadcast({}))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[RaggedArray]:
        """Yield token ids for one or more non-null texts in size-bounded batches, one row per text."""
        cache = self.memory.value if self.memory else self._own_memory
        if not cache:
            cache["lexicon"] = _CachedTokenizer(self)
        distinct_segments, index_batches = deduplicate_segments(texts, self.by_word)
        segment_token_ids = cache["lexicon"].ids_of(distinct_segments)
        release_memory()
        for indices in index_batches:
            token_ids = segment_token_ids.take(indices.values).merged(indices.offsets)
            terminated_ids = np.insert(
                token_ids.values, token_ids.offsets[1:], self.end_id
            )
            yield RaggedArray(terminated_ids, lengths_to_offsets(token_ids.lengths + 1))

    @cached_property
    def _own_memory(self) -> dict[str, _CachedTokenizer]:
        return {}


class _CachedTokenizer:
    """A loaded tokenizer with a cache of token ids for previously encoded words."""

    def __init__(self, encoder: DocumentEncoder) -> None:
        self._tokenizer = _load(encoder.definition)
        self._id_type = encoder.id_type
        self._opens_word = encoder.opens_word
        self._ends_word = encoder.ends_word
        self._words, self._ids = pa.array([], pa.string()), RaggedArray.of_rows(
            [], self._id_type
        )

    def ids_of(self, words: pa.Array) -> RaggedArray:
        cache_indices = pc.index_in(words, self._words)
        other_words, simple_words, new_indices = partition_simple_words(
            words.filter(cache_indices.is_null())
        )
        other_ids = map(self._encode_apart, text_chunks(other_words))
        simple_ids = map(self._encode_together, text_chunks(simple_words))
        token_ids = RaggedArray.concatenate([self._ids, *other_ids, *simple_ids])
        indices = np.array(cache_indices.fill_null(-1))
        indices[indices < 0] = len(self._words) + new_indices
        if self._words.nbytes + other_words.nbytes + simple_words.nbytes <= KNOWN_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, other_words, simple_words]),
                token_ids,
            )
        return token_ids.take(indices)

    def _encode_apart(self, texts: pa.Array) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return RaggedArray.of_rows(
            [encoding.ids for encoding in encodings], self._id_type
        )

    def _encode_together(self, words: pa.Array) -> RaggedArray:
        """Encode simple words as one text, since per-input overhead costs as much as encoding a word.

        The token ids are split at word boundary markers. If the boundaries do not match the word
        count, fall back to encoding each word separately.
        """
        text = (
            RaggedArray.of_bytes(words)
            .merged([0, len(words)])
            .as_bytes()
            .cast(pa.string())
        )
        token_ids = self._encode_apart(text).values
        boundaries = (
            np.flatnonzero(
                self._ends_word[token_ids[:-1]] | self._opens_word[token_ids[1:]]
            )
            + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._encode_apart(words)
        return RaggedArray(
            token_ids, np.concatenate([[0], boundaries, [len(token_ids)]])
        )


def _load(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
