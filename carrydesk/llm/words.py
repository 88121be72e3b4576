"""Word-level deduplication of texts, so that expensive processing runs once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrydesk.llm.batches import release_memory, text_chunks
from carrydesk.llm.ragged import RaggedArray

TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def deduplicate_segments(
    texts: pa.Array | pa.ChunkedArray, cut: bool
) -> tuple[pa.Array, list[RaggedArray]]:
    """Dictionary-encode one or more non-null texts as distinct segments and batches of indices.

    A segment is a whole text or, if `cut` is true, a word with its leading whitespace. The common
    byte-level pre-tokenizer patterns never match across these segment boundaries.
    """
    encoded, chunk_offsets = _dictionary_encode(texts, cut)
    release_memory()
    index_batches = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([offsets[-1] for offsets in chunk_offsets]),
    )
    return encoded.dictionary.cast(pa.string()), list(
        map(RaggedArray, index_batches, chunk_offsets)
    )


def partition_simple_words(segments: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Separate out simple words (one space followed by letters), which make up nearly all segments.

    Returns the other segments, the simple words, and each input's index in their concatenation.
    """
    is_simple = np.asarray(pc.match_substring_regex(segments, r"^ \p{L}+$"))
    indices = np.argsort(np.argsort(is_simple, stable=True))
    return segments.filter(~is_simple), segments.filter(is_simple), indices


def _dictionary_encode(
    texts: pa.Array | pa.ChunkedArray, cut: bool
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    segments, chunk_offsets = [], []
    for chunk in text_chunks(texts):
        data, offsets = RaggedArray.of_bytes(chunk)
        is_start = _word_starts(data) if cut else np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        segments.append(RaggedArray(data, starts).as_bytes())
        chunk_offsets.append(np.searchsorted(starts, offsets))
    return (
        pa.chunked_array(segments).dictionary_encode().combine_chunks(),
        chunk_offsets,
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag bytes that start a whitespace run, and `TRAILING_PUNCTUATION` after an ASCII letter.

    Whitespace runs are never split. In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to
    E3, so no boundary is placed after a character with one of those lead bytes.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = np.isin(np.arange(256), list(TRAILING_PUNCTUATION.encode())).take(
        current
    )
    return is_space & after_visible | is_punctuation & after_letter
