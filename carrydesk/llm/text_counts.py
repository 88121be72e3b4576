"""Vectorised character, word and repetition counts for a batch of texts.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Every character is counted in exactly one of these categories.
CHARACTER_COUNTS = (
    "n_spaces",
    "n_symbols",
    "n_exclamations",
    "n_stops",
    "n_capitals",
    "n_small_letters",
    "n_digits",
    "n_other_chars",
)
WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_stutter_words",
    "n_repeat_words",
)


class TextSegments(NamedTuple):
    """The words or lines of a batch of texts, in order, each with the index of its source text."""

    strings: pa.Array
    owners: np.ndarray

    def codes(self) -> np.ndarray:
        """Dictionary-encode (text index, segment) pairs, numbering from 0 by first appearance."""
        string_codes = self.strings.dictionary_encode().indices.to_numpy()
        return _dictionary_encode(self.owners.astype(np.int64) << 32 | string_codes)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    joined = RaggedArray.of_bytes(texts).values.tobytes().decode()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return RaggedArray(points, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))


def map_characters(points: np.ndarray, function: Callable[[str], int]) -> np.ndarray:
    """Map `function` over all characters, calling it once per distinct character."""
    lookup_table = np.bincount(points).astype(np.int32)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [function(chr(point)) for point in distinct_points]
    return lookup_table.take(points)


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into lines, dropping blank lines."""
    lines = pc.split_pattern(texts, "\n")
    return _non_empty_segments(lines, pc.ascii_trim_whitespace(lines.flatten()))


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each value in the output of `TextSegments.codes`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `CHARACTER_COUNTS` and `WORD_COUNTS` of each text.

    `n_stutter_words` counts words equal to the previous word. `n_repeat_words` counts words in any
    five-word window that occurs at least twice in the text, including its first occurrence.
    """
    points = code_points(texts)
    n_kinds = len(CHARACTER_COUNTS)
    bin_indices = points.owners * n_kinds + map_characters(
        points.values, _character_kind
    )
    counts_by_kind = np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )
    counts = dict(zip(CHARACTER_COUNTS, counts_by_kind.T))

    word_lists = pc.ascii_split_whitespace(texts)
    words = _non_empty_segments(word_lists, word_lists.flatten())
    codes = words.codes()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    return counts | {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": points.lengths - counts["n_spaces"],
        "n_distinct_words": count_per_text(~duplicate_mask(codes)),
        "n_stutter_words": count_per_text(np.diff(codes, prepend=-1) == 0),
        "n_repeat_words": count_per_text(_in_repeated_window(codes)),
    }


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    conditions = (
        character in string.whitespace,
        character in SYMBOLS,
        character in "!?",
        character in ".,;:",
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        True,
    )
    return conditions.index(True)


def _non_empty_segments(segments: pa.ListArray, contents: pa.Array) -> TextSegments:
    """Flatten `segments`, keeping those whose entry in `contents` is non-empty."""
    is_non_empty = pc.binary_length(contents).to_numpy() > 0
    return TextSegments(
        segments.flatten().filter(is_non_empty),
        pc.list_parent_indices(segments).to_numpy()[is_non_empty],
    )


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated window, comparing windows exactly by their word codes.

    Codes are never shared between texts, so a window that crosses a text boundary cannot repeat.
    """
    is_covered = np.zeros(len(codes), bool)
    if len(codes) > REPEAT_WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(codes, REPEAT_WINDOW).copy()
        arrow_type = pa.binary(windows[0].nbytes)
        buffers = [None, pa.py_buffer(windows)]
        window_codes = _dictionary_encode(
            pa.Array.from_buffers(arrow_type, len(windows), buffers)
        )
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        for shift in range(REPEAT_WINDOW):
            is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return is_covered


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy()
