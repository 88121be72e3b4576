"""Blended-spectrum presence kernel between texts and a fixed set of landmark texts.

The similarity of two texts is the number of distinct character n-grams they share, for every n
from 1 to a maximum, divided by the geometric mean of their distinct n-gram counts. Texts are
lowercased, and each run of characters other than Unicode letters and marks collapses to one space.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carrydesk.llm.ragged import RaggedArray, lengths_to_offsets
from carrydesk.llm.text_counts import code_points, map_characters

SPACE = ord(" ")
# The upper 48 bits of a multiplicative hash identify an n-gram; the lower 16 hold the row index.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ROW_MASK = np.uint64(0xFFFF)
SLICE = 1 << 19
# Unpacking the landmark bitmap to float32 takes 32x the memory, so unpack this many n-grams at once.
BLOCK_GRAMS = 4096


class Spectrum(NamedTuple):
    """Sparse n-gram presence matrix: text `rows[i]` contains entry `columns[i]` of sorted `grams`."""

    grams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_n: int) -> Spectrum:
        """Extract n-grams of up to `max_n` characters from at most 65,536 untruncated texts."""
        characters, row_indices = _normalise_texts(texts)
        # Overlap adjacent slices so that n-grams spanning a slice boundary are not lost.
        slices = (
            slice(start, start + SLICE + max_n)
            for start in range(0, len(row_indices) + 1, SLICE)
        )
        pair_chunks = [
            _encode_ngram_row_pairs(characters[span], row_indices[span], max_n)
            for span in slices
        ]
        pairs = _distinct(np.concatenate(pair_chunks))
        ngrams = pairs & ~ROW_MASK
        rows = (pairs & ROW_MASK).astype(np.intp)
        is_first = _run_starts(ngrams)
        norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
        return cls(ngrams[is_first], rows, np.cumsum(is_first) - 1, norms)

    def presence(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0/1 text-by-n-gram matrix for the sorted `ngrams` that occur, and their indices."""
        indices = np.searchsorted(ngrams, self.grams)
        is_matched = indices < np.searchsorted(ngrams, self.grams, "right")
        entry_mask = is_matched[self.columns]
        matrix = np.zeros((len(self.norms), is_matched.sum()), np.float32)
        matrix[
            self.rows[entry_mask], (np.cumsum(is_matched) - 1)[self.columns[entry_mask]]
        ] = 1
        return matrix, indices[is_matched]


@dataclass(frozen=True)
class Landmarks:
    """Bitmap index of landmark texts: row `i` of `bits` flags the landmarks containing `grams[i]`."""

    longest: int
    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_n: int) -> Landmarks:
        """Build landmarks from `texts`, using n-grams of up to `max_n` characters."""
        ngrams, rows, columns, norms = Spectrum.of(texts, max_n)
        bits = np.zeros((len(ngrams), (len(texts) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            bits, (columns, rows >> 3), (128 >> (rows & 7)).astype(np.uint8)
        )
        return cls(max_n, ngrams, bits, norms)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        spectrum = Spectrum.of(texts, self.longest)
        presence, ngram_indices = spectrum.presence(self.grams)
        shared_counts = np.zeros((len(texts), len(self.norms)))
        for start in range(0, len(ngram_indices), BLOCK_GRAMS):
            block = slice(start, start + BLOCK_GRAMS)
            shared_counts += presence[:, block] @ self._presence(
                self.bits[ngram_indices[block]]
            )
        return shared_counts / np.outer(spectrum.norms, self.norms)

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        """Build a callable for `kernel(texts) @ coefficients`, given one coefficient row per landmark."""
        scaled = coefficients / self.norms[:, None]
        blocks = np.array_split(self.bits, len(self.bits) // 8192 + 1)
        weights = np.concatenate([self._presence(block) @ scaled for block in blocks])
        return KernelExpansion(self.longest, self.grams, weights)

    def _presence(self, bits: np.ndarray) -> np.ndarray:
        return np.unpackbits(bits, axis=1, count=len(self.norms)).astype(np.float32)


@dataclass(frozen=True)
class KernelExpansion:
    """Weighted sums of the kernel values between texts and landmarks.

    In (texts x n-grams)(n-grams x landmarks)(landmarks x outputs), the last two factors are
    precomputed as `weights`. Each batch then needs one matrix product, regardless of landmark count.
    """

    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        spectrum = Spectrum.of(texts, self.longest)
        presence, ngram_indices = spectrum.presence(self.grams)
        return presence @ self.weights[ngram_indices] / spectrum.norms[:, None]


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points, with a space on both ends of each text, and their row indices."""
    points = code_points(texts)
    boundaries = np.repeat(points.offsets, 2)[1:-1]
    characters = np.insert(
        map_characters(points.values, _normalise_character), boundaries, SPACE
    )
    padded = RaggedArray(characters, lengths_to_offsets(points.lengths + 2))
    keep_mask = characters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[padded.offsets[:-1]] = True
    return characters[keep_mask], padded.owners[keep_mask]


def _encode_ngram_row_pairs(
    characters: np.ndarray, row_indices: np.ndarray, max_n: int
) -> np.ndarray:
    """Pack each distinct (n-gram hash, row index) pair into a 64-bit integer."""
    characters = characters.astype(np.uint64)
    row_indices = row_indices.astype(np.uint64)
    hashes = characters * MULTIPLIER
    pair_chunks = [_distinct((hashes & ~ROW_MASK | row_indices)[characters != SPACE])]
    for offset in range(1, max_n):
        hashes = (hashes[:-1] + characters[offset:]) * MULTIPLIER
        is_same_row = row_indices[offset:] == row_indices[:-offset]
        pair_chunks.append(
            _distinct((hashes & ~ROW_MASK | row_indices[offset:])[is_same_row])
        )
    return np.concatenate(pair_chunks)


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[_run_starts(values)]
