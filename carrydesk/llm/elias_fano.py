"""Elias-Fano encoding of a non-decreasing sequence, with random access through select queries."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

BLOCK_BYTES = 64
# Header fields: value count, low bits per value, and number of high-bit blocks.
HEADER = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A sequence of n values up to u, stored in about 2 + log2(u / n) bits per value.

    The lowest `low_bits` bits of each value are packed into `lows`. The high part h of value i is
    stored by setting bit h + i in `highs`, so locating the i-th set bit recovers it. `ones_before`
    counts the set bits before each 512-bit block, which limits that search to a single block.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode fewer than 2^32 non-decreasing, unsigned 64-bit values."""
        values = np.asarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(values[:, None].view(np.uint8), axis=1, bitorder="little")
        lows = np.packbits(bits[:, :low_bits], bitorder="little")

        n_blocks = ((max_value >> low_bits) + count) // (8 * BLOCK_BYTES) + 1
        unary = np.zeros(n_blocks * 8 * BLOCK_BYTES, bool)
        unary[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        highs = np.packbits(unary, bitorder="little").reshape(n_blocks, BLOCK_BYTES)
        popcounts = np.bitwise_count(highs).sum(axis=1)
        return cls(
            count,
            low_bits,
            lows,
            highs,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the output of `to_bytes`, leaving the stream positioned just after it."""
        count, low_bits, n_blocks = struct.unpack(
            HEADER, stream.read(struct.calcsize(HEADER))
        )
        lows, highs, ones = (
            np.frombuffer(stream.read(size), np.uint8, size)
            for size in (
                (count * low_bits + 7) // 8,
                n_blocks * BLOCK_BYTES,
                n_blocks * 4,
            )
        )
        return cls(
            count,
            low_bits,
            lows,
            highs.reshape(n_blocks, BLOCK_BYTES),
            ones.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and per-block counts, in that order."""
        header = struct.pack(HEADER, self.count, self.low_bits, len(self.highs))
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ones_before.tobytes()
        )

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            offsets = indices * self.low_bits + bit
            values |= (self.lows[offsets >> 3] >> (offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit for each rank, searching by block, byte, then bit."""
        block = np.searchsorted(self.ones_before, ranks.astype(np.uint32), "right") - 1
        data = self.highs[block]
        byte, byte_ranks = _locate_set_bits(
            np.bitwise_count(data), ranks - self.ones_before[block]
        )
        byte_values = np.take_along_axis(data, byte[:, None], axis=1)
        bit, _ = _locate_set_bits(
            np.unpackbits(byte_values, axis=1, bitorder="little"), byte_ranks
        )
        return (block * BLOCK_BYTES + byte) * 8 + bit


def _locate_set_bits(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the column containing the set bit of the given rank, and its local rank."""
    preceding = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return preceding.sum(axis=1), ranks - (popcounts * preceding).sum(
        axis=1, dtype=np.int64
    )
