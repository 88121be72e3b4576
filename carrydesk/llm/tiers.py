"""Bin packing of token runs into context windows of several sizes, using only the run lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` in the run with index `run`. Sorts by length."""

    length: int
    run: int
    start: int


@dataclass
class SequenceLayout:
    """The ordered pieces of one packed sequence. `room` is the unused capacity of its `window`."""

    window: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= piece.length


def plan_layouts(
    lengths: Sequence[int], window_sizes: Sequence[int]
) -> list[SequenceLayout]:
    """Pack runs of the given `lengths` into ascending `window_sizes`, leaving at most one layout unfilled.

    Each run fills as many of the largest windows as possible, and its remainder is assigned to the
    tier of the smallest window that fits it. Tiers are packed from largest to smallest, and each
    fills its gaps with pieces pending for the smaller tiers.
    """
    max_size = window_sizes[-1]
    layouts, pending = [], []
    for run_index, length in enumerate(lengths):
        aligned_length = length - length % max_size
        for start in range(0, aligned_length, max_size):
            layouts.append(
                SequenceLayout(max_size, 0, [Piece(max_size, run_index, start)])
            )
        if aligned_length < length:
            pending.append(Piece(length - aligned_length, run_index, aligned_length))
    pending.sort()
    for window_size, smaller_size in reversed(
        list(zip(window_sizes, [0, *window_sizes]))
    ):
        while pending and pending[-1].length > smaller_size:
            tier_start = bisect_left(pending, (smaller_size + 1,))
            tier = pending[tier_start:]
            pending = pending[:tier_start]
            layouts += _fill_gaps(_best_fit_decreasing(tier, window_size), pending)
    return layouts


def _best_fit_decreasing(pieces: list[Piece], window_size: int) -> list[SequenceLayout]:
    """Assign each of the sorted `pieces`, longest first, to the layout it fits most tightly."""
    layouts: list[SequenceLayout] = []
    free_capacities: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        if (best_fit := bisect_left(free_capacities, (piece.length,))) < len(
            free_capacities
        ):
            _, index = free_capacities.pop(best_fit)
        else:
            index = len(layouts)
            layouts.append(SequenceLayout(window_size, window_size))
        layouts[index].add(piece)
        insort(free_capacities, (layouts[index].room, index))
    return layouts


def _fill_gaps(
    layouts: list[SequenceLayout], pending: list[Piece]
) -> list[SequenceLayout]:
    """Fill `layouts` from the sorted `pending` list, updating it in place to hold the unused pieces.

    Each gap takes the longest pieces that fit, and a piece is split only if none fits. When
    `pending` is empty, the emptiest layout is removed and its pieces are used to fill the others.
    """
    unfilled = deque(sorted(layouts, key=lambda layout: layout.room))
    filled = []
    while unfilled:
        filled.append(layout := unfilled.popleft())
        while layout.room and (pending or unfilled):
            if not pending:
                pending += sorted(unfilled.pop().pieces)
            piece = pending.pop(max(bisect_left(pending, (layout.room + 1,)) - 1, 0))
            if (excess := piece.length - layout.room) > 0:
                insort(pending, Piece(excess, piece.run, piece.start + layout.room))
                piece = piece._replace(length=layout.room)
            layout.add(piece)
    return filled
