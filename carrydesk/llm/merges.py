"""Load a byte-level BPE vocabulary and apply its merges to individual words."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a `.tiktoken` file (one base64 token and rank per line)."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not byte-level: it lacks a token for some single byte"
        )
    return ranks


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode `word` as token ids by repeatedly merging the lowest-ranked adjacent pair.

    Ties go to the leftmost pair, and a word already in the vocabulary is returned as one token.
    Candidate pairs are kept in a heap, so a word of n bytes takes O(n log n) time at worst.
    """
    get_rank, size = ranks.get, len(word)
    if (rank := get_rank(word)) is not None:
        return [rank]
    # Doubly linked list of tokens, indexed by start offset: each token's end offset (0 once it has
    # been merged into its left neighbour) and the previous token's start offset.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
