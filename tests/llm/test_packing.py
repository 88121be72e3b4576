"""Test that packing places each token exactly once, fills context windows and balances steps."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carrydesk.llm.packing import pack_documents
from carrydesk.llm.queries import packed_sequences, packing_encoder
from carrydesk.llm.tiers import plan_layouts
from carrydesk.llm.tokenizer import vocabulary_file
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    ids_of,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@given(st.lists(st.integers(0, 70), max_size=60))
def test_places_each_token_once_with_at_most_one_partial_window(lengths):
    layouts = plan_layouts(lengths, [4, 8, 32])
    pieces = [piece for layout in layouts for piece in layout.pieces]
    placed = [
        (doc_idx, start + i) for length, doc_idx, start in pieces for i in range(length)
    ]
    assert_same_multiset(
        placed, [(doc_idx, i) for doc_idx, n in enumerate(lengths) for i in range(n)]
    )
    assert all(piece.length > 0 for piece in pieces)
    free_slots = [
        layout.window - sum(piece.length for piece in layout.pieces)
        for layout in layouts
    ]
    assert min(free_slots, default=0) >= 0 and sum(map(bool, free_slots)) <= 1


def test_documents_stay_unsplit_in_their_tier_unless_backfilling_larger_window():
    layouts = plan_layouts([32 + 25, 7, 5, 3, 2, 2], [4, 8, 32])
    actual = [
        (layout.window, [piece.length for piece in layout.pieces]) for layout in layouts
    ]
    assert actual == [(32, [32]), (32, [25, 7]), (8, [5, 3]), (4, [2, 2])]


def test_edge_case_rows_round_trip_through_packing(odd_documents, encode):
    documents = with_conflicting_columns(
        odd_documents, "window", "pieces", "sequence_key"
    )
    sequences = collect_dicts(
        pack_documents(documents, packing_encoder(), (64, 256)).sequences
    )
    actual = []
    for sequence in sequences:
        ids, offset = ids_of(sequence["token_ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            piece_tokens = enumerate(
                ids[offset : (offset := offset + piece["length"])], piece["start"]
            )
            actual += [
                (piece["doc_id"], piece["doc_tokens"], *token) for token in piece_tokens
            ]
        assert offset == len(ids) == sequence["n_tokens"] <= sequence["window"]
    encoded = [(doc_id, encode(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_multiset(
        actual,
        [(i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)],
    )
    assert sum(row["n_tokens"] < row["window"] for row in sequences) <= 1


def test_empty_input_produces_no_sequences(no_documents):
    sequences, schedule = pack_documents(no_documents, packing_encoder())
    assert sequences.collect() == schedule.collect() == []


def test_window_size_must_divide_tokens_per_device(no_documents):
    with pytest.raises(ValueError, match="multiple"):
        pack_documents(no_documents, packing_encoder(), (100,))


def test_packing_query_returns_correct_pieces_and_balanced_steps(
    spark, sample_folder, sample_documents, encode
):
    ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in collect_tuples(sample_documents, "doc_id", "text")
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    windows = defaultdict(set)
    token_counts = defaultdict(Counter)
    costs = defaultdict(Counter)
    for piece in packed_sequences(spark, sample_folder).orderBy("start").collect():
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(i.to_bytes(4, "little") for i in piece_ids)
        )
        assert piece.start == doc_offsets[piece.doc_id]
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
        windows[piece.step].add(piece.window)
        token_counts[piece.step][piece.device] += piece.length
        costs[piece.step][piece.device] += piece.length**2

    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(windows) == list(range(len(windows)))
    assert sum(size not in (512, 1024, 2048) for size in sequence_lengths.values()) <= 1
    assert set(map(tuple, windows.values())) == {(512,), (1024,), (2048,)}
    full_steps = [
        step
        for step, counts in token_counts.items()
        if list(counts.values()) == [8192] * 8
    ]
    assert len(full_steps) >= len(windows) - 4
    straggler_cost = sum(max(costs[step].values()) for step in full_steps)
    assert straggler_cost < 1.05 * sum(costs[step].total() / 8 for step in full_steps)
