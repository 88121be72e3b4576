"""Test that byte-level BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carrydesk.functions.clock import utc
from carrydesk.llm import byte_bpe
from carrydesk.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents
from carrydesk.llm.merges import merge_word, read_ranks
from carrydesk.llm.queries import bpe_round_trip
from carrydesk.llm.tokenizer import vocabulary_file
from carrydesk.llm.words import deduplicate_segments
from carrydesk.sources.literals import create_literal_df
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    make_documents,
    ids_of,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(ranks):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: tuple(encoder.encode_ordinary(text or ""))


@settings(max_examples=500)
@given(st.text("ab e'st\n1.=\x1c\x85\xa0") | st.text(ASSIGNED_CHARACTERS))
def test_split_and_merge_match_tiktoken(ranks, encode, text):
    words = regex.findall(SPLIT_PATTERN, text)
    assert tuple(
        i for word in words for i in merge_word(word.encode(), ranks)
    ) == encode(text)


@settings(max_examples=500)
@given(st.lists(st.text("aZ é's\n\t1.,!\x1c\x85\xa0\u2028\u3000語"), min_size=1))
def test_segment_boundaries_do_not_split_words(texts):
    segments, (segment_ids,) = deduplicate_segments(pa.array(texts), cut=True)
    for text, indices in zip(
        texts, np.split(segment_ids.values, segment_ids.offsets[1:-1]), strict=True
    ):
        segment_words = (
            regex.findall(SPLIT_PATTERN, segment)
            for segment in segments.take(indices).to_pylist()
        )
        assert sum(segment_words, []) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, ""), (2, None)], []], ids=["odd", "blank", "none"]
)
def test_round_trip_with_small_blocks(
    spark, ranks, encode, configure, monkeypatch, rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    monkeypatch.setattr(byte_bpe, "WORD_BATCH_BYTES", 1)
    monkeypatch.setattr(byte_bpe, "TOKEN_BATCH_BYTES", 1)
    documents = with_conflicting_columns(
        make_documents(spark, rows), "block", "word", "token_ids"
    )
    decoded_df = decode_documents(
        encode_documents(documents, ranks, block_bytes=1), ranks
    )
    actual = [
        (doc_id, ids_of(ids), text.decode())
        for doc_id, ids, text in collect_tuples(decoded_df)
    ]
    assert_same_multiset(
        actual, [(doc_id, encode(text), text or "") for doc_id, text in rows]
    )


def test_merges_each_distinct_word_once_without_shuffling_positions(
    spark, ranks, monkeypatch
):
    merge_calls = spark.sparkContext.accumulator(0)

    def merge_and_count(word, ranks):
        merge_calls.add(1)
        return merge_word(word, ranks)

    monkeypatch.setattr(byte_bpe, "merge_word", merge_and_count)
    rows = [(doc_id, f"the same words {doc_id % 5}") for doc_id in range(300)]
    encoded_df = encode_documents(make_documents(spark, rows), ranks)
    assert get_physical_plan(encoded_df).count("Exchange") == 2
    assert len(encoded_df.collect()) == 300 and merge_calls.value == 3 + 5


def test_decode_preserves_other_columns_and_returns_null_for_unknown_ids(spark, ranks):
    timestamp = utc("2024-01-25 01:02:03.456789")
    token_arrays = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [ranks[b"a"], 999_999],
        [None],
    ]
    rows = [(row_id, timestamp, ids, "old") for row_id, ids in enumerate(token_arrays)]
    schema = "row int, position timestamp, token_ids array<int>, decoded string"
    decoded = sorted(
        collect_tuples(decode_documents(create_literal_df(spark, rows, schema), ranks))
    )
    expected_texts = [b"a\xff", b"", b"", None, None]
    assert decoded == [
        (row_id, timestamp, text) for row_id, text in enumerate(expected_texts)
    ]


def test_decode_requires_only_token_ids_column(spark, ranks):
    encoded_df = create_literal_df(spark, [([ranks[b"a"]],)], "token_ids array<int>")
    assert collect_tuples(decode_documents(encoded_df, ranks)) == [(b"a",)]


def test_round_trip_query_hashes_token_ids_and_text(
    spark, sample_folder, sample_documents, encode
):
    expected = []
    for doc_id, text in collect_tuples(sample_documents, "doc_id", "text"):
        packed = b"".join(token.to_bytes(4, "little") for token in encode(text))
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, text.encode()))
        expected.append((doc_id, len(packed) // 4, *digests))
    assert_same_multiset(collect_tuples(bpe_round_trip(spark, sample_folder)), expected)


def test_custom_split_pattern_applies_to_full_text(spark, ranks):
    encoded_df = encode_documents(
        make_documents(spark, [(1, "of the,a"), (2, " b")]), ranks, r"[^,b]+"
    )
    words_by_doc = {1: [b"of the", b"a"], 2: [b" "]}
    expected = [
        (i, [t for w in words for t in merge_word(w, ranks)])
        for i, words in words_by_doc.items()
    ]
    assert sorted(collect_tuples(encoded_df, "doc_id", "token_ids")) == expected
