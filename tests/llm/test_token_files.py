"""Test that token files round-trip exactly and that their index size is near optimal."""

import io
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carrydesk.llm import token_files
from carrydesk.llm.elias_fano import EliasFano
from carrydesk.llm.queries import token_file_round_trip
from carrydesk.llm.token_files import TokenPart, read_token_files, write_token_files
from carrydesk.llm.tokenizer import DocumentEncoder, vocabulary_file
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_same_multiset,
    ids_of,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(vocabulary_file(TOKENIZER_FILE), 2)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_file(TOKENIZER_FILE))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.fixture(scope="module")
def folder(odd_documents, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    documents = with_conflicting_columns(odd_documents, "tie", "origin", "start")
    write_token_files(documents, encoder, str(path), part_tokens=100)
    return path


def part_names(folder):
    return pq.read_table(folder / "manifest").sort_by("start")["name"].to_pylist()


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(sorted),
    st.integers(1, 60),
)
def test_elias_fano_round_trips_sorted_values(values, repeats):
    values = np.repeat(np.array(values, np.uint64), repeats)
    encoded = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    assert (
        encoded.values_at(np.arange(len(values))[::-1]).tolist()
        == values[::-1].tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(1000) + 2.25
    assert (
        encoded.values_at([99_999, 0, 512]).tolist()
        == offsets[[99_999, 0, 512]].tolist()
    )


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).values_at([2])


def test_edge_case_rows_round_trip_in_id_order(spark, folder, encode, monkeypatch):
    monkeypatch.setattr(token_files, "READ_DOCUMENTS", 3)
    rows = collect_tuples(read_token_files(spark, str(folder)).orderBy("start"))
    actual = [(doc_id, ids_of(ids)) for doc_id, _, _, ids in rows]
    assert_same_multiset(
        actual, [(doc_id, encode(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [doc_id for doc_id, _ in actual] == [None, None, *non_null_ids]

    assert len(part_names(folder)) > 1
    stream = np.concatenate(
        [np.memmap(folder / f"{n}.bin", "<u2") for n in part_names(folder)]
    )
    assert len(stream) == sum(len(ids) for _, ids in actual)
    assert all(
        tuple(stream[start : start + n]) == ids_of(ids) for _, start, n, ids in rows
    )


def test_reads_single_document_without_spark(folder, encode):
    part = TokenPart.open(str(folder), part_names(folder)[-1])
    last_doc_range = len(part) - 1, len(part)
    assert part.doc_ids(*last_doc_range).to_pylist() == [2**63 - 1]
    assert tuple(part.token_ids(*last_doc_range).values) == encode(
        EDGE_CASE_ROWS[-1][1]
    )


def test_ignores_orphan_files_from_failed_task_attempt(spark, folder):
    # Simulate a truncated part.
    for extension in ("bin", "idx"):
        (folder / f"part-000000-000000-lost.{extension}").write_bytes(b"TOKEN")
    assert read_token_files(spark, str(folder)).count() == len(EDGE_CASE_ROWS)


def test_does_not_overwrite_existing_output(folder, no_documents, encoder):
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, encoder, str(folder))


def test_empty_input_writes_empty_manifest(spark, no_documents, encoder, tmp_path):
    write_token_files(no_documents, encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_token_ids(
    spark, sample_folder, sample_documents, encode, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = [], 0
    for doc_id, text in sorted(collect_tuples(sample_documents, "doc_id", "text")):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_multiset(
        collect_tuples(token_file_round_trip(spark, sample_folder)), expected
    )
