"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carrydesk.llm import tokenizer as tokenizer_module
from carrydesk.llm.tokenizer import DocumentEncoder, vocabulary_file
from tests.llm.rows import generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r.,!'\"|7\x00\x1c\x85\xa0   　́éΣİß語\U0001f600",
    *(" the", " Of", " ", "s", "re", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@cache
def loaded(path):
    return DocumentEncoder.from_file(path, 2), Tokenizer.from_file(path)


def assert_matches_unchunked_encoding(path, texts):
    encoder, tokenizer = loaded(path)
    batches = encoder.encode(pa.array(texts))
    actual = [
        ids.tolist()
        for batch in batches
        for ids in np.split(batch.values, batch.offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert loaded(vocabulary_file(name))[0].by_word
    assert_matches_unchunked_encoding(vocabulary_file(name), texts)


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(vocabulary_file(TOKENIZER_FILES[0])).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert not loaded(str(path))[0].by_word
    assert_matches_unchunked_encoding(
        str(path), ["One, two.\nThree", " four", " five", ""]
    )


def test_ids_beyond_16_bits_use_wider_dtype():
    encoder = DocumentEncoder.from_file(vocabulary_file(TOKENIZER_FILES[0]), 70_000)
    (ids,) = encoder.encode(pa.array([""]))
    assert ids.values.tolist() == [70_000]


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_file(TOKENIZER_FILES[0])


def test_word_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "KNOWN_BYTES", 2000)
    encoder, tokenizer = loaded(vocabulary_file(TOKENIZER_FILES[0]))
    caching_encoder = encoder.remembering(spark)
    for text in (generate_text(seed // 2, 80) for seed in range(12)):
        (ids,) = caching_encoder.encode(pa.array([text]))
        assert ids.values.tolist() == tokenizer.encode(text).ids + [2]
