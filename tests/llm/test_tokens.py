"""Tests that word-by-word encoding produces the same token ids as encoding whole texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salescast.llm.tokens import build_text_encoder, vocabulary_path
from tests.llm.corpora import ids_of

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    ".",
    ",",
    "?",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "́",
    "Word",
    "ÉTÉ",
    "ΟΣ",
    "İ",
    "ß",
    "7",
    "\0",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    return build_text_encoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_encoding_matches_reference_tokenizer(encode, plain_ids, texts):
    assert list(map(ids_of, encode(pa.array(texts, pa.string())).to_pylist())) == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encode, plain_ids, monkeypatch):
    monkeypatch.setattr("salescast.llm.arrays.MEMO_BYTES", 60)
    for text in ("one two", "two three four", "five one six seven eight", "one two"):
        assert ids_of(encode(pa.array([text]))[0].as_py()) == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand Capitals."
    (packed,) = build_text_encoder(Path(path).read_text(encoding="utf-8"))(
        pa.array([text])
    ).to_pylist()
    assert (
        ids_of(packed)
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")
