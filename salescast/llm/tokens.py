"""Encode texts as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salescast.llm.arrays import (
    MemoizedArrayFunction,
    chunks,
    concat_binary_groups,
    lengths_to_offsets,
    pack,
    release_memory,
    unpack,
)
from salescast.llm.corpus import select_texts

ID_TYPE = "<u4"
TEXT_BATCH_BYTES = 4 * 1024 * 1024
TOKENIZER_BATCH_BYTES = 16 * 1024
WORDS_PER_CALL = 64
LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"

# Word-by-word encoding is used only if it gives the same ids as whole-text encoding for these texts.
PROBE_TEXTS = [
    "The cat, the Dog.  It's 12 o'clock,\tisn't it?.\n\nÉté. New York, NY \r\n",
    " a",
    "A.",
    "b, c",
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def vocabulary_size(tokenizer_path: str) -> int:
    """Return the tokenizer's largest id plus one."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: str = ID_TYPE
) -> DataFrame:
    """Return ``doc_id`` and ``ids``: the full text's token ids, without special tokens, followed by ``end_id``.

    The vocabulary is read on the driver and broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = (
            "false"  # Spark already runs a task on every core.
        )
        encoder = build_text_encoder(tokenizer_json.value, id_type)
        for batch in batches:
            for chunk in chunks(batch["text"], TEXT_BATCH_BYTES):
                ids, offsets = unpack(encoder(batch["text"][chunk]), id_type)
                terminated_ids = pack(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": terminated_ids}
                )
            release_memory()
        del encoder
        release_memory()

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def build_text_encoder(
    tokenizer_json: str, id_type: str = ID_TYPE
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed ids.

    A tokenizer that drops whitespace, ignores case and splits letters from punctuation encodes each word
    independently. Most words in a corpus are repeats, so for such a tokenizer the ids are cached per word.
    """
    tokenizer = _ArrowTokenizer(tokenizer_json, id_type)
    encode_cached = MemoizedArrayFunction(tokenizer.encode_words)

    def encode_raw_words(words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        return _encode_by_word(
            _normalize_words(dict_encoded.dictionary), encode_cached
        ).take(dict_encoded.indices)

    def encode_by_word(texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, encode_raw_words)

    probes = pa.array(PROBE_TEXTS)
    return (
        encode_by_word
        if encode_by_word(probes).equals(tokenizer.encode(probes))
        else tokenizer.encode
    )


class _ArrowTokenizer:
    """Tokenizer wrapper that operates on Arrow arrays."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self.id_type = id_type
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for chunk in chunks(texts, TOKENIZER_BATCH_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            packed.append(
                pack(
                    np.fromiter(chain.from_iterable(ids), self.id_type),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(packed)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching alphabetic ones if there is an end-of-word suffix. Call overhead is half the cost."""
        is_alpha = pc.match_substring_regex(words, f"^{LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        if not self.suffix or not is_alpha.any():
            return self.encode(words)
        batch_offsets = np.append(
            np.arange(0, is_alpha.sum(), WORDS_PER_CALL), is_alpha.sum()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words.filter(is_alpha)), " "
        )
        ids, _ = unpack(self.encode(joined), self.id_type)
        end_of_word_ids = [
            token
            for token in np.unique(ids)
            if self.tokenizer.id_to_token(token).endswith(self.suffix)
        ]
        word_ends = np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1
        if len(word_ends) != is_alpha.sum():
            return self.encode(words)
        encoded = pa.concat_arrays(
            [pack(ids, np.append(0, word_ends)), self.encode(words.filter(~is_alpha))]
        )
        return encoded.take(
            np.where(is_alpha, is_alpha.cumsum(), len(word_ends) + (~is_alpha).cumsum())
            - 1
        )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return concat_binary_groups(encode_words(words.flatten()), words.offsets.to_numpy())


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so that variants share a cache entry. More complex words are left unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, f"^{LETTER_PATTERN}+[.,]?$"), normalized, words
    )
