"""Tests that token files round-trip losslessly. All file corruption is simulated."""

import random
from itertools import accumulate

import numpy as np
import pytest

from salescast.llm.rans import SCALE_BITS, RansCoder, scale_counts
from salescast.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ids_of,
    sort_rows,
    make_edge_case_corpus,
    generate_words,
)


@pytest.mark.parametrize("n_tokens", [0, 1, 255, 256, 257, 1_200_003])
@pytest.mark.parametrize("n_ids", [1, 70_000])
def test_rans_coding_is_lossless_and_near_entropy_bound(n_tokens, n_ids):
    tokens = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % n_ids
    counts = np.bincount(tokens, minlength=n_ids)
    coder = RansCoder(scale_counts(counts))
    encoded = coder.encode(tokens)
    assert coder.frequencies.sum() == 1 << SCALE_BITS
    assert np.array_equal(coder.decode(encoded), tokens)
    assert encoded.words.nbytes * 8 <= 1.02 * np.log2(n_tokens / counts[tokens]).sum()


def test_decoding_from_checkpoint_does_not_need_earlier_data():
    tokens = np.random.default_rng(0).integers(500, size=1_200_000)
    coder = RansCoder(scale_counts(np.bincount(tokens)))
    encoded = coder.encode(tokens)
    encoded.words[: encoded.places[1]], encoded.states[0] = 0, 0
    assert np.array_equal(
        coder.decode(encoded, 600_001, 1_100_000), tokens[600_001:1_100_000]
    )


def test_rejects_token_with_zero_frequency():
    with pytest.raises(ValueError, match="missing from the frequency table"):
        RansCoder(scale_counts(np.array([3, 0]))).encode(np.array([1]))


def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_path, plain_ids, as_if_large
):
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(90))))
        for doc_id in rng.sample(range(10, 999), 200)
    ]
    write_token_files(
        make_edge_case_corpus(spark, rows + EDGE_CASE_ROWS),
        tmp_path / "a b",
        tokenizer_path,
        2,
        block_tokens=700,
    )
    stored = read_token_files(spark, tmp_path / "a b").orderBy("start").collect()
    expected = [
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in rows + EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, ids_of(row.ids)) for row in stored) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert len(list(tmp_path.rglob("*.rans"))) > 1

    filtered = (
        read_token_files(spark, tmp_path / "a b", id_range=(300, 420))
        .orderBy("start")
        .collect()
    )
    assert filtered == [row for row in stored[2:] if 300 <= row.doc_id <= 420]


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path, tokenizer_path):
    docs = make_corpus(spark, ["some words", "and some more"])
    write_token_files(docs, tmp_path, tokenizer_path, 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, tokenizer_path, 2)
    (shard,) = tmp_path.rglob("*.rans")
    shard.with_name("000000-lost-attempt.rans").write_bytes(shard.read_bytes()[:20])
    assert read_token_files(spark, tmp_path).count() == 2

    corrupted = bytearray(shard.read_bytes())
    corrupted[-6] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, tmp_path).collect()
