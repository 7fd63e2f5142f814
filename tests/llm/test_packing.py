"""Tests that sequence packing preserves all tokens, respects capacity and keeps utilization high."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from salescast.llm import packing
from salescast.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from salescast.llm.tokens import tokenize
from tests import shops
from tests.llm.corpora import EDGE_CASE_ROWS, ids_of, sort_rows, make_edge_case_corpus


def count_sequences(pieces, capacity):
    """Count the sequences, asserting that each is contiguous from offset 0 and within ``capacity``."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([8, 6, 5, 3, 2, 1], capacity=10) == (
        [0, 1, 2, 1, 0, 1],
        [0, 0, 0, 6, 8, 9],
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit([11], capacity=10)


def test_hierarchical_packing_is_near_optimal(spark):
    lengths = np.random.default_rng(1).lognormal(4, 1, 3000).astype(int).clip(1, 512)
    packed = pack_pieces(
        shops.make_df(spark, item=range(3000), length=lengths),
        512,
        items_per_group=200,
        fan_in=4,
    )
    pieces = packed.collect()
    assert sorted((piece.item, piece.length) for piece in pieces) == list(
        enumerate(lengths)
    )
    assert count_sequences(pieces, 512) <= 1.01 * lengths.sum() / 512


def test_merges_underfull_bins_across_groups(spark, as_if_large):
    packed = pack_pieces(
        shops.make_df(spark, length=[3] * 32), 100, items_per_group=8, fan_in=2
    )
    assert count_sequences(packed.collect(), 100) == 1


def test_limiting_promoted_bins_does_not_increase_sequence_count(spark, monkeypatch):
    # Each group has over 100 underfull bins and promotes 32 to the next level. The few short pieces fit only in the emptiest.
    lengths = [
        *np.random.default_rng(2).integers(520, 900, 1000).tolist(),
        *[505] * 6,
        *[490] * 12,
    ]
    pieces = shops.make_df(spark, length=lengths)
    pack_group = packing._pack_group

    def pack_and_count_sequences():
        packed = pack_pieces(pieces, 1000, items_per_group=128, fan_in=4).collect()
        assert sorted(piece.length for piece in packed) == sorted(lengths)
        return count_sequences(packed, 1000)

    count_with_limit = pack_and_count_sequences()
    monkeypatch.setattr(
        packing,
        "_pack_group",
        lambda group, capacity, full_threshold, _: pack_group(
            group, capacity, full_threshold, len(group)
        ),
    )
    assert (
        count_with_limit
        == pack_and_count_sequences()
        == len(set(pack_best_fit(sorted(lengths, reverse=True), 1000)[0]))
    )


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    spark, tokenizer_path, plain_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *((10 + extra, "a " * (510 + extra)) for extra in range(3)),
    ]
    packed = pack_pieces(
        split_into_pieces(
            tokenize(make_edge_case_corpus(spark, rows), tokenizer_path, 0), 512
        ),
        512,
    )
    documents = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]
    expected = [
        (doc_id, start // 512, ids[start : start + 512])
        for doc_id, ids in documents
        for start in range(0, len(ids), 512)
    ]
    sequences = assemble_sequences(packed).collect()
    actual = [
        (
            piece.doc_id,
            piece.piece,
            ids_of(sequence.ids)[piece.offset : piece.offset + piece.length],
        )
        for sequence in sequences
        for piece in sequence.pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert count_sequences(packed.collect(), 512) == len(sequences)
