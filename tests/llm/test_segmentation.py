"""Tests for N-best segmentation against brute-force search, and for decoding against SentencePiece."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm.jobs import PIECE_MODEL
from salescast.llm.segmentation import PieceCodec, Segmenter
from salescast.llm.tokens import vocabulary_path
from tests import shops
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ids_of,
    sort_rows,
    make_edge_case_corpus,
)

TEXT_FRAGMENTS = [
    "the",
    "rest",
    "ing",
    "a",
    " ",
    "  ",
    "\n",
    ".",
    "é",
    "\U0001f9ff",
    "<s>",
    "12",
    "日本語",
    "при",
    ");",
]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def segmenter(codec):
    return Segmenter(codec.model, codec.vocabulary)


def brute_force_best_scores(processor, text, n_best):
    """Return the top ``n_best`` segmentation scores for the whole text, trying every substring as a piece."""

    @cache
    def score_suffix(suffix):
        scores = [] if suffix else [0.0]
        for length in range(1, len(suffix) + 1):
            piece_id = processor.piece_to_id(suffix[:length])
            if length == 1 or not (
                processor.is_unknown(piece_id) or processor.is_control(piece_id)
            ):
                scores += [
                    processor.get_score(piece_id) + score
                    for score in score_suffix(suffix[length:])
                ]
        return sorted(scores, reverse=True)[:n_best]

    return score_suffix(processor.normalize(text))


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=1
    ),
    st.integers(1, 12),
)
def test_n_best_search_matches_brute_force(segmenter, texts, n_best):
    segmentations = list(segmenter.segment(pa.array(texts), n_best))
    processor = segmenter.processor
    for row_index, text in enumerate(texts):
        ranks, scores, packed = zip(
            *(
                segmentation[1:]
                for segmentation in segmentations
                if segmentation[0] == row_index
            )
        )
        assert list(scores) == brute_force_best_scores(processor, text, n_best)
        assert list(ranks) == list(range(1, len(set(packed)) + 1))
        assert [sum(map(processor.get_score, ids_of(ids))) for ids in packed] == list(
            scores
        )
        assert {processor.decode(ids_of(ids)) or "" for ids in packed} == {text}


def test_edge_case_rows_round_trip(spark, codec):
    encoded = codec.encode(make_edge_case_corpus(spark), n_best=3)
    decoded = encoded.select(
        "doc_id", codec.decode("ids").alias("text"), "rank", "round_trip"
    ).collect()
    assert sort_rows(row[:2] for row in decoded if row.rank == 1) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(row.round_trip for row in decoded)
    assert [row.rank for row in decoded if row.doc_id == 1] == [1]


def test_literal_word_boundary_marker_is_flagged_as_lossy(spark, codec):
    assert to_sorted_rows(
        codec.encode(make_corpus(spark, ["a▁b"]), n_best=1).select(
            codec.decode("ids"), "round_trip"
        )
    ) == [("a b", False)]


def test_decoding_matches_sentencepiece(spark, codec, segmenter):
    id_lists = [
        [1, *segmenter.processor.encode("  Two  spaces\tand \U0001f9ff"), 2],
        [],
        [300, 3 + 0xC3, 300],
    ]
    packed = shops.make_df(
        spark,
        place=range(4),
        ids=[*(np.array(ids, "<u4").tobytes() for ids in id_lists), None],
    )
    expected = [segmenter.processor.decode(ids) or "" for ids in id_lists]
    assert to_sorted_rows(packed.select("place", codec.decode("ids"))) == list(
        enumerate([*expected, ""])
    )
