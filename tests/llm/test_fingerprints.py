"""Tests for the algebraic properties of multiset fingerprints."""

import random

import pytest
from pyspark.sql.functions import concat_ws, lit

from salescast.llm.fingerprints import (
    combine_fingerprints,
    fingerprint,
    estimate_cosine_similarity,
    update_fingerprint,
)
from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus


def values(docs, column):
    return [value for _, value in to_sorted_rows(docs.select("doc_id", column))]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = [
        "a\nb\nb",
        "b\r\n\nb\na\n",
        "a\nb",
        "a\na\nb",
        "a b b",
        "a\nb\nb" + "\nc" * 65_536,
    ]
    fingerprints = values(make_corpus(spark, texts), fingerprint("text"))
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )


def test_combine_and_update_match_full_recomputation(spark):
    rng = random.Random(9)
    old_texts, new_texts = (
        [
            "\n".join(rng.choices("abcdé", k=rng.randrange(9))) or None
            for _ in range(200)
        ]
        for _ in range(2)
    )
    combined_text = concat_ws("\n", "text", "new")
    old_fingerprint = fingerprint("text")
    new_fingerprint = fingerprint("new")
    invariants = [
        combine_fingerprints(old_fingerprint, new_fingerprint)
        == fingerprint(combined_text),
        update_fingerprint(old_fingerprint, "text", "new") == new_fingerprint,
        update_fingerprint(old_fingerprint, lit(""), "new")
        == fingerprint(combined_text),
        update_fingerprint(fingerprint(combined_text), "text", lit(""))
        == new_fingerprint,
    ]
    assert set(
        to_sorted_rows(make_corpus(spark, old_texts, new=new_texts).select(*invariants))
    ) == {(True,) * 4}


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 100))

    docs = make_corpus(spark, [*map(make_paragraphs, range(0, 101, 25)), ""])
    similarities = values(
        docs,
        estimate_cosine_similarity(
            fingerprint("text"), fingerprint(lit(make_paragraphs(0)))
        ),
    )
    assert similarities == pytest.approx([1, 0.75, 0.5, 0.25, 0, 0], abs=0.16)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_fingerprint_handles_edge_case_rows(spark):
    fingerprints = to_sorted_rows(
        make_edge_case_corpus(spark).select("text", fingerprint("text"))
    )
    assert len(fingerprints) == len(EDGE_CASE_ROWS)
    assert dict(fingerprints)[None] == dict(fingerprints)[""] == bytes(512)
    assert values(
        make_corpus(spark, [""]),
        estimate_cosine_similarity(fingerprint("text"), lit(None).cast("binary")),
    ) == [1]
    assert values(make_corpus(spark, []), fingerprint("text")) == []
