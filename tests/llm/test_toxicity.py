"""Tests for the toxicity model on held-out texts. All insults and groups are fictional."""

import random
from itertools import combinations

import numpy as np
import pytest

from salescast.llm.factorization import FactorizationMachine, TrainingConfig
from salescast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests import shops
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    generate_words,
)

INSULTS = ["blarg", "fnord"]
GROUPS = ["elves", "gnomes"]


def make_paired_texts(n_texts, seed):
    """Generate texts and labels where each insult is toxic for only one group, so no single word is predictive."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(n_texts)]
    texts = [
        " ".join(
            [
                *generate_words(rng, 8),
                INSULTS[insult],
                *generate_words(rng, 4),
                GROUPS[group],
            ]
        )
        for insult, group in pairs
    ]
    return texts, [int(insult == group) for insult, group in pairs]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [
        " ".join(generate_words(rng, 40) + ["Grobnak!", "grobnaks"] * is_toxic)
        for is_toxic in toxic
    ]
    return fit_toxicity(
        make_corpus(spark, texts), shops.make_df(spark, doc_id=range(400), toxic=toxic)
    )


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    x = rng.random(5)
    logit = (
        0.3
        + x @ weights
        + sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(5), 2)
        )
    )
    actual = FactorizationMachine(np.array([0.3]), weights, factors).probabilities(
        x[None]
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


@pytest.mark.parametrize(("rank", "lowest", "highest"), [(8, 0.97, 1), (0, 0, 0.65)])
def test_detecting_toxic_word_pairs_requires_feature_interactions(
    spark, rank, lowest, highest
):
    (train_texts, train_labels), (test_texts, test_labels) = make_paired_texts(
        1000, seed=1
    ), make_paired_texts(200, seed=2)
    labels_df = shops.make_df(spark, doc_id=range(len(train_texts)), toxic=train_labels)
    fitted_model = fit_toxicity(
        make_corpus(spark, train_texts),
        labels_df,
        max_terms=128,
        training=TrainingConfig(rank=rank),
    )
    predicted = [
        row[1]
        for row in to_sorted_rows(
            score_toxicity(make_corpus(spark, test_texts), fitted_model),
            "doc_id",
            "predicted",
        )
    ]
    assert lowest <= np.mean(np.equal(predicted, test_labels)) <= highest


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    clean_text = " ".join(generate_words(random.Random(4), 3000))
    texts = [clean_text, clean_text + " grobnak" * 40, "«GROBNAKISH» grobnakery"]
    assert to_sorted_rows(drop_toxic(make_corpus(spark, texts), model), "doc_id") == [
        (0,)
    ]


def test_near_duplicates_do_not_dominate_feature_selection(spark):
    rng = random.Random(5)
    duplicated_words = generate_words(rng, 300)
    texts = [
        " ".join(generate_words(rng, 30) + ["blarg"] * 2 * (i % 8 == 0))
        for i in range(400)
    ]
    texts += [" ".join(duplicated_words + generate_words(rng, 3)) for _ in range(200)]
    toxic = [i % 8 == 0 or i >= 400 for i in range(600)]
    fitted_model = fit_toxicity(
        make_corpus(spark, texts),
        shops.make_df(spark, doc_id=range(600), toxic=toxic),
        max_terms=64,
    )
    assert to_sorted_rows(
        drop_toxic(make_corpus(spark, ["kind words", "blarg blarg"]), fitted_model),
        "doc_id",
    ) == [(0,)]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    scores = to_sorted_rows(score_toxicity(make_edge_case_corpus(spark), model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score, _ in scores
    )
    assert len({score for doc_id, score, _ in scores if doc_id in (1, 2, 3)}) == 1
    expected = sort_rows((*row, None, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS)
    assert to_sorted_rows(drop_toxic(make_edge_case_corpus(spark), model)) == expected


def test_fit_handles_edge_case_labels_and_row_limit(spark):
    labels_df = shops.make_df(
        spark, doc_id=[1, 2, 4, 4, 5, None, 77], toxic=[0, None, 0, 1, 0, 1, 1]
    )
    fitted_model = fit_toxicity(make_edge_case_corpus(spark), labels_df, max_rows=3)
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(make_edge_case_corpus(spark), fitted_model).collect()
    )
