"""Tests for toxicity scoring. All texts and labels are synthetic; "grubs" is a placeholder insult."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationwx.llm.factorization import FactorizationMachine, TrainingConfig
from stationwx.llm.ragged import RaggedArray
from stationwx.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"
FILLER_WORDS = generate_words(0, 300)


def generate_sentence(rng: random.Random, *words: str) -> str:
    return " ".join([*rng.sample(FILLER_WORDS, 12), *words])


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng = random.Random(0)
    insults = generate_words(1, 6)
    groups = generate_words(2, 6)
    # Only an insult paired with a group mention is toxic; two insults or two group mentions are not.
    templates = [(insults, insults), (groups, groups), (insults, groups), ()]
    sampled_templates = rng.choices(templates, [1, 1, 1, 7], k=4000)
    docs = documents(
        spark,
        [
            generate_sentence(rng, *map(rng.choice, template))
            for template in sampled_templates
        ],
    )
    is_toxic = np.array(
        [template == (insults, groups) for template in sampled_templates]
    )
    labels = table(spark, list(enumerate(map(int, is_toxic[:3000]))), LABEL_SCHEMA)

    def count_held_out_errors(config: TrainingConfig) -> int:
        scored = score_toxicity(docs, train_toxicity(docs, labels, training=config))
        return ((np.array(collect_by_doc_id(scored, "toxicity")) >= 0.5) != is_toxic)[
            3000:
        ].sum()

    assert count_held_out_errors(TrainingConfig()) < 0.03 * is_toxic[3000:].sum()
    assert count_held_out_errors(TrainingConfig(rank=0)) > 0.5 * is_toxic[3000:].sum()


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=3)
    factors = rng.normal(size=(2, 3))
    terms = RaggedArray.from_rows([[0, 1, 2], [], [1, 2]], np.uint16)
    labels = np.array([1, 0, 0])
    model = FactorizationMachine(0.1, weights, factors)
    logit = (
        0.1 + weights.sum() + np.triu(factors.T @ np.diag([1, -1]) @ factors, 1).sum()
    )
    assert model.probabilities(terms)[0] == pytest.approx(1 / (1 + np.exp(-logit)))

    def loss(factors: np.ndarray) -> float:
        scores = FactorizationMachine(0.1, weights, factors).probabilities(terms)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    perturbation = 1e-6 * rng.normal(size=factors.shape)
    expected_delta = (model.gradient(terms, labels)[2] * perturbation).sum()
    assert loss(factors + perturbation) - loss(factors) == pytest.approx(
        expected_delta, rel=1e-3
    )


def test_model_trained_on_capped_sample_scores_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        generate_sentence(rng, *["grubs", "maggots"] * (n % 4 == 0)) for n in range(600)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (600, 0),
        (601, None),
        (None, 1),
        (0, 1),
    ]
    docs = documents(spark, texts, toxicity="old", label="other", key="other")
    model = train_toxicity(
        docs, table(spark, labels, LABEL_SCHEMA), max_examples=300, max_terms=500
    )
    assert len(model.terms.keys) == 500

    eval_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(FILLER_WORDS * 200),
        " ".join([*FILLER_WORDS * 200, "GRUBSY maggots!"]),
    ]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, eval_texts, toxicity="old"), model), "toxicity"
    )
    assert scores[0] == scores[1]
    assert 0 <= min(scores) and max(scores[:-1]) < 0.5 < scores[-1] <= 1


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, ["grubs", None])
    model = train_toxicity(docs, table(spark, [], LABEL_SCHEMA))
    assert collect_by_doc_id(score_toxicity(docs, model), "toxicity") == pytest.approx(
        [0.25, 0.25]
    )
