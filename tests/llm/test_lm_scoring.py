"""Test the language model's token counts, probability normalisation and held-out likelihood."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from topicworks.llm.lm_scoring import score_texts, train_text_model
from topicworks.llm.log_bilinear import DIMENSIONS, NOISE_SAMPLES, LogBilinear
from topicworks.llm.vocabulary import SPELLING_CLASSES

RANDOM = Random(1)
TRAINING_TEXTS = [
    prose(RANDOM, 150, lang) for lang in SYLLABLES for _ in range(150)
] + EDGE_CASE_TEXTS * 2


def tokenize(text):
    return [*split_words(text), None]


def random_network(vocab_size):
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(vocab_size)), seed=0)
    return replace(network, parameters=rng.normal(0, 0.4, len(network.parameters)))


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    return train_text_model(docs, common_words=300)


def test_counts_and_base_scores_match_reference_for_common_and_rare_words(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    docs = [
        *enumerate([*TRAINING_TEXTS[-30:], "never SEEN sk", prose(RANDOM, 250_000)])
    ]
    docs += [(None, "no id"), docs[0]]
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        log_probs = [
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        ]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                math.fsum(log_probs),
            )
        )
    scores = score_texts(create_documents_df(spark, docs), model)
    assert_same_rows(
        collect_sorted_rows(scores, "doc_id", "n_tokens", "n_known", "base_score"),
        expected,
    )
    assert len(model.vocabulary.hashes) <= 300 < len(counts)
    assert (
        model.vocabulary.masses.sum() == counts.total() + len(counts) + SPELLING_CLASSES
    )


def test_context_raises_held_out_scores_and_lowers_shuffled_text_score(spark, model):
    texts = [prose(RANDOM, 200, lang) for lang in SYLLABLES]
    texts.append(" ".join(RANDOM.sample(" ".join(texts).split(), 200)))
    scores = score_texts(create_documents_df(spark, enumerate(texts)), model)
    *gains, shuffled_gain = [
        (score - base_score) / n
        for _, n, _, base_score, score in collect_sorted_rows(scores)
    ]
    # Inferring which of the three languages is in use gains log10(3), about 0.48, per word.
    assert min(gains) > 0.4 and max(gains) < 0.5 and shuffled_gain < 0


def test_probabilities_sum_to_one_for_every_context():
    examples = np.array(
        [(a, b, c) for a in range(6) for b in range(6) for c in range(5)]
    )
    probabilities = np.exp(random_network(5).log_probabilities(examples))
    assert probabilities.reshape(-1, 5).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_difference_of_noise_contrastive_loss():
    network = random_network(5)
    rng = np.random.default_rng(2)
    examples = rng.integers(5, size=(6, 3))
    noise = rng.integers(5, size=(2, NOISE_SAMPLES))

    def compute_loss(parameters):
        input_embeddings, context_weights, output_embeddings = np.split(
            parameters.reshape(-1, DIMENSIONS), [6, -5]
        )
        odds = (
            np.exp(
                input_embeddings[examples[:, :2]].reshape(6, -1)
                @ context_weights
                @ output_embeddings.T
            )
            / NOISE_SAMPLES
        )
        return sum(
            np.log1p(1 / row[example[2]]) + np.log1p(row[noise[i // 3]]).sum()
            for i, (row, example) in enumerate(zip(odds, examples))
        )

    step = 1e-6 * rng.normal(size=len(network.parameters))
    finite_difference = (
        compute_loss(network.parameters + step)
        - compute_loss(network.parameters - step)
    ) / 2
    assert network.gradient(examples, noise) @ step == pytest.approx(
        finite_difference, rel=1e-4
    )


def test_model_trained_on_empty_corpus_scores_all_tokens_as_unknown(spark):
    untrained_model = train_text_model(create_documents_df(spark, []))
    ((*base_fields, score),) = collect_sorted_rows(
        score_texts(create_documents_df(spark, [(1, "a b")]), untrained_model)
    )
    assert base_fields == [1, 3, 0, 0.0] and score == pytest.approx(
        -3 * math.log10(SPELLING_CLASSES)
    )
    assert (
        collect_sorted_rows(
            score_texts(create_documents_df(spark, []), untrained_model)
        )
        == []
    )
