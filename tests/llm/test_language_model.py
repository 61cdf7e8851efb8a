"""Tests that forward-backward matches path enumeration, and that training and scoring match a dense reference HMM."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from almoner.llm import hidden_markov, word_blocks
from almoner.llm.batches import lengths_to_offsets
from almoner.llm.corpus import in_fold
from almoner.llm.hidden_markov import HiddenMarkovModel
from almoner.llm.jobs import language_model_scores
from almoner.llm.language_model import (
    END_TOKEN,
    INITIAL_SELF_TRANSITION_PROB,
    STATE_SHARE_SCALE,
    NUM_WORD_BUCKETS,
    MarkovTrainingConfig,
    train_and_score,
)
from tests.llm.corpora import make_corpus, words_of

SMALL_TRAINING_CONFIG = MarkovTrainingConfig(
    states=3, iterations=3, word_iterations=2, stripe_words=1000
)


def flatten_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))


def make_random_model(num_states: int, num_symbols: int) -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * num_states),
        dirichlet([1] * num_states, num_states),
        dirichlet([1] * num_symbols, num_states),
    )


def reference_forward(model: HiddenMarkovModel, sequence) -> tuple[list, list]:
    alphas, scales, predicted = [], [], model.initial
    for symbol in sequence:
        joint = predicted * model.emissions[:, symbol]
        scales.append(joint.sum())
        alphas.append(joint / scales[-1])
        predicted = alphas[-1] @ model.transitions
    return alphas, scales


def reference_expected_counts(
    model: HiddenMarkovModel, sequences, quantize=lambda posterior: posterior
) -> tuple[np.ndarray, ...]:
    initial_counts, transition_counts, emission_counts = map(
        np.zeros_like, (model.initial, model.transitions, model.emissions)
    )
    for sequence in sequences:
        (alphas, scales), beta = reference_forward(model, sequence), np.ones(
            len(initial_counts)
        )
        for t in reversed(range(len(sequence))):
            emission_counts[:, sequence[t]] += quantize(alphas[t] * beta)
            if t:
                evidence = model.emissions[:, sequence[t]] * beta / scales[t]
                transition_counts += (
                    alphas[t - 1][:, None] * model.transitions * evidence
                )
                beta = model.transitions @ evidence
        initial_counts += alphas[0] * beta
    return initial_counts, transition_counts, emission_counts


def train_reference_model(
    texts: list[list[str]], word_counts: Counter, config: MarkovTrainingConfig
) -> HiddenMarkovModel:
    """Train a dense HMM with one emission column per word in ``word_counts``, plus a final one for unknown words."""

    def normalize(values: np.ndarray, pseudocount) -> np.ndarray:
        return (values + pseudocount) / (values + pseudocount).sum(
            axis=-1, keepdims=True
        )

    def run_em_step(
        model: HiddenMarkovModel, word_to_symbol: dict[str, int]
    ) -> HiddenMarkovModel:
        sequences = [[word_to_symbol[word] for word in text] for text in texts]
        initial_counts, transition_counts, emission_counts = reference_expected_counts(
            model,
            sequences,
            lambda posterior: np.rint(posterior * STATE_SHARE_SCALE)
            / STATE_SHARE_SCALE,
        )
        pseudocounts = 0.5 * normalize(emission_counts.sum(axis=1), 0.05)[:, None]
        return HiddenMarkovModel(
            normalize(initial_counts, 0.05),
            normalize(transition_counts, 0.05),
            normalize(emission_counts, pseudocounts),
        )

    num_states = config.states
    word_to_bucket = {
        word: zlib.crc32(word.encode()) % NUM_WORD_BUCKETS for word in word_counts
    }
    noise = np.random.default_rng(config.seed).lognormal(
        size=(num_states, NUM_WORD_BUCKETS)
    )
    perturbed_counts = (
        np.bincount(
            [*word_to_bucket.values(), 0], [*word_counts.values(), 0], NUM_WORD_BUCKETS
        )
        + 0.05
    ) * noise
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    model = HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transitions, normalize(perturbed_counts, 0)
    )
    for _ in range(config.iterations - config.word_iterations):
        model = run_em_step(model, word_to_bucket)
    model = HiddenMarkovModel(
        model.initial,
        model.transitions,
        model.emissions[:, [*word_to_bucket.values(), 0]],
    )
    for _ in range(config.word_iterations):
        model = run_em_step(model, {word: i for i, word in enumerate(word_counts)})
    return model


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_likelihoods_and_expected_counts_match_path_enumeration(monkeypatch, segment):
    monkeypatch.setattr(hidden_markov, "MIN_SEGMENT", segment)
    monkeypatch.setattr(hidden_markov, "SYMBOLS_PER_CHUNK", 9)
    model = make_random_model(3, 4)
    sequences = [[1, 2], [0], [3, 3, 1, 0, 2], [2, 1], [0, 1, 2]]
    likelihoods = []
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in sequences:
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[step] for step in pairwise(path))
            * math.prod(model.emissions[step] for step in zip(path, sequence))
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            for counts, indices in (
                (initial_counts, path[:1]),
                (transition_counts, pairwise(path)),
                (emission_counts, zip(path, sequence)),
            ):
                for index in indices:
                    counts[index] += probability / likelihoods[-1]
    np.testing.assert_allclose(
        model.log10_likelihoods(*flatten_sequences(sequences)), np.log10(likelihoods)
    )
    for actual, expected in zip(
        model.expected_counts(*flatten_sequences(sequences)),
        (initial_counts, transition_counts, emission_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_long_low_probability_sequence_matches_reference_in_few_steps(monkeypatch):
    step_counts = []
    original_steps = hidden_markov._Lattice.steps
    monkeypatch.setattr(
        hidden_markov._Lattice,
        "steps",
        lambda lattice: step_counts.append(len(lattice.starts))
        or original_steps(lattice),
    )
    random_model = make_random_model(4, 50)
    model = HiddenMarkovModel(
        random_model.initial,
        0.999 * np.eye(4) + 0.001 * random_model.transitions,
        random_model.emissions * 1e-20,
    )
    sequences = [
        np.random.default_rng(size).integers(50, size=size)
        for size in (3, 40_000, 70, 1)
    ]
    expected_log_likelihoods = [
        np.log10(reference_forward(model, sequence)[1]).sum() for sequence in sequences
    ]
    np.testing.assert_allclose(
        model.log10_likelihoods(*flatten_sequences(sequences)),
        expected_log_likelihoods,
        rtol=1e-12,
    )
    for actual, expected in zip(
        model.expected_counts(*flatten_sequences(sequences)),
        reference_expected_counts(model, sequences),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)
    assert max(step_counts) < 100


def test_scores_match_dense_reference_model(documents, many_partitions, monkeypatch):
    monkeypatch.setattr(word_blocks, "WORDS_PER_GROUP", 500)
    _, scores_df = train_and_score(
        documents.repartition(5), in_fold(5, 1), SMALL_TRAINING_CONFIG
    )
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1,
            [*words_of(text), END_TOKEN],
        )
        for doc_id, text in documents.select("doc_id", "text").collect()
    ]
    training_texts = [tokens for _, held_out, tokens in rows if not held_out]
    word_counts = Counter(token for tokens in training_texts for token in tokens)
    model = train_reference_model(training_texts, word_counts, SMALL_TRAINING_CONFIG)
    word_to_symbol = {word: i for i, word in enumerate(word_counts)}
    total_tokens = word_counts.total()

    def reference_scores(tokens: list[str]) -> tuple[float, float]:
        base_score = sum(
            math.log10(
                (word_counts[token] + 0.5)
                / (total_tokens + 0.5 * (len(word_counts) + 1))
            )
            for token in tokens
        )
        return (
            base_score,
            np.log10(
                reference_forward(
                    model, [word_to_symbol.get(token, -1) for token in tokens]
                )[1]
            ).sum(),
        )

    def sort_key(row) -> tuple:
        return repr(tuple(row[:5])), row[5]

    expected_rows = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in word_counts for token in tokens),
            total_tokens,
            *reference_scores(tokens),
        )
        for doc_id, held_out, tokens in rows
    ]
    for actual, expected in zip(
        sorted(scores_df.collect(), key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_scores_are_independent_of_partitioning_and_stripe_size(ordinary):
    def compute_scores(num_partitions: int, stripe_words: int) -> list[float]:
        config = MarkovTrainingConfig(iterations=2, stripe_words=stripe_words)
        _, scores_df = train_and_score(
            ordinary.repartition(num_partitions), in_fold(5, 1), config
        )
        return [row.score for row in sorted(scores_df.collect())]

    assert compute_scores(7, 2000) == pytest.approx(compute_scores(1, 10**9), rel=1e-9)


def test_hmm_outperforms_unigram_model_on_held_out_text(spark, small):
    held_out_df = language_model_scores(spark, small).filter("held_out")
    num_tokens, base_score, score = held_out_df.agg(
        *(F.sum(name) for name in ("n_tokens", "base_score", "score"))
    ).first()
    assert (score - base_score) / num_tokens > 0.2


def test_monolingual_text_scores_higher_even_with_rare_words(spark, many_partitions):
    english = "the of and to " * 10
    french = "le de et à " * 10
    texts = [english, french] * 200 + [
        f"{english} hedgehog {english}",
        f"{french} hérisson {french}",
    ]
    model, _ = train_and_score(make_corpus(spark, enumerate(texts)), lit(False))
    eval_texts = [
        english + french,
        "the le of de and et to à " * 10,
        f"{french} hérisson",
        f"{french} hedgehog",
    ]
    contiguous, interleaved, native, foreign = (
        model.score(make_corpus(spark, enumerate(eval_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        contiguous.base_score == pytest.approx(interleaved.base_score)
        and contiguous.score > interleaved.score + 10
    )
    assert (
        native.base_score == pytest.approx(foreign.base_score)
        and native.score > foreign.score + 0.5
    )


def test_very_long_word_is_in_vocabulary_and_single_state_matches_base_model(spark):
    documents = make_corpus(spark, enumerate([f"see {'x' * 100_000}"] * 4))
    for row in train_and_score(
        documents, lit(False), MarkovTrainingConfig(states=1, iterations=1)
    )[1].collect():
        assert row.n_known == 3 and [row.base_score, row.score] == pytest.approx(
            [3 * math.log10(4.5 / 14)] * 2
        )


def test_all_tokens_are_unknown_when_training_set_is_empty(spark):
    _, scores_df = train_and_score(
        make_corpus(spark, [(1, "a b"), (2, None)]), lit(True), SMALL_TRAINING_CONFIG
    )
    assert [row[2:] for row in sorted(scores_df.collect())] == [
        pytest.approx((n, 0, 0, 0, 0)) for n in (3, 1)
    ]
