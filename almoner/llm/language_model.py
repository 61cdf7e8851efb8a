"""Text scoring with a word-level hidden Markov model trained on the corpus itself.

A text is tokenized into its ASCII-lowercased words plus an end token. Every training token has its own count in
every state, however rare or long it is. These counts are stored in a table that grows with the corpus and is
joined to it. Only fixed-size arrays are collected to the driver.

The early iterations learn the states, for which frequent words are sufficient. They aggregate word counts into
hash buckets and so need no join. The later iterations keep separate counts for each word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from almoner.llm.batches import Words, lengths_to_offsets
from almoner.llm.corpus import text_or_empty
from almoner.llm.hidden_markov import HiddenMarkovModel
from almoner.llm.word_blocks import ADDITIONS_SCHEMA, Block, BlockedCorpus, WordTable
from almoner.runtime.staging import StagingArea, releasing_shuffles

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
EMISSION_PSEUDO_COUNT = 0.5
TRANSITION_PSEUDO_COUNT = 0.05
NUM_WORD_BUCKETS = 2**15

# Fixed-point scale for a token's state posteriors. Integers compress well and their sums are order-independent.
STATE_SHARE_SCALE = 2**12

# Initialise states as sticky, so they capture e.g. a language or genre, with randomly perturbed word frequencies.
INITIAL_SELF_TRANSITION_PROB = 0.99
INITIAL_EMISSION_NOISE = 1.0


@dataclass(frozen=True)
class MarkovTrainingConfig:
    """Settings for fitting ``states`` hidden states with ``iterations`` Baum-Welch passes over the training texts.

    The last ``word_iterations`` passes keep per-word counts; all but the first of those require a join.
    The word table stores about ``stripe_words`` words per row, which affects performance but not results.
    """

    states: int = 8
    iterations: int = 5
    word_iterations: int = 1
    stripe_words: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.states, self.stripe_words) < 1
            or not 1 <= self.word_iterations <= self.iterations
        ):
            raise ValueError(
                "states and stripe_words must be positive, and word_iterations from 1 to iterations"
            )


@dataclass(frozen=True)
class ChainCounts:
    """The fixed-size statistics of a model.

    ``moves`` holds initial-state counts in its first row and transition counts in the rest. ``emitted`` is the
    token count per state, and ``outcomes`` is the number of possible token values.
    """

    moves: np.ndarray
    emitted: np.ndarray
    outcomes: int

    def over(self, counts: np.ndarray) -> HiddenMarkovModel:
        """Build an HMM over a set of words from one row of fixed-point state counts per word.

        ``EMISSION_PSEUDO_COUNT`` is divided among the states in proportion to their token counts.
        """
        pseudo_counts = EMISSION_PSEUDO_COUNT * _smoothed_probabilities(self.emitted)
        emissions = counts + pseudo_counts * STATE_SHARE_SCALE
        emissions /= (self.emitted + pseudo_counts * self.outcomes) * STATE_SHARE_SCALE
        return HiddenMarkovModel(
            _smoothed_probabilities(self.moves[0]),
            _smoothed_probabilities(self.moves[1:]),
            emissions.T,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its table holds each training token's count, followed by its fixed-point count per state."""

    words: WordTable

    @property
    def chain(self) -> ChainCounts:
        _, state_totals, transition_counts = np.split(
            self.words.totals, [1, self.words.width]
        )
        return ChainCounts(
            transition_counts.reshape(-1, len(state_totals)),
            state_totals / STATE_SHARE_SCALE,
            outcomes=self.words.distinct + 1,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``train_and_score``."""
        return _score_corpus(_build_blocked_corpus(documents, lit(True)), self)


def train_and_score(
    documents: DataFrame,
    held_out: Column,
    config: MarkovTrainingConfig = MarkovTrainingConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on all documents that are not ``held_out``, and score every row.

    The scores have ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from a unigram model with
    add-0.5 smoothing, and ``score`` from the HMM. Both treat all out-of-vocabulary words as a single token.

    A null or empty text is a single end token. A very long text costs little more than the same number of words
    in short texts. Duplicate rows are counted each time. Scores remain finite even with no training texts.
    """
    corpus = _build_blocked_corpus(documents, coalesce(held_out, lit(False)))
    with releasing_shuffles(documents.sparkSession):
        model = _train_word_model(corpus, _train_bucket_model(corpus, config), config)
    return model, _score_corpus(corpus, model)


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    token_ids = np.insert(words.numbers, words.offsets[1:], len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        token_ids,
        lengths_to_offsets(words.counts + 1),
    )


def _build_blocked_corpus(documents: DataFrame, held_out: Column) -> BlockedCorpus:
    return BlockedCorpus.of(
        documents.select(
            "doc_id", held_out.alias("held_out"), text_or_empty().alias("text")
        ),
        _tokenize,
    )


def _get_training_sequences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    is_training = ~block.rows.field("held_out").to_numpy(zero_copy_only=False)
    return block.tokens[np.repeat(is_training, block.lengths)], lengths_to_offsets(
        block.lengths[is_training]
    )


def _train_bucket_model(
    corpus: BlockedCorpus, config: MarkovTrainingConfig
) -> HiddenMarkovModel:
    """Randomly initialise an HMM over ``NUM_WORD_BUCKETS`` hash buckets and run the iterations that need no join."""
    n_states = config.states
    counts = _aggregate_counts(
        corpus,
        lambda buckets, _: np.bincount(buckets, minlength=NUM_WORD_BUCKETS)[:, None],
        (NUM_WORD_BUCKETS, 1),
    )
    noisy_counts = (counts.T + TRANSITION_PSEUDO_COUNT) * np.random.default_rng(
        config.seed
    ).lognormal(0, INITIAL_EMISSION_NOISE, (n_states, NUM_WORD_BUCKETS))
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    model = HiddenMarkovModel(
        np.full(n_states, 1 / n_states),
        transitions,
        noisy_counts / noisy_counts.sum(axis=1, keepdims=True),
    )

    def e_step(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        initial_counts, transition_counts, emission_counts = model.expected_counts(
            buckets, offsets, STATE_SHARE_SCALE
        )
        return np.vstack([initial_counts, transition_counts, emission_counts.T])

    for _ in range(config.iterations - config.word_iterations):
        transition_counts, emission_counts = np.split(
            _aggregate_counts(
                corpus, e_step, (1 + n_states + NUM_WORD_BUCKETS, n_states)
            ),
            [1 + n_states],
        )
        model = ChainCounts(
            transition_counts,
            emission_counts.sum(axis=0) / STATE_SHARE_SCALE,
            NUM_WORD_BUCKETS,
        ).over(emission_counts)
    return model


def _aggregate_counts(
    corpus: BlockedCorpus,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``count_fn`` over the hash-bucketed training texts. Tasks pre-aggregate, then Spark sums by matrix row."""
    columns = [f"column_{i}" for i in range(shape[1])]

    def sum_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in blocks:
            tokens, offsets = _get_training_sequences(block)
            sums += count_fn((block.checksums % NUM_WORD_BUCKETS)[tokens], offsets)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], names=["entry", *columns]
        )

    schema = ", ".join(["entry bigint", *(f"{name} double" for name in columns)])
    totals = (
        corpus.map(sum_partition, schema, "words")
        .groupBy("entry")
        .sum(*columns)
        .toArrow()
    )
    sums = np.zeros(shape)
    sums[totals["entry"].to_numpy()] = np.column_stack(totals.columns[1:])
    return sums


def _train_word_model(
    corpus: BlockedCorpus, bucket_model: HiddenMarkovModel, config: MarkovTrainingConfig
) -> LanguageModel:
    """Run the per-word iterations. The first uses the emission probabilities of each word's hash bucket."""
    n_states = config.states
    n_stripes = corpus.estimate_distinct() // config.stripe_words + 1
    staging_area = StagingArea()

    def e_step(block: Block, model: HiddenMarkovModel) -> pa.RecordBatch:
        tokens, offsets = _get_training_sequences(block)
        initial_counts, transition_counts, emission_counts = model.expected_counts(
            tokens, offsets, STATE_SHARE_SCALE
        )
        word_stats = np.column_stack(
            [np.bincount(tokens, minlength=len(block.checksums)), emission_counts.T]
        )
        return block.additions(
            word_stats, np.append(initial_counts, transition_counts), n_stripes
        )

    def e_step_from_buckets(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        emissions_by_bucket = np.ascontiguousarray(bucket_model.emissions.T)
        for block in blocks:
            emissions = emissions_by_bucket.take(
                block.checksums % NUM_WORD_BUCKETS, axis=0
            ).T
            yield e_step(
                block,
                HiddenMarkovModel(
                    bucket_model.initial, bucket_model.transitions, emissions
                ),
            )

    def e_step_from_words(model: LanguageModel) -> DataFrame:
        chain = model.chain
        return corpus.join(
            model.words,
            lambda block, word_stats: e_step(block, chain.over(word_stats[:, 1:])),
            ADDITIONS_SCHEMA,
        )

    def m_step(partial_counts: DataFrame) -> LanguageModel:
        return LanguageModel(
            WordTable.of(
                partial_counts,
                n_stripes,
                1 + n_states,
                (1 + n_states) * n_states,
                staging_area,
            )
        )

    model = m_step(corpus.map(e_step_from_buckets, ADDITIONS_SCHEMA))
    for _ in range(config.word_iterations - 1):
        model = m_step(e_step_from_words(model))
    return model


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + TRANSITION_PSEUDO_COUNT) / np.sum(
        counts + TRANSITION_PSEUDO_COUNT, axis=-1, keepdims=True
    )


def _score_corpus(corpus: BlockedCorpus, model: LanguageModel) -> DataFrame:
    chain = model.chain
    n_train_tokens = int(model.words.totals[0])

    def score_block(block: Block, word_stats: np.ndarray) -> pa.RecordBatch:
        counts = word_stats[:, 0]
        offsets = lengths_to_offsets(block.lengths)
        unigram_log_probs = np.log10(
            (counts + EMISSION_PSEUDO_COUNT)
            / (n_train_tokens + EMISSION_PSEUDO_COUNT * chain.outcomes)
        )
        scores = {
            "n_known": np.add.reduceat(
                (counts > 0)[block.tokens], offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(block.rows), n_train_tokens, np.int64),
            "base_score": np.add.reduceat(
                unigram_log_probs[block.tokens], offsets[:-1]
            ),
            "score": chain.over(word_stats[:, 1:]).log10_likelihoods(
                block.tokens, offsets
            ),
        }
        return pa.record_batch(
            dict(zip(block.rows.type.names, block.rows.flatten())) | scores
        )

    passthrough_fields = ", ".join(
        field.simpleString()
        for field in corpus.blocks.schema["rows"].dataType.elementType
    )
    schema = f"struct<{passthrough_fields}, n_known: bigint, train_tokens: bigint, base_score: double, score: double>"
    return corpus.join(model.words, score_block, schema, "words")
