"""Document quality scoring with a k-nearest-neighbours classifier.

Each text is a vector of hashed features: its words, their shapes (``Aa,`` or ``AA!``) and whether they
repeat the previous word. Latent semantic analysis (LSA), fitted on the labelled sample, reduces the dimensionality.
The labelled vectors are broadcast, and every document is compared with all of them, one block of rows at a time.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from almoner.llm.batches import Words, mix64, pack_binary, make_text_udf, unpack_binary
from almoner.llm.corpus import bounded_sample, text_or_empty

WORD_TERMS, FORM_TERMS = 768, 256
NUM_TERMS = WORD_TERMS + FORM_TERMS
ROWS_PER_BLOCK = 128
DEFAULT_SCORE = 0.5

# Maps each byte to its character class for word shape features. Punctuation maps to itself.
CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class KnnConfig:
    """Classifier settings: the number of ``neighbours``, the LSA ``dimensions`` and the ``min_score`` to accept.

    The model is fitted on a sample of at most ``max_examples`` labelled rows, which bounds the broadcast size.
    """

    neighbours: int = 15
    dimensions: int = 48
    min_score: float = 0.7
    max_examples: int = 16_384


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: the LSA ``projection`` and the labelled ``examples`` as unit vectors in latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    voting: KnnConfig

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
    ) -> "NeighbourModel":
        """Fit on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Null or invalid labels and texts without words are ignored. Multiple labels for one id, and the labels
        of identical texts, are averaged into one example so that duplicates cannot dominate the vote.
        """
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        sampled_labels = bounded_sample(
            documents.select("doc_id").join(valid_labels, "doc_id"),
            config.max_examples,
            "examples",
        )
        vectorise_udf = make_text_udf(
            documents.sparkSession, _pack_term_vectors, "binary"
        )
        sample = (
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast(sampled_labels.distinct()), "doc_id")
            .select(vectorise_udf("text").alias("terms"), "label")
            .filter(col("terms") != lit(np.zeros(NUM_TERMS, np.float16).tobytes()))
            .groupBy("terms")
            .agg(avg("label").alias("label"))
            .orderBy(xxhash64("terms"))
            .toArrow()
        )
        projection = _fit_lsa_projection(sample, config.dimensions)
        examples = [
            _l2_normalise(terms @ projection) for terms in _iter_term_blocks(sample)
        ]
        return cls(
            projection,
            np.concatenate([projection[:0], *examples]),
            np.array(sample["label"]),
            config,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text as the mean label of its nearest neighbours, weighted by cosine similarity."""
        scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else DEFAULT_SCORE
        )
        k = min(self.voting.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, ROWS_PER_BLOCK):
            block = slice(start, start + ROWS_PER_BLOCK)
            similarities = (
                _l2_normalise(compute_term_vectors(texts[block]) @ self.projection)
                @ self.examples.T
            )
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None].clip(
                min=np.finfo(similarities.dtype).tiny
            )
            text_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= kth_similarity), len(self.labels)
            )
            weights = similarities[text_idx, example_idx].astype(np.float64)
            total_weight, positive_weight = (
                np.bincount(text_idx, weights * values, len(similarities))
                for values in (1, self.labels[example_idx])
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return pa.array(scores.clip(0, 1))


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 based only on the text, and ``predicted`` (1 if accepted) per row.

    Texts that are null, have no words or have no similar example get the mean training label. A model
    without examples scores everything 0.5. All examples tied with the k-th nearest neighbour are included, so
    the result does not depend on their order.
    """
    scored = documents.select("doc_id", _score_column(documents, model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= model.voting.min_score).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Keep the rows that score at least ``min_score``, without a shuffle. A model without examples keeps all rows."""
    return (
        documents.filter(_score_column(documents, model) >= model.voting.min_score)
        if len(model.labels)
        else documents
    )


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return a vector of square-rooted term frequencies for each text."""
    words = Words.split(texts)
    data, offsets = unpack_binary(words.distinct)
    first, last = offsets[:-1], offsets[1:] - 1
    word_shape = np.zeros(len(first), np.uint64)
    for position in (first, (first + last) // 2, last):
        word_shape = word_shape << 8 | CHAR_SHAPE_TABLE[data[position]]
    repeats_previous = (np.diff(words.numbers, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    word_term = (words.hashes() % WORD_TERMS).astype(np.int64)
    shape_term = (
        WORD_TERMS + 1 + (mix64(word_shape) % (FORM_TERMS - 1)).astype(np.int64)
    )

    row_offset = words.owner.astype(np.int64) * NUM_TERMS
    counts = np.bincount(
        row_offset + word_term[words.numbers], minlength=len(texts) * NUM_TERMS
    )
    counts += np.bincount(
        row_offset + np.where(repeats_previous, WORD_TERMS, shape_term[words.numbers]),
        minlength=len(counts),
    )
    return np.sqrt(
        counts.reshape(-1, NUM_TERMS) / np.maximum(words.counts, 1)[:, None]
    ).astype(np.float32)


def _score_column(documents: DataFrame, model: NeighbourModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.scores(texts),
        "double",
    )(text_or_empty())


def _pack_term_vectors(texts: pa.Array) -> pa.Array:
    blocks = [
        compute_term_vectors(texts[start : start + ROWS_PER_BLOCK])
        for start in range(0, len(texts), ROWS_PER_BLOCK)
    ]
    return pack_binary(
        np.concatenate(blocks, dtype=np.float16).ravel(),
        NUM_TERMS * np.arange(len(texts) + 1),
    )


def _iter_term_blocks(sample: pa.Table) -> Iterator[np.ndarray]:
    for batch in sample.to_batches(ROWS_PER_BLOCK):
        yield unpack_binary(batch["terms"].cast(pa.binary()))[0].view(
            np.float16
        ).reshape(-1, NUM_TERMS).astype(np.float32)


def _fit_lsa_projection(sample: pa.Table, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix, scaled by the IDF weights."""
    document_frequency = sum(
        (np.count_nonzero(terms, axis=0) for terms in _iter_term_blocks(sample)),
        np.zeros(NUM_TERMS),
    )
    idf = 1 + np.log((1 + len(sample)) / (1 + document_frequency))
    gram_matrix = np.zeros((NUM_TERMS, NUM_TERMS))
    for terms in _iter_term_blocks(sample):
        tfidf = _l2_normalise(terms * idf)
        gram_matrix += tfidf.T @ tfidf
    components = np.linalg.eigh(gram_matrix).eigenvectors[:, ::-1]
    return (idf[:, None] * components[:, : min(dimensions, len(sample))]).astype(
        np.float32
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
