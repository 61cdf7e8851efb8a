"""Language identification that combines text, markup and URL signals with Bayes' rule.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host, domain, suffix)

Only the text model needs labels. The reliability of a declared language, and the language distribution of each
host, domain and suffix, are estimated from the text predictions (soft votes) of all rows. The text likelihood
dominates for long texts, while short or empty ones rely on their markup and URL priors.

An extra class covers all languages outside the labelled set. Its background model allows any trigram, so it fits
such texts better than the labelled languages do, which keeps those texts from voting for a labelled language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exists,
    exp,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from almoner.errors import InputError
from almoner.llm.batches import (
    iter_chunks,
    to_list_array,
    make_text_udf,
    prepare_workers,
    unpack_binary,
)
from almoner.llm.corpus import bounded_sample, text_or_empty
from almoner.llm.expressions import let, total
from almoner.operators.skew import salted_join
from almoner.runtime.staging import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BYTES = 3
BUCKET_BITS = 15
PSEUDO_COUNT = 0.1

# Weight of the uniform distribution in the background model. The rest is the mean of the labelled languages.
FOREIGN_SHARE = 0.75

# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)

# Matches HTML comments and elements that contain code or site boilerplate rather than page content.
NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w{1,10};"
DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)

# Matches the top-level domain, including the second level for country-code suffixes such as co.uk.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


@dataclass(frozen=True)
class FusionConfig:
    """Language identification settings. Each URL level is smoothed towards its parent by ``prior_strength`` rows.

    The text model is fitted on a sample of at most ``max_examples`` labelled documents.
    """

    prior_strength: float = 5.0
    max_examples: int = 20_000


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigram buckets for each of the ``languages``, the last of which is ``und``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls, documents: DataFrame, config: FusionConfig = FusionConfig()
    ) -> "TextModel":
        """Fit the model from trigram counts per ``lang``, ignoring rows where it is null or ``und``."""
        prepare_workers(documents.sparkSession)
        sample = bounded_sample(
            documents.filter(col("lang") != UNDETERMINED),
            config.max_examples,
            "languages",
        )
        languages = sorted(
            row.lang
            for row in sample.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise InputError(
                f"the documents are labelled with more than {MAX_LANGUAGES} languages"
            )

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    language_offset = languages.index(language.as_py()) << BUCKET_BITS
                    for texts in iter_chunks(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    ):
                        counts = np.bincount(_hash_trigrams(texts)[0])
                        yield pa.record_batch(
                            {
                                "cell": language_offset + np.flatnonzero(counts),
                                "n": counts[counts > 0],
                            }
                        )

        partial_counts = sample.select(
            "lang", text_or_empty().alias("text")
        ).mapInArrow(count_trigrams, "cell bigint, n bigint")
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages) + 1, 2**BUCKET_BITS))
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
        # Smooth in proportion to each language's total count, so that an unseen trigram favours no language.
        language_totals = counts.sum(axis=1, keepdims=True) + 1
        counts += PSEUDO_COUNT * language_totals / language_totals.mean()
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        if languages:
            probabilities[-1] = FOREIGN_SHARE * probabilities[-1] + (
                1 - FOREIGN_SHARE
            ) * probabilities[:-1].mean(axis=0)
        return cls((*languages, UNDETERMINED), np.log(probabilities))

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's log likelihood per language, scaled so that overlapping trigrams count each byte once."""
        buckets, offsets = _hash_trigrams(texts)
        has_trigrams = np.diff(offsets) > 0
        sums = np.zeros((len(texts), len(self.languages)))
        for language_index, weights in enumerate(
            self.log_probabilities if has_trigrams.any() else ()
        ):
            sums[has_trigrams, language_index] = np.add.reduceat(
                weights.take(buckets), offsets[:-1][has_trigrams]
            )
        return to_list_array(
            sums.ravel() / GRAM_BYTES, len(self.languages) * np.arange(len(texts) + 1)
        )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract the nullable ``text``, ``declared`` language and ``host`` per ``page_id`` from ``url`` and ``html``."""
    return pages.select(
        "page_id",
        regexp_replace(
            regexp_replace("html", NON_CONTENT_PATTERN, ""),
            f"(?:{TAG_OR_ENTITY_PATTERN}){{1,64}}",
            " ",
        ).alias("text"),
        _extract_lowercase("html", DECLARED_LANGUAGE_PATTERN).alias("declared"),
        _extract_lowercase("url", HOST_PATTERN).alias("host"),
    )


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    keep: tuple[str, ...] = ("doc_id",),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict each row's ``language`` and its ``probability`` from ``text``, ``declared`` and ``host``.

    Also returns the columns in ``keep``, ``host``, ``declared`` and ``text_language``, the prediction from the
    text alone. Null signals are ignored, and a row with no signals gets the corpus's most common language.
    ``text_language`` is null if the text has no digit-free trigram, and ties go to the first labelled language
    by name. Priors are leave-one-out: a row is excluded from its own, but its duplicates are not.

    A row in none of the labelled languages gets ``und``, or its declared language if that is also outside the
    labelled set. Its ``probability`` is then that of the ``und`` class.
    """
    spark = signals.sparkSession
    n_languages = len(model.languages)
    broadcast_model = spark.sparkContext.broadcast(model)
    log_likelihood_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        "array<double>",
    )
    scored_df = staged(
        signals.select(
            struct(*keep).alias("kept"),
            "host",
            "declared",
            log_likelihood_udf(text_or_empty()).alias("by_text"),
        )
        .withColumn("has_text", exists("by_text", lambda value: value != 0))
        .withColumn(
            "vote",
            transform(
                _softmax(col("by_text")), lambda p: p * col("has_text").cast("int")
            ),
        )
        .withColumn("origin", struct("host", "declared"))
        .withColumn("row", monotonically_increasing_id())
    )
    origin_votes = staged(
        scored_df.groupBy("origin").agg(
            _sum_vectors("vote", n_languages).alias("votes")
        )
    )
    corpus_votes = (
        np.array(
            [
                votes or 0.0
                for votes in origin_votes.agg(
                    _sum_vectors("votes", n_languages)
                ).first()[0]
            ]
        )
        + 1
    )
    corpus_prior = lit((corpus_votes / corpus_votes.sum()).tolist())

    def smooth_votes(level: str, parent_prior: Column) -> Column:
        """Return the level's leave-one-out vote distribution, smoothed towards ``parent_prior``."""
        other_votes = zip_with(
            f"{level}_votes",
            "vote",
            lambda votes, row_vote: greatest(votes - row_vote, lit(0.0)),
        )
        counts = coalesce(other_votes, array_repeat(lit(0.0), n_languages))
        return _normalise(
            zip_with(
                counts,
                parent_prior,
                lambda votes, prior: votes + config.prior_strength * prior,
            )
        )

    url_prior = smooth_votes(
        "host", smooth_votes("domain", smooth_votes("suffix", corpus_prior))
    )
    # By Bayes' rule, P(declared | language) is P(language | declared) / P(language), up to a constant.
    declared_likelihood = zip_with(
        smooth_votes("declared", corpus_prior),
        corpus_prior,
        lambda conditional, prior: conditional / prior,
    )
    context_scores = zip_with(
        url_prior,
        declared_likelihood,
        lambda prior, likelihood: log(prior * likelihood),
    )

    def argmax_language(scores_column: str) -> Column:
        return lit(list(model.languages))[
            array_position(scores_column, array_max(scores_column)) - 1
        ]

    use_declared = (argmax_language("posterior") == UNDETERMINED) & ~col(
        "declared"
    ).isin(*model.languages)
    return (
        salted_join(
            scored_df,
            _aggregate_votes_by_level(origin_votes, n_languages),
            ["origin"],
            ["row"],
            "left",
        )
        .withColumn(
            "posterior",
            _softmax(
                zip_with(
                    "by_text",
                    context_scores,
                    lambda text_score, context_score: text_score + context_score,
                )
            ),
        )
        .select(
            "kept.*",
            when(use_declared, col("declared"))
            .otherwise(argmax_language("posterior"))
            .alias("language"),
            array_max("posterior").alias("probability"),
            when(col("has_text"), argmax_language("by_text")).alias("text_language"),
            "declared",
            "host",
        )
    )


def _aggregate_votes_by_level(origin_votes: DataFrame, n_languages: int) -> DataFrame:
    """Return the vote totals at the host, domain, suffix and declared levels for each (host, declared) pair."""
    levels = {
        "host": col("origin.host"),
        "domain": _extract_lowercase(
            "origin.host", rf"(?:^|\.)([^.]+\.{DOMAIN_SUFFIX_PATTERN})"
        ),
        "suffix": _extract_lowercase("origin.host", rf"\.({DOMAIN_SUFFIX_PATTERN})"),
        "declared": col("origin.declared"),
    }
    level_keys = array(
        *(
            struct(lit(level).alias("level"), name.alias("name"))
            for level, name in levels.items()
        )
    )
    exploded_df = origin_votes.select("origin", "votes", inline(level_keys)).filter(
        col("name").isNotNull()
    )
    totals_df = exploded_df.groupBy("level", "name").agg(
        _sum_vectors("votes", n_languages).alias("votes")
    )
    joined_df = salted_join(
        exploded_df.drop("votes"), totals_df, ["level", "name"], ["origin"]
    )
    return joined_df.groupBy("origin").agg(
        *(
            F.max(when(col("level") == level, col("votes"))).alias(f"{level}_votes")
            for level in levels
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigrams of the lower-cased texts and return their buckets with per-text offsets.

    Trigrams that contain digits are skipped because they carry no language signal.
    """
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    trigrams = np.zeros(len(data), np.uint32)
    is_valid = np.ones(len(data), bool)
    is_non_digit = (padded < ord("0")) | (padded > ord("9"))
    for i in range(GRAM_BYTES):
        trigrams = trigrams << 8 | padded[i : i + len(data)]
        is_valid &= is_non_digit[i : i + len(data)]
    for i in range(1, GRAM_BYTES):
        is_valid[offsets[offsets >= i] - i] = False
    buckets = trigrams[is_valid] * HASH_MULTIPLIER >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), offsets - np.searchsorted(
        np.flatnonzero(~is_valid), offsets
    )


def _extract_lowercase(column: str, pattern: str) -> Column:
    return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))


def _sum_vectors(column: str, size: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(size)))


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            total(values),
            lambda weight_sum: transform(values, lambda weight: weight / weight_sum),
        ),
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalise(let(logits, shifted_exp))
