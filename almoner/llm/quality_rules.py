"""Rule-based quality filtering at the document and host level.

A host with a high failure rate is dropped entirely, including its documents that pass the rules. Each
host's failure rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes), so a small
host is not rejected because of a few failing pages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
)

from almoner.llm.batches import (
    Words,
    lengths_to_offsets,
    get_offsets,
    offsets_to_parent_indices,
    make_text_udf,
    to_struct_array,
    factorize_rows,
    unpack_binary,
)
from almoner.llm.corpus import text_or_empty
from almoner.operators.skew import salted_join
from almoner.runtime.staging import staged

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_text_lines",
)

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The base rules (too few words, too many repeated words) reject a document directly. High symbol or
    duplicate line ratios are common in code and verse, so they only count towards the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def fails_base(self) -> Column:
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def fails_any(self) -> Column:
        too_many_symbols = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "word_chars"
        )
        too_many_dup_lines = 100 * col("n_dup_lines") > self.max_dup_line_percent * col(
            "n_text_lines"
        )
        return self.fails_base() | too_many_symbols | too_many_dup_lines


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its ``mean`` and its ``strength`` (effective sample size)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial model to ``n_documents`` and ``n_failed`` by the method of moments (Kleinman 1973).

        Uses the maximum prior strength if there is no overdispersion, or too little data to estimate it.
        """
        n_hosts, n_documents, n_failed, sum_squared_sizes, weighted_squared_rates = (
            host_counts.selectExpr(
                "count(*)",
                "sum(n_documents)",
                "sum(n_failed)",
                "sum(pow(n_documents, 2))",
                "sum(pow(n_failed, 2) / n_documents)",
            ).first()
        )
        if not n_hosts:
            return cls(0.0, MAX_PRIOR_STRENGTH)
        mean = n_failed / n_documents
        dispersion_scale = n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
        if n_hosts < 2 or dispersion_scale <= 0 or mean in (0, 1):
            return cls(mean, MAX_PRIOR_STRENGTH)
        excess_dispersion = (weighted_squared_rates - n_failed * mean) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        strength = (
            dispersion_scale / excess_dispersion - 1
            if excess_dispersion > 0
            else MAX_PRIOR_STRENGTH
        )
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_documents + self.strength)


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``STATISTICS``, ``base_failed``, ``host_failure_rate`` and ``kept`` per row.

    A document is kept if it passes the base rules and its host is not rejected. A null or empty text has
    no words and fails. A document with a null host has a null rate and is checked against the base rules only.
    Duplicate rows each count towards their host's rate.
    """
    document_stats = staged(
        compute_text_statistics(documents, host).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    with_host_stats = salted_join(
        document_stats, evaluate_hosts(document_stats, rules), ["host"], ["row"], "left"
    )
    is_kept = ~rules.fails_base() & coalesce("host_kept", lit(True))
    return with_host_stats.select(
        "doc_id",
        "host",
        *STATISTICS,
        rules.fails_base().alias("base_failed"),
        "host_failure_rate",
        is_kept.alias("kept"),
    )


def evaluate_hosts(
    document_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate the output of ``compute_text_statistics`` by host.

    Returns ``host``, ``n_documents``, ``n_failed``, ``host_failure_rate`` and ``host_kept``.
    """
    host_counts = staged(
        document_stats.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(rules.fails_any()).alias("n_failed"),
        )
    )
    failure_rate = BetaPrior.fit(host_counts).shrink(
        col("n_failed"), col("n_documents")
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_kept": failure_rate <= rules.max_host_failure_rate,
        }
    )


def compute_text_statistics(
    documents: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``host`` and exact counts over the full text for each row.

    ``word_chars`` counts code points in words, ``n_text_lines`` non-blank lines, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated 5-gram.
    """
    statistics_udf = make_text_udf(
        documents.sparkSession,
        _compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )
    host = col(host) if isinstance(host, str) else host
    document_stats = documents.select(
        "doc_id",
        host.alias("host"),
        statistics_udf(text_or_empty()).alias("statistics"),
    )
    return document_stats.select("doc_id", "host", "statistics.*")


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    data, offsets = unpack_binary(words.distinct)
    symbol_counts = np.diff(lengths_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
    n_text_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.sums(
            pc.utf8_length(words.distinct).to_numpy()[words.numbers]
        ).astype(np.int64),
        n_symbols=words.sums(symbol_counts[words.numbers]).astype(np.int64),
        n_dup_lines=n_text_lines - n_distinct_lines,
        n_repeat_words=words.sums(_repeated_ngram_mask(words)).astype(np.int64),
        n_text_lines=n_text_lines,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.values, get_offsets(line_lists))
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[lines.numbers]
    text_idx = offsets_to_parent_indices(lines.offsets)[is_non_blank]
    _, first_occurrences = np.unique(
        factorize_rows(text_idx, lines.numbers[is_non_blank]), return_index=True
    )
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[first_occurrences], minlength=len(texts)
    )


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = words.windows(REPEAT_WIDTH)
    ngram_ids = factorize_rows(
        words.owner[starts], *(words.numbers[starts + i] for i in range(REPEAT_WIDTH))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.numbers), bool)
    for i in range(REPEAT_WIDTH):
        mask[repeated_starts + i] = True
    return mask
