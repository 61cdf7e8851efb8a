"""Tests that document statistics are exact and that host-level filtering accounts for sample size."""

from collections import Counter

import numpy as np
import pytest

from almoner.llm.jobs import host_quality_rules
from almoner.llm.plain_sql import HOST_QUALITY_RULES_SQL
from almoner.llm.quality_rules import (
    STATISTICS,
    BetaPrior,
    apply_quality_rules,
    compute_text_statistics,
)
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import (
    make_corpus,
    run_duckdb_query,
    sort_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text, lower=False)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * num_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_job_matches_sql_and_python_references(spark, documents):
    report = host_quality_rules(spark, {"documents": documents}).toArrow()
    assert_same_rows(
        report,
        run_duckdb_query(
            HOST_QUALITY_RULES_SQL, documents.select("doc_id", "text", "source")
        ),
    )
    expected = [
        reference_statistics(*row)
        for row in documents.select("doc_id", "text").collect()
    ]
    assert sort_rows(
        map(dict.values, report.select(range(7)).to_pylist())
    ) == sort_rows(expected)


def test_statistics_match_hand_computed_values(spark):
    text = "a b c d é #1\n \na b c d é #1\n \nA b c d é <>"
    actual = (
        compute_text_statistics(make_corpus(spark, [(1, text)]))
        .select(*STATISTICS)
        .first()
        .asDict()
    )
    assert actual == dict(
        n_words=18,
        word_chars=21,
        n_symbols=4,
        n_dup_lines=1,
        n_repeat_words=12,
        n_text_lines=3,
    )


def test_low_quality_host_is_rejected_only_with_sufficient_sample_size(
    spark, many_partitions
):
    host_counts = {f"good{i}": (60, 3 + i % 9) for i in range(20)} | {
        "huge": (1200, 120),
        "spam": (60, 50),
        "tiny": (3, 2),
        None: (20, 19),
    }
    texts = [
        (host, "junk" if i < num_failed else generate_text(i, 20))
        for host, (num_docs, num_failed) in host_counts.items()
        for i in range(num_docs)
    ]
    result_df = apply_quality_rules(
        make_corpus(
            spark, [(i, text, None, host) for i, (host, text) in enumerate(texts)]
        )
    )
    retained_counts = dict(result_df.filter("kept").groupBy("host").count().collect())
    assert retained_counts == {
        host: num_docs - num_failed
        for host, (num_docs, num_failed) in host_counts.items()
        if host != "spam"
    }


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts_df = create_local_dataframe(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_documents bigint, n_failed bigint",
    )
    prior = BetaPrior.fit(hosts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.08)
