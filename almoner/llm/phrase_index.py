"""A positional inverted index of a corpus, with exact and proximity phrase search.

Each task sorts the postings of its own partition by term and stores them as one segment, so building
the index needs no shuffle and a frequent term is spread across all segments. A search subtracts each term's
offset in the phrase from its positions, then intersects the posting lists, rarest first. The long lists of
common terms are checked only for documents in which the two rarest terms already match.
Fixed-size Bloom filters prefilter postings by term and by document without a shuffle, regardless of the
number of keys, and exact joins remove the false positives. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    split,
    when,
    xxhash64,
)

from almoner.functions.columns import named_columns
from almoner.llm.corpus import ascii_lower, text_or_empty
from almoner.operators.membership import bloom_prefilter, semi_join
from almoner.operators.skew import lookup_join
from almoner.runtime.staging import StagingArea, staged

# All non-alphanumeric ASCII characters. Java matches an explicit character list faster than several ranges.
SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
POSTING_COLUMNS = ["row", "position"]


def split_words(text: Column) -> Column:
    """Split a text into words, preserving case. Apply ``ascii_lower`` to normalise a word to an index term."""
    return array_remove(split(text, SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index whose ``postings`` hold the ``term`` at each zero-based ``position`` of each input ``row``.

    Each row ends with a sentinel posting with a null term, and only the sentinel carries the ``doc_id``.
    The table can be saved and searched again later.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> "PhraseIndex":
        """Index every word of every row, including duplicate rows and null ids. Null text is treated as empty."""
        rows = documents.select(
            "doc_id",
            text_or_empty().alias("text"),
            monotonically_increasing_id().alias("row"),
        )
        words_with_sentinel = array_append(
            split_words(col("text")), lit(None).cast("string")
        )
        words = rows.select(
            "row",
            "doc_id",
            posexplode_outer(words_with_sentinel).alias("position", "word"),
        )
        sentinel_doc_id = when(col("word").isNull(), col("doc_id"))
        postings = words.select(
            ascii_lower(col("word")).alias("term"),
            *POSTING_COLUMNS,
            sentinel_doc_id.alias("doc_id"),
        )
        # Sorting by hash keeps each term's postings together and lets Spark use radix sort.
        return cls(staged(postings.sortWithinPartitions(xxhash64("term"))))

    def documents(self) -> DataFrame:
        """Return every indexed ``row`` with its ``doc_id`` and ``n_words``."""
        return self.postings.filter("term IS NULL").selectExpr(
            "row", "doc_id", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which must have a unique key ``phrase`` and a ``terms`` array.

        Returns ``phrase``, ``row``, the positions ``start`` and ``end`` (exclusive), and ``spread``, which is 0
        for an exact match. In a proximity match, every term occurs at its offset from ``start`` or up to
        ``spread`` words later, at least one term is at its exact offset, and ``spread`` is at most ``slop``.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        with StagingArea() as staging:
            phrase_terms = staging.stage(
                phrases.select("phrase", posexplode("terms").alias("offset", "term"))
            )
            frequencies = (
                bloom_prefilter(self.postings, phrase_terms.select("term"))
                .groupBy("term")
                .count()
            )
            rarest_pairs = staging.stage(
                _select_rarest_term_pairs(phrase_terms, staging.stage(frequencies))
            )
            candidates = staging.stage(
                _find_candidate_starts(self.postings, rarest_pairs, slop, staging)
            )
            candidate_rows = staging.stage(candidates.select("row").distinct())
            return staged(
                _verify_candidate_starts(
                    candidates,
                    phrase_terms,
                    semi_join(
                        self.postings.select("term", *POSTING_COLUMNS), candidate_rows
                    ),
                    slop,
                )
            )


def _select_rarest_term_pairs(
    phrase_terms: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each phrase's rarest ``term``, its second rarest as ``partner``, and their signed distance as ``gap``.

    Phrases with a term missing from the index are dropped. A single-word phrase pairs its word with itself.
    """
    return (
        lookup_join(phrase_terms, frequencies, ["term"], ["phrase"], "left")
        .groupBy("phrase")
        .agg(
            *named_columns(
                ranked="sort_array(collect_list(struct(count, offset, term)))",
                known="count(count)",
            )
        )
        .filter("known = size(ranked)")
        .selectExpr(
            "phrase",
            "known AS length",
            "ranked[0] AS rarest",
            "coalesce(get(ranked, 1), ranked[0]) AS next",
        )
        .selectExpr(
            "phrase",
            "length",
            "rarest.offset",
            "rarest.term",
            "next.term AS partner",
            "next.offset - rarest.offset AS gap",
        )
    )


def _find_candidate_starts(
    postings: DataFrame, rarest_pairs: DataFrame, slop: int, staging: StagingArea
) -> DataFrame:
    """Find candidate start positions from each phrase's two rarest terms, intersecting each distinct pair once."""
    pair_keys = ["term", "partner", "gap"]
    distinct_pairs = staging.stage(rarest_pairs.select(*pair_keys).distinct())
    rare_terms = distinct_pairs.select(explode(array("term", "partner")).alias("term"))
    rare_postings = staging.stage(
        bloom_prefilter(postings, rare_terms).select("term", *POSTING_COLUMNS)
    )
    pair_matches = (
        lookup_join(rare_postings, distinct_pairs, ["term"], POSTING_COLUMNS)
        .withColumn(
            "expected",
            expr(
                f"explode(sequence(position + gap - {slop}, position + gap + {slop}))"
            ),
        )
        .join(
            rare_postings.toDF("partner", "row", "expected"),
            ["partner", "row", "expected"],
            "left_semi",
        )
    )
    start_expr = (
        f"explode(sequence(position - offset - {slop}, position - offset)) AS start"
    )
    return (
        lookup_join(pair_matches, rarest_pairs, pair_keys, POSTING_COLUMNS)
        .selectExpr("phrase", "length", "row", start_expr)
        .distinct()
    )


def _verify_candidate_starts(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the ``candidates`` where every phrase term occurs at most ``slop`` words late, and at least one exactly."""
    match_keys = ["phrase", "length", "row", "start"]
    return (
        lookup_join(candidates, phrase_terms, ["phrase"], ["row", "start"])
        .withColumn("shift", expr(f"explode(sequence(0, {slop}))"))
        .withColumn("position", expr("start + offset + shift"))
        .join(postings, ["term", *POSTING_COLUMNS], "left_semi")
        .groupBy(*match_keys, "offset")
        .agg(F.min("shift").alias("shift"))
        .groupBy(*match_keys)
        .agg(
            *named_columns(
                found="count(*)",
                least="min(shift)",
                spread="max(shift)",
                reach="max(offset + shift)",
            )
        )
        .filter("found = length AND least = 0")
        .selectExpr("phrase", "row", "start", "start + reach + 1 AS end", "spread")
    )
