"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Two words at edit distance 1 match on either the first or the second half of the shorter word. Words are
therefore sharded by their halves, and each shard builds and searches an FM-index of its own words. When too
many words share a half, the *zone* (the range of positions that may contain the edit) is halved again and the
words are bucketed by the characters outside it. This bounds shard size without dropping any candidates, and
each pair is found in exactly one shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    split,
    when,
    zeroifnull,
)

from almoner.functions.columns import named_columns
from almoner.llm.corpus import ascii_lower
from almoner.llm.fm_index import WordIndex
from almoner.operators.skew import lookup_join, salted_join
from almoner.runtime.shipping import ship_package
from almoner.runtime.staging import StagingArea, staged

NON_LETTER_PATTERN = r"[^A-Za-zÀ-ÿ]+"
SYMBOLS_PER_SHARD = 2**17


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its preferred form must be
    at least ``min_ratio`` times as frequent as the word itself.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2.0

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError("min_length must be positive and min_ratio above 1")


def extract_words(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of Latin-1 letters, lowercasing A-Z. Null text yields no rows."""
    tokens_df = documents.select(
        "doc_id", explode(split("text", NON_LETTER_PATTERN)).alias("run")
    ).filter("run != ''")
    return tokens_df.select("doc_id", ascii_lower(col("run")).alias("word"))


def count_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` that meets the length and count thresholds. Nulls are ignored."""
    counts_df = (
        occurrences.filter(length("word") >= config.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts_df.filter(col("n") >= config.min_count)


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` from ``count_spellings``.

    ``n_near`` counts the word's neighbors, which differ from it by one inserted, deleted or substituted code
    point. ``form`` is the most frequent neighbor, with ties broken by code-point order, or null if that neighbor
    does not meet ``min_ratio``. ``root`` is the end of the chain of forms, or the word itself if it has no form.
    Duplicate rows are all counted, words may have any length, and empty input gives an empty result.
    """

    def select_best_neighbors(
        words: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        word_idx = np.concatenate([left, right])
        neighbor_idx = np.concatenate([right, left])
        best_idx = np.full(len(words), len(words))
        degrees = np.bincount(word_idx, minlength=len(words))
        np.minimum.at(best_idx, word_idx, neighbor_idx)
        matched = np.flatnonzero(degrees)
        neighbors = words.take(best_idx[matched])
        return pa.table(
            [words["word"].take(matched), degrees[matched], *neighbors.columns],
            ["word", "links", "near", "m"],
        )

    with StagingArea() as staging:
        words_df = staging.stage(count_spellings(occurrences, config))
        partial_df = _search_shards(
            words_df,
            select_best_neighbors,
            "word string, links bigint, near string, m bigint",
        )
        neighbors_df = partial_df.groupBy("word").agg(
            *named_columns(
                links="sum(links)", best="min(struct(-m AS rarity, near, m))"
            )
        )
        has_form = col("best.m") >= col("n") * config.min_ratio
        forms_df = words_df.join(neighbors_df, "word", "left").select(
            "word",
            when(has_form, col("best.near")).alias("form"),
            "n",
            zeroifnull("links").alias("n_near"),
            when(has_form, col("best.m")).alias("form_n"),
        )
        forms_df = staged(forms_df)
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each (``word``, ``near``) pair at edit distance 1 once, given staged output of ``count_spellings``."""

    def build_pair_table(
        words: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {"word": words["word"].take(left), "near": words["word"].take(right)}
        )

    return _search_shards(words, build_pair_table, "word string, near string")


def _search_shards(
    words: DataFrame,
    build_result: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Find the pairs at edit distance 1 in each shard and return the output of ``build_result``.

    ``build_result`` receives the shard's words, sorted by descending frequency, and the row indices of the pairs.
    """
    ship_package(words.sparkSession)

    def search_shard(shard: pa.Table) -> pa.Table:
        distinct_words = _filter_by_adjacent_length(
            shard.group_by(["word", "n"], use_threads=False).aggregate([])
        )
        distinct_words = distinct_words.sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        queries = shard.filter(shard["searches"])
        queries = queries.append_column(
            "pattern", pc.index_in(queries["word"], distinct_words["word"])
        ).drop_null()
        index = WordIndex(distinct_words["word"].to_pylist())
        left, right = index.one_edit_away(
            *(queries[name].to_numpy() for name in ("pattern", "first", "end"))
        )
        lengths = pc.utf8_length(distinct_words["word"]).to_numpy()
        is_canonical = (lengths[left] < lengths[right]) | (left < right)
        return build_result(distinct_words, left[is_canonical], right[is_canonical])

    return _assign_shards(words).groupBy("shard").applyInArrow(search_shard, schema)


def _filter_by_adjacent_length(words: pa.Table) -> pa.Table:
    """Keep the distinct ``words`` whose length is within 1 of another's, so a very long outlier is never indexed."""
    lengths = pc.utf8_length(words["word"]).to_numpy()
    range_start, range_end = np.searchsorted(
        np.sort(lengths), [lengths - 1, lengths + 2]
    )
    return words.filter(range_end - range_start > 1)


def _assign_shards(words: DataFrame) -> DataFrame:
    """Replicate each word to every ``shard`` where it is a query (``searches``) or a candidate match.

    A word is a candidate for queries of the same length or one shorter. A zone is the half-open range
    [``first``, ``end``) of positions in the query word, where the end of the word also counts as a position.
    """
    zones_df = words.selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS size"
    ).filter("size > 0")
    zones_df = zones_df.selectExpr("*", "0 AS first", "size + 1 AS end")
    bucket_aggs = named_columns(
        load="sum(length(word) + 1)", width="max(end - first)", members="count(*)"
    )
    # One word, or two of different lengths, can share a bucket at every split, so only split three or more.
    # Among three words, two have the same length and soon land in different buckets.
    is_oversized = expr(f"load > {SYMBOLS_PER_SHARD} AND width > 1 AND members > 2")
    finalized_dfs, total_symbols = [], 0
    while True:
        zones_df = _split_zones(zones_df)
        stats_df = staged(zones_df.groupBy("bucket").agg(*bucket_aggs))
        n_oversized, n_symbols = stats_df.agg(
            count_if(is_oversized), F.sum(when(~is_oversized, col("load")))
        ).first()
        total_symbols += n_symbols or 0
        if not n_oversized:
            break
        flagged_df = staged(
            lookup_join(
                zones_df, stats_df.filter(is_oversized), ["bucket"], ["word"], "left"
            )
        )
        finalized_dfs.append(flagged_df.filter("load IS NULL").select(zones_df.columns))
        zones_df = flagged_df.filter("load IS NOT NULL")
    shard_expr = f"pmod(bucket, {total_symbols // SYMBOLS_PER_SHARD + 1}) AS shard"
    bucketed_df = reduce(DataFrame.unionByName, finalized_dfs, zones_df)
    return bucketed_df.selectExpr(
        shard_expr, "word", "n", "first", "end", "size = length(word) AS searches"
    )


def _split_zones(zones_df: DataFrame) -> DataFrame:
    """Split each zone in half, giving words that match everywhere outside a half the same ``bucket``."""
    midpoint_expr = "int((first + end) div 2)"
    halves_expr = (
        f"stack(2, first, {midpoint_expr}, {midpoint_expr}, end) AS (first, end)"
    )
    bucket_expr = "xxhash64(size, first, end, left(word, first), right(word, size - end)) AS bucket"
    return zones_df.selectExpr("word", "n", "size", halves_expr).selectExpr(
        "*", bucket_expr
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, which halves the chains per iteration."""
    staging = StagingArea()
    links_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = salted_join(
            links_df, links_df.toDF("root", "above"), ["root"], ["word"], "left"
        )
        updated_df = staging.replace(
            joined_df.selectExpr(
                "word", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
            )
        )
        links_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return links_df
