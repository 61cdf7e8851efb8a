"""Benchmark decontamination: find benchmark passages in a training corpus to prevent test set leakage.

Every word n-gram (window) of a benchmark item is looked up in the corpus's positional index.
Windows are deduplicated across items before the lookup. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from almoner.functions.columns import named_columns
from almoner.llm.corpus import ascii_lower, content_hash, text_or_empty
from almoner.llm.expressions import let
from almoner.llm.phrase_index import PhraseIndex, split_words
from almoner.operators.skew import lookup_join
from almoner.runtime.staging import staged


@dataclass(frozen=True)
class OverlapConfig:
    """A document overlaps an item if it contains ``window_words`` consecutive words of it, or all of a shorter item.

    ``slop`` allows each word to be offset by that many positions, which also matches lightly edited passages.
    """

    window_words: int = 10
    slop: int = 0

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find each indexed row's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges covered by any matched window, as ``start`` and
    exclusive ``end``), ``n_hit`` (the number of words in those spans) and the sorted matching ``item_ids``.

    Null and empty texts, in documents or items, have no words and match nothing. Benchmark rows with the
    same ID form one item, but windows never span rows. An item with a null ID counts towards the matched
    words but is omitted from ``item_ids``. Duplicate documents each get the same result.
    """
    windows = staged(_build_benchmark_windows(benchmark, config.window_words))
    matches = index.search(
        windows.select("phrase", "terms").dropDuplicates(["phrase"]), config.slop
    )
    phrase_items = staged(windows.select("phrase", "item_id").distinct())
    matched_items = lookup_join(
        matches.select("row", "phrase").distinct(), phrase_items, ["phrase"], ["row"]
    )
    matched_items = matched_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hit_columns = named_columns(
        n_hit="coalesce(n_hit, 0)",
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
    )
    overlaps = _merge_match_spans(matches).join(matched_items, "row")
    return (
        index.documents()
        .join(overlaps, "row", "left")
        .select("doc_id", "n_words", *hit_columns)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any item, keeping all columns. Rows sharing an ID are evaluated independently."""
    join_key = content_hash(text_or_empty())
    overlaps = find_contamination(
        PhraseIndex.build(documents.select(join_key.alias("doc_id"), "text")),
        benchmark,
        config,
    )
    contaminated = staged(
        overlaps.filter("n_hit > 0")
        .selectExpr("doc_id AS content", "true AS tainted")
        .distinct()
    )
    wrapped_df = documents.select(join_key.alias("content"), struct("*").alias("row"))
    return (
        lookup_join(wrapped_df, contaminated, ["content"], ["row.doc_id"], "left")
        .filter("tainted IS NULL")
        .select("row.*")
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one row per window, with its ``item_id``, its ``terms`` and their hash as ``phrase``."""

    def sliding_windows(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, width))

    return (
        benchmark.select(
            "item_id",
            explode(
                let(split_words(ascii_lower(text_or_empty())), sliding_windows)
            ).alias("terms"),
        )
        .filter(size("terms") > 0)
        .withColumn("phrase", content_hash(array_join("terms", " ")))
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into spans."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(*named_columns(start="greatest(min(start), 0)", end="max(end)"))
        .groupBy("row")
        .agg(
            *named_columns(
                n_hit="sum(end - start)",
                spans="sort_array(collect_list(struct(start, end)))",
            )
        )
    )
