"""Remove boilerplate lines shared by many documents, such as menus, footers and licences.

Lines are compared by hash only. The hashes are range-partitioned and sorted by document and position,
a single pass over each group of equal hashes selects the document that keeps the line, and the results are
collected into a run-length encoded bitmap per document. Applying the bitmaps shuffles the texts once. The
implementation uses only DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc_nulls_last,
    first,
    flatten,
    get,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from almoner.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    wrap_documents,
    content_hash,
    document_key,
    unwrap_documents,
    text_or_empty,
)
from almoner.llm.expressions import let
from almoner.operators.skew import SALT, SALTS, with_salt
from almoner.runtime.staging import staged

BEFORE_FIRST_LINE = -1


@dataclass(frozen=True)
class LineDedupConfig:
    """Boilerplate thresholds: a line needs at least ``min_chars`` code points and ``min_documents`` documents."""

    min_chars: int = 40
    min_documents: int = 5


def build_keep_bitmaps(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return a bitmap of the lines to keep per document: ``document``, ``n_lines``, ``n_dropped`` and ``kept_runs``.

    Lines are split on ``\\n`` and compared after stripping whitespace and lowercasing A to Z.
    A boilerplate line is kept only in the largest ``doc_id`` that contains it, where all its occurrences are kept.
    ``kept_runs`` lists the runs of ones in the bitmap as (``first`` line, number of ``lines``).

    A null or empty text counts as one empty line. Rows with the same ``doc_id`` count as one document, as
    do all rows with a null id, which rank below every other id. Duplicate rows share a bitmap.
    """
    lines = staged(_hash_lines(documents, config))
    dropped_lines = _find_lines_to_drop(
        lines.filter(col("line_hash").isNotNull()), config
    )
    start_sentinels = lines.filter("position = 0").select(
        "document", "n_lines", lit(BEFORE_FIRST_LINE).alias("position")
    )
    zeros = (
        dropped_lines.unionByName(start_sentinels)
        .groupBy("document", "n_lines")
        .agg(collect_set("position").alias("zeros"))
    )
    return zeros.select(
        "document",
        col("n_lines").cast("bigint"),
        (size("zeros") - 1).cast("bigint").alias("n_dropped"),
        let(
            array_append(sort_array("zeros"), col("n_lines")), _runs_between_zeros
        ).alias("kept_runs"),
    )


def apply_keep_bitmap(text: Column, kept_runs: Column) -> Column:
    """Return the lines of ``text`` that the bitmap keeps, joined by ``\\n``. A null bitmap leaves the text unchanged."""

    def select_kept_lines(lines: Column) -> Column:
        return flatten(
            transform(
                kept_runs, lambda run: F.slice(lines, run["first"] + 1, run["lines"])
            )
        )

    return when(kept_runs.isNull(), text).otherwise(
        array_join(let(split(text, "\n"), select_kept_lines), "\n")
    )


def with_bitmaps(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each document as ``row``, with ``n_dropped`` and ``kept_runs``, which are null if no line is dropped."""
    bitmaps_with_drops = (
        build_keep_bitmaps(documents, config).filter("n_dropped > 0").drop("n_lines")
    )
    # Avoid a broadcast join: bitmaps grow with the corpus and are far larger in memory than on disk.
    return wrap_documents(documents).join(
        bitmaps_with_drops.hint("merge"), "document", "left"
    )


def drop_repeated_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows of ``documents`` with boilerplate removed. A text may become empty; a null text stays null."""
    return unwrap_documents(
        with_bitmaps(documents, config),
        lambda text: apply_keep_bitmap(text, col("kept_runs")),
    )


def _hash_lines(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return a row per line that meets ``min_chars``, plus every first line. Short first lines have a null hash."""

    def hash_line(line: Column) -> Column:
        return let(
            btrim(line, lit(WHITE_SPACE)),
            lambda trimmed: when(
                length(trimmed) >= config.min_chars, content_hash(ascii_lower(trimmed))
            ),
        )

    hashes = transform(split(text_or_empty(), "\n"), hash_line)
    return (
        documents.select(document_key().alias("document"), hashes.alias("hashes"))
        .withColumn("n_lines", size("hashes"))
        .select(
            "document",
            "n_lines",
            posexplode_outer("hashes").alias("position", "line_hash"),
        )
        .filter("line_hash IS NOT NULL OR position = 0")
    )


def _find_lines_to_drop(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the occurrences of each boilerplate line outside the document that keeps it."""
    partition_cols = ["line_hash", SALT]
    doc_id_desc = desc_nulls_last("doc_id")
    salted = with_salt(
        lines.withColumn("doc_id", col("document.doc_id")), ["line_hash"], ["doc_id"]
    )
    sorted_lines = salted.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, doc_id_desc, "position"
    )

    line_window = Window.partitionBy(*partition_cols)
    running_window = line_window.orderBy(doc_id_desc, "position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = staged(
        sorted_lines.withColumn("keeper", first("doc_id").over(running_window))
        .withColumn("nth_document", dense_rank().over(line_window.orderBy(doc_id_desc)))
        .withColumn("n_documents", F.max("nth_document").over(line_window))
        .filter((col("n_documents") >= config.min_documents) | (col(SALTS) > 1))
    )

    # Combine the per-salt results of hot keys. There are no more hot keys than partitions, so they can be broadcast.
    per_salt_stats = (
        candidates.filter(col(SALTS) > 1)
        .select(*partition_cols, "keeper", "n_documents")
        .distinct()
    )
    hot_key_stats = per_salt_stats.groupBy("line_hash").agg(
        F.max("keeper").alias("overall_keeper"),
        F.sum("n_documents").alias("overall_documents"),
    )
    return (
        candidates.join(broadcast(hot_key_stats), "line_hash", "left")
        .filter(coalesce("overall_documents", "n_documents") >= config.min_documents)
        .filter(~col("doc_id").eqNullSafe(coalesce("overall_keeper", "keeper")))
        .select("document", "n_lines", "position")
    )


def _runs_between_zeros(zeros: Column) -> Column:
    """Return the runs of ones between sorted zero positions, which include a sentinel beyond each end of the bitmap."""

    def get_run_after(zero_position: Column, i: Column) -> Column:
        return struct(
            (zero_position + 1).alias("first"),
            (get(zeros, i + 1) - zero_position - 1).alias("lines"),
        )

    return F.filter(transform(zeros, get_run_after), lambda run: run["lines"] > 0)
