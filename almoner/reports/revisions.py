"""Paragraph-level diffs between two versions of the charity's letters and reports."""

from pyspark.sql import DataFrame

from almoner.functions.columns import is_in, named_columns, value_if

# Split the text into lines, strip one trailing carriage return from each, and drop blank lines (only spaces and tabs).
PARAGRAPHS_EXPR = r"""filter(
    transform(split(text, '\n'), line -> if(endswith(line, '\r'), left(line, length(line) - 1), line)),
    paragraph -> btrim(paragraph, ' \t') != '')"""


def paragraph_edits(
    versions: DataFrame, old_version: int, new_version: int
) -> DataFrame:
    """Return the paragraphs of each ``doc_id`` that were ``removed`` from ``old_version`` or ``added`` in ``new_version``.

    The k-th occurrence of a paragraph in one version is matched to its k-th in the other, and unmatched
    occurrences are returned. A missing version or a null text has no paragraphs. Duplicate rows are combined
    map-side before the only shuffle, which is by document, so a footer shared by all documents causes no skew.
    """
    text_aggregates = named_columns(
        removed=f"max({value_if(f'version_no = {old_version}', 'text')})",
        added=f"max({value_if(f'version_no = {new_version}', 'text')})",
    )
    partition_clause = "PARTITION BY doc_id, paragraph"
    occurrence_columns = named_columns(
        nth=f"row_number() OVER ({partition_clause}, change_kind ORDER BY position)",
        in_other=f"count(*) OVER ({partition_clause}) - count(*) OVER ({partition_clause}, change_kind)",
    )
    return (
        versions.filter(is_in("version_no", [old_version, new_version]))
        .groupBy("doc_id")
        .agg(*text_aggregates)
        .filter("removed IS DISTINCT FROM added")
        .unpivot("doc_id", ["removed", "added"], "change_kind", "text")
        .selectExpr(
            "doc_id",
            "change_kind",
            f"posexplode({PARAGRAPHS_EXPR}) AS (position, paragraph)",
        )
        .select("*", *occurrence_columns)
        .filter("nth > in_other")
        .selectExpr(
            "doc_id", "change_kind", "position + 1 AS paragraph_no", "paragraph"
        )
    )
