"""Jobs that process the charity's letters and reports."""

from pyspark.sql import DataFrame, SparkSession

from almoner.reports.revisions import paragraph_edits
from almoner.sources.tables import Source, read_table


def document_edits(
    spark: SparkSession, source: Source, *, old_version: int = 1, new_version: int = 2
) -> DataFrame:
    """Compute a paragraph-level diff between two versions of every document, for proofreading.

    One row per removed or added paragraph, with its position in the version that contains it. Any difference in
    case, whitespace or Unicode form counts as a removal plus an addition. Paragraphs that only moved are ignored.
    """
    return paragraph_edits(
        read_table(spark, source, "document_versions"), old_version, new_version
    )
