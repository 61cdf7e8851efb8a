"""Exact prefix filtering for texts that MinHash cannot separate, such as templated pages (Xiao et al. 2008).

Each text's shingles are sorted from rarest to most frequent. The overlap of two texts is bounded by the number
of shingles each has left, counting from their first common one. So only a prefix of rare shingles can generate
candidate pairs, and each prefix shingle bounds the size of a matching text: that bound is its ``reach``.
Template shingles sort last, so they generate candidates only when the template alone would meet the threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    desc,
    explode,
    expr,
    lead,
    row_number,
)

from almoner.functions.columns import named_columns
from almoner.llm.batches import make_text_udf
from almoner.llm.sketches import SimilarityConfig
from almoner.operators.skew import salted_join
from almoner.runtime.staging import StagingArea

EARLIER_SHINGLES = 3


def reach(overlap: str, similarity: SimilarityConfig) -> str:
    """Return SQL for the maximum size of a set that matches one of size ``n_shingles``, given their ``overlap``."""
    return f"({overlap} * {100 + similarity.min_percent}L div {similarity.min_percent} - n_shingles)"


def build_prefix_buckets(
    texts: DataFrame, similarity: SimilarityConfig, staging: StagingArea
) -> DataFrame:
    """Bucket ``texts`` by prefix shingle, so any similar pair of different ``class`` shares a bucket within ``reach``.

    Returns ``bucket``, ``node``, ``class``, ``load``, ``n_shingles``, ``reach`` and ``earlier``, the text's few
    preceding shingles. Two texts that share an ``earlier`` shingle are already paired in that shingle's bucket.
    """
    shingle_udf = make_text_udf(
        texts.sparkSession, similarity.shingle_hashes, "array<bigint>"
    )
    shingle_sets = staging.stage(
        texts.select("node", "class", "load", shingle_udf("text").alias("shingles"))
    )
    postings = shingle_sets.select("node", explode("shingles").alias("bucket"))
    # Shingles unique to one text generate no pairs. They sort first, so dropping them leaves suffix lengths unchanged.
    shared_shingles = staging.stage(
        postings.groupBy("bucket").count().filter("count > 1")
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    earlier_shingles = array(
        *(lead("bucket", i + 1).over(frequency_window) for i in range(EARLIER_SHINGLES))
    )
    prefixes = staging.stage(
        salted_join(postings, shared_shingles, ["bucket"], ["node"])
        .select(
            "bucket",
            "node",
            row_number().over(frequency_window).alias("rest"),
            earlier_shingles.alias("earlier"),
        )
        .join(
            shingle_sets.selectExpr(
                "node", "class", "load", "bigint(size(shingles)) AS n_shingles"
            ),
            "node",
        )
        .filter(f"100L * rest >= {similarity.min_percent} * n_shingles")
        .withColumns(
            {
                "reach": expr(reach("rest", similarity)),
                "earlier": array_compact("earlier"),
            }
        )
        .drop("rest")
    )
    bucket_aggs = named_columns(
        smallest="min(n_shingles)",
        farthest="max(reach)",
        is_mixed="min(class) != max(class)",
    )
    candidate_buckets = (
        prefixes.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("is_mixed AND smallest <= farthest")
    )
    size_filter = "n_shingles <= farthest AND smallest <= reach"
    return (
        salted_join(prefixes, candidate_buckets, ["bucket"], ["node"])
        .filter(size_filter)
        .select(prefixes.columns)
    )
