"""Count the words in a corpus and collect a bounded number of the most frequent ones."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit

from almoner.llm.batches import Words, iter_chunks, prepare_workers
from almoner.llm.corpus import text_or_empty
from almoner.runtime.staging import staged

MAX_WORD_BYTES = 64


def count_words(
    documents: DataFrame, split_fn: Callable[[pa.Array], Words]
) -> DataFrame:
    """Return a staged DataFrame of each binary ``word`` and its ``count``. Tasks pre-aggregate before the shuffle."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(split_fn, iter_chunks(batch["text"])):
                yield pa.record_batch(
                    {
                        "word": words.distinct.cast(pa.binary()),
                        "count": np.bincount(words.numbers),
                    }
                )

    prepare_workers(documents.sparkSession)
    partial_df = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_chunks, "word binary, count bigint"
    )
    return staged(partial_df.groupBy("word").agg(F.sum("count").alias("count")))


def get_most_frequent(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` rows by descending count. Tied words are either all included or all excluded.

    Words longer than ``MAX_WORD_BYTES`` are excluded, which also bounds the size of the result in bytes.
    """
    eligible_df = counts_df.filter(length("word") <= MAX_WORD_BYTES)
    histogram = (
        eligible_df.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(max_words)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    frequent_df = eligible_df.filter(
        col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    )
    return frequent_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
