"""Document table helpers shared by all corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from almoner.functions.draws import uniform

WHITE_SPACE = " \t\n\x0b\x0c\r"
OVERSAMPLING_FACTOR = 2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return the document join key. It is never null and distinguishes texts with a null or duplicate ID."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def content_hash(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions among trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using Spark's faster built-in ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, salt: str) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting. Sampling by ``doc_id`` avoids shuffling full rows.

    Rows with the same ID, or with a null ID, are included or excluded together.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    random_value = expr(uniform(0, salt, "doc_id"))
    threshold = OVERSAMPLING_FACTOR * max_rows / row_count
    candidates = (
        df.select(random_value.alias("draw"))
        .filter(col("draw") < threshold)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    num_candidates, max_value = candidates.agg(count("*"), F.max("draw")).first()
    return df.filter(
        random_value < (max_value if num_candidates > max_rows else threshold)
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Wrap each document as a ``document`` key and a ``row`` struct to avoid column name collisions in joins."""
    return documents.select(document_key().alias("document"), struct("*").alias("row"))


def unwrap_documents(
    wrapped_df: DataFrame, transform_text: Callable[[Column], Column]
) -> DataFrame:
    """Unwrap the output of ``wrap_documents``, applying ``transform_text`` to each text.

    An ``n_chars`` column of type int or bigint is assumed to hold the text length and is recomputed. With any
    other type, it is passed through like the remaining columns.
    """
    documents = wrapped_df.select(
        col("row").withField("text", transform_text(col("row.text"))).alias("row")
    ).select("row.*")
    dtype = dict(documents.dtypes).get("n_chars")
    return (
        documents.withColumn("n_chars", length("text").cast(dtype))
        if dtype in ("int", "bigint")
        else documents
    )
