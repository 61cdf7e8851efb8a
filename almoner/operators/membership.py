"""Semi-joins that filter a large table by a set of keys while minimising the shuffle of non-matching rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from almoner.runtime.staging import is_small

# Blocked Bloom filter: each key sets BITS_PER_KEY bits in one of FILTER_WORDS 64-bit words.
FILTER_WORDS = 2**21
BITS_PER_KEY = 3


def semi_join(rows: DataFrame, materialised_keys: DataFrame) -> DataFrame:
    """Left semi-join ``rows`` to ``materialised_keys`` on all columns of the latter.

    A small key set is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead, and only rows that pass it
    are shuffled for the exact join. The false positive rate is about 1 in 75 for 10 million keys and 1 in 3 for 50 million.
    """
    if is_small(materialised_keys):
        return rows.join(
            broadcast(materialised_keys), materialised_keys.columns, "left_semi"
        )
    return bloom_prefilter(rows, materialised_keys).join(
        materialised_keys, materialised_keys.columns, "left_semi"
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that pass a Bloom filter built from ``keys``: all matches, plus some false positives."""
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({hash_expr}, {FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_expr}, {58 - 6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, "left_semi")
