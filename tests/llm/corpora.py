"""Small synthetic test corpora and a reference word tokenizer."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from almoner.runtime.staging import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FOOTER = "All rights are reserved by the owners of this café and its pages."


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows that may omit trailing columns."""
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "th",
        "on",
        "re",
        "in",
        "ed",
        "ha",
        "ou",
        "st",
        "ble",
        "tion",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER_CASE if lower else {})
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    long_text = "\n".join(f"{generate_text(line % 9000, 9)}." for line in range(12_000))
    return [
        (None, None, None, None, None),
        (None, f"{generate_text(1, 30)}\n{FOOTER}", "en", None),
        (None, generate_text(2, 30), None, "a"),
        (-(2**63), "", "en", "a", 0),
        (-1, " \t\r\n\x0b\x0c ", "en", "a"),
        (0, None, "en", "a"),
        (1, "one", "en", ""),
        (2, f"\n\n{FOOTER}\r\n  {FOOTER.translate(LOWER_CASE)}\t\n", "en", "b"),
        *[(3, f"{FOOTER}\n{generate_text(3, 40)}", "en", "b")] * 3,
        (4, f"{generate_text(4, 40)}\n{FOOTER.upper()}", "en", "b"),
        (4, f"{FOOTER}\n{generate_text(5, 40)}", "fr", "c"),
        (
            5,
            "İstanbul ÉCOLE école \U0001f600\U0001f600 a\u00a0b \u2028 \x00 \ufeff中文 e\u0301 it's <|endoftext|>",
            "fr",
        ),
        (6, long_text, "en", "c"),
        (7, "x" * 200_000, "en", "c"),
        (8, FOOTER, "en", "c"),
        (2**63 - 1, f"{FOOTER}\n{generate_text(6, 20)}\n{FOOTER}", "en", "c"),
    ]


def run_duckdb_query(sql: str, documents: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return pa.table(connection.sql(sql))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
