"""Byte-level BPE encoding and decoding of a corpus.

A few hundred thousand distinct words make up most of a corpus. These are counted with Spark and encoded once,
and their token ids are compiled into a transducer that each executor memory-maps. Only the remaining words need
BPE merges at encoding time. Both paths produce the same ids, which match those of the ``tokenizers`` library.
"""

import os
import uuid
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from almoner.llm.batches import (
    concat_selected,
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
)
from almoner.llm.byte_pairs import BytePairs
from almoner.llm.transducer import Transducer, unpack_ids
from almoner.llm.vocabulary import count_words, get_most_frequent
from almoner.runtime.files import create_temp_folder, write_file
from almoner.runtime.staging import get_checkpoint_dir

MAX_LEXICON_WORDS = 2**17


class CorpusTokenizer:
    """Column functions for encoding text and decoding token ids. Neither requires a shuffle."""

    def __init__(
        self, spark: SparkSession, rules: BytePairs, lexicon: Transducer
    ) -> None:
        """Distribute the BPE rules and the lexicon to all current and future executors."""
        self._spark = spark
        self.rules = spark.sparkContext.broadcast(rules)
        self._lexicon_name = f"lexicon-{uuid.uuid4().hex}.npy"
        path = f"{create_temp_folder(spark, get_checkpoint_dir(spark))}/{self._lexicon_name}"
        spark.sparkContext.addFile(write_file(spark, path, lexicon.to_bytes()))

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        path: str | os.PathLike,
        max_words: int = MAX_LEXICON_WORDS,
    ) -> "CorpusTokenizer":
        """Load the tokenizer at ``path`` and build a lexicon of up to ``max_words`` of the most frequent words."""
        rules = BytePairs.load(path)
        broadcast_rules = documents.sparkSession.sparkContext.broadcast(rules)
        counts_df = count_words(
            documents, lambda texts: broadcast_rules.value.split(texts)
        )
        repeated_df = counts_df.filter(col("count") > 1)
        words = (
            get_most_frequent(repeated_df, max_words)["word"]
            .combine_chunks()
            .cast(pa.binary())
        )
        return cls(documents.sparkSession, rules, compile_lexicon(rules, words))

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null gives an empty array.

        No special tokens are added, but any that appear literally in the text are encoded as a single id.
        """
        rules = self.rules
        lexicon_name = self._lexicon_name

        def encode_chunk(texts: pa.Array) -> pa.Array:
            return encode_texts(
                rules.value, Transducer.memory_map(SparkFiles.get(lexicon_name)), texts
            )

        return make_text_udf(self._spark, encode_chunk, "array<int>")(
            coalesce(text, lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens. Null gives an empty string.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        rules = self.rules
        decode_udf = make_text_udf(
            self._spark, lambda id_lists: rules.value.decode(id_lists), "string"
        )
        return decode_udf(coalesce(ids, F.array()))


def compile_lexicon(rules: BytePairs, words: pa.Array) -> Transducer:
    """Compile a transducer that maps ``words`` and the special tokens to their token ids."""
    ids, offsets = (array.tolist() for array in unpack_ids(rules.merges.apply(words)))
    entries = {
        word: tuple(ids[start:end])
        for word, (start, end) in zip(words.to_pylist(), pairwise(offsets))
    }
    return Transducer.compile(
        (entries | {token: (i,) for token, i in rules.special_ids.items()}).items()
    )


def encode_texts(rules: BytePairs, lexicon: Transducer, texts: pa.Array) -> pa.Array:
    """Encode each text by looking up its words in the lexicon, falling back to BPE merges for missing words."""
    words = rules.split(texts)
    in_lexicon, lexicon_ids = lexicon.look_up(words.distinct)
    encodings = pa.concat_arrays(
        [lexicon_ids, rules.merges.apply(words.distinct.filter(~in_lexicon))]
    )
    encoding_idx = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + lengths_to_offsets(~in_lexicon)[:-1],
    )
    ids, offsets = unpack_ids(
        concat_selected(encodings, encoding_idx[words.numbers], words.offsets)
    )
    return to_list_array(ids.astype(np.int32), offsets)
