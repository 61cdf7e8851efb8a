"""Jobs that apply one operator to a whole corpus and report per-document results.

Jobs read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), and some also read ``labels``
(``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``, ``html``) or ``benchmark`` (``item_id``, ``text``).
Texts and token ids are reported as digests to keep the output small and runs easy to compare. Only
``training_sequences`` returns the token ids.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    split,
    transform,
)

from almoner.llm.batches import get_offsets, make_text_udf, to_struct_array
from almoner.llm.byte_pairs import resolve_tokenizer_path
from almoner.llm.corpus import ascii_lower, in_fold
from almoner.llm.decontamination import OverlapConfig, find_contamination
from almoner.llm.fingerprints import fingerprint_documents, locate_edits
from almoner.llm.language_id import (
    FusionConfig,
    TextModel,
    identify_languages,
    extract_page_signals,
)
from almoner.llm.language_model import MarkovTrainingConfig, train_and_score
from almoner.llm.line_dedup import LineDedupConfig, apply_keep_bitmap, with_bitmaps
from almoner.llm.manifest import audit_copy, build_manifest
from almoner.llm.near_dedup import cluster_near_duplicates
from almoner.llm.packing import (
    DEFAULT_CAPACITY,
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from almoner.llm.phrase_index import PhraseIndex, split_words
from almoner.llm.quality_classifier import NeighbourModel, KnnConfig, score_quality
from almoner.llm.quality_rules import QualityRules, apply_quality_rules
from almoner.llm.secret_samples import generate_labelled_samples
from almoner.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    CharacterModels,
    SecretScanConfig,
    find_secrets,
)
from almoner.llm.sketches import SimilarityConfig
from almoner.llm.spelling import SpellingConfig, group_variants, extract_words
from almoner.llm.tokenization import CorpusTokenizer
from almoner.llm.transducer import ID_TYPE
from almoner.runtime.staging import create_local_dataframe
from almoner.sources.tables import Source, load_table


def repeated_lines(
    spark: SparkSession, source: Source, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines duplicated across many documents and report how many are dropped from each.

    Returns doc_id, n_lines (before removal), n_dropped and kept_sha256, the digest of the remaining text.
    """
    text = coalesce("row.text", lit(""))
    return with_bitmaps(
        load_table(spark, source, "documents").select("doc_id", "text"), rule
    ).select(
        "row.doc_id",
        size(split(text, "\n")).cast("bigint").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        sha2(apply_keep_bitmap(text, col("kept_runs")), 256).alias("kept_sha256"),
    )


def host_quality_rules(
    spark: SparkSession, source: Source, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply quality rules to every document, and reject the sources whose documents mostly fail.

    Returns doc_id, text statistics, base_failed, kept, and the host with its smoothed failure rate.
    """
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(
        load_table(spark, source, "documents"), "source", rules
    )
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "host", "host_failure_rate"
    )


def document_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Build a Merkle tree for every document, for comparison with a later version of the corpus.

    Returns doc_id, fingerprint (the root hash) and tree.
    """
    return fingerprint_documents(load_table(spark, source, "documents"))


def edits_since_fingerprints(
    spark: SparkSession, source: Source, earlier: str
) -> DataFrame:
    """List the paragraphs that have changed since document_fingerprints wrote the Parquet table ``earlier``.

    The earlier texts are not needed. Returns doc_id, change (removed or added), and the paragraph's start
    and end as code point offsets in the version that contains it.
    """
    return locate_edits(
        spark.read.parquet(earlier), document_fingerprints(spark, source)
    )


def near_duplicates(
    spark: SparkSession, source: Source, shingle_words: int = 2, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents by the similarity of their word shingle sets.

    Returns doc_id, n_shingles, component_id (the smallest id in the cluster) and kept.
    """
    config = SimilarityConfig(shingle_words, min_percent)
    return cluster_near_duplicates(load_table(spark, source, "documents"), config)


def quality_scores(
    spark: SparkSession, source: Source, voting: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score document quality with a k-nearest-neighbours classifier, holding out a quarter for evaluation.

    Returns doc_id, held_out, score and predicted.
    """
    documents = load_table(spark, source, "documents")
    held_out = in_fold(4, 2)
    model = NeighbourModel.train(
        documents, load_table(spark, source, "labels").filter(~held_out), voting
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(
    spark: SparkSession,
    source: Source,
    scan: SecretScanConfig = SecretScanConfig(),
    samples: str | None = None,
) -> DataFrame:
    """Detect credentials in every document using known patterns and token randomness.

    The models are trained on the Parquet table ``samples`` (token, is_random), or on generated tokens by default.
    Returns doc_id, a count for each known pattern, base_sha256 (the digest of their spans), and all spans as
    comma-separated kind:start:end. The secrets themselves are never returned.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    documents = load_table(spark, source, "documents")
    samples_df = (
        generate_labelled_samples(documents, scan)
        if samples is None
        else spark.read.parquet(samples)
    )
    return find_secrets(
        documents, CharacterModels.train(samples_df, scan), scan
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession,
    source: Source,
    training: MarkovTrainingConfig = MarkovTrainingConfig(),
) -> DataFrame:
    """Score the likelihood of every text under a hidden Markov model trained on four fifths of the corpus.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the unigram baseline) and score.
    """
    return train_and_score(
        load_table(spark, source, "documents"), in_fold(5, 1), training
    )[1]


def corpus_languages(
    spark: SparkSession, source: Source, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Identify the language of every web page and every document.

    Pages are classified by text, markup and URL; documents by text, with their source as the host. The text model
    is trained on the lang labels of four fifths of the documents. Returns doc_id or page_id, held_out (true for
    pages), language, probability, and the signals used: text_language, declared and host.
    """
    documents = load_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = TextModel.train(documents.filter(~held_out), fusion)
    document_signals = documents.select(
        "doc_id", held_out.alias("held_out"), "text", col("source").alias("host")
    )
    page_signals = extract_page_signals(load_table(spark, source, "pages")).withColumn(
        "held_out", lit(True)
    )
    signals = document_signals.unionByName(page_signals, allowMissingColumns=True)
    return identify_languages(signals, model, ("doc_id", "page_id", "held_out"), fusion)


def token_round_trip(
    spark: SparkSession, source: Source, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Encode and decode every document with a byte-level BPE tokenizer to show that the round trip is lossless.

    The tokenizer is a path, or a name in $TOKENIZER_DIR. Returns doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian 32-bit integers) and decoded_sha256.
    """
    documents = load_table(spark, source, "documents")
    codec = CorpusTokenizer.for_corpus(documents, resolve_tokenizer_path(tokenizer))
    broadcast_rules = codec.rules

    # Hash and decode in one UDF, because each separate UDF would start another Python worker per task.
    def hash_and_decode(id_lists: pa.Array) -> pa.Array:
        return to_struct_array(
            ids_sha256=_hash_token_ids(id_lists),
            text=broadcast_rules.value.decode(id_lists),
        )

    return (
        documents.select("doc_id", codec.encode(col("text")).alias("ids"))
        .withColumn(
            "back",
            make_text_udf(spark, hash_and_decode, "ids_sha256 string, text string")(
                "ids"
            ),
        )
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .select(
            "doc_id",
            "n_tokens",
            "back.ids_sha256",
            sha2("back.text", 256).alias("decoded_sha256"),
        )
    )


def packed_pieces(
    spark: SparkSession,
    source: Source,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences with best-fit bin packing and return each piece's placement.

    The tokenizer is a path, or a name in $TOKENIZER_DIR. Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    documents = load_table(spark, source, "documents")
    return assign_pieces_to_sequences(
        split_into_pieces(
            documents, resolve_tokenizer_path(tokenizer), capacity, with_ids=False
        ),
        capacity,
    )


def training_sequences(
    spark: SparkSession,
    source: Source,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Pack all documents as packed_pieces does and return the assembled training sequences.

    Returns sequence_id, ids, and the sequence's contents as doc_ids, pieces (indices within each document) and offsets.
    """
    pieces = split_into_pieces(
        load_table(spark, source, "documents"),
        resolve_tokenizer_path(tokenizer),
        capacity,
    )
    return assemble_sequences(assign_pieces_to_sequences(pieces, capacity))


def corpus_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Build a positional inverted index so that benchmarks and phrases can be searched without rereading the texts.

    Returns term, row and position, plus a final posting per row that holds its doc_id instead of a term.
    """
    return _load_phrase_index(spark, source, None).postings


def phrase_matches(
    spark: SparkSession,
    source: Source,
    phrases: Sequence[str],
    slop: int = 0,
    postings: str | None = None,
) -> DataFrame:
    """Find every occurrence of ``phrases``, allowing each word to appear up to ``slop`` positions later.

    ``postings`` is an optional Parquet table written by corpus_postings. Returns phrase, doc_id, start and end
    as word offsets, and spread, which is 0 for an exact match.
    """
    index = _load_phrase_index(spark, source, postings)
    phrases_df = create_local_dataframe(spark, zip(set(phrases)), "phrase string")
    matches = index.search(
        phrases_df.withColumn("terms", split_words(ascii_lower(col("phrase")))), slop
    )
    return matches.join(index.documents(), "row").select(
        "phrase", "doc_id", "start", "end", "spread"
    )


def benchmark_overlap(
    spark: SparkSession,
    source: Source,
    overlap: OverlapConfig = OverlapConfig(),
    postings: str | None = None,
) -> DataFrame:
    """Find documents that contain a passage from a benchmark item and measure the contamination of each.

    ``postings`` is an optional Parquet table written by corpus_postings; if given, the documents are not read.
    Returns doc_id, n_words, n_hit (words inside matched passages), n_items, items_sha256 (the digest of the
    item ids, sorted as strings and joined by commas) and contaminated.
    """
    index = _load_phrase_index(spark, source, postings)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        index, load_table(spark, source, "benchmark"), overlap
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def dataset_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a Merkle root for the whole corpus and an inclusion proof for every document.

    Returns doc_id, leaf, subroot (of its source), root, and the proof as siblings and places.
    """
    return build_manifest(load_table(spark, source, "documents")).drop(
        "folded_root", "verified"
    )


def manifest_audit(
    spark: SparkSession, source: Source, manifest: str, root: str
) -> DataFrame:
    """Verify a copy of the corpus against a published ``root``, using the Parquet table written by dataset_manifest.

    Returns doc_id, leaf and finding (unproven or missing), or no rows if the copy is intact.
    """
    return audit_copy(
        spark.read.parquet(manifest), load_table(spark, source, "documents"), root
    )


def spelling_variants(
    spark: SparkSession, source: Source, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map every word in the corpus to the frequent spelling that it is probably a variant of.

    Returns word, form (at edit distance one, or null), root (the end of the chain of forms), n, n_near and form_n.
    """
    return group_variants(
        extract_words(load_table(spark, source, "documents")), spelling
    )


def _load_phrase_index(
    spark: SparkSession, source: Source, postings: str | None
) -> PhraseIndex:
    if postings is None:
        return PhraseIndex.build(load_table(spark, source, "documents"))
    return PhraseIndex(spark.read.parquet(postings))


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype(ID_TYPE)
    offsets = get_offsets(id_lists)
    bounds = pairwise((offsets - offsets[0]).tolist())
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds],
        pa.string(),
    )
