"""Merkle tree fingerprints of documents: equal roots mean equal texts, and differing subtrees locate edits.

The levels are root, sections, paragraphs (the lines of the text) and sentences, so even single-paragraph
texts can match partially. Section boundaries are content-defined: a section ends at a blank line or at a
paragraph whose hash is below a threshold. Inserting a paragraph therefore changes one section without
shifting the rest. Long sentences are likewise split into several leaves by content-defined chunking.
Only DataFrame expressions are used, and building the trees requires no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    zip_with,
)

from almoner.llm.expressions import let, prefix_scan, total
from almoner.runtime.staging import staged

HASH_DIGITS = 64

# A paragraph whose hash starts with a lower hex digit ends its section, giving four paragraphs per section on average.
SECTION_BOUNDARY_THRESHOLD = "4"

# Sentences over MAX_LEAF_CHARS code points are split after each word whose checksum is divisible by WORDS_PER_LEAF.
# Chunks without spaces are split after each CHUNKING_WINDOW whose checksum is divisible by CHARACTERS_PER_LEAF.
MAX_LEAF_CHARS = 256
WORDS_PER_LEAF = 16
CHARACTERS_PER_LEAF = 64
CHUNKING_WINDOW = 8


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of ``hash`` and ``sections``. Null is treated as empty.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, its ``length`` in code
    points and the leaves of its ``sentences``, each a hash followed by a length of at most ``MAX_LEAF_CHARS``.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_sections),
        lambda sections: _build_node("sections", sections),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct leaves, or 1 if their roots are equal."""

    def total_length(leaves: Column) -> Column:
        return total(
            transform(
                leaves, lambda leaf: substr(leaf, lit(HASH_DIGITS + 1)).cast("int")
            )
        )

    def weighted_jaccard(leaf_arrays: Column) -> Column:
        intersection = array_intersect(leaf_arrays[0], leaf_arrays[1])
        union = array_union(leaf_arrays[0], leaf_arrays[1])
        return coalesce(
            try_divide(total_length(intersection), total_length(union)), lit(0.0)
        )

    leaf_arrays = array(
        *(
            flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
            for tree in (left, right)
        )
    )
    return when(left["hash"] == right["hash"], 1.0).otherwise(
        let(leaf_arrays, weighted_jaccard)
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (the root hash) and ``tree``. Null text is treated as empty."""
    trees = documents.select("doc_id", merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's ``text`` with its texts in ``version_cols``. Null text is treated as empty.

    Returns the columns in ``keep``, ``fingerprint``, and ``<version>_fingerprint`` and ``near_<version>``.
    """
    trees = df.select(
        *keep, *(merkle_tree(col(name)).alias(name) for name in ("text", *version_cols))
    )
    return trees.select(
        *keep,
        col("text.hash").alias("fingerprint"),
        *(col(name)["hash"].alias(f"{name}_fingerprint") for name in version_cols),
        *(
            tree_similarity(col("text"), col(name)).alias(f"near_{name}")
            for name in version_cols
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two results of ``fingerprint_documents`` at paragraph level, without reading the texts.

    Returns ``doc_id``, ``change`` (``removed`` from before or ``added`` in after), and the paragraph's
    ``start`` and ``end`` in code points of that version. Only subtrees whose hashes differ are expanded.
    Moved paragraphs are not reported, a document present on only one side has all its paragraphs
    reported, and rows with a null ``doc_id`` never match.
    """
    sides = [
        trees.select("doc_id", col("tree").alias("node"), lit(0).alias("start"))
        for trees in (before, after)
    ]
    section_lengths = transform(
        "node.sections",
        lambda section: total(_paragraph_lengths(section["paragraphs"])).cast("int"),
    )
    sides = [
        _explode_children(side, "node.sections", section_lengths)
        for side in _find_unmatched_nodes(*sides)
    ]
    sides = [
        _explode_children(
            side, "node.paragraphs", _paragraph_lengths(col("node.paragraphs"))
        )
        for side in _find_unmatched_nodes(*sides)
    ]
    removed, added = (
        side.select(
            "doc_id",
            lit(change).alias("change"),
            "start",
            expr("start + node.length").alias("end"),
        )
        for change, side in zip(("removed", "added"), _find_unmatched_nodes(*sides))
    )
    return removed.unionByName(added)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaves(sentence: Column) -> Column:
        long_sentence_chunks = let(split(sentence, "(?<= )"), _chunk_long_sentence)
        chunks = when(
            F.length(sentence) > MAX_LEAF_CHARS, long_sentence_chunks
        ).otherwise(array(sentence))
        return transform(
            chunks,
            lambda chunk: concat(sha2(chunk, 256), F.length(chunk).cast("string")),
        )

    def build_struct(sentences: Column) -> Column:
        digest = _hash_children(
            "sentences", transform(sentences, lambda leaves: array_join(leaves, "+"))
        )
        return struct(
            digest.alias("hash"),
            F.length(text).alias("length"),
            flatten(sentences).alias("sentences"),
        )

    return let(transform(split(text, r"\."), build_leaves), build_struct)


def _chunk_long_sentence(words: Column) -> Column:
    """Split a long sentence at content-defined boundaries, falling back to every ``MAX_LEAF_CHARS`` code points."""

    def split_fixed_size(chunk: Column) -> Column:
        return regexp_extract_all(chunk, lit(f"(?s).{{1,{MAX_LEAF_CHARS}}}"), 0)

    def chunk_characters(characters: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            window = array_join(
                F.slice(characters, position - CHUNKING_WINDOW + 1, CHUNKING_WINDOW), ""
            )
            return when(
                position >= CHUNKING_WINDOW, crc32(window) % CHARACTERS_PER_LEAF == 0
            )

        return flatten(
            transform(
                _split_at_boundaries(characters, is_boundary),
                lambda chunk: split_fixed_size(array_join(chunk, "")),
            )
        )

    def subdivide_chunk(chunk: Column) -> Column:
        has_long_word = chunk.rlike(f"(?<![^ ])[^ ]{{{CHARACTERS_PER_LEAF}}}")
        return when(has_long_word, let(split(chunk, ""), chunk_characters)).otherwise(
            split_fixed_size(chunk)
        )

    word_chunks = _split_at_boundaries(
        words, lambda position: crc32(words[position - 1]) % WORDS_PER_LEAF == 0
    )
    return flatten(
        transform(
            word_chunks, lambda chunk: let(array_join(chunk, ""), subdivide_chunk)
        )
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_boundary(position: Column) -> Column:
        paragraph = paragraphs[position - 1]
        return (paragraph["length"] == 0) | (
            paragraph["hash"] < SECTION_BOUNDARY_THRESHOLD
        )

    return transform(
        _split_at_boundaries(paragraphs, is_boundary),
        lambda children: _build_node("paragraphs", children),
    )


def _split_at_boundaries(
    items: Column, is_boundary: Callable[[Column], Column]
) -> Column:
    """Split ``items`` into chunks that end at each 1-based position where ``is_boundary`` holds, and at the last."""

    def split_at(ends: Column) -> Column:
        def slice_chunk(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return F.slice(items, start + 1, end - start)

        return transform(ends, slice_chunk)

    positions = sequence(lit(1), size(items))
    return let(
        F.filter(
            positions,
            lambda position: (position == size(items)) | is_boundary(position),
        ),
        split_at,
    )


def _build_node(level: str, children: Column) -> Column:
    return struct(
        _hash_children(level, children["hash"]).alias("hash"), children.alias(level)
    )


def _hash_children(level: str, child_hashes: Column) -> Column:
    return sha2(concat_ws(",", lit(level), child_hashes), 256)


def _paragraph_lengths(paragraphs: Column) -> Column:
    """Return each paragraph's length in code points, including its newline."""
    return transform(paragraphs, lambda paragraph: paragraph["length"] + 1)


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Anti-join each side against the other on ``doc_id`` and node hash.

    Each side is read twice, so it is staged first. Otherwise every level would double the work of the levels above.
    """
    join_keys = ["doc_id", "hash"]
    left, right = (
        staged(side.withColumn("hash", col("node.hash"))) for side in (left, right)
    )
    return [
        side.join(other.select(*join_keys).distinct(), join_keys, "left_anti")
        for side, other in ((left, right), (right, left))
    ]


def _explode_children(
    nodes: DataFrame, children_col: str, lengths: Column
) -> DataFrame:
    """Explode nodes into one row per child, with the child's ``start`` offset in the text."""
    starts = let(
        lengths,
        lambda child_lengths: zip_with(
            prefix_scan(child_lengths),
            child_lengths,
            lambda end, length: col("start") + end - length,
        ),
    )
    children_with_starts = zip_with(
        children_col,
        starts,
        lambda node, start: struct(node.alias("node"), start.alias("start")),
    )
    return nodes.select("doc_id", inline(children_with_starts))
