"""Test that Merkle trees match a reference implementation, distinguish texts and locate edits."""

import hashlib
import random
import re
import zlib
from itertools import pairwise

import pytest

from almoner.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    locate_edits,
)
from almoner.llm.jobs import document_fingerprints
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import make_corpus, sort_rows, generate_text


def sha256(*parts: str) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def plain_pieces(sentence: str) -> list[str]:
    if len(sentence) <= 256:
        return [sentence]

    def split_at(text: str, offsets: list[int]) -> list[str]:
        return [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]

    chunks, words = [], re.finditer("[^ ]* ?", sentence)
    for part in split_at(
        sentence,
        [word.end() for word in words if zlib.crc32(word[0].encode()) % 16 == 0],
    ):
        offsets = range(8, len(part)) if re.search("[^ ]{64}", part) else ()
        chunks += split_at(
            part,
            [
                end
                for end in offsets
                if zlib.crc32(part[end - 8 : end].encode()) % 64 == 0
            ],
        )
    return [
        chunk[start : start + 256]
        for chunk in chunks
        for start in range(0, len(chunk), 256)
    ]


def reference_similarity(text: str | None, other: str | None) -> float:
    sentence_lists = [
        (version or "").replace("\n", ".").split(".") for version in (text, other)
    ]
    a, b = (
        {chunk for sentence in sentences for chunk in plain_pieces(sentence)}
        for sentences in sentence_lists
    )
    return (
        1.0
        if (text or "") == (other or "")
        else sum(map(len, a & b)) / max(sum(map(len, a | b)), 1)
    )


def reference_merkle_root(text: str | None) -> str:
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sentences = map(plain_pieces, paragraph.split("."))
        digest = sha256(
            "sentences",
            *(
                "+".join(f"{sha256(chunk)}{len(chunk)}" for chunk in chunks)
                for chunks in sentences
            ),
        )
        sections[-1].append(digest)
        if not paragraph or digest[0] in "0123":
            sections.append([])
    return sha256(
        "sections", *(sha256("paragraphs", *section) for section in sections if section)
    )


def test_merkle_roots_match_reference(spark, documents):
    actual = (
        document_fingerprints(spark, {"documents": documents})
        .select("doc_id", "fingerprint")
        .collect()
    )
    texts = documents.select("doc_id", "text").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_merkle_root(text)) for doc_id, text in texts
    )
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in texts}
    )


def test_similarity_is_length_weighted_sentence_overlap(spark):
    cases = [
        (None, "", 1.0),
        ("", "\n", 0.0),
        ("abc.de", "abc.de", 1.0),
        ("abc.de", "abc.xyz", 3 / 8),
        ("abc.\nde.", "uv.\nxyz.", 0.0),
        ("éé\U0001f600\nk", "k", 1 / 4),
    ]
    df = create_local_dataframe(
        spark, cases, "text string, other string, expected double"
    )
    for row in compare_versions(df, ["other"], keep=["expected"]).collect():
        assert row.near_other == pytest.approx(row.expected)
        assert (row.fingerprint == row.other_fingerprint) == (row.expected == 1)


def test_similarity_to_edited_and_adjacent_documents_matches_reference(
    spark, documents
):
    texts = [row.text or "" for row in documents.select("text").collect()]
    cases = [
        (text, text[: 2 * len(text) // 3] + other[: len(text) // 3], other)
        for text, other in pairwise(texts)
    ]
    df = create_local_dataframe(
        spark,
        ((i, *case) for i, case in enumerate(cases)),
        "i int, text string, a string, b string",
    )
    for row, (text, a, b) in zip(
        sorted(compare_versions(df, ["a", "b"], keep=["i"]).collect()),
        cases,
        strict=True,
    ):
        assert (row.near_a, row.near_b) == pytest.approx(
            (reference_similarity(text, a), reference_similarity(text, b))
        )


def test_text_without_delimiters_stays_similar_after_prefix_insertion(spark):
    ideographs = "".join(
        chr(code) for code in random.Random(0).choices(range(0x20000, 0x20400), k=5000)
    )
    cases = [
        (text, f"new {text[:2000]}{text[2003:]}")
        for text in (generate_text(0, 1000), ideographs)
    ]
    first_chunk = plain_pieces(ideographs)[0]
    cases.append((ideographs, ideographs.replace(first_chunk, f"{first_chunk}.")))
    for row in compare_versions(
        create_local_dataframe(spark, cases, "text string, edit string"),
        ["edit"],
        keep=[],
    ).collect():
        assert row.near_edit > 0.8 and row.fingerprint != row.edit_fingerprint


def test_edits_change_few_sections_and_are_located_exactly(spark):
    paragraphs = [f"É {generate_text(i, 8)}." for i in range(200)]
    edited = [
        *paragraphs[:20],
        "A new paragraph",
        *paragraphs[20:150],
        "Rewritten",
        *paragraphs[151:],
    ]
    old = "\n".join(paragraphs)
    new = "\n".join(edited)
    before = fingerprint_documents(
        make_corpus(spark, [(1, old), (2, "same"), (3, "gone")])
    )
    after = fingerprint_documents(make_corpus(spark, [(1, new), (2, "same")]))

    section_hashes = [
        set(trees.filter("doc_id = 1").select("tree.sections.hash").first()[0])
        for trees in (before, after)
    ]
    assert (
        len(section_hashes[0]) > 30 and len(section_hashes[1] - section_hashes[0]) <= 4
    )
    texts = {(1, "removed"): old, (1, "added"): new, (3, "removed"): "gone"}
    edits = locate_edits(before, after).collect()
    assert sorted(
        (i, change, texts[i, change][start:end]) for i, change, start, end in edits
    ) == [
        (1, "added", "A new paragraph"),
        (1, "added", "Rewritten"),
        (1, "removed", paragraphs[150]),
        (3, "removed", "gone"),
    ]


def test_unchanged_corpus_reports_edits_only_for_null_ids(documents):
    trees = fingerprint_documents(documents)
    assert {row.doc_id for row in locate_edits(trees, trees).collect()} <= {None}
