"""Tests that token IDs match the ``tokenizers`` library and that sequence packing matches best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from almoner.errors import InputError
from almoner.llm.byte_pairs import resolve_tokenizer_path
from almoner.llm.jobs import packed_pieces, training_sequences
from almoner.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    plan_slots,
)
from tests.llm.corpora import make_corpus, sort_rows, generate_text


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def reference_best_fit(lengths, capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence fill lengths."""
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fill_lengths if fill + length <= capacity), default=0
        )
        if best_fill:
            fill_lengths.remove(best_fill)
        fill_lengths.append(best_fill + length)
    return sorted(fill_lengths)


def get_validated_fill_lengths(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements have no gaps or overlaps, and return sorted fill lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


def test_job_matches_reference_tokenization_and_best_fit_packing(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    expected = [
        (
            row.doc_id,
            start // 2048,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(np.array(piece, "<u4")),
        )
        for row, ids in zip(
            rows, reference_token_ids("word_bpe_49k.json", (row.text for row in rows))
        )
        for start in range(0, len(ids), 2048)
    ]
    actual = packed_pieces(spark, {"documents": documents}).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    fill_lengths = get_validated_fill_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_lengths == reference_best_fit([row.length for row in actual], 2048)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_per_piece_best_fit(lengths):
    plan = plan_slots(Counter(lengths), 24)
    slots = [(run, i) for run in plan for i in range(run.pieces)]
    ranks = sorted((run.length, run.first_rank + i) for run, i in slots)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.used + i % run.per_sequence * run.length,
            run.length,
        )
        for run, i in slots
    ]
    assert get_validated_fill_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces_and_rejects_oversized_pieces():
    counts = np.random.default_rng(0).integers(10**9, size=2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, start=1)))) < 20_000
    with pytest.raises(InputError):
        plan_slots({2049: 1})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_documents_with_skewed_lengths(
    spark, many_partitions, name
):
    texts = [generate_text(0, 5)] * 1500 + [
        f"{generate_text(i, i % 9)}\n\n It's  ok" for i in range(300)
    ]
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(
            make_corpus(spark, enumerate(texts)),
            resolve_tokenizer_path(name),
            capacity=64,
        ),
        capacity=64,
    )
    tokens_by_doc = {}
    for _, ids, doc_ids, _, offsets in assemble_sequences(assigned_df).collect():
        assert len(ids) <= 64
        tokens_by_doc |= {
            doc_id: ids[start:end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
        }
    assert tokens_by_doc == dict(enumerate(reference_token_ids(name, texts)))


def test_training_sequences_contain_each_piece_exactly_once(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    expected = [
        (row.doc_id, start // 2048, ids[start : start + 2048])
        for row, ids in zip(
            rows, reference_token_ids("word_bpe_49k.json", (row.text for row in rows))
        )
        for start in range(0, len(ids), 2048)
    ]
    actual = [
        (doc_id, piece, ids[start:end])
        for _, ids, doc_ids, pieces, offsets in training_sequences(
            spark, {"documents": documents}
        ).collect()
        for doc_id, piece, start, end in zip(
            doc_ids, pieces, offsets, [*offsets[1:], 2048]
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_assignment_preserves_extra_columns_and_overwrites_existing_offset(spark):
    extra_columns = {
        name: name
        for name in (
            "row",
            "slot",
            "rank",
            "size",
            "pieces",
            "used",
            "own",
            "_salt",
            "a.b",
        )
    }
    pieces_df = split_into_pieces(
        make_corpus(spark, [(1, "one")]), resolve_tokenizer_path("word_bpe_49k.json")
    )
    pieces_df = pieces_df.withColumns(
        {name: lit(name) for name in [*extra_columns, "offset"]}
    )
    (assigned_row,) = assign_pieces_to_sequences(pieces_df).collect()
    assert assigned_row.asDict() == pieces_df.first().asDict() | extra_columns | {
        "sequence_id": 0,
        "offset": 0,
    }
