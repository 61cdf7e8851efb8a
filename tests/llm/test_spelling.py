"""Tests that the word index finds exactly the pairs at edit distance 1. All misspellings are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import spelling
from almoner.llm.fm_index import WordIndex
from almoner.llm.jobs import spelling_variants
from almoner.llm.spelling import SpellingConfig, group_variants, find_one_edit_pairs
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import LOWER_CASE, make_corpus, sort_rows


def are_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER_CASE))


def reference_variants(occurrences: Counter) -> list[tuple]:
    counts = {word: n for word, n in occurrences.items() if len(word) >= 5 and n >= 3}
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in words_by_pattern.items():
        for a, b in combinations(words | ({prefix + suffix} & counts.keys()), 2):
            neighbours[a].add(b)
            neighbours[b].add(a)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("aab\x00\U0001f600", min_size=1, max_size=6),
        min_size=1,
        max_size=40,
        unique=True,
    )
)
def test_index_returns_each_one_edit_match_once(words):
    lengths = np.array(list(map(len, words)))
    bounds = np.concatenate([0 * lengths, (lengths + 1) // 2, lengths + 1])
    actual = WordIndex(words).one_edit_away(
        np.tile(range(len(words)), 2), bounds[: -len(words)], bounds[len(words) :]
    )
    pairs = product(enumerate(words), repeat=2)
    assert sorted(zip(*actual)) == [
        (i, j)
        for (i, a), (j, b) in pairs
        if len(a) <= len(b) and are_one_edit_apart(a, b)
    ]


def test_spelling_variants_match_reference(spark, documents):
    corpus = (
        documents.union(documents).union(documents)
        if documents.count() < 100
        else documents
    )
    counts = Counter(
        word
        for row in corpus.select("text").collect()
        for word in extract_words(row.text)
    )
    long_word_rows = [
        (word, None, word, counts.pop(word), 0, None)
        for word in list(counts)
        if len(word) > 10_000
    ]
    actual = spelling_variants(spark, {"documents": corpus}).collect()
    assert sort_rows(actual) == sort_rows(reference_variants(counts) + long_word_rows)


def test_splits_skewed_prefix_and_suffix_groups_without_losing_pairs(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(spelling, "SYMBOLS_PER_SHARD", 600)
    rng = random.Random(0)
    affixes = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(500)}
    words = [
        *affixes,
        *(f"commonly{affix}" for affix in affixes),
        *(f"{affix}commonly" for affix in affixes),
    ]
    words_df = create_local_dataframe(
        spark, [(word, 1) for word in words], "word string, n bigint"
    )
    expected = [
        sorted(pair) for pair in combinations(words, 2) if are_one_edit_apart(*pair)
    ]
    assert sort_rows(map(sorted, find_one_edit_pairs(words_df).collect())) == sort_rows(
        expected
    )
    shard_loads = (
        spelling._assign_shards(words_df)
        .selectExpr("shard", "length(word) + 1 AS load")
        .groupBy("shard")
        .sum("load")
    )
    assert max(load for _, load in shard_loads.collect()) < 5 * 600


def test_grouping_breaks_ties_lexicographically_and_resolves_chains_to_root(spark):
    chain = {"x" * (5 + i): 2**i for i in range(12)}
    counts = chain | {
        "house": 3,
        "mouse": 6,
        "louse": 6,
        "éouse": 6,
        "horse": 5,
        "hose": 100,
        None: 5,
    }
    occurrences = create_local_dataframe(
        spark, counts.items(), "word string, n int"
    ).selectExpr("*", "explode(sequence(1, n))")
    actual = {
        row.word: row[1:]
        for row in group_variants(occurrences, SpellingConfig(min_count=1)).collect()
    }
    assert actual["house"] == ("louse", "louse", 3, 4, 6) and actual["horse"] == (
        None,
        "horse",
        5,
        1,
        None,
    )
    assert {actual[word][1] for word in chain} == {"x" * 16} and len(actual) == len(
        counts
    ) - 2


def test_compares_very_long_words_without_truncation(spark):
    word = "".join(random.Random(1).choices("abc", k=3000))
    texts = [word] * 6 + [
        f"{word}d",
        f"d{word[1:]}",
        f"{word[:1500]}dd{word[1500:]}",
    ] * 3
    actual = spelling_variants(
        spark, {"documents": make_corpus(spark, enumerate(texts))}
    ).collect()
    assert sort_rows(actual) == reference_variants(Counter(texts))


def test_words_exceeding_shard_size_have_bounded_replication(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SYMBOLS_PER_SHARD", 20)
    words = ["x" * 60, "x" * 61, "x" * 20 + "y" + "x" * 39, "z" * 500]
    words_df = create_local_dataframe(
        spark, [(word, 1) for word in words], "word string, n bigint"
    )
    assert spelling._assign_shards(words_df).count() < 20 * len(words)
    assert sort_rows(map(sorted, find_one_edit_pairs(words_df).collect())) == sort_rows(
        [words[:2], words[0:3:2]]
    )
