"""Test language identification on synthetic pages, where markup and URL signals resolve ambiguous text."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, isnull, lit, min_by

from almoner.llm.jobs import corpus_languages
from almoner.llm.language_id import TextModel, identify_languages, extract_page_signals
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import make_corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"
EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
RUSSIAN_TEXT = "Вчера вечером мы долго гуляли по старому городу и говорили о книгах, которые прочли летом."
JAPANESE_TEXT = (
    "昨日の夜、私たちは古い町を長いあいだ散歩して、夏に読んだ本について話しました。"
)
POLISH_TEXT = (
    "Wczoraj wieczorem długo chodziliśmy po starym mieście i rozmawialiśmy o książkach."
)


def reference_trigram_hashes(text: str | None) -> list[int]:
    encoded = (text or "").lower().encode()
    return [
        int.from_bytes(trigram) * 2654435761 % 2**32 >> 17
        for trigram in re.findall(rb"(?=(\D{3}))", encoded)
    ]


def reference_text_model(texts: dict[str, str]) -> np.ndarray:
    counts = np.zeros((len(texts), 2**15))
    for row, language in zip(counts, sorted(texts)):
        for bucket, count in Counter(reference_trigram_hashes(texts[language])).items():
            row[bucket] = count
    mean_size = counts.sum() / (len(texts) + 1) + 1
    smoothed = [row + 0.1 * (row.sum() + 1) / mean_size for row in counts]
    probabilities = [row / row.sum() for row in smoothed]
    return np.array(
        [*probabilities, 0.75 / 2**15 + 0.25 * np.mean(probabilities, axis=0)]
    )


def reference_posteriors(rows: list[tuple], model: np.ndarray) -> list[np.ndarray]:
    def normalise(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    def get_group_keys(declared: str | None, host: str | None) -> list:
        return [
            *(host and tuple(host.split(".")[-depth:]) for depth in (1, 2, 3)),
            declared,
        ]

    log_likelihoods = [
        np.log(model[:, reference_trigram_hashes(text)]).sum(axis=1) / 3
        for _, text, _, _ in rows
    ]
    text_probs = [
        normalise(np.exp(scores - scores.max())) for scores in log_likelihoods
    ]
    votes = [
        probs * bool(reference_trigram_hashes(row[1]))
        for probs, row in zip(text_probs, rows)
    ]
    group_keys = [get_group_keys(*row[2:]) for row in rows]
    prior = normalise(sum(votes) + 1)

    def smooth(i: int, level: int, parent_probs: np.ndarray) -> np.ndarray:
        other_votes = [
            votes[j]
            for j, keys in enumerate(group_keys)
            if j != i and keys[level] and keys[level] == group_keys[i][level]
        ]
        return normalise(sum(other_votes) + 5 * parent_probs)

    host_probs = [
        smooth(i, 2, smooth(i, 1, smooth(i, 0, prior))) for i in range(len(rows))
    ]
    return [
        normalise(text_probs[i] * host_probs[i] * smooth(i, 3, prior) / prior)
        for i in range(len(rows))
    ]


def test_posteriors_match_reference(spark):
    texts = {
        "en": "the cat sat on the mat and ate " * 30,
        "fr": "le chat dort sur la natte et mange " * 20,
    }
    rng = random.Random(0)
    snippets = [
        None,
        "",
        "at",
        "at ",
        "the",
        "chat",
        "e ma",
        "e mat",
        "and mange",
        "кот",
        "qzx",
        "la natte",
        RUSSIAN_TEXT,
    ]
    snippets += ["2024 1234 5678", "4 chats 22x et 1"]
    hosts = [
        None,
        *(
            f"{a}.{b}.{c}"
            for a in ("www", "blog")
            for b in ("one", "two")
            for c in ("com", "fr")
        ),
    ]
    rows = [
        (i, *map(rng.choice, (snippets, [None, "en", "fr", "ru"], hosts)))
        for i in range(150)
    ]
    model = TextModel.train(
        make_corpus(spark, [(None, text, language) for language, text in texts.items()])
    )
    actual = sorted(
        identify_languages(
            create_local_dataframe(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    )
    for row, posterior in zip(
        actual, reference_posteriors(rows, reference_text_model(texts)), strict=True
    ):
        assert (
            row.language
            == ["en", "fr", "ru" if row.declared == "ru" else "und"][posterior.argmax()]
        )
        assert row.probability == pytest.approx(posterior.max(), rel=1e-9)
    assert {row.language for row in actual} == {"en", "fr", "ru", "und"}


def test_unseen_languages_are_not_classified_as_training_languages(spark, ordinary):
    cases = [
        ("ru", RUSSIAN_TEXT, "ru", "www.primer.ru"),
        ("ja", JAPANESE_TEXT, "ja", "www.rei.jp"),
        ("und", POLISH_TEXT, None, None),
        ("und", JAPANESE_TEXT, "en", None),
        *[("und", RUSSIAN_TEXT, None, "forum.primer.ru")] * 30,
        ("und", "", None, "forum.primer.ru"),
        (
            "en",
            "It was the 1234567890123456 of 9876543210987654 and 1029384756473829.",
            None,
            None,
        ),
    ]
    evidence = create_local_dataframe(
        spark, cases, "expected string, text string, declared string, host string"
    )
    background = ordinary.selectExpr("NULL", "text", "lang", "source")
    actual = identify_languages(
        evidence.union(background), TextModel.train(ordinary), keep=("expected",)
    )
    actual = actual.dropna(subset="expected").collect()
    assert len(actual) == len(cases) and all(
        row.language == row.expected for row in actual
    )
    assert {row.text_language for row in actual if row.expected != "en"} == {
        "und",
        None,
    }


def test_signal_fusion_improves_accuracy_on_short_texts_with_noisy_declarations(
    spark, ordinary
):
    model = TextModel.train(ordinary.filter("doc_id % 2 = 0"))
    rng = random.Random(1)
    held_out = sorted(
        ordinary.filter("doc_id % 2 = 1").select("doc_id", "text", "lang").collect()
    )
    declared = [
        lang if rng.random() < 0.6 else rng.choice(model.languages)
        for *_, lang in held_out
    ]
    rows = [
        (i, text[: i % 7], declared_lang, f"www.site{i % 5}.{lang}")
        for (i, text, lang), declared_lang in zip(held_out, declared)
    ]
    actual = sorted(
        identify_languages(
            create_local_dataframe(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    )
    accuracy = {
        name: np.mean([a[name] == b.lang for a, b in zip(actual, held_out)])
        for name in actual[0].asDict()
    }
    assert (
        accuracy["language"]
        > 0.95
        > max(accuracy["text_language"], accuracy["declared"])
    )


def test_ties_are_broken_alphabetically(spark):
    model = TextModel.train(
        make_corpus(
            spark,
            [(None, "the same text " * 50, language) for language in ("nb", "da")],
        )
    )
    (row,) = identify_languages(
        create_local_dataframe(spark, [(1, "the same text " * 9)], EVIDENCE_SCHEMA),
        model,
    ).collect()
    assert (row.language, row.text_language, row.probability) == (
        "da",
        "da",
        pytest.approx(0.5),
    )


def test_held_out_documents_and_pages_are_identified(spark, small, ordinary):
    actual = (
        corpus_languages(spark, small)
        .filter("held_out")
        .join(ordinary.select("doc_id", "lang"), "doc_id", "left")
    )
    accuracies = (
        actual.groupBy(isnull("doc_id"))
        .agg(expr("avg(int(language = coalesce(lang, declared)))"))
        .collect()
    )
    assert len(accuracies) == 2 and all(accuracy > 0.99 for _, accuracy in accuracies)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, ordinary, many_partitions
):
    sample = dict(
        ordinary.filter("n_chars > 500")
        .groupBy("lang")
        .agg(min_by("text", "doc_id"))
        .collect()
    )
    background = [
        *[(None, sample["en"], "en", "big.example.com")] * 600,
        *[(None, sample["es"], "es", "es.example.com")] * 40,
        *[(None, sample["fr"], "fr", f"blog{i}.exemple.com") for i in range(40)],
        *[(None, sample["de"], "de", f"www.beispiel{i}.de") for i in range(40)],
        *[(None, sample["en"], "it", None)] * 40,
    ]
    cases = [
        ("en", None, None, None),
        ("es", "", None, "es.example.com"),
        ("fr", "", None, "new.exemple.com"),
        ("de", "", None, "neu.de"),
        ("fr", "", "fr", "unknown.org"),
        ("en", "", "it", None),
        ("de", sample["de"], "en", "big.example.com"),
    ]
    evidence = create_local_dataframe(
        spark,
        background + cases,
        "expected string, text string, declared string, host string",
    )
    predictions = identify_languages(
        evidence, TextModel.train(ordinary), keep=("expected",)
    )
    actual = predictions.dropna(subset="expected").collect()
    assert len(actual) == len(cases) and all(
        row.language == row.expected and row.probability > 0.5 for row in actual
    )


def test_extracts_signals_from_malformed_html_and_urls(spark):
    pages = [
        (
            1,
            "HTTPS://me@WWW.Example.co.uk.:8080/a?b",
            "<HTML dir=ltr LANG='de-AT'><script>'</p>'</script>Grüß<br>dich",
        ),
        (2, "example.org", "<html><!-- note --><nav>menu</nav><p>a&nbsp;b<style>p{}"),
        (3, None, None),
        (4, "/relative", "<" * 100_000 + "<b>" * 100_000),
    ]
    actual = (
        extract_page_signals(create_local_dataframe(spark, pages, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.text and row.text.strip("< "), row.declared, row.host) for row in actual
    ] == [
        ("Grüß dich", "de", "www.example.co.uk"),
        ("a b", None, "example.org"),
        (None, None, None),
        ("", None, None),
    ]


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_assigns_language_to_every_edge_case_row(spark, request, name):
    documents = request.getfixturevalue(name)
    pages = create_local_dataframe(
        spark, [(None, None, None), (1, "", ""), (1, "", "")], PAGE_SCHEMA
    ).withColumn("text", lit(1))
    actual = corpus_languages(spark, {"documents": documents, "pages": pages}).collect()
    assert len(actual) == documents.count() + 3 and all(
        0 < row.probability <= 1 for row in actual
    )
    # The English training data here is dominated by one repeated letter, so prose is out of distribution for that model.
    assert {row.language for row in actual} == (
        {"en", "fr", "und"} if name == "odd" else {"und"}
    )


def test_empty_input_returns_empty_result(spark, empty):
    assert corpus_languages(
        spark,
        {"documents": empty, "pages": create_local_dataframe(spark, [], PAGE_SCHEMA)},
    ).isEmpty()
