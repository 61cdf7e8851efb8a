"""Tests for secret span detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string
from itertools import groupby, pairwise
from pathlib import Path

import pyspark
import pytest
from pyspark.sql.functions import lit

from almoner.llm.jobs import secret_findings
from almoner.llm.secret_samples import generate_labelled_samples
from almoner.llm.secret_scan import (
    MASK,
    ORDINARY_THRESHOLD_BITS,
    CharacterModels,
    SecretScanConfig,
    find_secrets,
    redact_secrets,
)
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import make_corpus, sort_rows, generate_text

SAMPLE_SCHEMA = "token string, is_random boolean"
HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_TOKEN = "q7Zk2VxP9mJw4RbY8cLf1GdX"
TEXTS_WITH_SECRETS = [
    f"\U0001f600é token = '{HEX_TOKEN}' and PassWd:abc+/_.=-8, but secret=short",
    f"{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:15]} {HEX_TOKEN[:31]} x{HEX_TOKEN}0g",
    f'api_key":"{AWS_ACCESS_KEY}"apikey={RANDOM_TOKEN}',
    "token=secret: swallowed_by_the_failed_match Key ſecret=not_folded_in",
    f"a {HEX_TOKEN}\n" * 3000,
]
# Handwritten, so these examples are independent of the training sample generator.
NON_SECRET_TEXT = """
/usr/lib/x86_64-linux-gnu/pkgconfig /etc/systemd/system/multi-user.target.wants /var/log/nginx/access_2024-03-17.log
/opt/homebrew/Cellar/openssl/3.2.1/include /home/kim/.local/share/virtualenvs/photo-gallery /dev/mapper/ubuntu--vg-root
/usr/share/fonts/truetype/dejavu/DejaVuSansMono-BoldOblique.ttf /proc/sys/net/ipv4/tcp_keepalive_intvl
/sys/devices/system/cpu/cpu0/cpufreq/scaling_governor /usr/lib/jvm/java-17-openjdk-amd64/bin/javac
node_modules/webpack-dev-middleware/dist/cjs src/main/kotlin/org/example/billing/InvoicePdfRenderer.kt
C:/Windows/System32/WindowsPowerShell/v1.0 build/intermediates/merged_manifests/debug/AndroidManifest.xml
https://en.example.org/wiki/List_of_Byzantine_emperors https://en.example.org/wiki/Kullback-Leibler_divergence
https://de.example.org/wiki/Bundesverfassungsgericht https://fr.example.org/wiki/Histoire_de_la_Bretagne_ancienne
https://example.com/blog/2019/07/why-sourdough-bread-needs-a-long-rise https://example.com/wp-content/uploads/2021/11/
https://example.com/questions/11227809/why-is-a-sorted-array-quicker https://shop.example.com/mens/hiking-jackets/sale
https://example.org/docs/latest/sql-ref-syntax-qry-select-groupby.html https://example.net/api/v2/customers/orders
https://example.org/sport/football/premier-league/fixtures https://example.org/recipes/vegetarian_shepherds_pie_73637
https://example.com/en-US/docs/Web/JavaScript/Reference/Global_Objects https://example.org/pub/linux/kernel/v6.x/
BinaryClassificationEvaluator AbstractSingletonProxyFactoryBean XMLHttpRequestEventTarget getElementsByTagNameNS
ConcurrentModificationException UIApplicationDidBecomeActiveNotification NSURLSessionWebSocketTask
pthread_mutexattr_setpshared glCompressedTexSubImage2D CMAKE_CXX_STANDARD_REQUIRED ERROR_INSUFFICIENT_BUFFER
TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256 SQLITE_CONSTRAINT_FOREIGNKEY shouldComponentUpdate dangerouslySetInnerHTML
HistGradientBoostingRegressor sparse_categorical_crossentropy mobilenet_v3_large_weights kube-controller-manager
Access-Control-Allow-Credentials application/x-www-form-urlencoded -webkit-overflow-scrolling --no-install-recommends
manylinux_2_17_aarch64 libboost-program-options-dev Quarterly_Budget_Review_FINAL_v3 IMG_20230814_153012_edited
internationalisations electroencephalographically Donaudampfschifffahrtsgesellschaft anticonstitutionnellement
""".split()


@pytest.fixture(scope="module")
def models(ordinary):
    return CharacterModels.train(generate_labelled_samples(ordinary))


def reference_findings(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 16
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32
        ],
    }
    spans = sorted(
        (start, rank, kind, end)
        for rank, kind in enumerate(spans_by_kind)
        for start, end in spans_by_kind[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def reference_random_spans(text: str, models: CharacterModels) -> list[tuple]:
    def score_bits(token: str) -> float:
        return sum(
            models.step_bits[128 * ord(first) + ord(second)]
            for first, second in pairwise(token)
        )

    pattern_spans = [
        tuple(map(int, span.split(":")[1:]))
        for span in reference_findings(0, text)[-1].split(",")
        if span
    ]
    spans = []
    for token in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
        start = token.start()
        for is_ordinary, segments in groupby(
            token[0].split("/"),
            lambda segment: score_bits(segment) < ORDINARY_THRESHOLD_BITS,
        ):
            candidate = "/".join(segments)
            is_eligible = (
                not is_ordinary
                and len(candidate) >= 20
                and len(set(candidate)) >= 8
                and re.search("[A-Za-z]", candidate)
            )
            is_covered = any(
                span_start <= start and start + len(candidate) <= span_end
                for span_start, span_end in pattern_spans
            )
            if (
                is_eligible
                and score_bits(candidate) >= models.min_bits
                and not is_covered
            ):
                spans.append((start, start + len(candidate)))
            start += len(candidate) + 1
    return spans


def generate_random_keys(count: int) -> list[str]:
    rng = random.Random(1)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        f"{alphanumeric}+/",
        f"{alphanumeric}-_",
        alphanumeric[26:],
        alphanumeric.lower()[26:],
    ]
    return [
        "".join(rng.choices(alphabets[i % 5], k=rng.randint(20, 64)))
        for i in range(count)
    ]


def detect_random_spans(
    spark, texts: list[str], models: CharacterModels
) -> list[list[tuple]]:
    findings = sorted(
        find_secrets(make_corpus(spark, enumerate(texts)), models).collect()
    )
    return [
        [(start, end) for kind, start, end in spans if kind == "random"]
        for _, spans in findings
    ]


def test_findings_match_regex_reference_with_no_extra_spans_in_prose(spark, documents):
    expected = [
        reference_findings(*row) for row in documents.select("doc_id", "text").collect()
    ]
    assert sort_rows(
        secret_findings(spark, {"documents": documents}).collect()
    ) == sort_rows(expected)


def test_injected_secret_findings_match_reference(spark):
    documents = make_corpus(spark, enumerate(TEXTS_WITH_SECRETS))
    models = CharacterModels.train(generate_labelled_samples(documents))
    expected = []
    for doc_id, text in enumerate(TEXTS_WITH_SECRETS):
        *base_fields, serialized_spans = reference_findings(doc_id, text)
        spans = [
            *filter(None, serialized_spans.split(",")),
            *(f"random:{a}:{b}" for a, b in reference_random_spans(text, models)),
        ]
        expected.append(
            (
                *base_fields,
                ",".join(sorted(spans, key=lambda span: int(span.split(":")[1]))),
            )
        )
    assert sort_rows(
        secret_findings(spark, {"documents": documents}).collect()
    ) == sort_rows(expected)


def test_detects_unseen_random_tokens_but_not_unseen_identifiers(spark, models):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase,
    ]
    tokens = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(24, 40)))
        for i in range(300)
    ]
    case_styles = [str.lower, str.upper, str.title]
    names = [
        case_styles[i % 3](generate_text(i, 6)).replace(" ", ["", "_", "-", "/"][i % 4])
        for i in range(300)
    ]
    names += ["1234567890" * 3, "x" * 5000, "-" * 80, "ab" * 100 + "z"]
    documents = make_corpus(
        spark, [(i, f"see {token}.") for i, token in enumerate(tokens + names)]
    )
    spans = dict(find_secrets(documents, models).collect())
    true_positives = [
        list(map(tuple, spans[i])) == [("random", 4, 4 + len(token))]
        for i, token in enumerate(tokens)
    ]
    false_positives = [
        any(span.kind == "random" for span in spans[len(tokens) + i])
        for i in range(len(names))
    ]
    assert (
        sum(true_positives) >= 0.95 * len(tokens)
        and sum(false_positives) <= 0.01 * len(names)
        and not any(false_positives[-4:])
    )


def test_detects_full_keys_but_not_real_identifiers_paths_or_urls(spark, models):
    sources = (path.read_text() for path in Path(pyspark.__file__).parent.rglob("*.py"))
    pyspark_names = sorted(
        {
            name
            for code in sources
            for name in re.findall(r"(?:class|def) (\w{20,})", code)
        }
    )
    for names in (NON_SECRET_TEXT, pyspark_names):
        false_positives = [
            name
            for name, spans in zip(names, detect_random_spans(spark, names, models))
            if spans
        ]
        assert len(names) > 50 and len(false_positives) <= 0.01 * len(
            names
        ), false_positives
    keys = generate_random_keys(1000)
    assert (
        sum(
            spans == [(0, len(key))]
            for key, spans in zip(keys, detect_random_spans(spark, keys, models))
        )
        >= 950
    )


def test_random_spans_match_reference(spark, models):
    rng = random.Random(2)
    parts = [
        *NON_SECRET_TEXT,
        *generate_random_keys(60),
        HEX_TOKEN,
        AWS_ACCESS_KEY,
        "token=",
        "é\U0001f600",
        "",
        "a",
        "42",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice("// \n._") for _ in range(12))
        for _ in range(200)
    ]
    expected = [reference_random_spans(text, models) for text in texts]
    assert (
        detect_random_spans(spark, texts, models) == expected
        and sum(map(len, expected)) > 500
    )


def test_redacts_only_the_key_in_a_url(spark, models):
    url_template = (
        "https://hooks.example.com/services/incoming/{}/messages/latest?channel=general"
    )
    (redacted,) = redact_secrets(
        make_corpus(spark, [(1, url_template.format(RANDOM_TOKEN))]), models
    ).collect()
    assert redacted.text == url_template.format(MASK)


@pytest.mark.parametrize(
    ("recall", "max_false_rate", "bits"),
    [(1, 1, 29), (0.5, 1, 39), (1, 0.5, 29), (1, 0, 35)],
)
def test_calibrates_threshold_on_held_out_samples(spark, recall, max_false_rate, bits):
    labelled_lengths = [
        (30, True),
        (40, True),
        (5, True),
        (20, False),
        (35, False),
        (50, None),
    ]
    samples = [
        (string.ascii_letters[:length], is_random)
        for length, is_random in labelled_lengths
    ] + [(None, True)]
    one_bit_per_step = CharacterModels((1.0,) * 128**2)
    config = SecretScanConfig(recall=recall, max_false_rate=max_false_rate)
    assert (
        one_bit_per_step.calibrated(
            create_local_dataframe(spark, samples, SAMPLE_SCHEMA), config
        ).min_bits
        == bits
    )


def test_custom_labelled_samples_suppress_part_number_false_positives(
    spark, models, tmp_path
):
    rng = random.Random(3)
    part_numbers = [
        "".join(rng.choice("QXZJK") + rng.choice("0123456789") for _ in range(12))
        for _ in range(501)
    ]
    samples = [(token, False) for token in part_numbers[1:]] + [
        (token, True) for token in generate_random_keys(500)
    ]
    create_local_dataframe(spark, samples, SAMPLE_SCHEMA).write.parquet(
        f"{tmp_path}/samples"
    )
    text = f"{part_numbers[0]} {RANDOM_TOKEN}"
    assert detect_random_spans(spark, [text], models) == [[(0, 24), (25, 49)]]
    findings = secret_findings(
        spark,
        {"documents": make_corpus(spark, [(1, text)])},
        samples=f"{tmp_path}/samples",
    )
    assert findings.first().spans == "random:25:49"


def test_likelihood_ratio_matches_manual_calculation(spark):
    samples = [("abab", True), ("aac", False), (None, True), ("ab", None)]
    models = CharacterModels.fit(create_local_dataframe(spark, samples, SAMPLE_SCHEMA))
    log_ratio = spark.range(1).select(models.log_likelihood_ratio(lit("ab"))).first()[0]
    assert 2**log_ratio == pytest.approx(
        (0.98 * 2.5 / 35 + 0.02 / 66) / (0.98 * 0.5 / 35 + 0.02 / 66), rel=1e-3
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, models):
    texts = [
        f"\U0001f600 token={HEX_TOKEN}.x, {RANDOM_TOKEN} é",
        HEX_TOKEN + AWS_ACCESS_KEY,
        TEXTS_WITH_SECRETS[-1],
        "clean",
    ]
    redacted = (
        redact_secrets(make_corpus(spark, enumerate(texts)), models)
        .orderBy("doc_id")
        .collect()
    )
    expected = [f"\U0001f600 {MASK}, {MASK} é", MASK, f"a {MASK}\n" * 3000, "clean"]
    assert [row.text for row in redacted] == expected
    assert all(row.n_chars == len(row.text) for row in redacted)


def test_redaction_leaves_edge_case_documents_unchanged(odd, models):
    assert sort_rows(
        redact_secrets(odd, models).drop("n_chars").collect()
    ) == sort_rows(odd.drop("n_chars").collect())
