"""Detection and redaction of credentials in text.

Regular expressions match well-known formats. Any other long token is scored by two character-level Markov
models, one of random strings and one of ordinary identifiers, and is flagged if the log-likelihood ratio
reaches a threshold. Ordinary path segments are excluded from scoring, so they neither hide a secret in the path
nor get redacted with it. Training and scanning use DataFrame expressions, and scanning needs no shuffle.
"""

import json
import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from almoner.llm.corpus import wrap_documents, unwrap_documents
from almoner.llm.expressions import let, prefix_scan, total
from almoner.runtime.staging import StagingArea

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, "random")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ASCII_SIZE = 128
PSEUDO_COUNT = 0.5
MIN_DISTINCT_CHARACTERS = 8
MASK = "[REDACTED]"
NUM_FOLDS = 5
MAX_THRESHOLD = 255

# Weight of the uniform distribution mixed into each model, so a single unseen transition cannot flag an identifier.
TRANSITION_SMOOTHING = 0.02

# A path segment is ordinary if its log-likelihood ratio is below this. Base64 also contains slashes,
# but its segments rarely score this low.
ORDINARY_THRESHOLD_BITS = -3.0


@dataclass(frozen=True)
class SecretScanConfig:
    """Scanner settings. Tokens of at least ``min_chars`` characters are scored against a calibrated threshold.

    The threshold is the highest that achieves ``recall`` on held-out random samples, raised if needed to keep
    the false positive rate on ordinary samples within ``max_false_rate``. A job without its own labelled samples
    generates them from the words of at most ``max_training_documents`` documents.
    """

    min_chars: int = 20
    recall: float = 0.99
    max_false_rate: float = 0.001
    max_training_documents: int = 400

    @property
    def token_pattern(self) -> str:
        return f"[{ALPHABET}]{{{max(self.min_chars, 2)},}}"


@dataclass(frozen=True)
class CharacterModels:
    """The log2 likelihood ratio, random versus ordinary, of each ASCII character bigram, stored in ``step_bits``.

    A token is classified as a secret if the sum over its bigrams is at least ``min_bits``.
    """

    step_bits: tuple[float, ...]
    min_bits: float = 0.0

    @classmethod
    def train(
        cls, samples: DataFrame, config: SecretScanConfig = SecretScanConfig()
    ) -> "CharacterModels":
        """Fit on 80% of the samples (columns ``token`` and ``is_random``) and calibrate on the held-out 20%."""
        is_held_out = pmod(F.hash("token"), lit(NUM_FOLDS)) == 0
        with StagingArea() as staging:
            staged_samples = staging.stage(samples.select("token", "is_random"))
            return cls.fit(staged_samples.filter(~is_held_out)).calibrated(
                staged_samples.filter(is_held_out), config
            )

    @classmethod
    def fit(cls, samples: DataFrame) -> "CharacterModels":
        """Estimate transition probabilities from bigram counts per label. Null tokens and labels are ignored.

        Counting runs in Spark; only two tables of at most ``len(ALPHABET) ** 2`` counts are collected to the driver.
        """
        runs = explode(regexp_extract_all("token", lit(f"[{ALPHABET}]{{2,}}"), 0))
        bigrams = samples.select("is_random", runs.alias("run")).select(
            "is_random", explode(_bigram_indices(col("run")))
        )
        counts = {
            (label, bigram): count
            for label, bigram, count in bigrams.groupBy("is_random", "col")
            .count()
            .collect()
        }
        log_ratios = [0.0] * ASCII_SIZE**2
        for first in ALPHABET:
            row = [ord(first) * ASCII_SIZE + ord(second) for second in ALPHABET]
            for is_random, sign in ((True, 1), (False, -1)):
                smoothed_counts = [
                    counts.get((is_random, bigram), 0) + PSEUDO_COUNT for bigram in row
                ]
                row_total = sum(smoothed_counts)
                for bigram, count in zip(row, smoothed_counts):
                    log_ratios[bigram] += sign * math.log2(
                        (1 - TRANSITION_SMOOTHING) * count / row_total
                        + TRANSITION_SMOOTHING / len(row)
                    )
        return cls(tuple(round(bits, 4) for bits in log_ratios))

    def calibrated(
        self, samples: DataFrame, config: SecretScanConfig = SecretScanConfig()
    ) -> "CharacterModels":
        """Return a copy with ``min_bits`` calibrated to a non-negative integer on held-out ``samples``, per ``config``.

        Samples that do not match the token pattern are ignored. Only a histogram of bounded size is collected.
        """
        runs = regexp_extract_all(
            _blank_ordinary_segments(col("token"), self, config),
            lit(config.token_pattern),
            0,
        )
        max_score = floor(array_max(transform(runs, self.evidence)))
        clamped_score = least(greatest(max_score, lit(-1)), lit(MAX_THRESHOLD))
        histogram = (
            samples.filter(col("token").rlike(config.token_pattern))
            .groupBy("is_random", clamped_score)
            .count()
            .collect()
        )

        def detection_rate(label: bool, threshold: int) -> float:
            label_counts = [
                (bits, count)
                for is_random, bits, count in histogram
                if is_random == label
            ]
            return sum(
                count for bits, count in label_counts if bits >= threshold
            ) / max(sum(count for _, count in label_counts), 1)

        thresholds = range(MAX_THRESHOLD + 2)
        recall_threshold = max(
            (
                bits
                for bits in thresholds
                if detection_rate(True, bits) >= config.recall
            ),
            default=0,
        )
        false_positive_threshold = min(
            bits
            for bits in thresholds
            if detection_rate(False, bits) <= config.max_false_rate
        )
        return replace(self, min_bits=max(recall_threshold, false_positive_threshold))

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits for a token of ``ALPHABET`` characters. Positive suggests random."""
        lookup_table = from_json(lit(json.dumps(self.step_bits)), "array<double>")
        return let(
            lookup_table,
            lambda log_ratios: total(
                transform(_bigram_indices(token), lambda bigram: log_ratios[bigram])
            ),
        )

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio, or null if the token has no letters or too few distinct characters."""
        has_enough_distinct_chars = (
            size(array_distinct(split(token, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return when(
            token.rlike("[A-Za-z]") & has_enough_distinct_chars,
            self.log_likelihood_ratio(token),
        )


def secret_spans(
    text: Column, models: CharacterModels, config: SecretScanConfig = SecretScanConfig()
) -> Column:
    """Return the secrets in a text as spans of ``kind``, ``start`` and ``end`` (exclusive), in code points.

    A span covers the full match, so an assignment's span includes the key name. Spans are sorted by start and
    then in ``SECRET_KINDS`` order. Spans of different kinds may overlap, but a ``random`` token already covered
    by a known pattern is omitted. Tokens with no letters or too few distinct characters are never classified
    as random, and a null text has no spans.
    """

    def find_random_spans(blanked_text: Column) -> Column:
        return _find_spans(
            blanked_text,
            "random",
            config.token_pattern,
            lambda token: models.evidence(token) >= models.min_bits,
        )

    def find_pattern_spans(
        kind: str, pattern: str, group: int, min_chars: int
    ) -> Column:
        return _find_spans(
            text,
            kind,
            pattern,
            lambda match: length(regexp_extract(match, pattern, group)) >= min_chars,
        )

    def drop_covered_spans(spans: Column, running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != "random")
                | (i == 0)
                | (span["end"] > get(running_max_end, i - 1))
            )

        fields = ("kind", "start", "end")
        return transform(
            F.filter(spans, should_keep),
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )

    span_arrays = [
        find_pattern_spans(kind, *spec) for kind, spec in KNOWN_SECRET_PATTERNS.items()
    ]
    span_arrays.append(
        let(_blank_ordinary_segments(text, models, config), find_random_spans)
    )
    return _with_running_max_end(sort_array(concat(*span_arrays)), drop_covered_spans)


def find_secrets(
    documents: DataFrame,
    models: CharacterModels,
    config: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found by ``secret_spans`` for each row."""
    return documents.select(
        "doc_id", secret_spans(col("text"), models, config).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    models: CharacterModels,
    config: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with one ``MASK``. Keeps all rows; null text stays null."""

    def redact(text: Column) -> Column:
        return _with_running_max_end(
            secret_spans(text, models, config),
            lambda spans, running_max_end: when(size(spans) == 0, text).otherwise(
                _mask_spans(text, spans, running_max_end)
            ),
        )

    return unwrap_documents(wrap_documents(documents), redact)


def _bigram_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition table."""
    return let(
        transform(split(token, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            F.slice(codes, 2, size(codes)), lambda code, i: codes[i] * ASCII_SIZE + code
        ),
    )


def _blank_ordinary_segments(
    text: Column, models: CharacterModels, config: SecretScanConfig
) -> Column:
    """Replace ordinary token segments and adjacent slashes with spaces. A text without tokens becomes empty."""

    def blank_if_ordinary(segment: Column) -> Column:
        is_ordinary = models.log_likelihood_ratio(segment) < ORDINARY_THRESHOLD_BITS
        return when(is_ordinary, repeat(lit(" "), length(segment))).otherwise(segment)

    def append_blanked_token(gap: Column, token: Column) -> Column:
        blanked_token = array_join(transform(split(token, "/"), blank_if_ordinary), "/")
        return concat_ws("", gap, regexp_replace(blanked_token, "/(?= )|(?<= )/", " "))

    def rebuild_text(tokens: Column) -> Column:
        parts = zip_with(
            split(text, config.token_pattern), tokens, append_blanked_token
        )
        return when(size(tokens) > 0, array_join(parts, "")).otherwise("")

    return let(regexp_extract_all(text, lit(config.token_pattern), 0), rebuild_text)


def _find_spans(
    text: Column, kind: str, pattern: str, is_secret: Callable[[Column], Column]
) -> Column:
    """Find the spans of one kind. Spark returns no match offsets, so use a prefix sum of gap and match lengths."""

    def classify_match(match: Column) -> Column:
        return struct(
            length(match).alias("length"), is_secret(match).alias("is_secret")
        )

    def to_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["length"],
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            match["is_secret"],
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )
        spans = array_compact(zip_with(matches, end_offsets, to_span))
        return when(array_contains(matches["is_secret"], True), spans).otherwise(
            array()
        )

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), classify_match),
        build_spans,
    )


def _with_running_max_end(
    sorted_spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the spans and the running maximum of their end offsets."""
    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda running_max_end: func(spans, running_max_end),
        ),
    )


def _mask_spans(text: Column, spans: Column, running_max_end: Column) -> Column:
    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_end, i - 1), lit(0))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), lit(MASK)),
            )

        suffix = slice_text(element_at(running_max_end, -1), size(characters))
        return concat(array_join(transform(spans, render_gap_and_mask), ""), suffix)

    return let(split(text, ""), rebuild_text)
