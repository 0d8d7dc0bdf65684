"""All credentials in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reachmart.llm import queries, secret_scan
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "EXAMPLE2" * 2
RANDOM_KEY = "q7ZfK2wLx9VbR4tYm0HcJ8uNs3Gd"
BASE62 = secret_scan.ENCODINGS["base62"]


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_spans_match_reference_with_no_false_positives(
    spark, small_folder, sample
):
    expected = []
    for doc_id, text in sample:
        spans = find_pattern_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert rows(queries.secret_spans(spark, small_folder)) == expected
    assert any(row[5] for row in expected)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(
        spark,
        [
            (1, "😀 API_Key : 'abc123'"),
            (2, f"token={'ab' * 12} {ACCESS_KEY}"),
            (3, "token=short"),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = ["assign:2:19", "assign:0:30,hex:6:30,access:31:51", ""]
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(serialized_spans, 1)
    ]
    assert (
        rows(
            queries.secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
        )
        == expected
    )
    assert rows(secret_scan.redact_secrets(docs), "doc_id", "text")[0] == (
        1,
        "😀 API_Key : '[REDACTED]'",
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ("😀 API_Key : 'abc123'", [("assign", 13, 19)]),
        ("password=short to\N{KELVIN SIGN}en=abcdefg", []),
        ("secret=token : abcdefgh", []),
        (f"token={'ab' * 12}", [("assign", 6, 30), ("hex", 6, 30)]),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"use {RANDOM_KEY}== here", [("random", 4, 34)]),
        (f"token: {RANDOM_KEY}", [("assign", 7, 35)]),
        (
            "getElementById2HandlerFactory src/main/java/org/example/v2/Parser abcdefghijklmnopqrstuvwxyz012345",
            [],
        ),
    ],
)
def test_find_spans_on_known_examples(text, spans):
    assert secret_scan.find_spans(text, {}) == spans


@pytest.mark.parametrize(
    "before, taken_in, secret, after",
    [
        ("https://example.com/web-", "hooks/", RANDOM_KEY, ""),
        ("😀 api/v1/", "sk_live_", RANDOM_KEY, " here"),
        ("my-app/" + "settings/" * 20, "", RANDOM_KEY, "-settings" * 20),
        ("settings/" * 20, "", RANDOM_KEY, ""),
        ("https://example.", "com/hooks/", "q7ZfK2wLx9-VbR4tYm0Hc_J8uNs3Gd", "/send"),
        ("https://example.com/web-", "hooks/", f"{RANDOM_KEY}-p5Xa", "/send"),
        ("", "signing_key-", "q7ZfK2wLx9/VbR4tYm0Hc+J8uNs3Gd==", ""),
    ],
)
def test_key_in_path_is_covered_by_single_span(before, taken_in, secret, after):
    text = before + taken_in + secret + after
    assert secret_scan.find_spans(text, {}) == [
        ("random", len(before), len(text) - len(after))
    ]


def test_redacts_keys_in_paths_and_preserves_clean_paths(spark):
    clean_paths = "https://example.com/release-notes/2024/getElementById2HandlerFactory src/main/java/org/my_app/v2/Parser"
    docs = documents(
        spark,
        [
            (1, f"api/v1/sk_live_{RANDOM_KEY}/sk_test_{RANDOM_KEY[::-1]}"),
            (2, clean_paths),
        ],
    )
    assert rows(secret_scan.redact_secrets(docs), "doc_id", "text") == [
        (1, "api/v1/[REDACTED]"),
        (2, clean_paths),
    ]


def test_each_randomness_test_detects_its_target_pattern():
    sequential = BASE62 * 2
    alternating = "".join(a + b for a, b in zip(BASE62[:31], BASE62[31:], strict=True))
    assert secret_scan.uniformity("e1" * 20, BASE62) < 1e-6
    assert secret_scan.uniformity(sequential, BASE62) == 1
    assert secret_scan.serial_correlation(sequential, BASE62) < 1e-6
    assert secret_scan.runs(alternating, BASE62) < 1e-6


@pytest.mark.parametrize("encoding", secret_scan.ENCODINGS)
@pytest.mark.parametrize("length", [24, 140])
def test_random_tokens_have_approximately_uniform_p_values(encoding, length):
    rng = random.Random(2)
    alphabet = secret_scan.ENCODINGS[encoding]
    p_values = [
        secret_scan.randomness_p_value(
            "".join(rng.choices(alphabet, k=length)), alphabet
        )
        for _ in range(600)
    ]
    assert secret_scan.infer_encoding(alphabet) == encoding
    for alpha in (0.01, 0.2, 0.5):
        assert sum(p_value < alpha for p_value in p_values) / len(
            p_values
        ) == pytest.approx(alpha, abs=0.02 + alpha / 5)


def test_key_like_tokens_raise_threshold_only_for_their_length_band(spark):
    rng, size = random.Random(3), 5000
    keys = [
        "".join(rng.choices(BASE62, k=length))
        for length in (24, 48)
        for _ in range(size)
    ]
    weights = [8 if character in "etaoinshr" else 1 for character in BASE62]
    non_secrets = ["".join(rng.choices(BASE62, weights, k=24)) for _ in range(5 * size)]
    docs = documents(spark, list(enumerate(keys + non_secrets)))
    thresholds = secret_scan.fit_thresholds(docs)
    assert thresholds["base62", 20] > secret_scan.LENGTH_BANDS[20]
    assert thresholds["base62", 40] == secret_scan.LENGTH_BANDS[40]
    flagged_ids = [
        doc_id
        for doc_id, spans in rows(secret_scan.scan_secrets(docs), "doc_id", "secrets")
        if spans
    ]
    short_hits, long_hits, false_positives = (
        sum(min(doc_id // size, 2) == group for doc_id in flagged_ids)
        for group in range(3)
    )
    assert (
        short_hits / size == pytest.approx(1 - thresholds["base62", 20], abs=0.05)
        and long_hits >= 0.99 * size
    )
    assert false_positives / (false_positives + short_hits) <= 0.05 + 2 / size**0.5


@pytest.mark.parametrize("others", [0, 1000])
def test_duplicate_keys_do_not_affect_thresholds_or_spans(spark, others):
    rng = random.Random(4)
    keys = ["".join(rng.choices(BASE62, k=32)) for _ in range(others + 100)]
    duplicated_key = next(
        key
        for key in keys[others:]
        if 0.3 < secret_scan.randomness_p_value(key, BASE62) < 0.5
    )
    texts = [duplicated_key, *keys[:others]]
    duplicates = [f"{n:04} {duplicated_key}{'=' * (n % 3)}" for n in range(3000)]
    unique_df, duplicated_df = (
        documents(spark, list(enumerate(corpus))).repartition(8)
        for corpus in (texts, texts + duplicates)
    )

    def collect_spans(docs) -> list[list[tuple]]:
        records = sorted(
            secret_scan.scan_secrets(docs).select("doc_id", "secrets").collect()
        )
        return [list(map(tuple, row.secrets)) for row in records]

    expected = collect_spans(unique_df)
    assert expected[0] == [("random", 0, 32)]
    assert collect_spans(duplicated_df) == expected + [
        [("random", 5, len(text))] for text in duplicates
    ]
    assert secret_scan.fit_thresholds(duplicated_df) == secret_scan.fit_thresholds(
        unique_df
    )


def test_words_adjacent_to_keys_in_urls_do_not_raise_thresholds(spark):
    rng = random.Random(5)
    urls = [
        "https://example.com/web-hooks/" + "".join(rng.choices(BASE62, k=32))
        for _ in range(1000)
    ]
    thresholds = secret_scan.fit_thresholds(documents(spark, list(enumerate(urls))))
    assert thresholds == {("base62", 28): secret_scan.LENGTH_BANDS[28]}


def test_redaction_removes_all_secrets_and_preserves_edge_case_rows(spark):
    rows_with_secrets = [
        (1, f"é password={ACCESS_KEY} and {RANDOM_KEY}."),
        (2, "word " * 100_000 + ACCESS_KEY),
    ]
    docs = with_clashing_columns(documents(spark, rows_with_secrets + EDGE_CASE_ROWS))
    redacted = secret_scan.redact_secrets(docs)
    expected = [
        (1, "é password=[REDACTED] and [REDACTED]."),
        (2, "word " * 100_000 + "[REDACTED]"),
        *EDGE_CASE_ROWS,
    ]
    assert rows(redacted.select("doc_id", "text")) == rows(documents(spark, expected))
    assert redacted.columns == docs.columns
    scanned = secret_scan.scan_secrets(redacted)
    assert scanned.filter("size(secrets) = 0").count() == len(expected)
    assert_extra_columns_preserved(scanned, "secrets")


def test_empty_input(spark):
    assert secret_scan.scan_secrets(documents(spark, [])).isEmpty()
