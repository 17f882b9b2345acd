"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import re

import pytest

from tests.llm.corpus import make_df, generate_text, write_tables
from tests.support import collect_records, collect_sorted_rows, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
    uniformity_test,
)
from tillhouse.llm.secret_scan import scan_secrets


def reference_secret_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(), 0, "assign")
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), 1, "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


def test_known_patterns_match_regex_reference(spark, tmp_path, rng):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "😀",
        "é",
        "\n",
        "AKIA",
        "EXAMPLE0",
        "0a1b2c3d4e5f",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(80)]
    texts += [
        None,
        "",
        "token=12345",
        "secret=AKIA" + "0" * 24,
        generate_text(rng, 150_000) + " token = " + "ab" * 12,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    result_df = queries.secret_spans(spark, write_tables(tmp_path, documents=rows))

    def summarize_spans(doc_id, spans):
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = [
        summarize_spans(doc_id, reference_secret_spans(text or ""))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == sort_rows(expected)
    for record in collect_records(result_df):
        pattern_spans = ",".join(
            span for span in record["spans"].split(",") if not span.startswith("random")
        )
        assert (
            hashlib.sha256(pattern_spans.encode()).hexdigest() == record["base_sha256"]
        )


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark):
    texts = ['😀 Token = "' + "ab" * 12 + '"', "password = 12345"]
    findings = dict(scan_secrets(make_df(spark, enumerate(texts))).collect())
    assert findings == {0: [("assign", 2, 35), ("hex", 11, 35)], 1: []}


def test_detects_random_keys_and_ignores_long_words(spark, rng):
    encodings = [name for name in ALPHABETS if name != "hex"]
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=length))
        for name in encodings
        for length in (24, 32, 40, 64, 200)
    ]
    non_secrets = """Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean internationalization
        /usr/share/applications/editor read_the_configuration_file_again abcdefghijklmnopqrstuvwxyz0123456789
        -------------------------------- XXXXXXXXXXXXXXXXXXXXXXXX INTERNATIONALIZATIONS"""
    texts = [f"é {key} {generate_text(rng, 20)}" for key in keys] + [
        non_secrets,
        f"https://files.example/download/{keys[2]}",
    ]

    findings = dict(scan_secrets(make_df(spark, enumerate(texts))).collect())

    true_positives = sum(
        findings[index] == [("random", 2, 2 + len(key))]
        for index, key in enumerate(keys)
    )
    assert true_positives >= 0.9 * len(keys)
    assert findings[len(keys)] == []
    assert findings[len(keys) + 1] == [("random", 31, 71)]


def test_borderline_token_classification_depends_on_tokens_of_same_length(spark, rng):
    alphabet = ALPHABETS["base62"]

    def make_borderline_token(length):
        tokens = iter(lambda: "".join(rng.choices(alphabet, k=length)), None)
        return next(
            token
            for token in tokens
            if 0.002 < randomness_p_value(token, alphabet) < 0.005
        )

    words = " ".join(["incomprehensibilities"] * 50)
    keys = " ".join("".join(rng.choices(alphabet, k=64)) for _ in range(50))
    findings = dict(
        scan_secrets(
            make_df(
                spark,
                enumerate(
                    [make_borderline_token(21), make_borderline_token(64), words, keys]
                ),
            )
        ).collect()
    )
    assert (len(findings[0]), len(findings[1])) == (0, 1)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_token_rejection_rate_approximates_significance_level(encoding, rng):
    alphabet = ALPHABETS[encoding]
    assert infer_encoding(alphabet) == encoding
    p_values = [
        randomness_p_value("".join(rng.choices(alphabet, k=32)), alphabet)
        for _ in range(1000)
    ]
    assert 0.06 < sum(p < 0.1 for p in p_values) / len(p_values) < 0.15


def test_each_randomness_test_detects_its_target_pattern():
    assert uniformity_test("0011" * 10, ALPHABETS["hex"]) < 1e-9
    assert runs_test("a" * 20 + "0" * 20) < 1e-6
    assert runs_test("a0" * 20) < 1e-6
    assert serial_correlation_test(list(range(40))) < 1e-6
    assert [
        round(chi_squared_tail(*args), 3)
        for args in ((3.841, 1), (15.507, 8), (24.996, 15))
    ] == [0.05] * 3
