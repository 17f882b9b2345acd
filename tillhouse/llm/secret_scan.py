"""Credential detection in text using known patterns and randomness tests on long tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from tillhouse.llm.scratch import stored
from tillhouse.llm.tasks import ddl_to_arrow_type, batch_udf, configure_llm_session

# Known secret formats as (regex, minimum length). The full match is reported if its last group meets that length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = [*SECRET_PATTERNS, RANDOM]

# Evidence against randomness is quantized to integer decibels, -10 log10(p), to keep its histogram small.
_MAX_EVIDENCE = 200
_NON_RANDOM_EVIDENCE = 20

_SCAN_SCHEMA = """struct<
    shaped: array<struct<start: long, kind: int, end: long>>,
    tested: array<struct<start: long, end: long, stratum: string, evidence: int>>>"""


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, the spans (``kind``, ``start``, ``end``) found in each text.

    Spans are end-exclusive code point offsets, sorted by start and then by kind in ``KINDS`` order.
    Matches of ``SECRET_PATTERNS`` are always reported in full, so an assignment's span runs from its
    keyword to the end of its value. Every other token of at least ``min_length`` key characters is
    tested for randomness against its encoding. The Benjamini-Hochberg procedure then rejects non-random
    tokens across the corpus, stratified by encoding and length bucket, so that at most
    ``false_discovery_rate`` of the rejected tokens are expected to be real keys. Short tokens are mostly
    words and need little evidence to reject; long tokens need much more. The remaining tokens are
    reported as ``random``.

    There is one result per input row, including rows with null or duplicate ids. Null or empty texts
    have no secrets, and texts are never truncated. Other columns are ignored.
    """
    configure_llm_session(docs.sparkSession)
    scan_type = ddl_to_arrow_type(_SCAN_SCHEMA)
    scan_udf = batch_udf(
        lambda: lambda texts: pa.array(list(_scan_batch(texts, min_length)), scan_type),
        _SCAN_SCHEMA,
    )
    scanned_docs = stored(
        docs.select("doc_id", scan_udf(F.col("text")).alias("scan")).select(
            "doc_id", "scan.*"
        )
    )
    rejection_thresholds = _compute_rejection_thresholds(
        scanned_docs.select(F.inline("tested")), false_discovery_rate
    )

    def is_random(token: Column) -> Column:
        return F.coalesce(
            token["evidence"]
            < F.try_element_at(rejection_thresholds, token["stratum"]),
            F.lit(True),
        )

    def to_span(token: Column) -> Column:
        kind = F.lit(KINDS.index(RANDOM))
        return F.struct(
            token["start"].alias("start"), kind.alias("kind"), token["end"].alias("end")
        )

    def with_kind_name(span: Column) -> Column:
        kind = F.get(F.lit(KINDS), span["kind"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.sort_array(
        F.concat("shaped", F.transform(F.filter("tested", is_random), to_span))
    )
    return scanned_docs.select(
        "doc_id", F.transform(spans, with_kind_name).alias("secrets")
    )


def _compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each stratum to the minimum evidence needed to reject a token. At most a few hundred strata are collected."""
    stratum_window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(stratum_window)
    thresholds = (
        tokens.groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "dismissed",
            F.pow(10.0, -F.col("evidence") / 10)
            <= false_discovery_rate * rank_fraction,
        )
        .filter("dismissed")
        .groupBy("stratum")
        .agg(F.min("evidence"))
    )
    return F.create_map(
        *(F.lit(value) for row in thresholds.collect() for value in row)
    ).cast("map<string, int>")


def _scan_batch(texts: pa.Array, min_length: int) -> Iterator[tuple[list, list]]:
    token_pattern = rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    patterns = [*(pattern for pattern, _ in SECRET_PATTERNS.values()), token_pattern]
    # Prefilter with Arrow's regex engine, which checks whether a pattern occurs much faster than Python's.
    match_flags = zip(
        *(pc.match_substring_regex(texts, pattern).to_pylist() for pattern in patterns)
    )
    for text, (*has_pattern, has_token) in zip(texts.to_pylist(), match_flags):
        matches = [
            (kind, match)
            for kind, (pattern, min_value_length) in enumerate(SECRET_PATTERNS.values())
            if has_pattern[kind]
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_value_length
        ]
        pattern_spans = [(match.start(), kind, match.end()) for kind, match in matches]
        value_spans = [match.span(match.lastindex) for _, match in matches]
        yield pattern_spans, (
            list(
                _score_tokens(_mask_spans(text, value_spans), token_pattern, min_length)
            )
            if has_token
            else []
        )


def _mask_spans(text: str, spans: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if end > cursor:
            parts += text[cursor:start], " " * (end - max(start, cursor))
            cursor = end
    return "".join(parts) + text[cursor:]


def _score_tokens(
    text: str, pattern: str, min_length: int
) -> Iterator[tuple[int, int, str, int]]:
    alnum_pattern = re.compile(rf"[A-Za-z0-9]{{{min_length},}}")
    for match in re.finditer(pattern, text):
        token_score = _score_token(match)
        # If the full token looks non-random, use its alphanumeric parts to catch a key after a prefix or in a path.
        part_scores = (
            []
            if match[0].isalnum()
            else list(map(_score_token, alnum_pattern.finditer(text, *match.span())))
        )
        if token_score and all(
            token_score[-1] <= max(part_score[-1], _NON_RANDOM_EVIDENCE)
            for part_score in part_scores
        ):
            yield token_score
        else:
            yield from part_scores


def _score_token(match: re.Match) -> tuple[int, int, str, int] | None:
    token = match[0].rstrip("=")
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    p_value = randomness_p_value(token, ALPHABETS[encoding])
    evidence = min(_MAX_EVIDENCE, int(-10 * math.log10(max(p_value, 1e-300))))
    return *match.span(), f"{encoding}/{int(2 * math.log2(len(token)))}", evidence
