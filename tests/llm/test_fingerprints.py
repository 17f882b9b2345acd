import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_df, generate_text
from tests.support import collect_sorted_rows
from tillhouse.llm.fingerprints import (
    Fingerprinter,
    compare,
    fingerprint,
    containment_score,
    select_features,
    window_entropies,
)


def compute_entropies(data):
    return np.concatenate([np.empty(0, int), *window_entropies(data)])


@pytest.fixture
def ranks(rng):
    return Fingerprinter(
        tuple(
            np.bincount(
                compute_entropies(generate_text(rng, 20_000).encode()), minlength=1001
            )
        )
    ).ranks()


def test_rolling_entropies_match_per_window_reference(rng):
    data = generate_text(rng, 1300, "de").encode() + bytes(100) + bytes(range(256))
    window_counts = (
        Counter(data[offset : offset + 64]).values() for offset in range(len(data) - 63)
    )
    expected = [
        -sum(count / 64 * math.log2(count / 64) for count in counts) * 1000 / 6
        for counts in window_counts
    ]
    assert np.abs(compute_entropies(data) + 0.5 - expected).max() < 0.501


def test_selects_windows_that_meet_vote_threshold(rng, ranks):
    data = generate_text(rng, 1400).encode()
    window_ranks = ranks[compute_entropies(data)].tolist()
    neighbourhoods = (
        range(max(start, 0), min(start + 64, len(window_ranks)))
        for start in range(-63, len(window_ranks))
    )
    votes = Counter(
        min(offsets, key=window_ranks.__getitem__) for offsets in neighbourhoods
    )
    assert select_features(data, ranks) == sorted(
        offset for offset, count in votes.items() if count >= 16
    )


def test_similarity_decreases_as_more_text_is_replaced(rng, ranks):
    text = generate_text(rng, 1000).encode()
    replacement = generate_text(rng, 1000).encode()
    variants = (
        text[: len(text) - num_bytes] + replacement[:num_bytes]
        for num_bytes in (0, 700, 2500, 4000, len(text))
    )
    scores = [
        compare(fingerprint(text, ranks), fingerprint(variant, ranks))
        for variant in variants
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert (scores[0], scores[-1]) == (1, 0)


def test_detects_passage_at_end_of_long_text(rng, ranks):
    passage = generate_text(rng, 400).encode()
    long_fingerprint = fingerprint(
        generate_text(rng, 100_000).encode() + passage, ranks
    )
    assert long_fingerprint.count(":") > 50
    assert (
        compare(long_fingerprint, fingerprint(passage, ranks))
        == compare(fingerprint(passage, ranks), long_fingerprint)
        > 0.25
    )
    assert (
        compare(long_fingerprint, fingerprint(generate_text(rng, 400).encode(), ranks))
        == 0
    )


def test_handles_edge_case_rows(spark, rng):
    text = generate_text(rng, 300, "ru")
    rows = [(1, text), (1, text), (None, None), (2, ""), (3, "short"), (4, "z" * 5000)]
    docs = make_df(spark, rows)
    model = Fingerprinter.fit(docs)
    assert sum(model.entropy_counts) == 2 * (len(text.encode()) - 63) + 5000 - 63

    pairs_df = docs.select(
        "doc_id", model.fingerprints("text", F.lit(text)).alias("pair")
    )
    doc_fp = F.col("pair")[0]
    reference_fp = F.col("pair")[1]
    result = pairs_df.select(
        "doc_id",
        doc_fp == "",
        containment_score(doc_fp, reference_fp),
        containment_score(doc_fp, F.lit(None).cast("string")),
    )
    assert collect_sorted_rows(result) == [
        (None, True, 0.0, None),
        (1, False, 1.0, None),
        (1, False, 1.0, None),
        (2, True, 0.0, None),
        (3, False, 0.0, None),
        (4, False, 0.0, None),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert docs.select(Fingerprinter.fit(docs).fingerprints("text")).collect() == []
