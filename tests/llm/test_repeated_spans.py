import hashlib
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

from tests.llm.corpus import make_df, generate_text, apply_word_edits, write_tables
from tests.support import collect_sorted_rows, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.anchors import AnchorSelector
from tillhouse.llm.documents import prefilter_by_keys
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.suffix_array import collect_string_arrays, compute_suffix_ranks


def reference_repeated_spans(rows, length):
    """Yield each row's document ID, UTF-8 bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[pos : pos + length]
        for _, data in texts
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, data, spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def reference_shared_passages(rows, length):
    """Return, for each row, whether it shares ``length`` consecutive words with another row."""
    tokenized = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        {tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)}
        for words in tokenized
    ]
    doc_frequency = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in doc_ngrams]


def test_suffix_ranks_follow_lexicographic_order(spark, small_pieces, rng):
    strings = [rng.choices([1, 2], k=rng.randint(1, 40)) for _ in range(25)] + [
        [1] * 26,
        [1, 2] * 13,
        [2],
        [1] * 26,
    ]
    strings_df = spark.createDataFrame(
        list(enumerate(strings)), "string long, symbols array<long>"
    )
    with ScratchSpace(spark) as scratch:
        ranks = dict(compute_suffix_ranks(strings_df, 27, scratch).collect())
    sorted_suffixes = sorted(
        (symbols[i : i + 27], ranks[key][i])
        for key, symbols in enumerate(strings)
        for i in range(len(symbols))
    )
    assert all(
        prev[1] < curr[1]
        for prev, curr in pairwise(sorted_suffixes)
        if prev[0] != curr[0]
    )


def test_collects_string_arrays_across_batches(spark, small_pieces, rng):
    strings = {
        key: rng.choices(range(1, 99), k=rng.choice((1, 5, 97, 300)))
        for key in range(20)
    }
    rows = [
        (key, 3 * pos, value, 0)
        for key, values in strings.items()
        for pos, value in enumerate(values)
    ]
    rows += [(key, 0, 0, 1000) for key in strings]
    entries_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "string long, entry long, one long, other long"
    )
    arrays = dict(collect_string_arrays(entries_df, ["one", "other"], "sums").collect())
    assert arrays == {
        key: [values[0] + 1000, *values[1:]] for key, values in strings.items()
    }


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 50_000, 10)) and len(retained_ids) < 5100


def test_removes_dense_short_repeats_at_exact_byte_offsets(spark, small_pieces, rng):
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 160))) for _ in range(50)]
    rows = [
        *enumerate(texts),
        (50, "c" * 15),
        (51, "d" * 16),
        (52, "e" * 14),
        (53, "e" * 14),
        (54, "xyz" * 9),
    ]
    result = remove_repeated_spans(make_df(spark, rows), min_length=15).collect()
    assert {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    } == {
        doc_id: (len(data), spans, remaining)
        for doc_id, data, spans, remaining in reference_repeated_spans(rows, 15)
    }


def test_repeated_spans_query_matches_brute_force_reference(spark, tmp_path, rng):
    passage = generate_text(rng, 250)
    base = generate_text(rng, 600, "fr")
    duplicated = generate_text(rng, 90)
    at_min, below_min, split = (
        generate_text(rng, 100)[:length] for length in (400, 399, 500)
    )
    texts = [
        *(
            generate_text(rng, 9)
            + passage[rng.randrange(600) :][: rng.randint(380, 700)]
            + generate_text(rng, 9)
            for _ in range(30)
        ),
        *(apply_word_edits(rng, base, 8) for _ in range(5)),
        *[
            f"1{at_min}2",
            f"3{at_min}",
            f"4{below_min}5",
            f"6{below_min}7",
            split,
            split[:250],
            split[250:],
        ],
        *[f"é{passage[::-1]}é", f"ũ{passage[::-1]}è", None, "", "tiny", "tiny"],
        generate_text(rng, 20_000) + duplicated,
    ]
    rows = [*enumerate(texts), (99, duplicated), (99, duplicated), (None, base)]

    result_df = queries.repeated_spans(spark, write_tables(tmp_path, documents=rows))

    assert collect_sorted_rows(result_df) == sort_rows(
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            shares_passage,
        )
        for (doc_id, data, spans, remaining), shares_passage in zip(
            reference_repeated_spans(rows, 400), reference_shared_passages(rows, 51)
        )
    )


def test_shared_passages_below_byte_threshold_are_flagged_but_not_removed(
    spark, small_pieces, tmp_path, rng
):
    def make_words(count):
        return [
            "".join(rng.choices("abcdefghé", k=rng.randint(1, 4))) for _ in range(count)
        ]

    at_min, below_min, self_repeat, duplicate, short_duplicate, source = map(
        make_words, (51, 50, 55, 51, 50, 900)
    )
    positives = [
        [*make_words(30), *at_min, *make_words(30)],
        [*at_min, *make_words(5)],
        ["\n \t".join(at_min)],
        duplicate,
        duplicate,
    ]
    negatives = [
        ["1", *below_min, "2"],
        ["3", *below_min, "4"],
        [*self_repeat, "5", *self_repeat],
        short_duplicate,
        short_duplicate,
        make_words(300),
        ["a"] * 90,
    ]
    excerpts = [
        [*make_words(rng.randrange(9)), *source[pos : pos + rng.randint(50, 70)]]
        for pos in range(0, 800, 13)
    ]
    rows = [*enumerate(map(" ".join, positives + negatives + excerpts)), (999, None)]

    result = sorted(
        queries.repeated_spans(spark, write_tables(tmp_path, documents=rows)).collect()
    )

    flags = [row.shares_passage for row in result]
    assert flags[: len(positives + negatives)] == [True] * len(positives) + [
        False
    ] * len(negatives)
    assert flags == reference_shared_passages(rows, 51)
    assert {row.n_removed for row in result} == {0}


def test_anchors_have_bounded_gaps_and_are_shift_invariant(rng):
    selector = AnchorSelector(400)
    data = generate_text(rng, 25_000).encode()
    anchors = selector.anchors(data).tolist()
    assert max(curr - prev for prev, curr in pairwise([-1, *anchors])) <= selector.reach
    assert [pos + 1234 for pos in selector.anchors(data[1234:])] == [
        pos for pos in anchors if pos >= 1234
    ]


def test_long_single_byte_run_has_low_peak_memory():
    tracemalloc.start()
    offsets, _, _ = AnchorSelector(400).describe(b"-" * 100_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(offsets) == 100_000 - 399 and peak_bytes < 200 * len(offsets)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_df(spark, [])).collect() == []
