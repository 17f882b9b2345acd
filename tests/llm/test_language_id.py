import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    extra_columns_preserved,
    make_df,
    generate_text,
    write_tables,
)
from tests.support import collect_records, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.language_id import LanguageModel
from tillhouse.llm.lattice import (
    Lattice,
    Trie,
    split_words,
    build_trie_edges,
    filter_usable_pieces,
)


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    pieces = filter_usable_pieces(
        [b" a", b"ab", b"ba", b"aba", b" abab", b"bb", b"A", b"a b", "é".encode()]
    )
    words = [b"a", b"ababab", b"bba", "abé".encode(), b"abbaba"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T
    frequencies = np.arange(1, len(words) + 1)
    lattice = Lattice(pa.array(words), Trie(build_trie_edges(pieces)))

    likelihoods, counts = [], np.zeros(len(pieces))
    for word, frequency in zip(words, frequencies):
        segmentations = list(enumerate_segmentations(b" " + word, pieces))
        likelihoods.append(
            sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                counts,
                piece_ids,
                frequency * probs[piece_ids, 0].prod() / likelihoods[-1][0],
            )

    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), frequencies) == pytest.approx(
        counts
    )


def test_splits_on_non_letters_and_chunks_long_words():
    words, doc_indices = split_words(pa.array(["Één,twee—3x", None, "", "a" * 600]))
    assert words.to_pylist() == [
        "één".encode(),
        b"twee",
        b"x",
        b"a" * 250,
        b"a" * 250,
        b"a" * 100,
    ]
    assert doc_indices.tolist() == [0, 0, 0, 3, 3, 3]


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path, rng):
    true_labels = {doc_id: rng.choice(list(SYLLABLES)) for doc_id in range(400)}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(2, 40), lang),
            "xx" if doc_id in held_out_ids else lang,
        )
        for doc_id, lang in true_labels.items()
    ]

    result = collect_records(
        queries.language_predictions(spark, write_tables(tmp_path, documents=rows))
    )

    assert {row["doc_id"] for row in result if row["held_out"]} == held_out_ids
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in result
        if row["held_out"]
    ) >= 0.98 * len(held_out_ids)
    assert all(row["lang_pred"] != "xx" and 0.25 <= row["score"] <= 1 for row in result)


def test_handles_edge_case_rows(spark, rng):
    labelled_rows = [
        (None, generate_text(rng, 60, lang), lang)
        for lang in ("de", "fr")
        for _ in range(30)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "bb"),
        (3, generate_text(rng, 50, "ru"), None),
    ]
    model = LanguageModel.fit(
        make_df(spark, labelled_rows + invalid_rows), docs_per_language=10, iterations=2
    )
    assert model.languages == ["de", "fr"]

    mostly_french = (
        generate_text(rng, 20_000, "de") + " " + generate_text(rng, 100_000, "fr")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … 😀"),
        (4, mostly_french, "de"),
        (5, "keit" * 50_000),
        (None, "ß"),
        (None, "ß"),
    ]
    result = model.predict(make_df(spark, rows).withColumn("score", F.lit("old")))
    assert [row[1] for row in collect_sorted_rows(result, "doc_id", "lang_pred")] == [
        "de",
        "de",
        "und",
        "und",
        "und",
        "fr",
        "de",
    ]
    assert collect_sorted_rows(result.filter("doc_id <= 4"), "score") == [
        (0.0,),
        (0.0,),
        (0.0,),
        (1.0,),
    ]
    assert extra_columns_preserved(result)


def test_coverage_is_fraction_of_text_in_known_languages(spark, rng):
    labelled_rows = [
        (None, generate_text(rng, 80, lang), lang)
        for lang in ("de", "en", "fr")
        for _ in range(30)
    ]
    model = LanguageModel.fit(make_df(spark, labelled_rows), iterations=2)
    german = generate_text(rng, 300, "de")
    french = generate_text(rng, 200, "fr")
    russian = generate_text(rng, 100, "ru")
    base64_text = base64.b64encode(rng.randbytes(3000)).decode()
    texts = [
        german,
        f"{german} {french}",
        f"{german} {russian}",
        russian,
        base64_text,
        None,
        "42",
    ]

    result = collect_sorted_rows(
        model.predict(make_df(spark, enumerate(texts))), "doc_id", "coverage"
    )

    monolingual, bilingual, partly_known, unknown, encoded, *without_letters = (
        coverage for _, coverage in result
    )
    german_bytes, russian_bytes = (
        len(text.replace(" ", "").encode()) for text in (german, russian)
    )
    assert 0.99 < monolingual <= 1 and 0.99 < bilingual <= 1
    assert partly_known == pytest.approx(
        german_bytes / (german_bytes + russian_bytes), abs=0.02
    )
    assert unknown < 0.01 and encoded < 0.1 and without_letters == [0, 0]


def test_breaks_language_ties_alphabetically(spark):
    model = LanguageModel.fit(
        make_df(spark, [(1, "same words", "b"), (2, "same words", "a")]), iterations=1
    )
    assert collect_sorted_rows(
        model.predict(make_df(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_handles_empty_tables(spark):
    model = LanguageModel.fit(make_df(spark, []))
    assert model.predict(make_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.predict(make_df(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0.0)]
