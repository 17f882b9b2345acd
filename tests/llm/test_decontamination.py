import pytest

from tests.llm.corpus import (
    extra_columns_preserved,
    make_df,
    reference_edit_distance,
    generate_text,
    apply_word_edits,
    write_tables,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import PieceIndex, with_leaks
from tillhouse.llm.edit_distance import substring_edit_distance, edit_distance


def reference_leaks(text, items):
    distances = (
        (
            item_id,
            item.split(),
            reference_edit_distance(item.split(), text.split(), anywhere=True),
        )
        for item_id, item in items
    )
    return [
        (item_id, distance)
        for item_id, words, distance in distances
        if distance <= len(words) // 5
    ]


def test_bit_parallel_edit_distances_match_reference(rng):
    for _ in range(300):
        left, right = (
            rng.choices("abc", k=rng.choice([0, 1, 5, 20, 70])) for _ in range(2)
        )
        assert edit_distance(left, right) == reference_edit_distance(left, right)
        assert substring_edit_distance(left, right) == reference_edit_distance(
            left, right, anywhere=True
        )


def test_index_finds_all_leaks_with_dense_candidate_matches(rng):
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(5, 22))))
        for item_id in range(20)
    ]
    index = PieceIndex(items, 0.2, 5)
    for _ in range(60):
        text = " ".join(rng.choices("abc", k=rng.randint(0, 60)))
        assert sorted(index.leaks_in(text)) == reference_leaks(text, items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_leaks_match_reference(spark, rng, block_bytes):
    items = [(item_id, generate_text(rng, rng.randint(10, 40))) for item_id in range(8)]
    variants = (
        apply_word_edits(rng, rng.choice(items)[1], rng.randint(0, 10))
        for _ in range(60)
    )
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))} {variant} {generate_text(rng, rng.randint(0, 20))}"
        for variant in variants
    ]
    texts.append(f"{items[5][1]} {items[2][1]}")

    result = with_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, items, "benchmark"),
        block_bytes=block_bytes,
    )

    expected = {
        doc_id: reference_leaks(text, items) for doc_id, text in enumerate(texts)
    }
    assert dict(result.select("doc_id", "leaks").collect()) == expected
    assert 10 < sum(map(bool, expected.values())) < 55
    assert extra_columns_preserved(result)


def test_handles_edge_case_documents_and_benchmark_items(spark, tmp_path, rng):
    question = "Which river runs through the old town?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "the old"),
        (None, "哪条河流经老城区"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "WHICH river — runs\nthrough “the” old town"),
        (3, "the old harbour"),
        (4, generate_text(rng, 200_000) + " " + question),
        (None, "请问哪条河流经老城区呢"),
    ]
    result = queries.benchmark_leaks(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert collect_sorted_rows(result) == [
        (None, True, 1, "", 0),
        (1, False, 0, "", None),
        (2, False, 0, "", None),
        (3, False, 0, "", None),
        (3, True, 1, "1", 0),
        (4, True, 1, "1", 0),
    ]


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert (
        with_leaks(make_df(spark, []), make_df(spark, rows, "benchmark")).collect()
        == []
    )
    assert (
        with_leaks(make_df(spark, rows), make_df(spark, [], "benchmark")).first().leaks
        == []
    )
