import pytest

from tests.llm.corpus import (
    extra_columns_preserved,
    make_df,
    reference_edit_distance,
    generate_text,
    apply_word_edits,
    write_tables,
)
from tests.support import collect_sorted_rows, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import dedup_lines


def reference_dedup_lines(texts, max_edits, min_words):
    def is_duplicate(words, seen_words):
        if (
            min(len(words), len(seen_words)) < min_words
            or abs(len(words) - len(seen_words)) > max_edits
        ):
            return words == seen_words
        return reference_edit_distance(words, seen_words) <= max_edits

    seen_lines = []
    for doc_id, text in enumerate(texts):
        lines, deduped_lines = text.split("\n"), []
        for line in lines:
            if not line.split() or not any(
                is_duplicate(line.split(), seen_words) for seen_words in seen_lines
            ):
                deduped_lines.append(line)
            seen_lines.append(line.split())
        yield doc_id, "\n".join(deduped_lines), sum(
            bool(line.split()) for line in lines
        ), len(lines) - len(deduped_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force_reference(spark, small_pieces, rng, max_edits):
    # A three-word vocabulary yields many lines that share a variant but exceed the edit distance threshold.
    base_lines = [
        " ".join(rng.choices("abc", k=length))
        for length in (0, 2, 4, 5, 7, 8, 15, 16, 19, 20)
    ]
    lines = iter(
        lambda: apply_word_edits(rng, rng.choice(base_lines), rng.randint(0, 4), "abc"),
        None,
    )
    texts = ["\n".join(next(lines) for _ in range(5)) for _ in range(60)]
    result = dedup_lines(
        make_df(spark, reversed(list(enumerate(texts)))), max_edits, min_words=4
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == list(reference_dedup_lines(texts, max_edits, 4))


def test_removes_near_duplicates_of_unsegmented_and_short_lines(spark):
    # Synthetic lines with deliberate typos, as (line, should_keep) pairs.
    cases = [
        ("本网站的所有内容均受版权保护", True),
        ("本网站的所有内容都受版权保护", False),
        ("本网站所有内容均受版权保护", False),
        ("本网站的部分内容均受版权保护", True),
        ("このページをともだちにおくる", True),
        ("このページをともだちへおくる", False),
        ("สงวนลิขสิทธิ์ทั้งหมด", True),
        ("สงวนลิขสิทธิทั้งหมด", False),
        ("Read more in our café", True),
        ("Read more in our cafe", False),
        ("Rea  more in our café", False),
        ("Read more in o ur café", False),
        ("Read less in our café", True),
        ("one two three four five six seven", True),
        ("one two three fours five six seven", False),
        ("Step 1 of 3", True),
        ("Step 2 of 3", True),
        ("第一章的内容", True),
        ("第二章的内容", True),
    ]
    result = dedup_lines(
        make_df(spark, [(doc_id, line) for doc_id, (line, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, line * should_keep) for doc_id, (line, should_keep) in enumerate(cases)
    ]


def test_handles_edge_case_rows(spark, rng):
    long_line = generate_text(rng, 50_000)
    repetitive_line = "la " * 20_000
    rows = [
        (None, "Hello\nown"),
        (1, None),
        (2, ""),
        (3, "Hello\r\n\r\n Hello "),
        (4, long_line),
        (4, long_line),
    ]
    rows += [
        (5, f"{long_line} more\nhello"),
        (6, f"{repetitive_line}\n{repetitive_line}la"),
    ]
    result = dedup_lines(make_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed") == sort_rows(
        [
            (None, "own", 1),
            (1, None, 0),
            (2, "", 0),
            (3, "Hello\r\n\r", 1),
            (4, long_line, 0),
            (4, long_line, 0),
        ]
        + [(5, "hello", 1), (6, repetitive_line, 1)]
    )
    assert extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.unique_lines(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )
