import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import (
    extra_columns_preserved,
    make_df,
    generate_text,
    apply_word_edits,
)
from tests.support import collect_sorted_rows, sort_rows
from tillhouse.llm.lsh_forest import Labeller, find_neighbours
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.prefix_filter import find_cross_component_pairs
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.shingles import shingle_hashes


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * (
        len(left) + len(right) - len(left & right)
    )


def reference_duplicate_groups(texts):
    shingle_sets, group_ids = list(map(shingles, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if group_ids[left] != group_ids[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right]
        ):
            merged_ids = group_ids[left], group_ids[right]
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def test_duplicate_groups_match_brute_force_reference(spark, small_pieces, rng):
    base = generate_text(rng, 120)
    template = generate_text(rng, 80)
    boundary_words = generate_text(rng, 44).split()
    long_text = generate_text(rng, 60_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_word_edits(rng, edit_chain[-1], 3))
    texts = [
        # The base text is left out, so its variants form a large, sparsely connected cluster.
        *(apply_word_edits(rng, base, rng.randint(2, 4)) for _ in range(150)),
        *(f"{template} {generate_text(rng, rng.randint(8, 30))}" for _ in range(60)),
        *edit_chain,
        *(" ".join(boundary_words[:length]) for length in (44, 34, 26)),
        *(generate_text(rng, 30) for _ in range(20)),
        *[
            long_text,
            apply_word_edits(rng, long_text, 500),
            edit_chain[0],
            edit_chain[0],
        ],
        *[
            None,
            "",
            " \t\n",
            "",
            "One two",
            "one\vTWO",
            "one two three",
            "É",
            "é",
            "a b",
            "a b",
            "a " * 50,
            "a " * 9,
        ],
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicate_groups(make_df(spark, enumerate(texts)))
    ) == reference_duplicate_groups(texts)


def test_candidate_pairs_are_skewed_only_on_second_column(spark, rng):
    original = generate_text(rng, 200)
    labeller = Labeller(8)
    texts = [original, *(apply_word_edits(rng, original, 3) for _ in range(600))]
    doc_hashes = (shingle_hashes(text.encode(), 5) for text in texts)
    rows = [
        (node, len(hashes), *(part.tolist() for part in labeller(hashes)))
        for node, hashes in enumerate(doc_hashes)
    ]
    labels_df = spark.createDataFrame(
        rows, "node long, size long, regions array<long>, tails array<long>"
    )
    with ScratchSpace(spark) as scratch:
        pairs = collect_sorted_rows(find_neighbours(labels_df, 75, 4, scratch).pairs)
    node_counts, neighbour_counts = map(Counter, zip(*pairs))
    assert max(node_counts.values()) <= 8 * 4 and max(neighbour_counts.values()) > 300
    assert len(set(map(frozenset, pairs))) == len(pairs)


def test_prefix_filter_has_full_recall_and_skips_same_component_pairs(spark, rng):
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(120)]
    sets_df = spark.createDataFrame(
        [(node, node % 5, list(members)) for node, members in enumerate(sets)],
        "node long, component long, members array<long>",
    )
    with ScratchSpace(spark) as scratch:
        candidates = set(
            collect_sorted_rows(find_cross_component_pairs(sets_df, 75, scratch))
        )
    cross_pairs = {(i, j) for i, j in combinations(range(len(sets)), 2) if (j - i) % 5}
    assert (
        {(i, j) for i, j in cross_pairs if meets_jaccard_threshold(sets[i], sets[j])}
        <= candidates
        < cross_pairs
    )


def test_prefix_filter_prunes_variants_sharing_only_an_edit(spark, rng):
    original = generate_text(rng, 150).split()

    def make_variant_shingles():
        edit_positions = rng.sample(range(150), rng.randint(1, 8))
        words = (
            "the" if pos in edit_positions else word
            for pos, word in enumerate(original)
        )
        return frozenset(
            shingle_hashes(" ".join(words).encode(), 5).view("int64").tolist()
        )

    sets = list(dict.fromkeys(make_variant_shingles() for _ in range(600)))
    edges = {
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[i], sets[j])
    }
    connected = {node for edge in edges for node in edge} - {min(edges)[0]}
    rows = [
        (node, -1 if node in connected else node, list(members))
        for node, members in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "node long, component long, members array<long>"
    )
    with ScratchSpace(spark) as scratch:
        candidates = set(
            collect_sorted_rows(find_cross_component_pairs(sets_df, 75, scratch))
        )
    assert {edge for edge in edges if not connected.issuperset(edge)} <= candidates
    assert len(candidates - edges) < len(sets)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark, rng):
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (None, text_a),
        (4, text_a + " more"),
        (4, text_a + " more"),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (4, text_c),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [(4, text_a + " more"), (None, text_b), (4, text_c), (5, None)]
    )
    assert extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
