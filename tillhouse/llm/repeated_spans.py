"""Exact substring deduplication across a corpus using a suffix array.

Sorting one suffix per byte would shuffle a hundred times the corpus size. Instead, the difference-cover
algorithm sorts only the suffixes at anchors, using phrases as its symbols. Suffixes between anchors
are then resolved from the bytes preceding each anchor. The result is byte-exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.anchors import PHRASE_SCHEMA, AnchorSelector
from tillhouse.llm.documents import prefilter_by_keys, utf8
from tillhouse.llm.scratch import ScratchSpace, stored
from tillhouse.llm.shared_passages import (
    OUTLINE_SCHEMA,
    WordWindows,
    find_texts_with_shared_passages,
)
from tillhouse.llm.suffix_array import (
    collect_string_arrays,
    assign_lexicographic_names,
    compute_suffix_ranks,
    with_adjacent_lcp,
)
from tillhouse.llm.tasks import flat_map, configure_llm_session, row_udf
from tillhouse.operators.skew import skew_join


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, passage_words: int = 51
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` UTF-8 byte spans and the ``kept`` bytes for each row.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere, in the
    same text or another. All occurrences are removed, including overlapping ones, and matches never cross
    text boundaries. Spans are maximal, sorted and end-exclusive. They may split a character, so ``kept`` is binary.

    A passage of many short words can fall below ``min_length`` and be retained, so ``shares_passage`` flags
    rows that share ``passage_words`` consecutive words with another row, regardless of byte length or whitespace.

    Null texts are treated as empty, texts shorter than ``min_length`` are unchanged, and long texts are
    never truncated. Ids do not affect matching and may be null or duplicated. Duplicate rows count as
    repeats of each other. Other columns are ignored, and empty input produces empty output.
    """
    anchor_selector = AnchorSelector(min_length)
    windows = WordWindows(passage_words)
    hashed_docs = docs.select("doc_id", utf8().alias("data")).withColumn(
        "digest", F.unhex(F.sha2("data", 256))
    )
    anchors_udf = row_udf(
        anchor_selector.describe,
        "struct<offsets: array<long>, stems: array<long>, contexts: array<long>>",
    )
    outline = row_udf(windows.outline, OUTLINE_SCHEMA)("data").alias("outline")
    with ScratchSpace(
        configure_llm_session(docs.sparkSession), dictionaries=False
    ) as scratch:
        texts = scratch.table(
            hashed_docs.select(
                "digest",
                F.length("data").alias("size"),
                anchors_udf("data").alias("anchors"),
                outline,
            )
            .groupBy("digest", "size")
            .agg(
                F.count("*").alias("copies"),
                F.first("anchors").alias("anchors"),
                F.first("outline").alias("outline"),
            )
            .select(
                F.monotonically_increasing_id().alias("string"),
                "digest",
                "size",
                "copies",
                "anchors.*",
                "outline",
            )
        )
        with ScratchSpace(docs.sparkSession, dictionaries=False) as passage_scratch:
            passage_matches = scratch.table(
                find_texts_with_shared_passages(
                    hashed_docs, texts, windows, passage_scratch
                )
            )
        classified_anchors = scratch.table(
            _classify_anchors(texts, scratch).join(
                texts.drop("stems", "contexts", "outline"), "string"
            )
        )
        to_sort = classified_anchors.filter(F.size("chosen") > 0)
        distinct_texts = (
            prefilter_by_keys(hashed_docs, to_sort, "digest")
            .groupBy("digest")
            .agg(F.first("data").alias("data"))
        )
        candidate_texts = distinct_texts.join(to_sort, "digest").select(
            "string", "data", "chosen"
        )
        phrases = scratch.table(
            flat_map(candidate_texts, anchor_selector.phrases, PHRASE_SCHEMA)
        )
        matches = _find_repeats(
            _with_neighbour_lcp(phrases, scratch), anchor_selector, scratch
        )
        spans = _merge_spans(
            matches.union(_find_duplicate_spans(texts, classified_anchors, min_length))
        )
        text_matches = spans.join(
            passage_matches.withColumn("shares", F.lit(True)), "string", "full"
        )
        repeats = stored(
            text_matches.join(texts, "string").select("digest", "spans", "shares")
        )
    annotated_docs = skew_join(hashed_docs, repeats, "digest", "left").withColumn(
        "removed", F.coalesce("spans", F.array())
    )
    return annotated_docs.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        _extract_remaining_bytes().alias("kept"),
        F.col("shares").isNotNull().alias("shares_passage"),
    )


def _classify_anchors(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each string's anchors to sort (``chosen``) and their redundant duplicates (``echoes``).

    An anchor with a unique stem cannot start a repeat. Among anchors with identical contexts, only the
    first and last are sorted, so a very frequent passage costs no more to sort than one that occurs twice.
    """
    exploded = texts.select(
        "string",
        F.posexplode(F.arrays_zip("stems", "contexts")).alias("index", "hashes"),
    )
    anchors = exploded.select("string", "index", "hashes.*").toDF(
        "string", "index", "stem", "context"
    )
    repeated_stems = anchors.groupBy("stem").count().filter(F.col("count") > 1)
    shared_anchors = scratch.table(
        skew_join(anchors, repeated_stems, "stem", "left_semi")
    )
    position = F.struct("string", "index")
    first_and_last = shared_anchors.groupBy("stem", "context").agg(
        F.array(F.min(position), F.max(position)).alias("ends")
    )
    selected_anchors = first_and_last.select(F.inline("ends").alias("string", "chosen"))
    anchors_by_string = (
        selected_anchors.unionByName(
            shared_anchors.select("string", "index"), allowMissingColumns=True
        )
        .repartition("string")
        .groupBy("string")
        .agg(
            F.collect_set("chosen").alias("chosen"),
            F.collect_list("index").alias("shared"),
        )
    )
    return anchors_by_string.select(
        "string", "chosen", F.array_except("shared", "chosen").alias("echoes")
    )


def _find_duplicate_spans(
    texts: DataFrame, classified_anchors: DataFrame, min_length: int
) -> DataFrame:
    """Return the spans excluded from the sort as exact duplicates: whole texts and redundant anchors' contexts."""

    def get_context_span(index: Column) -> Column:
        start = F.coalesce(F.get("offsets", index - 1) + 1, F.lit(0))
        return F.struct(start, F.least(F.get("offsets", index) + min_length, "size"))

    full_text_spans = texts.filter(
        (F.col("copies") > 1) & (F.col("size") >= min_length)
    ).select("string", F.lit(0), "size")
    return classified_anchors.select(
        "string", F.inline(F.transform("echoes", get_context_span))
    ).union(full_text_spans)


def _with_neighbour_lcp(phrases: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each selected anchor's longest common prefix (LCP) with its suffix array neighbours, in bytes past the stem."""
    phrase_key = F.unhex(F.sha1("phrase")).alias("key")
    lexicographic_names = scratch.table(
        assign_lexicographic_names(phrases.select("phrase")).select(phrase_key, "name")
    )
    named_phrases = skew_join(
        phrases.select("string", "entry", phrase_key), lexicographic_names, "key"
    )
    strings = scratch.table(collect_string_arrays(named_phrases, ["name"], "symbols"))
    ranks = compute_suffix_ranks(
        strings, phrases.select(F.max("depth")).first()[0] or 1, scratch
    )
    selected_anchors = phrases.filter(F.col("stem").isNotNull()).select(
        "string", "entry", "offset", "stem", "rest", "lead"
    )
    ranked_anchors = selected_anchors.join(
        ranks.select("string", F.posexplode("ranks").alias("entry", "rank")),
        ["string", "entry"],
    )
    return with_adjacent_lcp(
        ranked_anchors, ["rank", "string", "entry"], ["stem"], "rest", scratch
    )


def _find_repeats(
    anchors: DataFrame, anchor_selector: AnchorSelector, scratch: ScratchSpace
) -> DataFrame:
    """Return the repeated spans around ``anchors`` as ``string``, ``start`` and ``end``.

    The neighbour with the longest forward match need not have the longest backward match. Each anchor is
    therefore assigned to one group per length at which its suffix array interval branches, and each group is
    sorted by the preceding bytes. A span is a repeat if the two match lengths total at least ``min_length``.
    """
    branch_lengths = (
        anchors.filter(F.col("after") >= 0)
        .groupBy("stem")
        .agg(F.collect_set("after").alias("lengths"))
    )

    def is_feasible_length(length: Column) -> Column:
        return length.between(
            anchor_selector.reach - 1 - F.length("lead"), F.greatest("before", "after")
        )

    def build_branch_group(length: Column) -> Column:
        branch_key = F.xxhash64("stem", F.substring("rest", F.lit(1), length))
        return F.struct(
            branch_key.alias("branch"), (anchor_selector.stem + length).alias("forward")
        )

    grouped_anchors = skew_join(anchors, branch_lengths, "stem").select(
        "stem",
        "lead",
        "string",
        "offset",
        F.inline(
            F.transform(F.filter("lengths", is_feasible_length), build_branch_group)
        ),
    )
    group_cols = ["branch", "stem"]
    anchors_with_lcp = with_adjacent_lcp(
        scratch.table(grouped_anchors),
        [*group_cols, "lead", "string", "offset"],
        group_cols,
        "lead",
        scratch,
    )
    backward_length = F.greatest("before", "after")
    return anchors_with_lcp.filter(
        (backward_length >= 0)
        & (backward_length + F.col("forward") >= anchor_selector.min_length)
    ).select(
        "string",
        (F.col("offset") - backward_length).alias("start"),
        (F.col("offset") + F.col("forward")).alias("end"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``spans`` into one sorted array per string."""
    span_window = Window.partitionBy("string").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(
                prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
            ),
        )
        .select("string", F.max("opening").over(span_window).alias("start"), "end")
        .groupBy("string", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("string")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _extract_remaining_bytes() -> Column:
    """Concatenate the bytes of ``data`` outside the ``removed`` spans. Casts between binary and string are lossless."""
    starts = F.array_prepend(F.col("removed.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("removed.start"), F.length("data").cast("long"))

    def slice_data(start: Column, end: Column) -> Column:
        return F.substring(
            "data", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.array_join(F.zip_with(starts, ends, slice_data), "").cast("binary")
