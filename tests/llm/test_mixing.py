import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    extra_columns_preserved,
    make_df,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import documents, queries, queries_sql
from tillhouse.llm.mixing import mix_sources


def make_two_source_docs(spark):
    return make_df(
        spark,
        [
            (doc_id, "nine long", "en", "rare" if doc_id < 1000 else "web")
            for doc_id in range(5000)
        ],
    )


def test_source_mix_matches_reference_sql(spark, tmp_path, rng):
    rows = [
        (
            doc_id,
            generate_text(rng, 20),
            "en",
            rng.choice(["web"] * 6 + ["books", "", None]),
        )
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (None, None),
        (400, None, "en", "blank"),
        (401, "", None, "blank"),
    ]
    sf_dir = write_tables(
        tmp_path, documents=[*rows, (402, generate_text(rng, 100_000), "en", "web")]
    )
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    assert_same_rows(
        collect_sorted_rows(queries.source_mix(spark, sf_dir)),
        conn.sql(queries_sql.SOURCE_MIX).fetchall(),
    )


def test_copy_counts_are_poisson_and_proportions_match_weights(spark):
    mixed_rows = (
        mix_sources(make_two_source_docs(spark), {"rare": 3, "web": 2, "absent": 5})
        .select("doc_id", "source")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"rare": 3000, "web": 2000}, rel=0.06
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    frequencies = Counter(copy_counts[doc_id] for doc_id in range(1000))
    for count in range(8):
        expected = 1000 * math.exp(-3) * 3**count / math.factorial(count)
        assert abs(frequencies[count] - expected) < 4 * math.sqrt(expected)


def test_sort_order_is_global_and_depends_only_on_seed(spark, monkeypatch):
    docs = make_two_source_docs(spark)

    def collect_mixed_rows(df, seed):
        return (
            mix_sources(df, seed=seed).select("shuffle_key", "doc_id", "copy").collect()
        )

    baseline = collect_mixed_rows(docs, 1)
    assert baseline == sorted(baseline) != collect_mixed_rows(docs, 2)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", 0)
    assert collect_mixed_rows(docs.repartition(5), 1) == baseline


def test_handles_high_sampling_rate_and_drops_unweighted_source(spark):
    docs = make_df(
        spark, [(1, "a", "en", "tiny"), (2, "b" * 39_997, "en", "left out")]
    ).withColumn("copy", F.lit("old"))
    mixed_df = mix_sources(docs, {"tiny": 1})
    ((doc_id, num_copies, max_copy),) = collect_sorted_rows(
        mixed_df.groupBy("doc_id").agg(F.count("*"), F.max("copy"))
    )
    assert (doc_id, num_copies) == (1, max_copy) and abs(num_copies - 20_000) < 600
    assert extra_columns_preserved(mixed_df)


def test_plan_has_no_python_udfs_and_one_shuffle(spark, capsys):
    mix_sources(make_two_source_docs(spark)).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("+- Exchange") == 1
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        mix_sources(make_df(spark, []), {"web": -1})
