import random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, sort_rows
from tillhouse.operators.ordering import (
    latest_per_key,
    max_before,
    min_before,
    sum_before,
    top_per_group,
    with_row_number,
    with_running_aggregates,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (rng.choice(groups), sort_key, rng.choice([None, -5, 0, 1, 9]))
        for sort_key in rng.sample(range(-999, 999), 400)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "group string, place long, value long")


def earlier_values(rows, current_row, is_partitioned):
    return [
        value
        for group, sort_key, value in rows
        if sort_key > current_row[1] and (group == current_row[0] or not is_partitioned)
    ]


@pytest.mark.parametrize("partition_by", [[], ["group"]])
def test_row_numbers_continue_across_spark_partitions(frame, rows, partition_by):
    numbered_df = with_row_number(frame, "number", [F.desc("place")], partition_by)
    assert collect_sorted_rows(numbered_df) == sort_rows(
        (*row, len(earlier_values(rows, row, partition_by)) + 1) for row in rows
    )


@pytest.mark.parametrize("partition_by", [[], ["group"]])
def test_running_aggregates_continue_across_spark_partitions(frame, rows, partition_by):
    aggregates = {
        "total": sum_before("value"),
        "low": min_before("value"),
        "high": max_before("value"),
    }
    result_df = with_running_aggregates(
        frame, [F.desc("place")], partition_by, **aggregates
    )
    expected = []
    for row in rows:
        values = [
            value
            for value in earlier_values(rows, row, partition_by)
            if value is not None
        ]
        expected.append(
            (*row, sum(values), min(values, default=None), max(values, default=None))
        )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_empty_input_returns_empty_output(frame):
    empty_df = frame.filter("place > 5000")
    assert with_row_number(empty_df, "number", ["place"]).count() == 0
    assert (
        with_running_aggregates(empty_df, ["place"], total=sum_before("value")).count()
        == 0
    )


def test_top_per_group_keeps_the_first_rows_of_each_group(frame, rows):
    ranked_rows = [(*row, len(earlier_values(rows, row, True)) + 1) for row in rows]
    top_df = top_per_group(frame, "rank", 3, [F.desc("place")], ["group"])
    assert collect_sorted_rows(top_df) == sort_rows(
        row for row in ranked_rows if row[-1] <= 3
    )


def test_latest_per_key_breaks_ties_by_the_other_columns(spark):
    versions = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("k", 2, "a"),
        ("j", 2, None),
        ("j", 1, "z"),
        (None, 1, "n"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(versions, "key string, version int, value string"),
        ["key"],
        ["version"],
    )
    assert collect_sorted_rows(latest_df) == [
        (None, 1, "n"),
        ("j", 2, None),
        ("k", 2, "a"),
    ]
