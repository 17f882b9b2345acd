import uuid
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import at, list_data_files, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators.windows import window_rejection_reason
from tillhouse.plans import curation, dashboard, maintenance
from tillhouse.plans.landing import snapshot_customers
from tillhouse.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from tillhouse.sources.batch_tables import UpsertTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.stores import FolderStore, JdbcStore
from tillhouse.sources.tables import FolderTable

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


def pairs(spark, **values):
    return table(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values.items()],
    )


@pytest.fixture
def database(spark):
    """Return a JDBC store backed by an embedded in-memory Derby database."""
    table_options = {"report": {"createTableColumnTypes": "key VARCHAR(20)"}}
    return JdbcStore(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        table_options=table_options,
        connections=3,
    )


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    return (
        FolderStore(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


@pytest.fixture(params=["folder", "parquet", "orc"])
def by_key(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA, ("key",))
    return Lake(spark, str(tmp_path), table_format=request.param).catalog_table(
        "pairs", KEY_VALUE_SCHEMA, "key"
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, by_key):
    assert collect_sorted_rows(by_key.read()) == []
    by_key.overwrite_partitions(pairs(spark, a=1, b=2))
    files_before = list_data_files(tmp_path)
    by_key.overwrite_partitions(pairs(spark, a=3))
    by_key.overwrite_partitions(pairs(spark))
    assert collect_sorted_rows(by_key.read()) == [("a", 3), ("b", 2)]
    assert [
        "key=b" in path
        for path, _ in files_before.items() & list_data_files(tmp_path).items()
    ] == [True]
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_failed_replace_leaves_table_unchanged(spark, tmp_path, partition_by):
    target = FolderTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA, partition_by)
    target.replace(pairs(spark, a=1))
    with pytest.raises(Exception, match="no value"):
        target.replace(
            spark.range(1).select(
                F.lit("a").alias("key"),
                F.raise_error("no value").cast("long").alias("value"),
            )
        )
    assert collect_sorted_rows(target.read()) == [("a", 1)]


def test_replace_dates_clears_listed_dates_and_preserves_others(spark, store):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))

    def make_daily_df(*rows):
        return table(
            spark,
            schema(value=LONG, day=DATE),
            [{"day": day, "value": value} for day, value in rows],
        )

    assert not store.has("days")
    store.replace_dates(
        "days",
        make_daily_df((day1, 1), (day2, 2), (day3, 3)),
        "day",
        ["2025-03-01", "2025-03-02", "2025-03-03"],
    )
    store.replace_dates(
        "days", make_daily_df((day1, 9)), "day", ["2025-03-01", "2025-03-02"]
    )
    assert store.has("days")
    assert collect_sorted_rows(store.read("days"), "day", "value") == [
        (day1, 9),
        (day3, 3),
    ]


def test_read_categories_prunes_partitions(spark, tmp_path):
    target = Lake(spark, str(tmp_path)).curated("products")
    products = [
        {"product_id": name, "category": name} for name in ("Toys", "toys", "A/B: 100%")
    ]
    curation.store_by_category(table(spark, schemas.PRODUCT_SNAPSHOT, products), target)
    result_df = curation.read_categories(target, "toys", "A/B: 100%")
    assert collect_sorted_rows(result_df, "category") == [("A/B: 100%",), ("toys",)]
    assert len(result_df.inputFiles()) == 2


def test_replace_removes_stale_partitions(spark, tmp_path):
    target = FolderTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    target.replace(pairs(spark, a=1, b=2))
    target.replace(pairs(spark, a=3))
    assert collect_sorted_rows(target.read()) == [("a", 3)]


def test_reload_overwrites_existing_rows(spark, store):
    store.reload("report", pairs(spark, a=1, b=2))
    store.reload("report", pairs(spark, c=None))
    assert collect_sorted_rows(store.read("report")) == [("c", None)]


def test_append_run_retry_completes_partial_write(spark, store):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    daily_df = table(
        spark,
        schema(day=DATE, value=LONG),
        [{"day": None, "value": 1}, {"day": monday, "value": 2}],
    )
    for run_date, run_df in (
        (monday, daily_df),
        (tuesday, daily_df.filter("value = 1")),
        (tuesday, daily_df),
    ):
        store.append_run("history", run_df, run_date, ["day"])
    assert collect_sorted_rows(store.read("history"), "run_date", "value") == [
        (monday, 1),
        (monday, 2),
        (tuesday, 1),
        (tuesday, 2),
    ]


def test_snapshots_customers_from_partitioned_jdbc_read(spark, tmp_path, database):
    rows = [
        {"customer_id": key, "created_at": at("10:00:00.123999")}
        for key in range(-5, 95)
    ]
    database.reload("customers", table(spark, schemas.CUSTOMER, rows, phone=""))
    customers_df = database.read_in_ranges("customers", "customer_id")
    assert customers_df.select(F.spark_partition_id()).distinct().count() == 3
    raw_table = Lake(spark, str(tmp_path)).raw("customers")
    snapshot_customers(customers_df, raw_table, at("2025-03-08T02:00"))
    snapshot_customers(customers_df.limit(0), raw_table, at("2025-03-09T02:00"))
    assert collect_sorted_rows(
        raw_table.read(), "customer_id", "phone", "created_at", "month"
    ) == [(key, "", at("10:00:00.123"), 3) for key in range(-5, 95)]


def test_retention_rewrites_only_partitions_with_expired_rows(spark, tmp_path):
    target = Lake(spark, str(tmp_path)).catalog_table(
        "events", schema(time=TIMESTAMP, day=DATE), "day"
    )
    timestamps = [
        None,
        at("2025-03-01T10:00"),
        at("2025-03-02T12:00"),
        at("2025-03-02T12:00:00.000001"),
        at("2025-03-03T10:00"),
    ]
    target.append(
        table(
            spark,
            target.schema,
            [{"time": ts, "day": ts and ts.date()} for ts in timestamps],
        )
    )
    files_before = list_data_files(tmp_path)
    maintenance.apply_retention(target, "time", 30, at("2025-04-01T12:00"))
    files_after = list_data_files(tmp_path)
    maintenance.apply_retention(target, "time", 30, at("2025-04-01T12:00"))

    assert collect_sorted_rows(target.read(), "time") == [
        (ts,) for ts in timestamps[3:]
    ]
    assert sorted(path.split("/")[-2] for path in files_after) == [
        "day=2025-03-02",
        "day=2025-03-03",
    ]
    assert [
        "2025-03-03" in path for path, _ in files_before.items() & files_after.items()
    ] == [True]
    assert list_data_files(tmp_path) == files_after


def test_monthly_trends_have_longer_retention_than_other_rollups(spark, store):
    now = at("12:00")
    rows = [
        {"age": age, "updated_at": now - timedelta(days=age)}
        for age in (89, 90, 364, 365)
    ]
    for name in dashboard.ROLLUP_RETENTION_DAYS:
        store.reload(name, table(spark, schema(age=LONG, updated_at=TIMESTAMP), rows))
    dashboard.expire_rollups(store, now)
    assert collect_sorted_rows(store.read("monthly_sales_trends"), "age") == [
        (89,),
        (90,),
        (364,),
    ]
    for name in ("top_categories", "hourly_sales_patterns", "weekly_sales_patterns"):
        assert collect_sorted_rows(store.read(name), "age") == [(89,)]


def test_writes_valid_rows_and_quarantines_invalid_rows(spark, tmp_path, database):
    rows = [
        {},
        {},
        {"total_amount": None, "cnt": -1},
        {"cnt": -1},
        {"window_end": at("2106-01-01T00:00")},
    ]
    windows_df = table(
        spark,
        schemas.WINDOW,
        rows,
        window_start=at("10:00"),
        window_end=at("11:00"),
        cnt=0,
        total_amount=0.0,
    )
    insert = partial(database.append, "windows")
    quarantine = FolderTable(
        spark, str(tmp_path / "quarantine"), schema(schemas.WINDOW, reason=STRING)
    )
    assert (
        maintenance.write_with_quarantine(
            windows_df, window_rejection_reason(), insert, quarantine.append
        )
        == 2
    )
    assert database.read("windows").count() == 2
    assert collect_sorted_rows(quarantine.read(), "reason") == [
        ("negative_count",),
        ("null_amount",),
        ("time_out_of_range",),
    ]


@pytest.mark.parametrize("compact_every", [1, 2, 24])
def test_upserts_survive_compaction_and_replay(spark, tmp_path, compact_every):
    target = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",), compact_every=compact_every
    )
    target.seed(pairs(spark, a=1, b=1, c=1))
    target.seed(pairs(spark, z=1))
    target.upsert(pairs(spark, a=None), 0, deleted=pairs(spark, a=0, b=0))
    assert collect_sorted_rows(target.read()) == [("a", None), ("c", 1)]
    for batch_id in (1, 1, 3, 3):
        target.accumulate(pairs(spark, b=5, c=5), batch_id, value=F.sum)
    assert collect_sorted_rows(target.read()) == [("a", None), ("b", 10), ("c", 11)]
    assert collect_sorted_rows(
        target.read(before=3, matching=pairs(spark, c=0).select("key"))
    ) == [("c", 6)]
    assert (
        len(
            {
                path.split("/")[-2]
                for path in target.read().inputFiles()
                if "/changes/" in path
            }
        )
        <= compact_every
    )


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    target = UpsertTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ("key",),
        partition=F.ascii("key"),
        compact_every=1,
    )
    target.seed(pairs(spark, a=1, b=1, c=1))
    target.upsert(pairs(spark, a=2), 0, deleted=pairs(spark, b=0))
    target.upsert(pairs(spark, a=3), 1)

    assert {path.name for path in (tmp_path / "snapshots/before=1").glob("part=*")} == {
        "part=97",
        "part=98",
    }
    input_files = target.read(matching=pairs(spark, c=0).select("key")).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"part=99", "batch_id=1"}
    assert collect_sorted_rows(target.read()) == [("a", 3), ("c", 1)]


def test_read_skips_uncommitted_batch(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    target.upsert(pairs(spark, a=1), 0)
    target.upsert(pairs(spark, a=2), 1)
    (tmp_path / "changes/since=0/batch_id=1/_SUCCESS").unlink()
    assert collect_sorted_rows(target.read()) == [("a", 1)]
