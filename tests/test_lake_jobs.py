"""Test how scheduled jobs handle reruns, failures and missing data. All personal data is synthetic."""

import json
import shutil
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import at, list_data_files, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.cli import main
from tillhouse.plans import (
    curation,
    landing,
    maintenance,
    reporting,
    scheduled,
    staging,
)
from tillhouse.schemas import INT, STRING, schema
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import CatalogTable, FolderTable
from tillhouse.sources.topics import FolderTopic

RUN_TIME = at("2025-03-08T02:00")
PAN = {
    "product_id": "pan",
    "product_name": "Pan",
    "category": "Kitchen",
    "snapshot_ts": at("2025-03-01T02:00"),
}


def purchase(purchased_at, **overrides):
    return {
        "customer_id": 1,
        "product_id": "pan",
        "quantity": 3,
        "price_at_time": 10.0,
        "purchased_at": purchased_at,
        **overrides,
    }


def make_payloads_df(spark, *payloads):
    return table(
        spark,
        schema(payload=STRING),
        [{"payload": json.dumps(payload)} for payload in payloads],
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def sources(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    payloads = [
        purchase("2025-03-01T10:00:00"),
        purchase("2025-03-01T23:59:00", price_at_time=20, quantity=1),
        purchase(None),
    ]
    topic.publish(
        make_payloads_df(spark, *payloads, {"id": "x", "deleted": True}, "noise"),
        "first",
    )
    customers_df = table(
        spark, schemas.CUSTOMER, [{"customer_id": 1, "email": "ada@shop.example"}]
    )
    return scheduled.Sources(
        customers_df, table(spark, schemas.PRODUCT_SNAPSHOT, [PAN]), topic
    )


def test_daily_run_is_idempotent_across_failures_and_reruns(lake, sources):
    with patch.object(
        scheduled, "promote_purchases", side_effect=OSError
    ), pytest.raises(OSError):
        scheduled.run_daily(lake, sources, RUN_TIME)
    for _ in range(2):
        scheduled.run_daily(lake, sources, RUN_TIME)
        assert [
            lake.read_staged(dataset).count()
            for dataset in ("customers", "products", "purchases")
        ] == [1, 1, 3]
        assert collect_sorted_rows(
            lake.reports.read("latest_daily_purchase_stats")
        ) == [
            (None, 1, 3, 30.0, 10.0),
            (date(2025, 3, 1), 2, 4, 50.0, 15.0),
        ]
        assert collect_sorted_rows(lake.facts().read(), "category", "purchase_day") == [
            ("Kitchen", None),
            ("Kitchen", 1),
            ("Kitchen", 1),
        ]
        assert collect_sorted_rows(lake.set_aside.read("messages"), "kind") == [
            ("corrupt",),
            ("delete",),
        ]


def test_incremental_run_promotes_only_new_committed_files(
    spark, tmp_path, lake, sources
):
    scheduled.run_incremental(lake, sources.purchases)
    staged_files = list_data_files(lake.stage_root)
    partition_dir = tmp_path / "lake/raw/purchases/purchase_date=2025-03-01"
    shutil.copy(
        next(partition_dir.glob("*.parquet")),
        partition_dir / "part-of-a-lost-task.parquet",
    )
    sources.purchases.publish(
        make_payloads_df(spark, purchase("2025-03-01T08:00:00")), "late"
    )
    scheduled.run_incremental(lake, sources.purchases)
    assert staged_files.items() < list_data_files(lake.stage_root).items()
    assert collect_sorted_rows(lake.read_staged("purchases"), "purchased_at") == [
        (None,),
        (at("08:00"),),
        (at("10:00"),),
        (at("23:59"),),
    ]


def test_cli_runs_jobs_against_same_lake(spark, tmp_path, lake, sources, capsys):
    sources.customers.write.parquet(str(tmp_path / "customers"))
    sources.products.drop("snapshot_ts").write.parquet(str(tmp_path / "products"))
    common_args = ["--lake", lake.root, "--now", "2025-03-02T02:00"]
    topic_args = ["--topic", sources.purchases.path]
    input_args = [
        "--customers",
        str(tmp_path / "customers"),
        "--products",
        str(tmp_path / "products"),
    ]
    main(["initial-load", *common_args, *topic_args, *input_args])
    main(["curate", *common_args])
    assert collect_sorted_rows(lake.reports.read("category_sales")) == [
        ("Kitchen", 30.0, 2)
    ]
    assert collect_sorted_rows(lake.reports.read("customer_rfm")) == [
        (1, at("23:59"), 2, 30.0, 1)
    ]
    assert collect_sorted_rows(lake.reports.read("top_products")) == [
        ("pan", 2, 30.0, 1)
    ]

    main(["stream", *common_args, *topic_args, "--drain"])
    assert collect_sorted_rows(
        lake.reports.read("top_categories"), "product_category", "total_cnt"
    ) == [("Kitchen", 18)]
    main(["monitor", *common_args])
    stdout = capsys.readouterr().out
    assert (
        "Kitchen" in stdout and "hour_start" in stdout and "partition_count" in stdout
    )


def test_report_job_skips_reports_with_missing_inputs(spark, lake):
    with pytest.raises(reporting.EmptyStageError):
        reporting.run_reports(lake, RUN_TIME.date())
    table(spark, schemas.CUSTOMER_SNAPSHOT, [{}]).write.parquet(
        lake.stage("customers").path
    )
    reporting.run_reports(lake, RUN_TIME.date())
    assert list_data_files(lake.reports.root) == {}
    table(spark, schemas.PURCHASE, [purchase(at("10:00"))]).write.parquet(
        lake.stage("purchases").path
    )
    reporting.run_reports(lake, RUN_TIME.date())
    assert collect_sorted_rows(lake.reports.read("monthly_purchase_stats")) == [
        ("2025-03", 1, 3, 30.0, 10.0, RUN_TIME.date())
    ]
    assert not lake.facts().exists()


def test_report_job_propagates_write_failure(spark, lake):
    table(spark, schemas.PURCHASE, [{}]).write.parquet(lake.stage("purchases").path)
    with patch.object(lake.reports, "append_run", side_effect=OSError), pytest.raises(
        OSError
    ):
        reporting.run_reports(lake, RUN_TIME.date())


def test_landing_keeps_latest_snapshot_per_minute_regardless_of_arrival_order(
    spark, lake
):
    raw_table = lake.raw("products")
    for snapshot_time in ("02:00:30", "02:00:10", "02:01:00", "02:00:30"):
        landing.land_products(
            table(
                spark,
                schemas.PRODUCT_SNAPSHOT,
                [{**PAN, "snapshot_ts": at(snapshot_time)}],
            ),
            raw_table,
        )
    assert collect_sorted_rows(raw_table.read(), "snapshot_name", "snapshot_ts") == [
        ("products_20250301_0200", at("02:00:30")),
        ("products_20250301_0201", at("02:01:00")),
    ]


def test_land_json_is_idempotent_preserves_order_and_quarantines_malformed_documents(
    spark, tmp_path, lake
):
    (tmp_path / "upload.json").write_text(
        json.dumps(
            {"products": [{"name": "Pan", "stock": "few"}, {"stock": 2}]}, indent=2
        )
    )
    (tmp_path / "cut-off.json").write_text('{"products": [')
    raw_schema = schema(record_index=INT, name=STRING, stock=INT, delivery=STRING)
    raw_table = FolderTable(spark, str(tmp_path / "raw"), raw_schema, ("delivery",))
    for _ in range(2):
        landing.land_json(
            landing.read_documents(spark, f"{tmp_path}/*.json"),
            "products",
            raw_table,
            "monday",
            lake.set_aside,
        )
    assert collect_sorted_rows(raw_table.read()) == [
        (0, "Pan", None, "monday"),
        (1, None, 2, "monday"),
    ]
    assert collect_sorted_rows(lake.set_aside.read("malformed_monday"), "document") == [
        ('{"products": [',)
    ]


def test_ingest_does_not_rescan_previously_ingested_files(
    spark, tmp_path, lake, sources
):
    scheduled.ingest(lake, sources, RUN_TIME)
    # Corrupt all existing raw and staged files so that reading one would fail or log it as skipped.
    existing_files = [
        tmp_path / "lake" / name
        for name in list_data_files(lake.root)
        if name.startswith(("raw/", "stage/"))
    ]
    for file in existing_files:
        file.write_bytes(b"damaged")
    sources.purchases.publish(
        make_payloads_df(spark, purchase("2025-04-01T08:00:00")), "april"
    )
    april_products_df = table(
        spark,
        schemas.PRODUCT_SNAPSHOT,
        [{**PAN, "snapshot_ts": at("2025-04-01T02:00")}],
    )

    scheduled.ingest(
        lake, replace(sources, products=april_products_df), at("2025-04-02T02:00")
    )

    assert len(list_data_files(lake.stage_root)) == len(existing_files) // 2 + 3
    assert all(
        lake.set_aside.read(f"skipped_{dataset}_files").isEmpty()
        for dataset in schemas.DATASETS
    )
    assert collect_sorted_rows(
        lake.staged_purchases(["2025-04-01"]), "purchased_at"
    ) == [(at("2025-04-01T08:00"),)]


def test_recategorised_product_is_counted_once_when_old_category_becomes_empty(
    spark, lake
):
    updated_snapshot = {**PAN, "category": "Cookware", "snapshot_ts": RUN_TIME}
    for snapshots in ([PAN], [PAN, updated_snapshot]):
        curation.curate_products(
            table(spark, schemas.PRODUCT_SNAPSHOT, snapshots), lake.curated("products")
        )
    curation.curate_purchases(
        table(spark, schemas.PURCHASE, [purchase(at("10:00"))]),
        lake.curated("purchases"),
    )
    curation.reload_sales_reports(lake, RUN_TIME.date())
    assert collect_sorted_rows(lake.reports.read("category_sales")) == [
        ("Cookware", 10.0, 1)
    ]


def test_curate_customers_fills_missing_phone_column_with_null(spark, lake):
    snapshots_df = table(
        spark,
        schemas.CUSTOMER_SNAPSHOT,
        [{"customer_id": 1, "email": "ada@shop.example"}],
    ).drop("phone")
    curation.curate_customers(snapshots_df, lake.curated("customers"))
    assert collect_sorted_rows(
        lake.curated("customers").read(), "customer_id", "phone", "created_month"
    ) == [(1, None, None)]


def test_merge_rewrites_only_changed_partitions(spark, lake):
    target_table = lake.curated("purchases")
    history = [
        purchase(at(f"2025-03-0{day}T10:00"), purchase_id=str(day)) for day in (1, 2, 3)
    ]
    curation.curate_purchases(table(spark, schemas.PURCHASE, history), target_table)
    files_before = list_data_files(lake.root)
    messages_df = make_payloads_df(
        spark,
        purchase("2025-03-01T10:00:00", id="1"),
        {"id": "2", "deleted": True},
        purchase("2025-03-03T11:00:00"),
        {"id": "4", "deleted": True},
        purchase("2025-03-04T10:00:00", id="4"),
    )
    curation.merge_new_purchases(messages_df, target_table)
    files_after = list_data_files(lake.root)
    curation.merge_new_purchases(messages_df, target_table)

    assert collect_sorted_rows(target_table.read(), "purchase_id") == [
        (None,),
        ("1",),
        ("3",),
    ]
    assert sorted(name.split("/")[-2] for name in files_after) == [
        "purchase_date=2025-03-01",
        "purchase_date=2025-03-03",
    ]
    assert [
        "2025-03-01" in name for name, _ in files_before.items() & files_after.items()
    ] == [True]
    assert list_data_files(lake.root) == files_after


def test_merge_recovers_from_failed_partition_overwrite_without_data_loss(spark, lake):
    target_table = lake.curated("purchases")
    curation.curate_purchases(
        table(spark, schemas.PURCHASE, [purchase(at("10:00"), purchase_id="old")]),
        target_table,
    )
    messages_df = make_payloads_df(spark, purchase("2025-03-01T11:00:00", id="new"))

    def drop_partition_and_fail(*_args, **_kwargs):
        spark.sql(
            f"ALTER TABLE {target_table.name} DROP PARTITION (purchase_date = '2025-03-01')"
        )
        raise OSError

    with patch.object(CatalogTable, "_insert", drop_partition_and_fail), pytest.raises(
        OSError
    ):
        curation.merge_new_purchases(messages_df, target_table)
    curation.merge_new_purchases(messages_df, target_table)
    assert collect_sorted_rows(target_table.read(), "purchase_id") == [
        ("new",),
        ("old",),
    ]


def test_merge_handles_boundary_timestamps(spark, lake):
    target_table = lake.curated("purchases")
    boundary_purchases = [
        purchase("9999-12-31T23:00:00-05:00", id="late"),
        purchase("0001-01-01T00:00:00+05:00", id="early"),
    ]
    curation.merge_new_purchases(
        make_payloads_df(spark, *boundary_purchases), target_table
    )
    assert collect_sorted_rows(
        target_table.read().selectExpr("year(purchase_date)")
    ) == [(0,), (10_000,)]
    curation.merge_new_purchases(
        make_payloads_df(spark, {"id": "late", "deleted": True}), target_table
    )
    assert collect_sorted_rows(target_table.read(), "purchase_id") == [("early",)]


def test_erasure_preserves_purchases_and_other_customers_with_same_email(spark, lake):
    snapshots_df = table(
        spark,
        schemas.CUSTOMER_SNAPSHOT,
        [{"customer_id": 1}, {"customer_id": 2}],
        email="a@shop.example",
    )
    purchases_df = table(
        spark,
        schemas.PURCHASE,
        [purchase(None, customer_id=customer_id) for customer_id in (1, 1, 2, 3)],
    )
    maintenance.erase_deleted_customers(
        snapshots_df, snapshots_df.filter("customer_id = 2"), purchases_df, lake.reports
    )
    assert collect_sorted_rows(
        lake.reports.read("customer_snapshots"), "customer_id", "email"
    ) == [(2, "a@shop.example")]
    assert collect_sorted_rows(
        lake.reports.read("purchases"), "customer_id", "quantity"
    ) == [(None, 3), (None, 3), (2, 3), (3, 3)]


def test_external_files_and_landed_snapshots_coexist_in_stage(
    spark, tmp_path, lake, sources
):
    table(spark, schemas.PRODUCT, [{**PAN, "product_id": "lid"}]).write.parquet(
        str(tmp_path / "bucket/products")
    )
    main(["promote", "--lake", lake.root, "--bucket", str(tmp_path / "bucket")])
    for _ in range(2):
        landing.land_products(sources.products, lake.raw("products"))
        staging.promote_snapshots(lake, "products")
    assert collect_sorted_rows(lake.read_staged("products"), "product_id") == [
        ("lid",),
        ("pan",),
    ]
