import re
from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators import date_blocks
from tillhouse.plans.reporting import rebuild_facts
from tillhouse.session import with_settings
from tillhouse.sources.lake import Lake

RUN_DATE = date(2025, 3, 8)
NAMES = {"pan": "Pan", "pot": "Pot"}


def make_staged_lake(spark, lake_dir, purchases):
    lake = Lake(spark, str(lake_dir))
    products = [
        {"product_id": product_id, "product_name": name}
        for product_id, name in NAMES.items()
    ]
    snapshots_df = table(
        spark,
        schemas.PRODUCT_SNAPSHOT,
        products,
        category="Kitchen",
        snapshot_ts=at("01:00"),
    )
    snapshots_df.write.parquet(lake.stage("products").path)
    table(spark, schemas.PURCHASE, purchases).write.parquet(
        lake.stage("purchases").path
    )
    return lake


def test_purchases_are_shuffled_once_when_broadcast_is_disabled(spark, tmp_path):
    lake = make_staged_lake(
        spark, tmp_path, [{"product_id": "pan", "purchased_at": at("10:00")}]
    )
    with (
        with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(DataFrameWriter, "parquet", autospec=True) as mock_write,
    ):
        rebuild_facts(lake, RUN_DATE)
        plan = spark._jvm.PythonSQLUtils.explainString(
            mock_write.call_args.args[0]._df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*price_at_time", plan)) == 1


def test_only_skewed_date_partition_is_split_into_multiple_files(spark, tmp_path):
    timestamps = (
        [at("10:00")] * 300
        + [None] * 10
        + [at("10:00") + timedelta(days=1 + index % 5) for index in range(60)]
    )
    product_ids = "pan", "pan", "pan", "pan", "pot", "unlisted", None
    purchases = [
        {
            "customer_id": index,
            "product_id": product_ids[index % 7],
            "purchased_at": timestamp,
        }
        for index, timestamp in enumerate(timestamps)
    ]
    lake = make_staged_lake(spark, tmp_path, purchases)
    with patch.object(date_blocks, "BLOCK_ROWS", 50):
        rebuild_facts(lake, RUN_DATE)
    facts_df = lake.facts().read()
    assert collect_sorted_rows(
        facts_df, "customer_id", "product_name", "purchase_day"
    ) == [
        (index, NAMES.get(purchases[index]["product_id"]), timestamp and timestamp.day)
        for index, timestamp in enumerate(timestamps)
    ]
    file_row_counts = collect_sorted_rows(
        facts_df.groupBy("purchase_day", F.input_file_name()).count()
    )
    assert Counter(day for day, _, _ in file_row_counts) == {
        None: 1,
        1: 6,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 1,
    }
    assert max(count for _, _, count in file_row_counts) < 100
