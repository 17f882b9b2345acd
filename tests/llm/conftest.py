import random

import pytest

from tillhouse.session import with_settings


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def small_pieces(spark):
    """Split even small inputs into multiple partitions and Arrow batches so that groups span their boundaries."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with with_settings(spark, spark_conf):
        yield
