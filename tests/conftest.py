import pytest

from tests.awkward import write_edge_case_extract
from tests.support import extract_dir
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("tillhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    """Return the path to a copy of the smallest extract with edge-case rows appended to every table."""
    output_dir = tmp_path_factory.mktemp("extract")
    write_edge_case_extract(extract_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
