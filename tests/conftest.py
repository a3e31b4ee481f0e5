from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from preyweb.session import build_session
from tests import golden_web, odd_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a non-UTC zone to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with build_session("preyweb-tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("golden"), **golden_web.TABLES)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())
