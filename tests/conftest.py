from __future__ import annotations

from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from shelfwise.session import build_session
from tests import odd_rows
from tests.support import LOW_THRESHOLD_CONF, get_dataset_path, settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfwise-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cramped(spark):
    """Lower the thresholds so that almost nothing is broadcast and a few rows make a key count as skewed."""
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def either_plan(request, spark):
    """Run a test with both the small-table and the large-table query plans."""
    with settings(spark, LOW_THRESHOLD_CONF if request.param == "cramped" else {}):
        yield request.param


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.build_tables())


class Scenario(NamedTuple):
    spark: SparkSession
    data_dir: str


@pytest.fixture(scope="session")
def scenarios(spark, odd_dir, tmp_path_factory):
    """Return the session and dataset directory for each query test scenario."""
    low_threshold_session = spark.newSession()
    for key, value in LOW_THRESHOLD_CONF.items():
        low_threshold_session.conf.set(key, value)
    return {
        "sample": Scenario(spark, get_dataset_path("sf0.001")),
        "odd_and_cramped": Scenario(low_threshold_session, odd_dir),
        "empty": Scenario(
            spark.newSession(), write_dataset(tmp_path_factory.mktemp("empty"))
        ),
    }
