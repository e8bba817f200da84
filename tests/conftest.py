"""Shared fixtures: the Spark session and the sample, edge-case and empty datasets."""

import os
from functools import partial

import pytest

from tests import made_up_tables
from tillgauge.session import create_session
from tillgauge.storage import small_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On small inputs, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return partial(small_table, spark)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Force small tables to use the query plans intended for very large ones."""
    configure("spark.tillgauge.broadcastBytes", 0)
    configure("spark.tillgauge.smallGroupRows", 5)


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd tables"),
        **made_up_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(made_up_tables.SCHEMAS, ())
    )
