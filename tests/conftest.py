import os
import threading
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeworks.session import build_session
from hazeworks.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_data_folder
from tests.worked import QueryRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "200",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def example(spark, tmp_path) -> Callable[..., QueryRunner]:
    return partial(QueryRunner, spark, tmp_path)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks twice a second."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(0.5):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()
