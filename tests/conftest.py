import os
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tapeloom.settings import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS
from tapeloom.sources import scratch
from tests.market import make_edge_case_tables
from tests.support import write_data_folder

# These settings reduce the overhead of thousands of small jobs without affecting query plans.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
FAST_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session, deliberately not in UTC because results must not depend on the session time zone."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=FAST_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(work_dir / "checkpoints"))
        .config("spark.local.dir", str(work_dir / "local"))
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_JVM_OPTIONS} -Dderby.stream.error.file={work_dir}/derby.log",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with low size thresholds, so small inputs exercise the skewed-symbol and large-table code paths."""
    session = spark.newSession()
    for setting, limit in {SLICE_ROWS: 40, BROADCAST_BYTES: 0, TILE_ROWS: 16}.items():
        session.conf.set(setting.key, limit)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session


@pytest.fixture
def cluster(spark: SparkSession) -> Iterator[SparkSession]:
    """The session with a mocked cluster master URL. Its checkpoint directory is a plain path, like a shared mount."""
    with mock.patch.object(spark.sparkContext, "master", "spark://master:7077"):
        yield spark


@pytest.fixture
def warehouse_cluster(
    cluster: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """A mock cluster where only the warehouse is shared: Parquet writes to the checkpoint directory are discarded."""
    checkpoint_dir = cluster.conf.get("spark.checkpoint.dir")
    original_parquet = DataFrameWriter.parquet

    def write_if_shared(writer: DataFrameWriter, path: str, **options) -> None:
        if checkpoint_dir not in path:
            original_parquet(writer, path, **options)

    monkeypatch.setattr(scratch, "_known_shared", set())
    monkeypatch.setattr(DataFrameWriter, "parquet", write_if_shared)
    return cluster


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
