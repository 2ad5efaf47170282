"""Working space in a folder that the cluster shares, where data outlives any single executor."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tapeloom.sources.files import Location, get_hadoop_conf

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# No table or database has a hyphen in its name, so this folder of the warehouse belongs to none.
_WAREHOUSE_FOLDER = "tapeloom-scratch"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Each application with the folders that it could choose from, and the one that proved shared.
_known_shared: set[tuple[str, tuple[str, ...], str]] = set()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new empty folder. It lasts until the enclosing ``scratch_scope`` ends, or else until the application does."""
    folder = Location(spark, _resolve_shared_folder(spark)).new_folder(label)
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders made inside the block when it ends, so that a long session does not pile them up.

    Write or collect a result inside the block in which it was built.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table. That cuts their lineage and tells the optimizer their true size."""
    return materialize_with_cleanup(rows.sparkSession, label, lambda: rows)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize what ``build`` returns, and at once remove the scratch tables and shuffle files that it needed."""
    path = create_scratch_folder(spark, label)
    with scratch_scope():
        rows = build()
        with _enable_shuffle_cleanup(spark):
            rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def frees_scratch(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a function of a DataFrame whose scratch tables are much larger than its result: keep only the result."""

    @wraps(report)
    def tidy_report(rows: DataFrame, *arguments, **keywords) -> DataFrame:
        return materialize_with_cleanup(
            rows.sparkSession,
            report.__name__,
            lambda: report(rows, *arguments, **keywords),
        )

    return tidy_report


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors while the block runs. Whatever is lost with an executor is computed again."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop a write's shuffle files when it ends. Otherwise they pile up until a garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, before)


def _resolve_shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder. Failing that, a cluster uses its warehouse, and one process Hadoop's working folder."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    # Under ``local-cluster`` the executors are processes of their own, which need not see the same folders.
    if context.master.partition("[")[0] == "local":
        return configured or f"{get_hadoop_conf(spark, 'hadoop.tmp.dir')}/tapeloom"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    folders = tuple(
        filter(
            None,
            (configured, warehouse and f"{warehouse.rstrip('/')}/{_WAREHOUSE_FOLDER}"),
        )
    )
    if not folders:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _find_first_shared_folder(spark, folders)


def _find_first_shared_folder(spark: SparkSession, folders: tuple[str, ...]) -> str:
    """The first of ``folders`` that all machines can write and read. It is chosen once per application."""
    application = spark.sparkContext.applicationId
    failure = None
    for folder in folders:
        if (application, folders, folder) in _known_shared:
            return folder
    for folder in folders:
        try:
            if _is_shared(spark, folder):
                _known_shared.add((application, folders, folder))
                return folder
            reason = "it is local to each machine"
        except (Py4JJavaError, PySparkException) as error:
            reason = failure = error
        logging.getLogger(__name__).warning(
            "%s cannot hold scratch tables: %s", folder, reason
        )
    raise ValueError(
        f"Every folder tried ({', '.join(folders)}) is local to each machine or cannot be written; "
        "set spark.checkpoint.dir to one that all share."
    ) from failure


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """A local path may be a shared mount, or each machine's own disk, where rows would be lost without an error.

    So as many tasks as there are cores write a row there, and all rows must be read back.
    """
    default_scheme = urlsplit(get_hadoop_conf(spark, "fs.defaultFS")).scheme
    if (urlsplit(folder).scheme or default_scheme) != "file":
        return True
    path = folder.removeprefix(f"{default_scheme}:")
    tasks = spark.sparkContext.defaultParallelism
    rows = spark.range(tasks, numPartitions=tasks)
    trial = Location(spark, path).new_folder("trial")
    try:
        rows.write.mode("append").parquet(trial.path)
        return spark.read.schema(rows.schema).parquet(trial.path).count() == tasks
    finally:
        trial.remove()
