"""Spark session configuration, shared temporary storage and concurrent execution of independent actions."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.errors import ConfigurationError
from orderlens.sources import storage

T = TypeVar("T")

# Streaming state grows with the number of orders, so store it off-heap and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job can exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_STORE_SETTINGS,
}

MAX_CONCURRENT_ACTIONS = 6

ROWS_PER_PARTITION = 500_000
# Keeps a partition within ROWS_PER_PARTITION, unless rows compress to about 16 bytes or less.
_FILE_BYTES_PER_PARTITION = 8 << 20
# These limits are in compressed bytes. Order lines and IDs are about ten times larger in a sort or hash table.
_MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    # A Parquet row group cannot be split across read tasks.
    "parquet.block.size": 16 << 20,
}
# By default, Spark adds an open cost of 4 MB per file when packing files into a partition.
_MAX_FILES_PER_TASK = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("orderlens").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="orderlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Cap partition sizes and scale the shuffle partition count to sort ``row_count`` rows in memory.

    The overrides apply to the whole session until the context exits. Stricter session settings are preserved.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name, str(size))), size)
        for name, size in _MAX_TASK_BYTES.items()
    }
    settings["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_PARTITION)
    )
    with _override_conf(spark, settings):
        yield


def bounded_tasks_by_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a ``bounded_tasks`` context for file-backed ``rows``, estimating the count from file sizes to avoid a scan."""
    with _override_conf(
        rows.sparkSession,
        {"spark.sql.files.maxPartitionBytes": _FILE_BYTES_PER_PARTITION},
    ):
        num_partitions = rows.rdd.getNumPartitions()
    return bounded_tasks(rows.sparkSession, num_partitions * ROWS_PER_PARTITION)


def bounded_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap records per file so a bounded task reads at most ``ROWS_PER_PARTITION`` rows, regardless of compression."""
    return _override_conf(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": ROWS_PER_PARTITION
            // _MAX_FILES_PER_TASK
        },
    )


def create_local_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpointed``, this enables column pruning and size statistics."""
    spark = rows.sparkSession
    path = storage.create_temp_folder(spark, get_shared_folder(spark))
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action in a background thread.

    On exit, wait for all submitted actions and raise if any failed. Actions inherit the caller's job group
    and tags, so cancelling the caller cancels them too.
    """
    futures = []

    def submit(action: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
