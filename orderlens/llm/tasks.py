"""Helpers for running this package's Python code in Spark tasks, on Arrow batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import orderlens
from orderlens.session import get_shared_folder
from orderlens.sources import storage

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 256

_contexts_with_library = weakref.WeakSet()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    package_dir = Path(orderlens.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{storage.create_temp_folder(spark, get_shared_folder(spark))}/orderlens-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition of ``df`` as a stream of Arrow batches."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group of ``df`` as a single Arrow table. The caller must bound the group size."""
    _prepare_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches into slices of about ``max_bytes`` of ``text``, exceeding the limit by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def rows_to_batches(
    rows: Iterable[Sequence],
    schema: pa.Schema,
    size_func: Callable[[Sequence], int] | None = None,
) -> Batches:
    """Buffer rows into batches of about ``BATCH_BYTES``. ``size_func`` gives the byte size of a row's large values."""

    def build_batch(buffer: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*buffer), schema.types)
            ],
            schema,
        )

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + (size_func(row) if size_func else 0)
        if buffer_bytes >= BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
