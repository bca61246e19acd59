"""Idempotent Parquet sinks for micro-batches."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderlens.session import create_local_table
from orderlens.sources import storage
from orderlens.sources.versions import Versions

_RUN_PREFIX = "batches-"


def append_batch(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch to its own table partition, overwriting that partition on replay.

    A replay must not be skipped: a stateful stream commits its state only when the rows are consumed.
    """
    batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def add_to_totals(
    delta_df: DataFrame, batch_id: int, path: str, keys: Sequence[str]
) -> None:
    """Add a batch's sums to a small table of running totals, published as one version per batch."""
    totals = Versions(delta_df.sparkSession, path)
    if totals.is_complete(batch_id):
        return
    if batch_id > 0:
        delta_df = delta_df.unionByName(totals.read(delta_df.schema, batch_id - 1))
    sums = (
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in delta_df.schema
        if f.name not in keys
    )
    totals.write(delta_df.groupBy(*keys).agg(*sums), batch_id)


@dataclass(frozen=True)
class ChangeLog:
    """A log of per-batch changes with tiered compaction.

    A *run* is a directory with the changes of consecutive batches. Every ``fan_in`` runs of one tier are compacted into
    one run of the next tier by ``merge``, which drops superseded rows. Read and write amplification are therefore
    logarithmic in the number of batches. The input runs of a compaction are no longer read and may be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def runs(self, before: float = math.inf) -> list[range]:
        """Return the fewest completed runs that cover all batch ids below ``before``, oldest first."""
        names = storage.glob_names(self.spark, f"{self.path}/{_RUN_PREFIX}*")
        bounds = (map(int, name.removeprefix(_RUN_PREFIX).split("-")) for name in names)
        selected_runs, next_batch_id = [], 0
        for run in sorted(
            (range(first, last + 1) for first, last in bounds),
            key=lambda run: (run.start, -run.stop),
        ):
            if (
                next_batch_id <= run.start
                and run.stop <= before
                and storage.is_complete(self.spark, self._folder(run))
            ):
                selected_runs.append(run)
                next_batch_id = run.stop
        return selected_runs

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the log with its ``batch`` column, including superseded rows."""
        return self._read(self.runs(before))

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and compact if due. Return the batch as stored."""
        batch_run = range(batch_id, batch_id + 1)
        batch_df.withColumn("batch", lit(batch_id).cast("long")).write.parquet(
            self._folder(batch_run), mode="overwrite"
        )
        span = 1
        while batch_run.stop % (span * self.fan_in) == 0:
            span *= self.fan_in
        compacted_run = range(batch_run.stop - span, batch_run.stop)
        if not storage.is_complete(self.spark, self._folder(compacted_run)):
            input_runs = [
                run
                for run in self.runs(compacted_run.stop)
                if run.start in compacted_run
            ]
            self.merge(self._read(input_runs)).write.parquet(
                self._folder(compacted_run), mode="overwrite"
            )
        return self._read([batch_run]).drop("batch")

    def _folder(self, run: range) -> str:
        return f"{self.path}/{_RUN_PREFIX}{run[0]}-{run[-1]}"

    def _read(self, runs: Sequence[range]) -> DataFrame:
        schema = f"{self.schema}, batch long"
        if not runs:
            return create_local_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, runs))
