"""Publish updates atomically by writing each one to a new versioned folder.

Readers use the highest version that is marked complete. Nothing is renamed, so this is as safe on an
object store as on HDFS, and older versions stay readable until a retention policy removes them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.session import create_local_table
from orderlens.sources import storage

_PREFIX = "version="


@dataclass(frozen=True)
class Versions:
    """Numbered versions of a dataset, stored under one folder."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the path of a version."""
        return f"{self.folder}/{_PREFIX}{version}"

    def numbers(self) -> list[int]:
        """Return all version numbers, including incomplete versions, in descending order."""
        names = storage.glob_names(self.spark, f"{self.folder}/{_PREFIX}*")
        return sorted((int(name.removeprefix(_PREFIX)) for name in names), reverse=True)

    def next_number(self) -> int:
        """Return the highest existing version number plus one, or 0 if there are no versions."""
        return max(self.numbers(), default=-1) + 1

    def is_complete(self, version: int) -> bool:
        """Return whether a version has a success marker."""
        return storage.is_complete(self.spark, self.path(version))

    def current(self) -> int | None:
        """Return the latest complete version number, or None if there is none."""
        return next(filter(self.is_complete, self.numbers()), None)

    def read(self, schema: StructType | str, version: int | None = None) -> DataFrame:
        """Read ``version``. Defaults to the current version, or an empty DataFrame if there is none."""
        version = self.current() if version is None else version
        if version is None:
            return create_local_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as ``version``, which defaults to the next version number."""
        df.write.parquet(
            self.path(self.next_number() if version is None else version),
            mode="overwrite",
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with the next version's path, mark the version complete and return the path."""
        version = self.next_number()
        write_fn(self.path(version))
        self.mark_complete(version)
        return self.path(version)

    def mark_complete(self, version: int) -> None:
        """Write the version's success marker, unless Spark has already written one."""
        if not self.is_complete(version):
            storage.write_text(
                self.spark, f"{self.path(version)}/{storage.SUCCESS_MARKER}"
            )
