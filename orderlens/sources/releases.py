"""Manage releases: sets of tables published atomically so readers always see a consistent snapshot."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.errors import OrderLensError
from orderlens.sources import storage
from orderlens.sources.versions import Versions

EXPIRED_MARKER = "_EXPIRED"


def _release_versions(spark: SparkSession, output: str) -> Versions:
    return Versions(spark, f"{output}/releases")


def open_release(spark: SparkSession, output: str, fingerprint: str) -> str:
    """Return a new release folder, or resume the latest if it is incomplete and has the same input ``fingerprint``."""
    releases = _release_versions(spark, output)
    next_version = releases.next_number()
    marker = f"_MADE_FROM_{fingerprint}"
    if storage.exists(
        spark, f"{releases.path(next_version - 1)}/{marker}"
    ) and not releases.is_complete(next_version - 1):
        return releases.path(next_version - 1)
    storage.write_text(spark, f"{releases.path(next_version)}/{marker}")
    return releases.path(next_version)


def publish_release(spark: SparkSession, release_path: str) -> None:
    """Publish a release atomically by writing its success marker."""
    storage.write_text(spark, f"{release_path}/{storage.SUCCESS_MARKER}")


def has_releases(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` contains any release, complete or not."""
    return bool(_release_versions(spark, output).numbers())


def list_expired_releases(
    spark: SparkSession, output: str, retention_count: int
) -> list[str]:
    """Return the paths of all releases, complete or not, older than the latest ``retention_count`` published ones."""
    if retention_count < 1:
        raise ValueError("the current release must be kept")
    releases = _release_versions(spark, output)
    versions = releases.numbers()
    retained = list(islice(filter(releases.is_complete, versions), retention_count))
    return [
        releases.path(version)
        for version in versions
        if len(retained) == retention_count and version < retained[-1]
    ]


def expire_releases(spark: SparkSession, output: str, retention_count: int) -> None:
    """Write an ``_EXPIRED`` marker to each path from ``list_expired_releases`` for the storage cleanup job."""
    for release_path in list_expired_releases(spark, output, retention_count):
        if not storage.exists(spark, f"{release_path}/{EXPIRED_MARKER}"):
            storage.write_text(spark, f"{release_path}/{EXPIRED_MARKER}")


def get_current_release(spark: SparkSession, output: str) -> str:
    """Return the path of the latest published release."""
    releases = _release_versions(spark, output)
    if (version := releases.current()) is None:
        raise OrderLensError(f"nothing has been published in {output}")
    return releases.path(version)


def read_published(
    spark: SparkSession, output: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from the current release."""
    path = f"{get_current_release(spark, output)}/{name}"
    return (
        spark.read.schema(schema).parquet(path).select(*schema.names)
        if schema
        else spark.read.parquet(path)
    )
