"""Locate and read input tables, and write named Parquet tables.

A *location* is a folder with one Parquet table per name (``fact_orders`` or ``fact_orders.parquet``),
or ``catalog:<database>`` for tables in the Spark catalog.
"""

import secrets
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from orderlens.errors import ConfigurationError
from orderlens.schema import EXPORT_SCHEMA, TABLE_SCHEMAS, StarSchema
from orderlens.session import run_concurrently, get_shared_folder, create_local_table
from orderlens.sources import storage
from orderlens.sources.csv_files import read_numbered_lines, read_typed_csv

CATALOG_PREFIX = "catalog:"
MULTI_LINE_SETTING = "spark.orderlens.csv.multiLine"


def resolve_output_folder(spark: SparkSession, source: str, output: str | None) -> str:
    """Return ``output``, which must differ from ``source``, or a new path in the shared folder if it is None."""
    if output is None:
        return f"{get_shared_folder(spark)}/orderlens-output-{uuid.uuid4().hex}"
    if source.startswith(CATALOG_PREFIX):
        source = spark.catalog.getDatabase(
            source.removeprefix(CATALOG_PREFIX)
        ).locationUri
    if storage.qualify_path(spark, output) == storage.qualify_path(spark, source):
        raise ConfigurationError(
            "a job replaces tables in its output folder, so that must not be its input"
        )
    return output.rstrip("/")


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table in ``folder``, preferring ``<name>.parquet`` if it exists."""
    parquet_path = f"{folder}/{name}.parquet"
    return parquet_path if storage.exists(spark, parquet_path) else f"{folder}/{name}"


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether ``location`` contains the named table. Always true for a catalog database."""
    return location.startswith(CATALOG_PREFIX) or storage.exists(
        spark, table_path(spark, location, name)
    )


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table with the columns declared in ``TABLE_SCHEMAS``."""
    schema = TABLE_SCHEMAS[name]
    if location.startswith(CATALOG_PREFIX):
        return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}").select(
            *schema.names
        )
    return spark.read.schema(schema).parquet(table_path(spark, location, name))


def read_facts(spark: SparkSession, location: str) -> DataFrame:
    """Read the order line fact table."""
    return read_table(spark, location, "fact_orders")


def read_star(spark: SparkSession, location: str) -> StarSchema:
    """Read the three star schema tables."""
    return StarSchema(
        *(read_table(spark, location, name) for name in StarSchema._fields)
    )


def read_export(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw order export from a ``raw_order_lines`` table or from Parquet or CSV files."""
    if has_table(spark, source, "raw_order_lines"):
        return read_table(spark, source, "raw_order_lines")
    if source.rstrip("/").endswith(".parquet") or storage.glob_exists(
        spark, f"{source}/*.parquet"
    ):
        return spark.read.parquet(source).select(*EXPORT_SCHEMA.names).to(EXPORT_SCHEMA)
    return read_typed_csv(
        spark,
        source,
        multi_line=spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true",
    )


def read_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw CSV lines from an ``order_csv_lines`` table or directly from the incoming files."""
    if has_table(spark, source, "order_csv_lines"):
        return read_table(spark, source, "order_csv_lines")
    return read_numbered_lines(spark, source)


def input_fingerprint(
    spark: SparkSession, source: str, name: str = "raw_order_lines"
) -> str:
    """Return a fingerprint that changes when an input file is added, removed or modified. Reads only file metadata."""
    path = source
    if source.startswith(CATALOG_PREFIX):
        table = f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
        table_metadata = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table}
        ).collect()
        if not (
            path := {row.col_name: row.data_type for row in table_metadata}.get(
                "Location"
            )
        ):
            return uuid.uuid4().hex
    elif has_table(spark, source, name):
        path = table_path(spark, source, name)
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if the path does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not storage.exists(spark, path):
        return create_local_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_rows(rows: DataFrame, folder: str, name: str) -> None:
    """Append ``rows`` to the named table. If the table already has data, write only its existing columns."""
    spark = rows.sparkSession
    path = table_path(spark, folder, name)
    if storage.glob_exists(spark, f"{path}/*.parquet"):
        rows = rows.select(*spark.read.parquet(path).columns)
    # Use a random attempt ID: by default all appends share one temporary folder, so this write would also commit
    # any uncommitted files left by a killed run.
    rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    ).parquet(path, mode="append")


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table at ``folder/name`` with ``rows``, and read it back."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run ``replace_table`` concurrently for several independent tables."""
    written_dfs = run_concurrently(
        spark, (partial(replace_table, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, written_dfs))
