"""Manage tables in the Spark catalog or in an external SQL database.

Session settings prefixed with ``spark.orderlens.jdbc.`` configure the external database. They are passed
to Spark's JDBC source as options: ``url``, ``user``, ``password``, ``driver``, ``numPartitions``, ...
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.errors import DataQualityError
from orderlens.schema import TABLE_SCHEMAS, StarSchema
from orderlens.session import create_local_table
from orderlens.sources import storage

JDBC_SETTING_PREFIX = "spark.orderlens.jdbc."

# A cluster can open far more connections than a database accepts, so limit write parallelism by default.
_JDBC_DEFAULTS = {"numPartitions": "32", "batchsize": "10000"}
# Rename statements for dialects that do not support ALTER TABLE ... RENAME TO.
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {} TO {}",
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
    "teradata": "RENAME TABLE {} TO {}",
}


def jdbc_options(spark: SparkSession) -> dict[str, str] | None:
    """Return the JDBC options for the external database, or None if no URL is configured."""
    if not spark.conf.get(f"{JDBC_SETTING_PREFIX}url", None):
        return None
    return _JDBC_DEFAULTS | {
        name.removeprefix(JDBC_SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_SETTING_PREFIX)
    }


def create_database(spark: SparkSession, folder: str, name: str | None = None) -> str:
    """Create a catalog database in ``folder`` if it does not exist, and return its name.

    The default name is derived from the folder, so runs with different outputs never share tables.
    """
    folder = storage.qualify_path(spark, folder)
    name = name or f"orderlens_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": folder},
    )
    return name


@contextmanager
def staging_table(rows: DataFrame, database: str) -> Iterator[DataFrame]:
    """Write ``rows`` to a staging table in a catalog database, yield it and drop it on exit."""
    spark = rows.sparkSession
    table = f"{database}.staging_{uuid.uuid4().hex}"
    rows.write.saveAsTable(table, format="parquet")
    try:
        yield spark.table(table)
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})


def _replace_catalog_table(rows: DataFrame, table: str) -> None:
    # An explicit path allows the overwrite even if the table is not registered in this session's catalog.
    catalog = rows.sparkSession.catalog
    database, _, name = table.rpartition(".")
    folder = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
    rows.write.saveAsTable(
        table, format="parquet", mode="overwrite", path=f"{folder}/{name}"
    )


def create_star_schema(spark: SparkSession, database: str) -> None:
    """Create the three empty warehouse tables in a catalog database, replacing any existing ones."""
    for name in StarSchema._fields:
        derived_columns_ddl = (
            ", delivery_days INT, is_delayed INT" if name == "fact_orders" else ""
        )
        _replace_catalog_table(
            create_local_table(
                spark, TABLE_SCHEMAS[name].toDDL() + derived_columns_ddl
            ),
            f"{database}.{name}",
        )


def set_catalog_table_location(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Point a catalog table at committed Parquet data. Atomic only for an external table with the same schema."""
    sql_params = {"table": table, "path": storage.qualify_path(spark, path)}
    catalog = spark.catalog
    is_external = (
        catalog.tableExists(table) and catalog.getTable(table).tableType == "EXTERNAL"
    )
    if (
        is_external
        and spark.table(table).schema.simpleString() == schema.simpleString()
    ):
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", sql_params)
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_params)
        catalog.createTable(table, sql_params["path"], "parquet", schema)


def overwrite_table(
    rows: DataFrame, table: str, jdbc: dict[str, str] | None = None
) -> DataFrame:
    """Overwrite a table in the catalog or the ``jdbc`` database with ``rows``, and read it back."""
    if jdbc is not None:
        return replace_database_tables(rows.sparkSession, {table: rows}, jdbc)[table]
    _replace_catalog_table(rows, table)
    return rows.sparkSession.table(table)


def replace_database_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    jdbc: dict[str, str],
    verify: Callable[[dict[str, DataFrame]], None] | None = None,
) -> dict[str, DataFrame]:
    """Replace a set of tables in the ``jdbc`` database, and read them back.

    Each table is written to ``<name>_staging`` and its row count is checked. The staged tables are passed to
    ``verify``, then swapped in, in the given order and in one transaction. On databases without transactional DDL,
    the swap can be interrupted between renames, but readers never see a partially loaded table.
    """
    read_options, staged_tables = {}, {}
    for name, df in tables.items():
        staging_options = {"dbtable": f"{name}_staging", "truncate": "false"}
        df.write.format("jdbc").options(**jdbc | staging_options).mode(
            "overwrite"
        ).save()
        read_options[name] = jdbc | _parallel_read_options(df)
        staged_tables[name] = (
            spark.read.format("jdbc")
            .options(**read_options[name] | staging_options)
            .load()
        )
        # Tasks commit independently, so a task retried after its commit inserts duplicate rows.
        if (actual_count := staged_tables[name].count()) != (
            expected_count := df.count()
        ):
            raise DataQualityError(
                f"{name} was staged with {actual_count} rows instead of {expected_count}; publish it again"
            )
    if verify:
        verify(staged_tables)
    _swap_in_staged_tables(spark, tables, jdbc)
    return {
        name: spark.read.format("jdbc")
        .options(**read_options[name] | {"dbtable": name})
        .load()
        for name in tables
    }


def _parallel_read_options(rows: DataFrame) -> dict[str, str | int]:
    """Return JDBC options that partition a read by ``row_id`` range, if that column exists."""
    if "row_id" not in rows.columns:
        return {}
    min_id, max_id = rows.agg(F.min("row_id"), F.max("row_id")).first()
    return {
        "partitionColumn": "row_id",
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
    }


def _swap_in_staged_tables(
    spark: SparkSession, table_names: Iterable[str], jdbc: dict[str, str]
) -> None:
    jvm = spark._jvm
    jdbc_package = jvm.org.apache.spark.sql.execution.datasources.jdbc
    options = {
        name: jdbc_package.JdbcOptionsInWrite(
            jvm.PythonUtils.toScalaMap(jdbc | {"dbtable": name})
        )
        for name in table_names
    }
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(jdbc["url"])
    rename_sql = _RENAME_SQL_BY_DIALECT.get(
        jdbc["url"].split(":")[1].lower(), "ALTER TABLE {} RENAME TO {}"
    )
    with closing(
        dialect.createConnectionFactory(next(iter(options.values()))).apply(-1)
    ) as connection:
        existing_tables = [
            name
            for name in options
            if jdbc_package.JdbcUtils.tableExists(connection, options[name])
        ]
        connection.setAutoCommit(False)
        try:
            with closing(connection.createStatement()) as statement:
                for name in options:
                    if name in existing_tables:
                        statement.executeUpdate(dialect.dropTable(name))
                    statement.executeUpdate(rename_sql.format(f"{name}_staging", name))
            connection.commit()
        finally:
            connection.rollback()
