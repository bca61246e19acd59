"""Test data builders and helpers for comparing DataFrames with DuckDB query results."""

import contextlib
import datetime
import io
import math
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.schema import TABLE_SCHEMAS, StarSchema
from orderlens.session import create_local_table

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def _to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


# The names and locations in these rows are synthetic test data.
def customer(customer_id: str = "C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Ada Example",
        "segment": "Consumer",
        "country": "Testland",
        "city": "Sampleton",
        "state": "North State",
        "postal_code": "05401",
        "region": "West",
    } | changes


def product(product_id: str = "P1", **changes) -> dict:
    attributes = {
        "product_name": "Tape",
        "category": "Office",
        "sub_category": "Adhesives",
    }
    return {"product_id": product_id} | attributes | changes


def raw_line(row_id: int | None = 1, sales=10, **changes) -> dict:
    order = {
        "order_id": "O1",
        "order_date": "01/03/2017",
        "ship_date": "4/3/2017",
        "ship_mode": "Standard Class",
    }
    return (
        {"row_id": row_id, "sales": _to_decimal(sales)}
        | order
        | customer()
        | product()
        | changes
    )


def fact(
    row_id: int, order_date: str = "2017-03-01", sales=10, days: int = 3, **changes
) -> dict:
    return {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": parse_date(order_date),
        "ship_date": parse_date(order_date) + datetime.timedelta(days),
        "ship_mode": "Standard Class",
        "customer_id": "C1",
        "product_id": "P1",
        "sales": _to_decimal(sales),
    } | changes


def csv_record(**changes) -> str:
    """Build a CSV export line. Values in ``changes`` are written verbatim, without quoting or escaping."""
    values = raw_line() | changes
    return ",".join(
        str(values[name]) for name in TABLE_SCHEMAS["raw_order_lines"].names
    )


def csv_file(
    name: str,
    lines: list[str],
    received_on: str = "2018-01-01",
    header: str | None = None,
) -> list[dict]:
    header = header or ",".join(
        column.replace("_", " ").title()
        for column in TABLE_SCHEMAS["raw_order_lines"].names
    )
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "received_on": parse_date(received_on),
            "line_text": text,
        }
        for line_no, text in enumerate([header, *lines], 1)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return create_local_table(
        spark, schema, [[row[column] for column in schema.names] for row in rows]
    )


def export(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_order_lines", list(rows))


def make_star_schema(
    spark: SparkSession,
    facts: list[dict],
    customers: list | None = None,
    products: list | None = None,
) -> StarSchema:
    return StarSchema(
        table(spark, "dim_customers", customers or [customer()]),
        table(spark, "dim_products", products or [product()]),
        table(spark, "fact_orders", facts),
    )


def append_parquet_file(folder: Path, name: str, rows: list[dict]) -> str:
    """Add one Parquet file to a table in ``folder`` and return that folder."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.glob("*.parquet")))
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
        path / f"{file_index}.parquet",
    )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, [])
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def executed_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plan of each query it executes."""

    def get_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        history = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            entry.executionId(): entry
            for entry in map(history.apply, range(history.size()))
        }

    previous = get_executions()
    action()
    return [
        entry.physicalPlanDescription()
        for exec_id, entry in get_executions().items()
        if exec_id not in previous
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register the tables in ``folder`` as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``query``."""
    connection = connect(folder)
    duckdb_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    columns = [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(collect_rows(df), connection.sql(query).fetchall())
