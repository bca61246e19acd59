"""Schemas for the order export and the warehouse tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

EXPORT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)
DATE_COLUMNS = ("order_date", "ship_date")

# The daily refresh drops order lines with a null in any of these columns.
KEY_COLUMNS = ("row_id", "order_id", "customer_id", "product_id", "order_date")
# The warehouse load rejects order lines with a null in any of these columns.
NOT_NULL_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != "postal_code")

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")
FACT_ATTRIBUTES = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
)

# Primary key of each warehouse table, in load order.
PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "fact_orders": "row_id",
}

# Maximum length of each warehouse string column, in characters.
MAX_WIDTHS = {
    "order_id": 20,
    "ship_mode": 20,
    "customer_id": 20,
    "customer_name": 50,
    "segment": 20,
    "country": 50,
    "city": 30,
    "state": 50,
    "postal_code": 10,
    "region": 20,
    "product_id": 30,
    "category": 30,
    "sub_category": 30,
    "product_name": 200,
}

MONEY = DecimalType(12, 4)


def _build_schema(columns: tuple[str, ...], **types: DataType) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


_LINE_TYPES = {
    "row_id": LongType(),
    "order_date": DateType(),
    "ship_date": DateType(),
    "sales": MONEY,
}

EXPORT_SCHEMA = _build_schema(EXPORT_COLUMNS, row_id=LongType(), sales=MONEY)
LINE_SCHEMA = _build_schema(EXPORT_COLUMNS, **_LINE_TYPES)

TABLE_SCHEMAS = {
    "raw_order_lines": EXPORT_SCHEMA,
    "order_csv_lines": _build_schema(
        ("file_name", "line_no", "received_on", "line_text"),
        line_no=LongType(),
        received_on=DateType(),
    ),
    "dim_customers": _build_schema(("customer_id", *CUSTOMER_ATTRIBUTES)),
    "dim_products": _build_schema(("product_id", *PRODUCT_ATTRIBUTES)),
    "fact_orders": _build_schema(("row_id", *FACT_ATTRIBUTES), **_LINE_TYPES),
}


class StarSchema(NamedTuple):
    """The warehouse tables, with one row per customer, product and order line respectively."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_orders: DataFrame
