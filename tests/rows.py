"""Builders for source rows, with defaults for columns a test does not specify.

All test data created with these builders is synthetic.
"""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(38,6)": pa.decimal128(38, 6),
}


def header(order_id: int, day: str = "2014-03-05", **overrides) -> dict:
    keys = {
        "sales_order_id": order_id,
        "customer_id": 1,
        "territory_id": 1,
        "ship_method_id": 1,
    }
    return {
        **keys,
        "order_date": day,
        "online_order_flag": True,
        "modified_date": day,
        **overrides,
    }


def line(
    order_id: int,
    line_id: int,
    product: int = 1,
    qty: int = 1,
    price="10",
    rate="0",
    **overrides,
) -> dict:
    total = (qty * Decimal(price) * (1 - Decimal(rate))).quantize(Decimal("0.000001"))
    keys = {
        "sales_order_id": order_id,
        "sales_order_detail_id": line_id,
        "product_id": product,
        "special_offer_id": 1,
    }
    amounts = {
        "order_qty": qty,
        "unit_price": price,
        "unit_price_discount": rate,
        "line_total": total,
    }
    return {**keys, **amounts, "modified_date": "2014-03-05", **overrides}


def account(
    customer_id: int,
    person_id: int | None = None,
    store_id: int | None = None,
    **overrides,
) -> dict:
    keys = {"customer_id": customer_id, "person_id": person_id, "store_id": store_id}
    return {**keys, "modified_date": "2011-01-01", **overrides}


def person(
    entity_id: int,
    first_name: str | None,
    last_name: str | None,
    person_type: str = "IN",
) -> dict:
    names = {"first_name": first_name, "last_name": last_name}
    return {
        "business_entity_id": entity_id,
        "person_type": person_type,
        **names,
        "demographics": "<profile/>",
    }


def store(entity_id: int, name: str | None) -> dict:
    return {"business_entity_id": entity_id, "name": name, "demographics": "<profile/>"}


def product(
    product_id: int, subcategory_id: int | None, name: str | None = None, **overrides
) -> dict:
    labels = {
        "name": f"Product {product_id}" if name is None else name,
        "product_number": f"P-{product_id}",
    }
    keys = {"product_id": product_id, "product_subcategory_id": subcategory_id}
    return {**keys, **labels, "modified_date": "2011-01-01", **overrides}


def rows_from_tuples(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples to row dicts using the column order of the table's schema."""
    return [dict(zip(SCHEMAS[table], row)) for row in rows]


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = dict(SCHEMAS[table])
    if table in ("person", "store"):
        schema |= {"demographics": "string", "modified_date": "timestamp_ntz"}
    return pa.table(
        {
            name: pa.array(
                [_cast_value(row.get(name), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in schema.items()
        }
    )


def _cast_value(value, data_type: str):
    if isinstance(value, str) and data_type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return (
        Decimal(value)
        if value is not None and data_type.startswith("decimal")
        else value
    )


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
    return spark.createDataFrame(
        create_arrow_table(table, rows).select(list(SCHEMAS[table])), schema_ddl
    )


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            source_dir / f"{table}.parquet",
        )
    return str(source_dir)
