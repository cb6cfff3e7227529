"""Required columns for each source table. Extra columns, such as XML documents, are allowed."""

from collections.abc import Collection

from pyspark.sql import DataFrame

SCHEMAS = {
    "sales_order_header": {
        "sales_order_id": "bigint",
        "order_date": "timestamp_ntz",
        "ship_date": "timestamp_ntz",
        "online_order_flag": "boolean",
        "customer_id": "bigint",
        "sales_person_id": "bigint",
        "territory_id": "bigint",
        "ship_method_id": "bigint",
        "freight": "decimal(19,4)",
        "order_comment": "string",
        "modified_date": "timestamp_ntz",
    },
    "sales_order_detail": {
        "sales_order_id": "bigint",
        "sales_order_detail_id": "bigint",
        "product_id": "bigint",
        "special_offer_id": "bigint",
        "order_qty": "int",
        "unit_price": "decimal(19,4)",
        "unit_price_discount": "decimal(19,4)",
        "line_total": "decimal(38,6)",
        "modified_date": "timestamp_ntz",
    },
    "sales_customer": {
        "customer_id": "bigint",
        "person_id": "bigint",
        "store_id": "bigint",
        "territory_id": "bigint",
        "modified_date": "timestamp_ntz",
    },
    "person": {
        "business_entity_id": "bigint",
        "person_type": "string",
        "name_style": "boolean",
        "title": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "suffix": "string",
        "email_promotion": "int",
    },
    "store": {
        "business_entity_id": "bigint",
        "name": "string",
        "sales_person_id": "bigint",
    },
    "sales_person": {"business_entity_id": "bigint"},
    "product": {
        "product_id": "bigint",
        "name": "string",
        "product_number": "string",
        "product_subcategory_id": "bigint",
        "list_price": "decimal(19,4)",
        "modified_date": "timestamp_ntz",
    },
    "product_subcategory": {
        "product_subcategory_id": "bigint",
        "product_category_id": "bigint",
        "name": "string",
    },
    "product_category": {
        "product_category_id": "bigint",
        "name": "string",
        "description": "string",
    },
    "sales_territory": {
        "territory_id": "bigint",
        "name": "string",
        "country_region_code": "string",
        "territory_group": "string",
    },
    "ship_method": {"ship_method_id": "bigint", "name": "string"},
    "special_offer": {
        "special_offer_id": "bigint",
        "description": "string",
        "discount_pct": "decimal(10,4)",
        "offer_type": "string",
        "category": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "min_qty": "int",
        "max_qty": "int",
    },
    # Orders from a separate shop system, which is not part of the mart.
    "orders": {"o_orderdate": "timestamp_ntz"},
}


class SchemaError(ValueError):
    """A source table doesn't match its declared schema."""


class MissingColumnError(SchemaError):
    """A source table is missing a required column."""


def schema_ddl(table: str, columns: Collection[str] | None = None) -> str:
    """Return the declared schema of `table` as a DDL string, optionally limited to `columns`."""
    return ", ".join(
        f"{name} {SCHEMAS[table][name]}" for name in columns or SCHEMAS[table]
    )


def validate_schema(
    df: DataFrame, table: str, columns: Collection[str] | None = None
) -> None:
    """Raise `SchemaError` unless `df` has the columns and types declared for `table`, optionally limited to `columns`."""
    expected = {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in expected if name not in actual]:
        raise MissingColumnError(f"{table} lacks {', '.join(missing)}")
    if mismatches := [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")
