"""A conformed star schema that retains every order line by mapping missing keys to an unknown member."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starmart.functions.dates import date_key
from starmart.operators.joins import lookup_join
from starmart.operators.keys import UNKNOWN_KEY, conform_key, with_unknown_member
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan, calendar
from starmart.plans.facts import LINE_KEY, ORDER
from starmart.session import run_concurrently
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart

# The dimension table referenced by each order-level and line-level foreign key.
_ORDER_KEYS = {
    "bk_date_key": "star.dim_calendar",
    "customer_id": "star.dim_customer",
    "sales_person_id": "star.dim_sales_person",
    "territory_id": "star.dim_sales_territory",
    "ship_method_id": "star.dim_ship_method",
}
_LINE_KEYS = {
    "product_id": "star.dim_product",
    "special_offer_id": "star.dim_special_offer",
}

DIMENSION_BY_KEY = _ORDER_KEYS | _LINE_KEYS


def store_conformed_star(
    sources: Sources, mart: Mart, span: CalendarSpan = DEFAULT_SPAN
) -> None:
    """Store seven dimensions, each with one unknown member, and `star.fact_sales` over them.

    The fact has one row per distinct line, also without a header, and every key of it finds
    exactly one member. An order's keys are checked once per order, not once per line.
    """
    dims_by_key = _build_dimensions(sources, span)
    run_concurrently(
        mart.spark,
        [
            partial(mart.replace, DIMENSION_BY_KEY[key], df)
            for key, df in dims_by_key.items()
        ],
    )

    orders = headers = sources.headers.withColumn(
        "bk_date_key", date_key("order_date")
    ).select(ORDER, *_ORDER_KEYS)
    for key, table in _ORDER_KEYS.items():
        orders = conform_key(orders, mart.read(table), key, keys_from=headers)

    lines = sources.lines.select(
        LINE_KEY, ORDER, *_LINE_KEYS, "order_qty", "line_total"
    ).distinct()
    for key, table in _LINE_KEYS.items():
        lines = conform_key(lines, mart.read(table), key, keys_from=sources.lines)

    order_keys = [coalesce(key, lit(UNKNOWN_KEY)).alias(key) for key in _ORDER_KEYS]
    fact = lookup_join(lines, orders, ORDER, "left", keys_from=sources.lines)
    mart.replace(
        "star.fact_sales",
        fact.select(
            LINE_KEY, ORDER, *order_keys, *_LINE_KEYS, "order_qty", "line_total"
        ),
    )


def _build_dimensions(sources: Sources, span: CalendarSpan) -> dict[str, DataFrame]:
    offers = dimensions.build_special_offer_dim(sources).withColumnRenamed(
        "bk_spec_offer_id", "special_offer_id"
    )
    dim_specs = {
        "bk_date_key": (calendar(sources.spark, span), {}),
        "customer_id": (sources["sales_customer"], {}),
        "sales_person_id": (
            dimensions.get_known_sales_people(sources),
            dimensions.NO_SALES_PERSON,
        ),
        "territory_id": (
            dimensions.build_territory_dim(sources),
            {"sales_territory": "Unknown"},
        ),
        "ship_method_id": (
            dimensions.build_ship_method_dim(sources),
            {"ship_method": "Unknown"},
        ),
        "product_id": (sources["product"], {"name": "Unknown"}),
        "special_offer_id": (offers, {"special_offer_desc": "Unknown"}),
    }
    return {
        key: with_unknown_member(df, key, **unknown_labels)
        for key, (df, unknown_labels) in dim_specs.items()
    }


def fact_sales_conformed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the conformed star schema and return its fact table, which contains each line exactly once."""
    mart = Mart(spark, target)
    store_conformed_star(Sources(spark, source), mart)
    return mart.read("star.fact_sales")
