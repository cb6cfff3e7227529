"""Jobs that build the mart, or one of its objects, and return the stored result.

Each job writes under `target`, which defaults to a new directory in the session's shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.mart.refresh import build_inventory, refresh
from starmart.mart.staging import stage
from starmart.plans import dimensions
from starmart.plans.calendar import (
    CalendarSpan,
    calendar,
    build_order_year_dates,
    add_calendar_attributes,
)
from starmart.plans.variants import ALT, MAIN, Variant
from starmart.sources.arrivals import HISTORY_LOADS, LoadWindow
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart


def mart_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    variant: Variant = MAIN,
    runs: int = 2,
) -> DataFrame:
    """Refresh the target `runs` times and return the row count of every object in it.

    This is the acceptance run for a new deployment: the refresh must be idempotent, so a second run
    must not change any count. Scheduled rebuilds call `starmart.refresh`, which runs once.
    """
    mart = Mart(spark, target)
    sources = Sources(spark, source)
    for _ in range(runs):
        refresh(sources, mart, variant)
    return build_inventory(mart, variant)


def mart_refresh_alt(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run the acceptance refresh for the alternative variant: four years, no staged channels, no summary."""
    return mart_refresh(spark, source, target, ALT)


def fact_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the line-grain fact: line number, eight dimension keys, days to ship and discounted subtotal."""
    return _stage_and_publish_view(spark, source, target, "vw.fact_sales")


def fact_sales_alt(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the alternative line-grain fact: four years, the discount added, and all amounts as money."""
    return _stage_and_publish_view(spark, source, target, "vw.fact_sales", ALT)


def fact_sales_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the order-grain fact: dimension keys, line count and the sum of the rounded line subtotals."""
    return _stage_and_publish_view(spark, source, target, "vw.fact_sales_summary")


def dim_calendar(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    years: int | None = None,
) -> DataFrame:
    """Build a calendar dimension for the years in which orders were placed, covering every order date.

    If `start` or `years` is given, cover that span instead; an omitted one defaults to the mart's setting.
    """
    if start is None and years is None:
        return add_calendar_attributes(
            build_order_year_dates(Sources(spark, source).headers)
        )
    return calendar(
        spark,
        CalendarSpan(
            start or MAIN.span.start, MAIN.span.years if years is None else years
        ),
    )


def dim_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the dimension of categorized products and their hierarchy, stored sorted by its unique key."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_product")


def dim_product_with_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return all products, with uncategorized ones flagged, so that reports don't drop their sales."""
    return dimensions.build_product_dim(Sources(spark, source), keep_orphans=True)


def dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the customer dimension. An account's sold-to party is the store if it has a name, else the person."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_customer")


def dim_customer_alt(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the alternative customer dimension, which keeps single-part names."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_customer", ALT)


def dim_sales_person(
    spark: SparkSession, source: Source, target: str | None = None, runs: int = 2
) -> DataFrame:
    """Build the salesperson dimension, which has exactly one unknown member after any number of `runs`."""
    mart = Mart(spark, target)
    sources = Sources(spark, source)
    for _ in range(runs):
        refresh(sources, mart, only=["vw.dim_sales_person"])
    return mart.read("vw.dim_sales_person")


def dim_sales_territory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the territory dimension with country names; unmapped country codes become 'Error'."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_sales_territory")


def dim_sales_territory_alt(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the alternative territory dimension; unmapped country codes get no country name."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_sales_territory", ALT)


def dim_channel(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the channel dimension: one labelled row per distinct online flag value in the orders."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_channel")


def dim_ship_method(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the ship method dimension with each method's id and name."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_ship_method")


def dim_special_offer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the special offer dimension with each offer's rate, validity dates and quantity limits."""
    return _stage_and_publish_view(spark, source, target, "vw.dim_special_offer")


def stage_order_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[LoadWindow] = (
        HISTORY_LOADS[0],
        HISTORY_LOADS[-1],
        HISTORY_LOADS[-1],
    ),
) -> DataFrame:
    """Stage a snapshot of the order lines as of each of `loads`, and return the staged table.

    Each snapshot overwrites the previous one. The default is an old snapshot, then the current one
    and its rerun, after which the table matches the source exactly.
    """
    mart = Mart(spark, target)
    lines = Sources(spark, source).lines
    for load in loads:
        stage(mart, "sales_order_detail", load.snapshot(lines))
    return mart.read("stg.sales_order_detail")


def stage_person_columns(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage the person table, pruning its XML column from the read, and return the staged table."""
    mart = Mart(spark, target)
    stage(mart, "person", Sources(spark, source)["person"])
    return mart.read("stg.person")


def _stage_and_publish_view(
    spark: SparkSession,
    source: Source,
    target: str | None,
    view: str,
    variant: Variant = MAIN,
) -> DataFrame:
    """Stage a view's input tables, publish the view, and return it."""
    mart = Mart(spark, target)
    refresh(Sources(spark, source), mart, variant, only=[view])
    return mart.read(view)
