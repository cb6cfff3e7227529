"""Order-level reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, month, when

from starmart.crosscheck import get_crosscheck_sql
from starmart.functions.dates import date_key, in_year
from starmart.functions.labels import channel
from starmart.mart.refresh import refresh
from starmart.operators.quantiles import exact_quantiles
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan, calendar
from starmart.plans.facts import ORDER, join_dimensions, order_totals
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart
from starmart.storage.scratch import materialize


def build_order_report(mart: Mart) -> DataFrame:
    """Build the main report from a published mart: sales and line count per order, sorted by order id.

    Orders without an online flag or a known territory match no dimension row and are excluded.
    """
    orders = (
        mart.read("vw.fact_sales")
        .groupBy(ORDER, "bk_date_key", "online_order_flag", "territory_id")
        .agg(
            count("*").alias("line_item_cnt"), F.sum("line_total").alias("total_sales")
        )
    )
    return _add_order_labels(
        orders, mart.read("vw.dim_calendar"), mart.read("vw.dim_sales_territory")
    )


def published_order_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the views that the order report depends on, then build the report."""
    mart = Mart(spark, target)
    refresh(
        Sources(spark, source),
        mart,
        only=["vw.fact_sales", "vw.dim_calendar", "vw.dim_sales_territory"],
    )
    return build_order_report(mart)


def sales_by_order(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return sales and line count per order, like `build_order_report` but directly from the source tables."""
    sources = Sources(spark, source)
    orders = (
        order_totals(sources, span)
        .withColumn("bk_date_key", date_key("date"))
        .drop("date")
    )
    return _add_order_labels(
        orders, calendar(spark, span), dimensions.build_territory_dim(sources)
    )


PUBLISHED_ORDER_REPORT_SQL = get_crosscheck_sql(sales_by_order)


def _add_order_labels(
    orders: DataFrame, calendar_dim: DataFrame, territory_dim: DataFrame
) -> DataFrame:
    date_cols = ["year", "qtr", "quarter", "date", "month", "month_name"]
    joined = join_dimensions(orders, calendar_dim, territory_dim)
    return joined.select(
        ORDER, *date_cols, "sales_country", "channel", "line_item_cnt", "total_sales"
    ).orderBy(ORDER)


def monthly_order_count(
    spark: SparkSession, source: Source, year: int = 1996
) -> DataFrame:
    """Count one year's shop orders by month; months without orders are absent."""
    orders = Sources(spark, source)["orders"].filter(in_year("o_orderdate", year))
    return orders.groupBy(month("o_orderdate").alias("order_mnth")).agg(
        count("*").alias("order_cnt")
    )


def compute_order_values(sources: Sources, span: CalendarSpan) -> DataFrame:
    """Return the year, channel and `total_sales` of each order with fact lines and a non-null online flag."""
    orders = order_totals(sources, span).filter(col("online_order_flag").isNotNull())
    return orders.select(ORDER, F.year("date").alias("year"), channel(), "total_sales")


def order_value_outliers(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return orders more than `iqr_multiplier` IQRs below Q1 or above Q3 for their channel and year."""
    orders = materialize(compute_order_values(Sources(spark, source), span))
    group_keys = ["year", "channel"]
    quartiles = exact_quantiles(
        orders, group_keys, "total_sales", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    total = col("total_sales")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    outlier_side = when(total > q3 + margin, "high").when(total < q1 - margin, "low")
    # Safe to broadcast: there are at most two quartile rows per calendar year.
    return (
        orders.join(broadcast(quartiles), group_keys)
        .select(ORDER, *group_keys, total, q1, q3, outlier_side.alias("side"))
        .filter(col("side").isNotNull())
    )
