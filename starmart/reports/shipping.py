"""Reports on shipping times, open orders and freight."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    stack,
    to_date,
    try_divide,
    when,
    year,
)

from starmart.functions.dates import days_to_ship
from starmart.functions.money import MONEY, prorate_amount, or_zero
from starmart.operators.ordering import add_window_totals
from starmart.operators.quantiles import quantile_at
from starmart.operators.skew import hot_keys
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import (
    LINE_KEY,
    ORDER,
    dated_orders,
    join_and_number_lines,
    order_totals,
)
from starmart.sources.tables import Source, Sources


def shipping_time_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum days to ship per ship method and year.

    Unshipped orders and orders with negative shipping times are counted but excluded from these
    statistics. Percentiles come from a histogram with one row per duration rather than per order.
    """
    group_keys = ["ship_method_id", "year"]
    histogram = (
        Sources(spark, source)
        .headers.groupBy(
            "ship_method_id",
            year("order_date").alias("year"),
            days_to_ship().alias("days"),
        )
        .agg(count("*").alias("orders"))
    )
    days = col("days")
    order_cnt = col("orders")
    valid_days = col("valid_days")
    valid_order_cnt = when(days >= 0, order_cnt).otherwise(0)
    return (
        add_window_totals(histogram, group_keys, [days], through=valid_order_cnt)
        .withColumn("valid_days", when(days >= 0, days))
        .groupBy(*group_keys)
        .agg(
            F.sum(order_cnt).alias("order_cnt"),
            F.sum(when(days.isNull(), order_cnt).otherwise(0)).alias("unshipped_cnt"),
            F.sum(when(days < 0, order_cnt).otherwise(0)).alias("negative_cnt"),
            try_divide(F.sum(valid_days * order_cnt), F.sum(valid_order_cnt)).alias(
                "mean_days"
            ),
            quantile_at("valid_days", "through", Fraction(1, 2)).alias("median_days"),
            quantile_at("valid_days", "through", Fraction(9, 10)).alias("p90_days"),
            F.max(valid_days).alias("max_days"),
        )
    )


def open_order_backlog(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return the daily count and value of orders placed but not yet shipped, per ship method.

    Each order emits an opening delta on its order date and a closing delta on its ship date, so it
    produces two rows regardless of how long it stays open.
    """
    sources = Sources(spark, source)
    enters_backlog = col("ship_date").isNull() | (days_to_ship() > 0)
    open_event = ["date", lit(1), "total_sales"]
    close_event = [to_date("ship_date"), lit(-1), -col("total_sales")]
    daily_deltas = (
        order_totals(sources, span)
        .filter(enters_backlog)
        .select(
            "ship_method_id",
            stack(lit(2), *open_event, *close_event).alias("date", "orders", "value"),
        )
        .groupBy("ship_method_id", "date")
        .agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    )
    daily_series = (
        sources["ship_method"]
        .select("ship_method_id", span.each_day().alias("date"))
        .join(daily_deltas, ["ship_method_id", "date"], "left")
        .select("ship_method_id", "date", or_zero("orders"), or_zero("value"))
    )
    running_window = (
        Window.partitionBy("ship_method_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_series.select(
        "ship_method_id",
        "date",
        F.sum("orders").over(running_window).alias("open_orders"),
        F.sum("value").over(running_window).alias("open_value"),
    )


def freight_allocation(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Allocate each order's freight to its fact lines by quantity, preserving the exact total.

    Each allocation is the difference between consecutive rounded cumulative amounts, so rounding
    errors never accumulate. Returns have zero weight; an order with only returns is split evenly.
    """
    sources = Sources(spark, source)
    lines = sources.lines.select(
        ORDER, LINE_KEY, "product_id", greatest("order_qty", lit(0)).alias("weight")
    )
    orders = dated_orders(sources.headers, span).select(ORDER, "freight")
    numbered_lines = join_and_number_lines(
        lines, orders, hot_keys(lines, ORDER), carried=col("weight")
    )

    has_weight = col("carried_total") > 0
    weight = when(has_weight, col("weight")).otherwise(1)
    cumulative = when(has_weight, col("carried")).otherwise(col("line_item"))
    total = when(has_weight, col("carried_total")).otherwise(col("line_item_total"))
    freight = col("freight")
    line_freight = prorate_amount(freight, cumulative, total) - prorate_amount(
        freight, cumulative - weight, total
    )
    return numbered_lines.select(
        ORDER, "line_item", "product_id", line_freight.cast(MONEY).alias("line_freight")
    )
