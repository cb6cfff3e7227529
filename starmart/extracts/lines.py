"""Order line extracts. Duplicate source records are retained, as in the sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.dates import date_key
from starmart.functions.money import MONEY, sub_total
from starmart.operators.joins import lookup_join
from starmart.operators.skew import hot_keys
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan, calendar
from starmart.plans.facts import (
    LINE_KEY,
    ORDER,
    fact_lines,
    join_dimensions,
    join_and_number_lines,
)
from starmart.plans.variants import ALT
from starmart.sources.tables import Source, Sources


def lines_with_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join order lines to their headers to add the order date and customer, with no date filter."""
    sources = Sources(spark, source)
    return lookup_join(sources.lines, sources.headers, ORDER).select(
        ORDER, LINE_KEY, "order_date", "customer_id", "line_total"
    )


LINES_WITH_HEADERS_SQL = """
    SELECT sales_order_id, sales_order_detail_id, order_date, customer_id, line_total
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
"""


def lines_with_labels(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return the fact lines used by the order report, with their quarter, channel and territory."""
    sources = Sources(spark, source)
    lines = fact_lines(sources, span).withColumn("bk_date_key", date_key("date"))
    enriched_lines = join_dimensions(
        lines, calendar(spark, span), dimensions.build_territory_dim(sources)
    )
    return enriched_lines.select(
        LINE_KEY, "year", "qtr", "channel", "sales_territory", "line_total"
    )


LINES_WITH_LABELS_SQL = """
    SELECT sales_order_detail_id, year(order_date)::INT AS year, 'Q' || quarter(order_date) AS qtr,
           if(online_order_flag, 'Online', 'Retail') AS channel, name AS sales_territory, line_total
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN sales_territory USING (territory_id)
    WHERE year BETWEEN 2011 AND 2017 AND order_date = order_date::DATE AND online_order_flag IS NOT NULL
"""


def line_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number the lines of each order that has a header, starting from 1 in line ID order."""
    sources = Sources(spark, source)
    lines = sources.lines.select(ORDER, LINE_KEY)
    return join_and_number_lines(
        lines, sources.headers.select(ORDER), hot_keys(lines, ORDER)
    ).select(ORDER, LINE_KEY, "line_item")


LINE_NUMBERS_SQL = """
    SELECT sales_order_id, sales_order_detail_id,
           row_number() OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS line_item
    FROM sales_order_detail SEMI JOIN sales_order_header USING (sales_order_id)
"""


def last_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count, maximum line ID and latest line modification time for each order."""
    lines_by_order = Sources(spark, source).lines.groupBy(ORDER)
    return lines_by_order.agg(
        count("*").alias("line_item_cnt"),
        F.max(LINE_KEY).alias("last_line_id"),
        F.max("modified_date").alias("last_modified"),
    )


LAST_LINES_SQL = """
    SELECT sales_order_id, count(*) AS line_item_cnt, max(sales_order_detail_id) AS last_line_id,
           max(modified_date) AS last_modified
    FROM sales_order_detail GROUP BY ALL
"""


def billed_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the billed amounts for each product without rounding."""
    return (
        Sources(spark, source)
        .lines.groupBy("product_id")
        .agg(F.sum("line_total").alias("billed"))
    )


BILLED_PER_PRODUCT_SQL = (
    "SELECT product_id, sum(line_total) AS billed FROM sales_order_detail GROUP BY ALL"
)


def billed_as_money(spark: SparkSession, source: Source) -> DataFrame:
    """Round each line's billed total to four decimal places, with ties rounded away from zero."""
    return Sources(spark, source).lines.select(LINE_KEY, col("line_total").cast(MONEY))


BILLED_AS_MONEY_SQL = """
    SELECT sales_order_detail_id, round(line_total, 4)::DECIMAL(19, 4) AS line_total FROM sales_order_detail
"""


def discounted_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's expected subtotal as quantity times unit price, minus the discount."""
    return Sources(spark, source).lines.select(LINE_KEY, sub_total().alias("sub_total"))


DISCOUNTED_SUBTOTALS_SQL = """
    SELECT sales_order_detail_id,
           round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS sub_total
    FROM sales_order_detail
"""


def marked_up_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's subtotal using the `ALT` variant, which adds the discount."""
    return Sources(spark, source).lines.select(
        LINE_KEY, sub_total(ALT.discount_sign).alias("sub_total")
    )


MARKED_UP_SUBTOTALS_SQL = """
    SELECT sales_order_detail_id,
           round(order_qty * unit_price * (1 + unit_price_discount), 4)::DECIMAL(19, 4) AS sub_total
    FROM sales_order_detail
"""
