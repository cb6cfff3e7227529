"""Order extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from starmart.functions.dates import in_year, month_key
from starmart.functions.labels import channel
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import ORDER, dated_orders, total_by_order
from starmart.sources.tables import Source, Sources


def order_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders with their date and customer, sorted by order ID."""
    return (
        Sources(spark, source)
        .headers.select(ORDER, "order_date", "customer_id")
        .orderBy(ORDER)
    )


ORDER_REGISTER_SQL = (
    "SELECT sales_order_id, order_date, customer_id FROM sales_order_header ORDER BY 1"
)


def orders_of_year(spark: SparkSession, source: Source, year: int = 2016) -> DataFrame:
    """Return the orders placed in the given year."""
    return Sources(spark, source).headers.filter(in_year("order_date", year))


ORDERS_OF_YEAR_SQL = "SELECT * FROM sales_order_header WHERE year(order_date) = 2016"


def order_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's sales channel, treating a null `online_order_flag` as online."""
    return Sources(spark, source).headers.select(ORDER, channel())


ORDER_CHANNELS_SQL = """
    SELECT sales_order_id, if(online_order_flag IS FALSE, 'Retail', 'Online') AS channel FROM sales_order_header
"""


def order_sales_people(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's salesperson ID, replacing nulls with the unknown member key."""
    return (
        Sources(spark, source)
        .headers.select(ORDER, "sales_person_id")
        .fillna(UNKNOWN_KEY, "sales_person_id")
    )


ORDER_SALES_PEOPLE_SQL = """
    SELECT sales_order_id, coalesce(sales_person_id, -99) AS sales_person_id FROM sales_order_header
"""


def order_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct combinations of online flag, territory and ship method, including nulls."""
    return (
        Sources(spark, source)
        .headers.select("online_order_flag", "territory_id", "ship_method_id")
        .distinct()
    )


ORDER_ROUTES_SQL = "SELECT DISTINCT online_order_flag, territory_id, ship_method_id FROM sales_order_header"


def orders_with_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys, line count and billed total for each order that has lines, with no date filter."""
    sources = Sources(spark, source)
    return total_by_order(
        sources.lines,
        sources.headers.select(ORDER, "order_date", "customer_id", "territory_id"),
    )


ORDERS_WITH_TOTALS_SQL = """
    SELECT sales_order_id, count(*) AS line_item_cnt, sum(line_total) AS total_sales,
           order_date, customer_id, territory_id
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    GROUP BY ALL
"""


def monthly_order_size(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Compute the average fact lines per order and the maximum order total for each month in `span`."""
    sources = Sources(spark, source)
    return (
        sources.lines.transform(
            total_by_order, sources.headers.transform(dated_orders, span)
        )
        .groupBy(month_key("date").alias("month_key"))
        .agg(
            avg("line_item_cnt").alias("mean_lines"),
            F.max("total_sales").alias("largest_order"),
        )
    )


MONTHLY_ORDER_SIZE_SQL = """
    WITH per_order AS (
        SELECT sales_order_id, order_date, count(*) AS lines, sum(line_total) AS total
        FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
        WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
        GROUP BY ALL
    )
    SELECT strftime(order_date, '%Y%m')::INT AS month_key, avg(lines) AS mean_lines, max(total) AS largest_order
    FROM per_order GROUP BY ALL
"""
