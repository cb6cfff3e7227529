"""Order date and ship date extracts. The input includes orders outside the calendar's date range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    make_date,
    month,
    quarter,
    to_date,
    weekofyear,
)

from starmart.functions import dates
from starmart.functions.money import or_zero
from starmart.plans.calendar import (
    DEFAULT_SPAN,
    CalendarSpan,
    calendar,
    build_order_year_dates,
)
from starmart.plans.facts import ORDER
from starmart.sources.tables import Source, Sources


def _select_order_columns(
    spark: SparkSession, source: Source, **columns: Column
) -> DataFrame:
    return Sources(spark, source).headers.select(
        ORDER, *(column.alias(name) for name, column in columns.items())
    )


def _count_orders_by(
    spark: SparkSession, source: Source, **group_keys: Column
) -> DataFrame:
    return (
        _select_order_columns(spark, source, **group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("order_cnt"))
    )


def orders_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per day for every year that has orders, including days with zero orders."""
    date_spine = build_order_year_dates(Sources(spark, source).headers)
    daily_counts = _count_orders_by(spark, source, date=to_date("order_date"))
    return date_spine.join(daily_counts, "date", "left").select(
        "date", or_zero("order_cnt")
    )


ORDERS_PER_DAY_SQL = """
    WITH days AS (
        SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date
        FROM (SELECT DISTINCT year(order_date) AS year FROM sales_order_header)
    )
    SELECT date, count(sales_order_id) AS order_cnt
    FROM days LEFT JOIN sales_order_header ON date = order_date::DATE GROUP BY ALL
"""


def orders_per_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per day of the week (1 = Sunday, 7 = Saturday)."""
    return _count_orders_by(spark, source, day_of_week=dayofweek("order_date"))


ORDERS_PER_WEEKDAY_SQL = """
    SELECT dayofweek(order_date)::INT + 1 AS day_of_week, count(*) AS order_cnt FROM sales_order_header GROUP BY ALL
"""


def orders_per_sunday_week(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per week, with weeks starting on Sunday and split at year boundaries."""
    return _count_orders_by(
        spark,
        source,
        year=F.year("order_date"),
        week=dates.sunday_week_number("order_date"),
    )


ORDERS_PER_SUNDAY_WEEK_SQL = """
    SELECT year(order_date)::INT AS year,
           strftime(order_date, '%U')::INT + (dayofweek(date_trunc('year', order_date)) > 0)::INT AS week,
           count(*) AS order_cnt
    FROM sales_order_header GROUP BY ALL
"""


def orders_per_iso_week(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per ISO 8601 week."""
    return _count_orders_by(
        spark,
        source,
        year=dates.iso_week_year("order_date"),
        week=weekofyear("order_date"),
    )


ORDERS_PER_ISO_WEEK_SQL = """
    SELECT isoyear(order_date)::INT AS year, weekofyear(order_date)::INT AS week, count(*) AS order_cnt
    FROM sales_order_header GROUP BY ALL
"""


def orders_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per month, omitting months with no orders."""
    return _count_orders_by(spark, source, month_key=dates.month_key("order_date"))


ORDERS_PER_MONTH_SQL = """
    SELECT strftime(order_date, '%Y%m')::INT AS month_key, count(*) AS order_cnt FROM sales_order_header GROUP BY ALL
"""


def orders_per_season(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per month of the year ('Jan' to 'Dec') across all years."""
    return _count_orders_by(
        spark, source, month_abbrev=dates.month_abbrev("order_date")
    )


ORDERS_PER_SEASON_SQL = """
    SELECT strftime(order_date, '%b') AS month_abbrev, count(*) AS order_cnt FROM sales_order_header GROUP BY ALL
"""


def orders_per_ship_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per ship quarter; unshipped orders get a null year and the label 'Err'."""
    return _count_orders_by(
        spark, source, year=F.year("ship_date"), qtr=dates.quarter_label("ship_date")
    )


ORDERS_PER_SHIP_QUARTER_SQL = """
    SELECT year(ship_date)::INT AS year, if(ship_date IS NULL, 'Err', 'Q' || quarter(ship_date)) AS qtr,
           count(*) AS order_cnt
    FROM sales_order_header GROUP BY ALL
"""


def orders_in_calendar(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Inner join orders to the calendar to get their date keys. Only midnight timestamps match."""
    date_dim = broadcast(calendar(spark, span))
    join_condition = col("order_date") == col("date").cast("timestamp_ntz")
    return (
        Sources(spark, source)
        .headers.join(date_dim, join_condition)
        .select(ORDER, "bk_date_key")
    )


ORDERS_IN_CALENDAR_SQL = """
    SELECT sales_order_id, strftime(order_date, '%Y%m%d')::INT AS bk_date_key FROM sales_order_header
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
"""


def order_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Convert order and ship dates to yyyymmdd date keys."""
    return _select_order_columns(
        spark,
        source,
        order_key=dates.date_key("order_date"),
        ship_key=dates.date_key("ship_date"),
    )


ORDER_DATE_KEYS_SQL = """
    SELECT sales_order_id, strftime(order_date, '%Y%m%d')::INT AS order_key,
           strftime(ship_date, '%Y%m%d')::INT AS ship_key
    FROM sales_order_header
"""


def order_days(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate order and ship timestamps to dates."""
    return _select_order_columns(
        spark, source, order_day=to_date("order_date"), ship_day=to_date("ship_date")
    )


ORDER_DAYS_SQL = """
    SELECT sales_order_id, order_date::DATE AS order_day, ship_date::DATE AS ship_day FROM sales_order_header
"""


def order_date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the year, quarter, month, day of month and day of year from each order date."""
    extractors = {
        "year": F.year,
        "quarter": quarter,
        "month": month,
        "day": dayofmonth,
        "day_of_year": dayofyear,
    }
    return _select_order_columns(
        spark,
        source,
        **{name: extract("order_date") for name, extract in extractors.items()}
    )


ORDER_DATE_PARTS_SQL = """
    SELECT sales_order_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
           month(order_date)::INT AS month, day(order_date)::INT AS day, dayofyear(order_date)::INT AS day_of_year
    FROM sales_order_header
"""


def order_date_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the English weekday and month names for each order date."""
    return _select_order_columns(
        spark,
        source,
        day_name=dates.day_name("order_date"),
        month_name=dates.month_name("order_date"),
    )


ORDER_DATE_NAMES_SQL = """
    SELECT sales_order_id, dayname(order_date) AS day_name, monthname(order_date) AS month_name FROM sales_order_header
"""


def order_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month start and year end dates for each order."""
    year = F.year("order_date")
    month_start = make_date(year, month("order_date"), lit(1))
    year_end = make_date(year, lit(12), lit(31))
    return _select_order_columns(
        spark, source, first_of_month=month_start, last_of_year=year_end
    )


ORDER_PERIODS_SQL = """
    SELECT sales_order_id, date_trunc('month', order_date)::DATE AS first_of_month,
           make_date(year(order_date), 12, 31) AS last_of_year
    FROM sales_order_header
"""


def order_shipping_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the signed number of calendar days from order date to ship date for each order."""
    return _select_order_columns(spark, source, days_to_ship=dates.days_to_ship())


ORDER_SHIPPING_DAYS_SQL = """
    SELECT sales_order_id, (ship_date::DATE - order_date::DATE)::INT AS days_to_ship FROM sales_order_header
"""


def order_ages(
    spark: SparkSession, source: Source, as_of: str = "20180131"
) -> DataFrame:
    """Compute each order's age in days at `as_of`, a yyyymmdd date key."""
    return _select_order_columns(
        spark, source, age_days=datediff(dates.from_date_key(lit(as_of)), "order_date")
    )


ORDER_AGES_SQL = """
    SELECT sales_order_id, (DATE '2018-01-31' - order_date::DATE)::INT AS age_days FROM sales_order_header
"""


def payment_due_dates(spark: SparkSession, source: Source, days: int = 30) -> DataFrame:
    """Compute payment due dates by adding `days` to each order date."""
    return _select_order_columns(spark, source, due_date=date_add("order_date", days))


PAYMENT_DUE_DATES_SQL = (
    "SELECT sales_order_id, order_date::DATE + 30 AS due_date FROM sales_order_header"
)


def warranty_end_dates(
    spark: SparkSession, source: Source, years: int = 2
) -> DataFrame:
    """Add `years` to each order date; 29 February becomes 28 February in non-leap years."""
    return _select_order_columns(
        spark, source, warranty_end=add_months("order_date", 12 * years)
    )


WARRANTY_END_DATES_SQL = """
    SELECT sales_order_id, (order_date + INTERVAL 2 YEAR)::DATE AS warranty_end FROM sales_order_header
"""
