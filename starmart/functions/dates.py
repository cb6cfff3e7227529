"""Date expressions that avoid time-zone-aware timestamps, so results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofweek,
    dayofyear,
    element_at,
    expr,
    extract,
    floor,
    lit,
    make_date,
    month,
    quarter,
    split,
    substring,
    trunc,
)

# English names, in the order of Spark's `dayofweek` and `month`.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"

DAYS_TO_SHIP_SQL = "datediff(ship_date, order_date)"


def day(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def midnight_timestamp(value: date) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_midnight(column: str) -> Column:
    return col(column) == col(column).cast("date").cast("timestamp_ntz")


def in_date_range(column: str, start: date, end: date) -> Column:
    """Check `start <= column < end` without transforming the column, to allow predicate pushdown."""
    return (col(column) >= midnight_timestamp(start)) & (
        col(column) < midnight_timestamp(end)
    )


def in_year(column: str, year: int) -> Column:
    return in_date_range(column, date(year, 1, 1), date(year + 1, 1, 1))


def month_key(column: str) -> Column:
    """Return the integer yyyymm month key."""
    return F.year(column) * 100 + month(column)


def date_key_sql(column: str) -> str:
    """Build a SQL expression for the integer yyyymmdd date key."""
    return f"year({column}) * 10000 + month({column}) * 100 + day({column})"


def date_key(column: str) -> Column:
    return expr(date_key_sql(column))


def from_date_key(key: Column) -> Column:
    """Convert an integer or string yyyymmdd key to a date."""
    key = key.cast("int")
    return make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def sunday_week_number(column: Column | str) -> Column:
    """Return the week number (1 to 54), where week 1 contains 1 January and later weeks start on Sunday."""
    year_start_offset = dayofweek(trunc(column, "year")) - 1
    return (floor((dayofyear(column) - 1 + year_start_offset) / 7) + 1).cast("int")


def iso_week_year(column: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year, which can differ from the calendar year near year boundaries."""
    return extract(lit("YEAROFWEEK"), column)


def day_name(column: Column | str) -> Column:
    return element_at(split(lit(DAY_NAMES), " "), dayofweek(column))


def month_name(column: Column | str) -> Column:
    return element_at(split(lit(MONTH_NAMES), " "), month(column))


def month_abbrev(column: Column | str) -> Column:
    return substring(month_name(column), 1, 3)


def quarter_label(column: Column | str) -> Column:
    """Return 'Q1' to 'Q4', or 'Err' if the date is null."""
    return coalesce(concat(lit("Q"), quarter(column)), lit("Err"))


def days_to_ship() -> Column:
    """Return the signed number of calendar days from order date to ship date."""
    return expr(DAYS_TO_SHIP_SQL)
