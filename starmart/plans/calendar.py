"""The calendar dimension and the date range it covers."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import MAXYEAR, date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    expr,
    lit,
    make_date,
    quarter,
    sequence,
    to_date,
    transform,
    trunc,
    weekofyear,
)

from starmart.functions import dates


@dataclass(frozen=True)
class CalendarSpan:
    """A date range from `start` (inclusive) to the same date `years` later (exclusive)."""

    start: date = date(2011, 1, 1)
    years: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.years <= MAXYEAR - self.start.year:
            raise ValueError(
                f"a calendar spans at least a year and ends by {MAXYEAR}; {self.years} years won't do"
            )

    @property
    def end(self) -> date:
        """The exclusive end date. 29 February falls back to the 28th in non-leap years."""
        year = self.start.year + self.years
        month = self.start.month
        return date(year, month, min(self.start.day, monthrange(year, month)[1]))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def calendar_years(self) -> range:
        return range(self.start.year, self.last_day.year + 1)

    def covers(self, timestamp_col: str) -> Column:
        return dates.in_date_range(timestamp_col, self.start, self.end)

    def each_day(self) -> Column:
        """Return a generator column that produces one row per date in the span."""
        offsets = sequence(lit(0), lit(self.days - 1))
        return explode(
            transform(offsets, lambda offset: date_add(dates.day(self.start), offset))
        )

    def each_month(self) -> Column:
        """Return a generator column that produces one row per month in the span, as yyyymm."""
        return explode(
            expr(f"array({', '.join(map(str, month_keys(self.start, self.last_day)))})")
        )


DEFAULT_SPAN = CalendarSpan()


def month_keys(start_date: date, end_date: date) -> list[int]:
    """Return the yyyymm month keys from `start_date` through `end_date`, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [month // 12 * 100 + month % 12 + 1 for month in months]


def build_order_year_dates(headers: DataFrame) -> DataFrame:
    """Return one `date` row per day of each year that has orders, regardless of gaps between years."""
    year_starts = headers.select(
        trunc(to_date("order_date"), "year").alias("new_year")
    ).distinct()
    days_in_year = dayofyear(make_date(F.year("new_year"), lit(12), lit(31)))
    offsets = year_starts.withColumn(
        "offset", explode(sequence(lit(0), days_in_year - 1))
    )
    return offsets.select(date_add("new_year", col("offset")).alias("date"))


def build_date_spine(spark: SparkSession, span: CalendarSpan) -> DataFrame:
    """Return one `date` row per day of the span, in ascending order in a single partition."""
    offsets = spark.range(0, span.days, numPartitions=1)
    return offsets.select(
        date_add(dates.day(span.start), col("id").cast("int")).alias("date")
    )


def calendar(spark: SparkSession, span: CalendarSpan = DEFAULT_SPAN) -> DataFrame:
    """Build the calendar dimension with one row per day of the span."""
    return add_calendar_attributes(build_date_spine(spark, span))


def add_calendar_attributes(date_spine: DataFrame) -> DataFrame:
    """Derive the sixteen calendar dimension columns from `date`."""
    return date_spine.select(
        dates.date_key("date").alias("bk_date_key"),
        "date",
        dayofmonth("date").alias("day_of_month"),
        dates.day_name("date").alias("day_name"),
        dates.sunday_week_number("date").alias("week_of_year"),
        weekofyear("date").alias("iso_week"),
        dayofweek("date").alias("day_of_week"),
        F.month("date").alias("month"),
        dates.month_name("date").alias("month_name"),
        dates.month_abbrev("date").alias("month_abbrev"),
        quarter("date").alias("quarter"),
        dates.quarter_label("date").alias("qtr"),
        F.year("date").alias("year"),
        trunc("date", "month").alias("first_of_month"),
        make_date(F.year("date"), lit(12), lit(31)).alias("last_of_year"),
        dayofyear("date").alias("day_of_year"),
    )
