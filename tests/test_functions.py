import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, explode, expr, lit

from starmart.functions import dates
from starmart.functions.labels import decode_sql
from starmart.functions.money import prorate_amount, sub_total
from starmart.plans.calendar import CalendarSpan, calendar, month_keys
from tests.rows import create_df, header, line
from tests.support import sorted_rows


def to_money(amount: Fraction) -> Decimal:
    units = floor(abs(amount) * 10000 + Fraction(1, 2))
    return Decimal(units if amount >= 0 else -units).scaleb(-4)


@pytest.mark.parametrize(
    ("qty", "price", "rate", "discounted", "marked_up"),
    [
        (2, "10", "0", "20", "20"),
        (3, "19.9999", "0.15", "50.9997", "68.9997"),
        (1, "0.4999", "0.9999", "0", "0.9998"),
        (1, "0.0005", "0.5", "0.0003", "0.0008"),
        (-1, "0.0005", "0.5", "-0.0003", "-0.0008"),
    ],
)
def test_subtotal_rounds_once_half_away_from_zero(
    spark, qty, price, rate, discounted, marked_up
):
    lines_df = create_df(
        spark, "sales_order_detail", [line(1, 1, qty=qty, price=price, rate=rate)]
    )
    assert tuple(lines_df.select(sub_total(), sub_total("+")).first()) == (
        Decimal(discounted),
        Decimal(marked_up),
    )


def test_subtotal_matches_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(1)
    rows = [
        line(
            1,
            line_id,
            qty=rng.randint(-999, 999),
            price=Decimal(rng.randrange(10 ** rng.randint(1, 15))).scaleb(-4),
            rate=Decimal(rng.randint(-10000, 50000)).scaleb(-4),
        )
        for line_id in range(2000)
    ]
    exact = [
        row["order_qty"]
        * Fraction(row["unit_price"])
        * Fraction(1 - row["unit_price_discount"])
        for row in rows
    ]
    result_df = create_df(spark, "sales_order_detail", rows).select(
        "sales_order_detail_id", sub_total()
    )
    assert sorted_rows(result_df) == list(enumerate(map(to_money, exact)))


def test_subtotal_raises_on_decimal_overflow(spark):
    lines_df = create_df(
        spark, "sales_order_detail", [line(1, 1, qty=10, price="999999999999999")]
    )
    with pytest.raises(ArithmeticException):
        lines_df.select(sub_total()).collect()


def test_prorate_amount_matches_exact_arithmetic(spark):
    rng = random.Random(2)
    cases = [
        (Decimal("0.0001"), 4_999_999_999, 10**10),
        (Decimal("-0.0001"), 1, 2),
        (Decimal("5"), 0, 3),
    ]
    for _ in range(1000):
        denominator = rng.randint(1, 10 ** rng.randint(1, 14))
        amount = Decimal(
            rng.randint(-(10**17), 10**17) // 10 ** rng.randint(0, 16)
        ).scaleb(-4)
        cases.append((amount, rng.randint(0, denominator), denominator))
    table = pa.table(list(map(list, zip(*cases))), names=["amount", "part", "whole"])
    prorated_df = spark.createDataFrame(
        table, "amount decimal(19,4), part bigint, whole bigint"
    ).select("*", prorate_amount(col("amount"), col("part"), col("whole")))
    assert sorted_rows(prorated_df) == sorted(
        (*case, to_money(Fraction(case[0]) * case[1] / case[2])) for case in cases
    )


def test_days_to_ship_counts_calendar_days(spark):
    orders = [
        header(1, "2014-03-05 23:59", ship_date="2014-03-06 00:01"),
        header(2, "2014-03-05 00:00", ship_date="2014-03-05 23:59"),
        header(3, "2014-03-05 00:00", ship_date="2014-03-04 23:59"),
        header(4),
    ]
    result_df = create_df(spark, "sales_order_header", orders).select(
        "sales_order_id", dates.days_to_ship()
    )
    assert sorted_rows(result_df) == [(1, 1), (2, 0), (3, -1), (4, None)]


def test_decode_matches_exactly_and_preserves_special_characters(spark):
    label = expr(decode_sql("code", {"CI": "Côte d'Ivoire \\ {x}"}, None))
    codes_df = spark.range(1).select(
        explode(lit(["CI", "ci", "CI ", None])).alias("code")
    )
    assert [row[0] for row in codes_df.select(label).collect()] == [
        "Côte d'Ivoire \\ {x}",
        None,
        None,
        None,
    ]


def test_calendar_weeks_at_year_boundaries(strained):
    calendar_df = calendar(strained, CalendarSpan(date(2000, 1, 1), 17))
    columns = [
        "date",
        "day_name",
        "day_of_week",
        "week_of_year",
        "iso_week",
        "day_of_year",
    ]
    assert set(sorted_rows(calendar_df.select(*columns))) >= {
        (date(2000, 12, 31), "Sunday", 1, 54, 52, 366),
        (date(2011, 1, 1), "Saturday", 7, 1, 52, 1),
        (date(2011, 1, 2), "Sunday", 1, 2, 52, 2),
        (date(2011, 1, 3), "Monday", 2, 2, 1, 3),
        (date(2011, 12, 30), "Friday", 6, 53, 52, 364),
        (date(2012, 2, 29), "Wednesday", 4, 9, 9, 60),
        (date(2012, 12, 31), "Monday", 2, 53, 1, 366),
        (date(2016, 1, 1), "Friday", 6, 1, 53, 1),
    }
    assert calendar_df.filter(
        dates.from_date_key(col("bk_date_key")) != col("date")
    ).isEmpty()


def test_calendar_span():
    assert CalendarSpan().last_day == date(2017, 12, 31)
    assert CalendarSpan(date(2012, 2, 29), 1).end == date(2013, 2, 28)
    assert list(CalendarSpan(date(2012, 7, 1), 1).calendar_years) == [2012, 2013]
    assert month_keys(date(2016, 11, 30), date(2017, 2, 1)) == [
        201611,
        201612,
        201701,
        201702,
    ]


@pytest.mark.parametrize("years", [0, -1, 7989])
def test_calendar_span_rejects_out_of_range_years(years):
    with pytest.raises(ValueError, match="years"):
        CalendarSpan(years=years)
