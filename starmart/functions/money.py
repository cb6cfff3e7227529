"""Exact decimal arithmetic on order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, when

MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(38,4)"
SALES = "decimal(38,6)"


def exact_amount_sql(discount_sign: str = "-") -> str:
    """Return SQL for quantity * price * (1 - discount), or (1 + discount), with all eight decimal places.

    At their original precision the factors need 51 digits, and Spark would round the product to six
    decimal places to make it fit. Downcasting them first keeps it exact, so it is rounded only once.
    """
    gross = "CAST(order_qty * unit_price AS decimal(23,4))"
    discount_factor = f"CAST(1 {discount_sign} unit_price_discount AS decimal(14,4))"
    return f"{gross} * {discount_factor}"


def sub_total_sql(discount_sign: str = "-") -> str:
    """Return SQL that casts the exact amount to `MONEY`, rounding half away from zero to four decimal places."""
    return f"CAST({exact_amount_sql(discount_sign)} AS {MONEY})"


def exact_amount() -> Column:
    return expr(exact_amount_sql())


def sub_total(discount_sign: str = "-") -> Column:
    return expr(sub_total_sql(discount_sign))


def prorate_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` as `MONEY`, for integers `0 <= numerator <= denominator`.

    Decimal division would round twice, so this uses integer division on units of 0.0001 instead.
    """
    units = (F.abs(amount) * 10000).cast("decimal(19,0)")
    rounded = call_function("div", 2 * units * numerator + denominator, 2 * denominator)
    signed = when(amount < 0, -rounded).otherwise(rounded)
    return (signed * expr("0.0001")).cast(MONEY)


def or_zero(name: str) -> Column:
    """Replace nulls in a measure column with 0, preserving its name and type."""
    return coalesce(name, lit(0)).alias(name)
