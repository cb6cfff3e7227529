"""The line-grain and order-grain sales facts.

A *fact line* is a source order line, duplicates included, whose order is dated at midnight on a
date in the calendar. All other lines are excluded from the facts; `starmart.quality` audits them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, to_date

from starmart.functions.dates import DAYS_TO_SHIP_SQL, date_key_sql, is_midnight
from starmart.functions.labels import channel
from starmart.functions.money import MONEY, MONEY_SUM, sub_total_sql
from starmart.operators.joins import lookup_join
from starmart.operators.keys import UNKNOWN_KEY
from starmart.operators.ordering import add_row_numbers, add_window_totals
from starmart.operators.skew import among, build_in_predicate, repartition_and_join
from starmart.plans.calendar import CalendarSpan
from starmart.plans.variants import Variant
from starmart.sources.tables import Sources

ORDER = "sales_order_id"
LINE_KEY = "sales_order_detail_id"
LONG_ORDER_LINES = "work.long_order_lines"

# Using count(*) instead of the equivalent max(line_item) lets Spark prune the row_number window.
SUMMARY_VIEW = f"""
    SELECT sales_order_id, bk_date_key, online_order_flag, customer_id, sales_person_id, territory_id,
           ship_method_id, count(*) AS line_item_cnt, CAST(sum(sub_total) AS {MONEY_SUM}) AS total_amount
    FROM @vw.fact_sales
    GROUP BY ALL
"""


def sales_view_sql(
    variant: Variant, long_order_ids: Sequence[int] = (), num_tasks: int | None = None
) -> str:
    """Return the line-grain fact SQL.

    The join and line numbering share one shuffle on the order id, into `num_tasks` partitions if
    given. Orders in `long_order_ids` would skew that shuffle, so their lines are read from
    `LONG_ORDER_LINES` instead, already numbered by `number_long_order_lines`.
    """
    # An order has one date key. Partitioning by it lets Spark push date filters below the window.
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {ORDER}, bk_date_key ORDER BY {LINE_KEY})"
    )
    repartition_hint = f"/*+ REPARTITION({num_tasks}, {ORDER}) */" if num_tasks else ""
    regular_sql = _fact_lines_sql(
        variant, "@stg.sales_order_detail", row_number_sql, sizing=repartition_hint
    )
    if not long_order_ids:
        return regular_sql
    is_long = build_in_predicate(ORDER, long_order_ids)
    # The filter leaves one header per long order, so the headers are small enough to broadcast.
    long_order_sql = _fact_lines_sql(
        variant, f"@{LONG_ORDER_LINES}", "line_item", hint="/*+ BROADCAST(dated) */"
    )
    return (
        f"{regular_sql} WHERE NOT {is_long} UNION ALL {long_order_sql} WHERE {is_long}"
    )


def _fact_lines_sql(
    variant: Variant, lines: str, line_item: str, hint: str = "", sizing: str = ""
) -> str:
    line_total = (
        f"CAST(line_total AS {MONEY})" if variant.line_total_as_money else "line_total"
    )
    return f"""
        SELECT {hint} sales_order_id, bigint({line_item}) AS line_item, bk_date_key, online_order_flag,
               customer_id, coalesce(sales_person_id, {UNKNOWN_KEY}) AS sales_person_id, territory_id,
               ship_method_id, product_id, special_offer_id, {DAYS_TO_SHIP_SQL} AS days_to_ship,
               order_qty, unit_price, unit_price_discount,
               {sub_total_sql(variant.discount_sign)} AS sub_total, {line_total} AS line_total
        FROM (SELECT {sizing} * FROM {lines}) AS lines
        JOIN (
            SELECT {sizing} /*+ BROADCAST(days) */ *, {date_key_sql("order_date")} AS bk_date_key
            FROM @stg.sales_order_header
            SEMI JOIN @dim.calendar AS days ON order_date = CAST(days.date AS timestamp_ntz)
        ) AS dated USING (sales_order_id)
    """


def number_long_order_lines(
    lines: DataFrame, long_order_ids: Sequence[int], **amounts: Column
) -> DataFrame:
    """Return the lines of the given orders with `line_item` numbers, computed across multiple tasks."""
    return add_row_numbers(
        lines.filter(among(ORDER, long_order_ids)),
        [ORDER],
        [LINE_KEY],
        "line_item",
        **amounts,
    )


def join_and_number_lines(
    lines: DataFrame,
    orders: DataFrame,
    long_order_ids: Sequence[int],
    **amounts: Column,
) -> DataFrame:
    """Join lines to `orders` and number them as in the line-grain fact, with optional running totals."""
    is_long = among(ORDER, long_order_ids)
    regular_lines = repartition_and_join(lines.filter(~is_long), orders, [ORDER])
    numbered_lines = add_window_totals(
        regular_lines, [ORDER], [LINE_KEY], line_item=lit(1), **amounts
    )
    if not long_order_ids:
        return numbered_lines
    long_order_lines = number_long_order_lines(lines, long_order_ids, **amounts).join(
        broadcast(orders.filter(is_long)), ORDER
    )
    return numbered_lines.unionByName(long_order_lines)


def in_calendar(span: CalendarSpan) -> Column:
    """Check whether `order_date` matches a calendar date, without joining to the dimension."""
    return span.covers("order_date") & is_midnight("order_date")


def dated_orders(headers: DataFrame, span: CalendarSpan) -> DataFrame:
    """Return the orders eligible for the facts, with the order date as `date`."""
    return (
        headers.filter(in_calendar(span))
        .drop("modified_date")
        .withColumn("date", to_date("order_date"))
    )


def fact_lines(sources: Sources, span: CalendarSpan) -> DataFrame:
    """Return all fact lines joined to their order headers, without line numbers."""
    return lookup_join(sources.lines, dated_orders(sources.headers, span), ORDER)


def get_fact_lines_for_products(
    products: DataFrame, sources: Sources, span: CalendarSpan
) -> DataFrame:
    """Inner-join the fact lines to `products` on `product_id`."""
    return lookup_join(
        fact_lines(sources, span), products, "product_id", keys_from=sources.lines
    )


def total_by_order(
    lines: DataFrame, orders: DataFrame, *keys: str, **measures: Column
) -> DataFrame:
    """Aggregate lines by order and any additional `keys`, then join to `orders`.

    Returns `line_item_cnt`, `total_sales` and the named `measures`. Aggregating before the join
    shuffles partial sums instead of lines, so long orders don't cause skew.
    """
    totals = lines.groupBy(ORDER, *keys).agg(
        count("*").alias("line_item_cnt"),
        F.sum("line_total").alias("total_sales"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return totals.join(orders, ORDER)


def order_totals(
    sources: Sources, span: CalendarSpan, *keys: str, **measures: Column
) -> DataFrame:
    """Apply `total_by_order` to all fact lines."""
    return total_by_order(
        sources.lines, dated_orders(sources.headers, span), *keys, **measures
    )


def join_dimensions(
    fact: DataFrame, calendar_dim: DataFrame, territory_dim: DataFrame
) -> DataFrame:
    """Add calendar, channel and territory attributes to a fact, dropping rows that lack any of the three."""
    with_channel = fact.filter(col("online_order_flag").isNotNull()).withColumn(
        "channel", channel()
    )
    return lookup_join(
        lookup_join(with_channel, calendar_dim, "bk_date_key"),
        territory_dim,
        "territory_id",
        keys_from=with_channel,
    )
