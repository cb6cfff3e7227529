"""The effect of discounts on order quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from starmart.functions.labels import channel
from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import ORDER, dated_orders
from starmart.sources.tables import Source, Sources

_BASIS_POINTS = 10_000


def discount_response(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Regress quantity on discount (OLS) per subcategory and channel, and predict it at 0% and 20%.

    Product returns and invalid discounts are excluded. Groups with a single distinct discount get null
    predictions. Order lines are pre-aggregated to exact sums per product before the join to products.
    """
    sources = Sources(spark, source)
    lines = sources.lines.filter(
        (col("order_qty") > 0) & col("unit_price_discount").between(0, 1)
    )
    orders = dated_orders(sources.headers, span).filter(
        col("online_order_flag").isNotNull()
    )
    discount = (col("unit_price_discount") * _BASIS_POINTS).cast("bigint")
    quantity = col("order_qty")
    terms = {
        "n": lit(1),
        "x": discount,
        "y": quantity,
        "xx": discount * discount,
        "xy": discount * quantity,
    }
    sums = (
        lookup_join(lines, orders, ORDER)
        .groupBy("product_id", channel())
        .agg(
            *(
                F.sum(term.cast("decimal(28,0)")).alias(name)
                for name, term in terms.items()
            )
        )
        .join(
            broadcast_if_small(dimensions.get_products_with_subcategory(sources)),
            "product_id",
        )
        .groupBy("product_subcategory_id", "channel")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    n, sum_x, sum_y, sum_xx, sum_xy = map(col, terms)
    slope = try_divide(
        (n * sum_xy - sum_x * sum_y).cast("double"),
        (n * sum_xx - sum_x * sum_x).cast("double"),
    )
    intercept = (sum_y - slope * sum_x) / n
    return sums.select(
        "product_subcategory_id",
        "channel",
        n.cast("bigint").alias("line_cnt"),
        intercept.alias("base_qty"),
        (intercept + slope * (0.2 * _BASIS_POINTS)).alias("qty_at_20_pct"),
    )
