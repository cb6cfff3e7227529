"""Reports on offers and prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, when

from starmart.functions.money import MONEY_SUM, SALES, or_zero
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import LINE_KEY, fact_lines, order_totals
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def offer_performance(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return line, order and customer counts, sales and discount cost per offer, including unused offers."""
    sources = Sources(spark, source)
    offer_key = "special_offer_id"
    sum_exprs = [
        F.sum(measure).alias(measure)
        for measure in ("line_cnt", "gross_sales", "net_sales")
    ]
    offer_totals = (
        order_totals(
            sources,
            span,
            offer_key,
            gross_sales=F.sum(col("order_qty") * col("unit_price")),
        )
        .withColumnsRenamed({"line_item_cnt": "line_cnt", "total_sales": "net_sales"})
        .groupBy(offer_key, "customer_id")
        .agg(count("*").alias("order_cnt"), *sum_exprs)
        .groupBy(offer_key)
        .agg(
            F.sum("order_cnt").alias("order_cnt"),
            count("*").alias("customer_cnt"),
            *sum_exprs,
        )
    )
    return (
        sources["special_offer"]
        .join(offer_totals, offer_key, "left")
        .select(
            offer_key,
            col("description").alias("special_offer_desc"),
            *map(or_zero, ("line_cnt", "order_cnt", "customer_cnt")),
            or_zero("gross_sales").cast(MONEY_SUM),
            or_zero("net_sales"),
        )
        .withColumn(
            "discount_given", (col("gross_sales") - col("net_sales")).cast(SALES)
        )
    )


def retail_price_as_of(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """As-of join each distinct retail line to the product's latest online price on or before its date.

    The daily online price is the highest one charged that day. Prices are forward-filled at
    product-day grain rather than line grain, then joined back to the lines on product and date.
    """
    is_online = col("online_order_flag")
    # A single pass yields one row per retail line and one row, with a null line key, per daily online price.
    prices = materialize(
        fact_lines(Sources(spark, source), span)
        .filter(is_online.isNotNull())
        .groupBy(when(~is_online, col(LINE_KEY)).alias(LINE_KEY), "product_id", "date")
        .agg(F.max("unit_price").alias("unit_price"))
    )
    is_retail = col(LINE_KEY).isNotNull()
    daily = prices.groupBy("product_id", "date").agg(
        F.max(when(~is_retail, col("unit_price"))).alias("price")
    )
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_prices = daily.select(
        "product_id",
        "date",
        F.max(when(col("price").isNotNull(), col("date")))
        .over(running_window)
        .alias("online_date"),
        last("price", ignorenulls=True).over(running_window).alias("online_price"),
    )
    joined = prices.filter(is_retail).join(latest_prices, ["product_id", "date"])
    return joined.select(*prices.columns, "online_date", "online_price")
