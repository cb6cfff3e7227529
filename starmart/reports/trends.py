"""Sales trend reports.

Each report pre-aggregates lines by day, month or order. Window functions then run over calendar
dates, so the partition size per key is bounded regardless of its line count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    lag,
    lead,
    least,
    lit,
    stack,
    weekofyear,
    when,
    year,
)

from starmart.functions.dates import iso_week_year, month_key, sunday_week_number
from starmart.functions.labels import channel
from starmart.functions.money import or_zero
from starmart.operators.joins import lookup_join
from starmart.operators.skew import repartition_and_join
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import fact_lines, order_totals
from starmart.sources.tables import Source, Sources


def aggregate_daily_country_sales(
    orders: DataFrame, territory_dim: DataFrame
) -> DataFrame:
    """Sum order totals by day, country and channel, for orders with a non-null online flag and a known territory."""
    valid_orders = orders.filter(col("online_order_flag").isNotNull())
    return (
        lookup_join(
            valid_orders,
            territory_dim.select("territory_id", "sales_country"),
            "territory_id",
        )
        .groupBy("date", "sales_country", channel())
        .agg(
            count("*").alias("order_cnt"),
            F.sum("line_item_cnt").alias("line_item_cnt"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def sales_cube(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Aggregate orders, lines and sales by country, channel and day, month or year, with 'All' subtotals.

    Each order belongs to exactly one day, country and channel, so even order counts are additive
    and subtotals are rolled up from the daily aggregates instead of the lines.
    """
    sources = Sources(spark, source)
    daily_sales = aggregate_daily_country_sales(
        order_totals(sources, span), dimensions.build_territory_dim(sources)
    )
    day = col("date").cast("string")
    all_label = lit("All")
    return (
        daily_sales.withColumn(
            "period", explode(array(day, day.substr(1, 7), day.substr(1, 4), all_label))
        )
        .withColumn("sales_country", explode(array("sales_country", all_label)))
        .withColumn("channel", explode(array("channel", all_label)))
        .groupBy("sales_country", "channel", "period")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("order_cnt", "line_item_cnt", "total_sales")
            )
        )
    )


def quarterly_sales_pivot(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return sales per territory and year, pivoted into one column per quarter."""
    sources = Sources(spark, source)
    quarter_filters = {
        f"q{quarter}": F.quarter("date") == quarter for quarter in range(1, 5)
    }
    yearly_sales = (
        order_totals(sources, span)
        .groupBy("territory_id", year("date").alias("year"))
        .agg(
            *(
                F.sum(when(cond, col("total_sales"))).alias(name)
                for name, cond in quarter_filters.items()
            ),
            F.sum("total_sales").alias("year_sales"),
        )
    )
    return lookup_join(
        yearly_sales, dimensions.build_territory_dim(sources), "territory_id"
    ).select(
        "territory_id",
        "year",
        "sales_territory",
        "sales_group",
        *map(or_zero, quarter_filters),
        "year_sales",
    )


def weekly_sales(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return weekly order counts and sales for both Sunday-based and ISO 8601 weeks."""
    daily_sales = (
        order_totals(Sources(spark, source), span)
        .groupBy("date")
        .agg(count("*").alias("order_cnt"), F.sum("total_sales").alias("total_sales"))
    )
    sunday_week = [lit("sunday"), year("date"), sunday_week_number("date")]
    iso_week = [lit("iso"), iso_week_year("date"), weekofyear("date")]
    week_keys = ["week_system", "week_year", "week_no"]
    return (
        daily_sales.select(
            stack(lit(2), *sunday_week, *iso_week).alias(*week_keys),
            "order_cnt",
            "total_sales",
        )
        .groupBy(*week_keys)
        .agg(
            F.sum("order_cnt").alias("order_cnt"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def monthly_sales_growth(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return sales, year-to-date sales and year-over-year growth for every subcategory and month."""
    sources = Sources(spark, source)
    subcategory = "product_subcategory_id"
    product_sales = (
        fact_lines(sources, span)
        .groupBy("product_id", month_key("date").alias("month_key"))
        .agg(F.sum("line_total").alias("total_sales"))
    )
    subcategory_sales = (
        repartition_and_join(
            product_sales,
            sources["product"].select("product_id", subcategory),
            ["product_id"],
        )
        .groupBy(subcategory, "month_key")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    monthly_series = (
        sources["product_subcategory"]
        .select(subcategory, span.each_month().alias("month_key"))
        .join(subcategory_sales, [subcategory, "month_key"], "left")
        .withColumn("total_sales", or_zero("total_sales"))
    )
    month_window = Window.partitionBy(subcategory).orderBy("month_key")
    # Month keys differ by at most 11 within a year and by at least 89 across years.
    ytd_window = month_window.rangeBetween(-11, Window.currentRow)
    total = col("total_sales")
    prior = col("prior_year_sales")
    return monthly_series.withColumns(
        {
            "ytd_sales": F.sum(total).over(ytd_window),
            "prior_year_sales": lag(total, 12).over(month_window),
        }
    ).withColumn(
        "growth", when(prior > 0, (total - prior).cast("double") / prior.cast("double"))
    )


def daily_rolling_sales(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return daily sales, rolling 7- and 28-day sales, and 28-day distinct customers for every territory.

    The distinct count is exact without collecting customer sets: each order date starts an active
    interval that ends at the customer's next order date or after 28 days, whichever comes first.
    The count is a running sum of the +1 start and -1 end events.
    """
    sources = Sources(spark, source)
    daily_customer_sales = (
        order_totals(sources, span)
        .groupBy("territory_id", "customer_id", "date")
        .agg(F.sum("total_sales").alias("sales"))
    )
    next_order_date = lead("date").over(
        Window.partitionBy("territory_id", "customer_id").orderBy("date")
    )
    start_event = ["date", lit(1), "sales"]
    end_event = ["until", lit(-1), lit(None)]
    daily_deltas = (
        daily_customer_sales.withColumn(
            "until", least(next_order_date, date_add("date", 28))
        )
        .select(
            "territory_id",
            stack(lit(2), *start_event, *end_event).alias("date", "change", "sales"),
        )
        .groupBy("territory_id", "date")
        .agg(F.sum("change").alias("change"), F.sum("sales").alias("day_sales"))
    )
    daily_series = (
        sources["sales_territory"]
        .select("territory_id", span.each_day().alias("date"))
        .join(daily_deltas, ["territory_id", "date"], "left")
        .select("territory_id", "date", or_zero("day_sales"), or_zero("change"))
    )
    date_window = Window.partitionBy("territory_id").orderBy("date")
    return daily_series.select(
        "territory_id",
        "date",
        "day_sales",
        F.sum("day_sales").over(date_window.rowsBetween(-6, 0)).alias("sales_7d"),
        F.sum("day_sales").over(date_window.rowsBetween(-27, 0)).alias("sales_28d"),
        F.sum("change")
        .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("customers_28d"),
    )
