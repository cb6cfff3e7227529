"""Monthly sales forecasting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    median,
    regr_intercept,
    when,
)

from starmart.functions.dates import month_key
from starmart.functions.money import or_zero
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import order_totals
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def monthly_sales_forecast(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Forecast each territory's monthly sales for the span's last year from the preceding full years.

    A linear trend on a territory's yearly sales gives its annual forecast. This is allocated to months
    using seasonal shares pooled across all territories, since a single territory is too noisy.
    """
    sources = Sources(spark, source)
    forecast_year = span.last_day.year
    actuals = (
        order_totals(sources, span)
        .groupBy("territory_id", month_key("date").alias("month_key"))
        .agg(F.sum("total_sales").alias("actual_sales"))
    )
    monthly_sales = materialize(
        sources["sales_territory"]
        .select("territory_id", span.each_month().alias("month_key"))
        .join(actuals, ["territory_id", "month_key"], "left")
        .select("territory_id", "month_key", or_zero("actual_sales"))
        .withColumns(
            {"year": expr("month_key div 100"), "month": col("month_key") % 100}
        )
    )
    history = monthly_sales.filter(col("year") < forecast_year).withColumn(
        "sales", col("actual_sales").cast("double")
    )
    forecast = greatest(col("year_sales") * coalesce("share", lit(1 / 12)), lit(0.0))
    return (
        monthly_sales.filter(col("year") == forecast_year)
        .join(_forecast_yearly_sales(history, forecast_year), "territory_id", "left")
        .join(_compute_seasonal_shares(history), "month", "left")
        .select(
            "territory_id",
            "month_key",
            "actual_sales",
            forecast.alias("forecast_sales"),
        )
    )


def _forecast_yearly_sales(history: DataFrame, forecast_year: int) -> DataFrame:
    """Forecast each territory's `year_sales` from its history, starting at its first year with sales."""
    first_year = F.min(when(col("sales") != 0, col("year"))).over(
        Window.partitionBy("territory_id")
    )
    trend_forecast = regr_intercept("sales", col("year") - forecast_year)
    return (
        history.groupBy("territory_id", "year")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("first_year", first_year)
        .filter(col("year") >= col("first_year"))
        .groupBy("territory_id")
        .agg(
            greatest(coalesce(trend_forecast, avg("sales")), lit(0.0)).alias(
                "year_sales"
            )
        )
    )


def _compute_seasonal_shares(history: DataFrame) -> DataFrame:
    """Compute each month's `share` of yearly sales, using the median across years for robustness to outliers."""
    year_sales = F.sum("sales").over(Window.partitionBy("year"))
    return (
        history.groupBy("year", "month")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("share", when(year_sales > 0, col("sales") / year_sales))
        .groupBy("month")
        .agg(median("share").alias("share"))
    )
