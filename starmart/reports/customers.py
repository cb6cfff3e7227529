"""Customer reports. Orders are pre-aggregated to days, months or totals before any window function runs."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    datediff,
    get,
    lag,
    lit,
    month,
    posexplode,
    row_number,
    stack,
    trunc,
    when,
)

from starmart.functions.dates import day, month_key
from starmart.functions.money import SALES
from starmart.operators.joins import broadcast_if_small
from starmart.operators.quantiles import exact_quantiles
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import order_totals
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

# A customer's channel state in a year, indexed by bitmask: 1 for a retail order, 2 for an online order.
_CHANNEL_STATES = ["None", "Retail", "Online", "Both"]


def compute_customer_rfm(sources: Sources, span: CalendarSpan) -> DataFrame:
    """Return recency (days from last order to span end), order count and sales per customer with orders."""
    return (
        order_totals(sources, span)
        .groupBy("customer_id")
        .agg(
            datediff(day(span.end), F.max("date")).alias("recency_days"),
            count("*").alias("order_cnt"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    num_buckets: int = 5,
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by quantile bucket; higher is better."""
    rfm = materialize(compute_customer_rfm(Sources(spark, source), span))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_cnt"),
        "monetary_score": col("total_sales"),
    }
    return rfm.withColumns(_quantile_scores(rfm, metrics, num_buckets))


def _quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> dict[str, Column]:
    """Return a score per metric: 1 + floor(num_buckets * w / n), where w of the n rows have a lower value.

    At least k / num_buckets of the rows are lower if and only if the value exceeds that quantile,
    so scores can be derived from a few cut points without ranking the rows.
    """
    probabilities = {
        f"cut_{k}": Fraction(k, num_buckets) for k in range(1, num_buckets)
    }
    stack_args = (
        arg
        for name, metric in metrics.items()
        for arg in (lit(name), metric.cast(SALES))
    )
    unpivoted = df.select(stack(lit(len(metrics)), *stack_args).alias("merit", "value"))
    quantiles = exact_quantiles(unpivoted, ["merit"], "value", probabilities)
    scores = dict.fromkeys(metrics, lit(1))
    for row in quantiles.collect():
        scores[row.merit] += sum(
            (metrics[row.merit] > lit(row[cut_col])).cast("int")
            for cut_col in probabilities
        )
    return scores


def sold_to_lifetime_sales(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return order count, sales and longest gap between orders per store or person, across all its accounts."""
    sources = Sources(spark, source)
    party_keys = ["store_flag", "sold_to_id"]
    sum_exprs = [
        F.sum(measure).alias(measure)
        for measure in ("account_cnt", "order_cnt", "total_sales")
    ]
    # Count each account only on its first order date so that the account count is additive.
    is_first_day = (
        row_number().over(Window.partitionBy("customer_id").orderBy("date")) == 1
    )
    daily_account_sales = (
        order_totals(sources, span)
        .groupBy("customer_id", "date")
        .agg(count("*").alias("order_cnt"), F.sum("total_sales").alias("total_sales"))
        .withColumn("account_cnt", is_first_day.cast("int"))
    )
    parties = dimensions.get_sold_to_parties(sources).filter(
        col("sold_to_id").isNotNull()
    )
    previous_order_date = lag("date").over(
        Window.partitionBy(*party_keys).orderBy("date")
    )
    return (
        daily_account_sales.join(broadcast_if_small(parties), "customer_id")
        .groupBy(*party_keys, "date")
        .agg(*sum_exprs)
        .withColumn("gap", datediff("date", previous_order_date))
        .groupBy(*party_keys)
        .agg(
            *sum_exprs,
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months = (
        order_totals(Sources(spark, source), span)
        .groupBy("customer_id", trunc("date", "month").alias("month"))
        .agg(F.sum("total_sales").alias("total_sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + month("month") - month("cohort")
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            month_key("cohort").alias("cohort_month"),
            months_since.alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "total_sales",
        )
    )


def customer_channel_migration(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Count customers by year-over-year channel transition, including acquisition and churn."""
    years = span.calendar_years
    is_online = col("online_order_flag")
    orders = (
        Sources(spark, source)
        .headers.filter(is_online.isNotNull())
        .select(
            "customer_id",
            F.year("order_date").alias("year"),
            when(is_online, 2).otherwise(1).alias("bit"),
        )
    )
    states = array(
        *(bit_or(when(col("year") == year, col("bit")).otherwise(0)) for year in years)
    )
    transitions = (
        orders.groupBy("customer_id")
        .agg(states.alias("states"))
        .select(
            "states",
            posexplode(F.slice("states", 2, len(years))).alias("step", "after"),
        )
        .select("step", get("states", "step").alias("before"), "after")
        .filter(col("before") + col("after") > 0)
        .groupBy("step", "before", "after")
        .agg(count("*").alias("customer_cnt"))
    )
    return transitions.select(
        (col("step") + years.start + 1).alias("year"),
        get(lit(_CHANNEL_STATES), "before").alias("from_state"),
        get(lit(_CHANNEL_STATES), "after").alias("to_state"),
        "customer_cnt",
    )
