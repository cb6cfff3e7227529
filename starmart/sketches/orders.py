"""Approximate order value percentiles and frequent products using single-pass sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
)

from starmart.functions.money import SALES
from starmart.operators.quantiles import approx_quantiles
from starmart.operators.skew import merge_group
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.reports.orders import compute_order_values
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

# The sketch stores doubles, which preserve all six decimal places only for amounts below this limit.
_EXACT_DOUBLE_LIMIT = 1e9

# Tracking this many products takes 8,192 counters, bounding the frequency error at 3.5 / 8,192 of all rows.
_TRACKED_PRODUCTS = 6000
_MAX_FREQUENCY_ERROR = 0.0005


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles per year and channel; each estimate is an actual order value."""
    keys = ["year", "channel"]
    orders = compute_order_values(Sources(spark, source), span).withColumn(
        "estimate", col("total_sales").cast("double")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = materialize(
        approx_quantiles(orders, keys, col("estimate"), probabilities)
        .select(
            *keys,
            col("value_cnt").alias("order_cnt"),
            posexplode("quantiles").alias("position", "estimate"),
        )
        .withColumn("percentile", get(lit(list(percentiles)), "position"))
    )
    output_cols = [*keys, "percentile", "order_cnt"]
    if estimates.filter(F.abs("estimate") >= _EXACT_DOUBLE_LIMIT).isEmpty():
        return estimates.select(
            *output_cols, col("estimate").cast(SALES).alias("order_value")
        )
    # Join back to recover the exact amounts. Safe to broadcast: there are only a few estimates per calendar year.
    matched_orders = orders.join(broadcast(estimates), [*keys, "estimate"])
    return matched_orders.groupBy(*output_cols).agg(
        F.min("total_sales").alias("order_value")
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return products that appear on at least `min_share` of all lines, with estimated line counts.

    Regardless of row order, there are no false negatives, and false positives fall below the
    threshold by at most 0.1% of all lines. Only sketches are shuffled, and they are merged in two
    stages so that no task receives a sketch from every input split.
    """
    if min_share < 2 * _MAX_FREQUENCY_ERROR:
        raise ValueError(
            f"the sketch can't tell shares below {2 * _MAX_FREQUENCY_ERROR} from none"
        )
    threshold = min_share - _MAX_FREQUENCY_ERROR
    sketches = (
        Sources(spark, source)
        .lines.select("product_id", merge_group().alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {_TRACKED_PRODUCTS}) AS sketch"),
            count("*").alias("n"),
        )
        # Use a constant key, not a global aggregate: Spark can't serialize the sketch of an empty partition.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS}) AS sketch"),
            F.sum("n").alias("total_lines"),
        )
    )
    top_products = inline(expr(f"approx_top_k_estimate(sketch, {ceil(2 / threshold)})"))
    return sketches.select(
        top_products.alias("product_id", "line_estimate"), "total_lines"
    ).filter(col("line_estimate") >= threshold * col("total_lines"))
