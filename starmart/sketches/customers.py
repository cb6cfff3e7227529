"""Approximate distinct customer counts using HyperLogLog (HLL) sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    trunc,
)

from starmart.operators.keys import UNKNOWN_KEY
from starmart.operators.ordering import add_running_totals
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import get_fact_lines_for_products
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
PRECISION = 14


def build_monthly_customer_sketches(headers: DataFrame) -> DataFrame:
    """Return the exact order count and an HLL sketch of customer ids per territory and month."""
    return headers.groupBy(
        coalesce("territory_id", lit(UNKNOWN_KEY)).alias("territory_id"),
        trunc("order_date", "month").alias("month"),
    ).agg(
        count("*").alias("order_cnt"),
        hll_sketch_agg("customer_id", PRECISION).alias("customers"),
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for every month, every year and 'All'."""
    month = col("month").cast("string")
    return (
        sketches.withColumn(
            "period", explode(array(month.substr(1, 7), month.substr(1, 4), lit("All")))
        )
        .groupBy("territory_id", "period")
        .agg(
            F.sum("order_cnt").alias("order_cnt"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store monthly customer sketches per territory, then estimate all periods from the stored sketches."""
    mart = Mart(spark, target)
    mart.replace(
        "agg.monthly_customers",
        build_monthly_customer_sketches(Sources(spark, source).headers),
    )
    return estimate_customers_by_period(mart.read("agg.monthly_customers"))


def approx_subcategory_customer_overlap(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of subcategories with buyers.

    Lines are aggregated to one sketch per subcategory before the self-join. Each pair is generated
    exactly once, so the join cost is proportional to the output size.
    """
    sources = Sources(spark, source)
    sketches = (
        get_fact_lines_for_products(
            dimensions.get_products_with_subcategory(sources), sources, span
        )
        .groupBy(col("product_subcategory_id").alias("subcategory"))
        .agg(hll_sketch_agg("customer_id", PRECISION).alias("buyers"))
    )
    indexed_sketches = add_running_totals(sketches, [], ["subcategory"], place=lit(1))
    preceding_indices = explode(sequence(lit(1), col("place") - 1))
    left = indexed_sketches.select("subcategory", "buyers", "place").toDF(
        "subcategory_a", "a", "place"
    )
    right = indexed_sketches.filter(col("place") > 1).select(
        "subcategory", "buyers", preceding_indices
    )

    size_a = hll_sketch_estimate("a")
    size_b = hll_sketch_estimate("b")
    union_size = greatest(hll_sketch_estimate(hll_union("a", "b")), size_a, size_b)
    return left.join(right.toDF("subcategory_b", "b", "place"), "place").select(
        "subcategory_a",
        "subcategory_b",
        union_size.alias("either_estimate"),
        greatest(size_a + size_b - union_size, lit(0)).alias("both_estimate"),
    )
