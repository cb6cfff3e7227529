"""Audits of rows silently dropped by the mart's inner joins, and of differences between its two variants."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    stack,
    when,
)

from starmart.functions.dates import is_midnight, month_key
from starmart.functions.money import MONEY_SUM, or_zero, sub_total
from starmart.operators.joins import lookup_join
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import (
    LINE_KEY,
    ORDER,
    fact_lines,
    in_calendar,
    total_by_order,
)
from starmart.plans.variants import ALT, MAIN, Variant
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart


def reconcile_counts(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return input and output row counts for each mart step. A negative `rows_lost` means rows were added."""
    sources = Sources(spark, source)
    steps = [
        _count_step_rows(
            "dim_product", sources["product"], dimensions.build_product_dim(sources)
        ),
        _count_step_rows(
            "dim_customer", sources["sales_customer"], dimensions.customers(sources)
        ),
        _count_step_rows(
            "dim_sales_person",
            sources["sales_person"],
            dimensions.build_sales_person_dim(sources),
        ),
        _count_step_rows(
            "dim_special_offer",
            sources["special_offer"],
            dimensions.build_special_offer_dim(sources),
        ),
        _count_fact_steps(sources, span),
    ]
    counts = reduce(DataFrame.union, steps).toDF("step", "rows_before", "rows_after")
    return counts.select(
        "step", or_zero("rows_before"), or_zero("rows_after")
    ).withColumn("rows_lost", col("rows_before") - col("rows_after"))


def _count_step_rows(step: str, input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    tagged_df = input_df.select(lit(True).alias("entered")).union(
        output_df.select(lit(False))
    )
    return tagged_df.select(lit(step), count_if("entered"), count_if(~col("entered")))


def _count_fact_steps(sources: Sources, span: CalendarSpan) -> DataFrame:
    """Compute row counts for all four fact steps from a single join of headers to their line counts."""
    territories = sources["sales_territory"].select(
        "territory_id", lit(True).alias("known_territory")
    )
    headers = lookup_join(sources.headers, territories, "territory_id", "left")
    orders = (
        sources.lines.groupBy(ORDER)
        .agg(count("*").alias("lines"))
        .join(headers, ORDER, "full")
    )

    line_count = col("lines")
    has_header = col("order_date").isNotNull()
    in_fact = line_count.isNotNull() & in_calendar(span)
    in_report = in_fact & col("online_order_flag").isNotNull() & col("known_territory")
    counts = orders.agg(
        F.sum(line_count).alias("lines"),
        F.sum(when(has_header, line_count)).alias("matched_lines"),
        F.sum(when(in_fact, line_count)).alias("fact_lines"),
        count_if(has_header).alias("headers"),
        count_if(in_fact).alias("fact_orders"),
        count_if(in_report).alias("report_orders"),
    )
    steps = [
        (lit("header_match"), "lines", "matched_lines"),
        (lit("fact_sales"), "matched_lines", "fact_lines"),
        (lit("fact_sales_summary"), "headers", "fact_orders"),
        (lit("sales_by_order"), "fact_orders", "report_orders"),
    ]
    return counts.select(
        stack(lit(len(steps)), *(value for step in steps for value in step))
    )


def fact_rejected_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    span: CalendarSpan = DEFAULT_SPAN,
) -> DataFrame:
    """Write lines excluded from the fact to `audit.rejected_lines`, with the rejection reason."""
    sources = Sources(spark, source)
    reason = (
        when(col("order_date").isNull(), "no_header")
        .when(~span.covers("order_date"), "outside_calendar")
        .when(~is_midnight("order_date"), "time_of_day")
    )
    rejected_lines = (
        lookup_join(
            sources.lines, sources.headers.select(ORDER, "order_date"), ORDER, "left"
        )
        .select(ORDER, LINE_KEY, "order_date", "line_total", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    mart = Mart(spark, target)
    mart.replace("audit.rejected_lines", rejected_lines)
    return mart.read("audit.rejected_lines")


def star_integrity_audit(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Check referential integrity: per dimension, return the fact lines and sales that an inner join would drop.

    The fact is scanned once and aggregated by dimension and key. Only the aggregates are joined to
    the dimensions, which avoids shuffling lines by customer or product.
    """
    sources = Sources(spark, source)
    # For each dimension: the fact's foreign key, and a table whose first column holds the valid keys.
    checks = {
        "product": (col("product_id"), dimensions.build_product_dim(sources)),
        "customer": (
            col("customer_id"),
            sources["sales_customer"].select("customer_id"),
        ),
        "sales_person": (
            coalesce("sales_person_id", lit(UNKNOWN_KEY)),
            dimensions.build_sales_person_dim(sources),
        ),
        "territory": (col("territory_id"), dimensions.build_territory_dim(sources)),
        "ship_method": (
            col("ship_method_id"),
            dimensions.build_ship_method_dim(sources),
        ),
        "special_offer": (
            col("special_offer_id"),
            dimensions.build_special_offer_dim(sources),
        ),
        "channel": (
            col("online_order_flag").cast("long"),
            spark.range(0, 2, numPartitions=1),
        ),
    }
    totals_by_key = (
        fact_lines(sources, span)
        .select(
            posexplode(array(*(key for key, _ in checks.values()))).alias(
                "check", "key"
            ),
            "line_total",
        )
        .groupBy("check", "key")
        .agg(count("*").alias("lines"), F.sum("line_total").alias("sales"))
    )
    valid_keys = (
        table.select(lit(i), table[0], lit(True))
        for i, (_, table) in enumerate(checks.values())
    )
    dimension_keys = reduce(DataFrame.union, valid_keys).toDF("check", "key", "found")

    is_unmatched = col("found").isNull()
    metrics = (
        totals_by_key.join(dimension_keys, ["check", "key"], "left")
        .groupBy("check")
        .agg(
            F.sum("lines").alias("fact_lines"),
            F.sum(when(is_unmatched, col("lines"))).alias("unmatched_lines"),
            count(when(is_unmatched, col("key"))).alias("unmatched_keys"),
            F.sum(when(is_unmatched, col("sales"))).alias("unmatched_sales"),
        )
    )
    dimension_names = spark.range(0, 1, numPartitions=1).select(
        posexplode(lit(list(checks))).alias("check", "dimension")
    )
    return dimension_names.join(metrics, "check", "left").select(
        "dimension", *map(or_zero, metrics.columns[1:])
    )


def variant_comparison(
    spark: SparkSession, source: Source, main: Variant = MAIN, alt: Variant = ALT
) -> DataFrame:
    """Compare the monthly fact line counts and subtotals of two variants in a single pass over the lines."""
    sources = Sources(spark, source)
    lines = sources.lines.withColumns(
        {"main": sub_total(main.discount_sign), "alt": sub_total(alt.discount_sign)}
    )
    in_main = in_calendar(main.span)
    in_alt = in_calendar(alt.span)
    orders = total_by_order(
        lines,
        sources.headers.filter(in_main | in_alt),
        main=F.sum("main"),
        alt=F.sum("alt"),
        differing=count_if(col("main") != col("alt")),
    )
    measures = {
        "main_lines": (in_main, col("line_item_cnt")),
        "alt_lines": (in_alt, col("line_item_cnt")),
        "differing_lines": (in_main & in_alt, col("differing")),
        "main_amount": (in_main, col("main").cast(MONEY_SUM)),
        "alt_amount": (in_alt, col("alt").cast(MONEY_SUM)),
    }
    return (
        orders.groupBy(month_key("order_date").alias("month_key"))
        .agg(
            *(
                F.sum(when(condition, value).otherwise(0)).alias(name)
                for name, (condition, value) in measures.items()
            )
        )
        .withColumn("amount_difference", col("alt_amount") - col("main_amount"))
    )
