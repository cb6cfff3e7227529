"""Reports on products and their hierarchy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    lit,
    nvl2,
    posexplode,
    row_number,
    stack,
    when,
)

from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.operators.ordering import add_running_totals
from starmart.operators.skew import among, hot_keys, reduce_by_key, repartition_by_size
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import ORDER, dated_orders, fact_lines, total_by_order
from starmart.sources.tables import Source, Sources


def product_category_lookup(
    spark: SparkSession, source: Source, match_on: str = "product_id"
) -> DataFrame:
    """Left join products to the category whose id equals `match_on`, keeping all product columns.

    The established version of this report joins on the product id, so most products match no
    category. Pass the category id column instead if the product table has one.
    """
    sources = Sources(spark, source)
    products = sources["product"]
    categories = sources["product_category"].select(
        col("product_category_id").alias("k_cat"),
        col("name").alias("category_name"),
        col("description").alias("category_desc"),
    )
    joined = products.join(
        broadcast_if_small(categories), col(match_on) == col("k_cat"), "left"
    )
    return joined.select(
        col("product_id").alias("k_prod"), *categories.columns, *products.columns
    )


def category_sales_rollup(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Roll up yearly sales by subcategory, category and overall, with exact order and customer counts.

    Distinct counts are aggregated in stages (order, customer, hierarchy member) on data partitioned
    by customer, so a member's orders are never shuffled to a single task. To handle skew, hot
    customers are salted by order id and counted once in the final aggregation.
    """
    sources = Sources(spark, source)
    subcategory = "product_subcategory_id"
    category = "product_category_id"
    hierarchy = dimensions.build_product_dim(sources).select(
        "product_id", subcategory, category
    )
    lines = lookup_join(sources.lines, hierarchy, "product_id")
    orders = dated_orders(sources.headers, span)
    subtotals = reduce_by_key(
        lines,
        ORDER,
        lambda df: total_by_order(
            df, orders, subcategory, category, units=F.sum("order_qty")
        ),
        keys_from=sources.lines,
    )

    member_keys = ["year", "level", "member_id"]
    levels = [
        lit("subcategory"),
        subcategory,
        lit("category"),
        category,
        lit("total"),
        lit(0).cast("long"),
    ]
    sum_exprs = [
        F.sum("units").alias("units"),
        F.sum("total_sales").alias("total_sales"),
    ]
    order_cnt = F.sum("order_cnt").alias("order_cnt")
    is_hot = among("customer_id", hot_keys(orders, "customer_id"))
    totals = (
        repartition_by_size(
            subtotals.withColumn("hot_order", when(is_hot, col(ORDER))),
            "customer_id",
            "hot_order",
        )
        .select(
            "*",
            F.year("date").alias("year"),
            stack(lit(3), *levels).alias("level", "member_id"),
        )
        .groupBy(*member_keys, "customer_id", "hot_order", ORDER)
        .agg(*sum_exprs)
        .groupBy(*member_keys, "customer_id", "hot_order")
        .agg(count("*").alias("order_cnt"), *sum_exprs)
        .groupBy(*member_keys, when(is_hot, col("customer_id")).alias("hot_customer"))
        .agg(order_cnt, count("*").alias("customers"), *sum_exprs)
        .groupBy(*member_keys)
        .agg(
            order_cnt,
            F.sum(nvl2("hot_customer", lit(1), "customers")).alias("customer_cnt"),
            *sum_exprs,
        )
    )
    subcategory_names, category_names = (
        sources[f"product_{level}"].select(lit(level), f"product_{level}_id", "name")
        for level in ("subcategory", "category")
    )
    names = subcategory_names.union(category_names).toDF("level", "member_id", "name")
    member_name = when(col("level") == "total", "All").otherwise(col("name"))
    return totals.join(
        broadcast_if_small(names), ["level", "member_id"], "left"
    ).select(
        *member_keys,
        member_name.alias("member_name"),
        "order_cnt",
        "customer_cnt",
        "units",
        "total_sales",
    )


def top_products_per_category(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` products by sales per category and year, breaking ties by lowest product id."""
    sources = Sources(spark, source)
    product_sales = (
        fact_lines(sources, span)
        .groupBy("product_id", F.year("date").alias("year"))
        .agg(
            F.sum("order_qty").alias("units"), F.sum("line_total").alias("total_sales")
        )
    )
    products = dimensions.build_product_dim(sources).select(
        "product_id", "product_name", "product_category_id"
    )
    # Spark applies the rank filter in each task before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy("year", "product_category_id").orderBy(
        desc("total_sales"), "product_id"
    )
    return (
        product_sales.join(broadcast_if_small(products), "product_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select(
            "year",
            "product_category_id",
            "sales_rank",
            "product_id",
            "product_name",
            "units",
            "total_sales",
        )
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the sales share of higher-ranked products."""
    product_sales = (
        fact_lines(Sources(spark, source), span)
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("total_sales"))
        .filter(col("total_sales") > 0)
    )
    sales = col("total_sales")
    cumulative_sales = col("through")
    total = col("through_total")
    ranked = add_running_totals(
        product_sales,
        [],
        [sales.desc(), "product_id"],
        sales_rank=lit(1),
        through=sales,
    )
    prior_x100 = (cumulative_sales - sales) * 100
    abc_class = (
        when(prior_x100 < total * a_percent, "A")
        .when(prior_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        sales,
        "sales_rank",
        (cumulative_sales.cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def unsold_products(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Return each year in which a categorized product had no fact lines, with its last prior sale date."""
    sources = Sources(spark, source)
    years = span.calendar_years
    last_sale_dates = (
        fact_lines(sources, span)
        .groupBy("product_id")
        .agg(
            *(
                F.max(when(F.year("date") == year, col("date"))).alias(f"in_{year}")
                for year in years
            )
        )
    )
    products = dimensions.build_product_dim(sources).select(
        "product_id", "product_category_id"
    )
    return (
        products.join(last_sale_dates, "product_id", "left")
        .withColumn("by_year", array(*(f"in_{year}" for year in years)))
        .select("*", posexplode("by_year").alias("years_before", "sold"))
        .filter(col("sold").isNull())
        .select(
            "product_id",
            (col("years_before") + years.start).alias("year"),
            "product_category_id",
            array_max(F.slice("by_year", 1, col("years_before"))).alias(
                "last_sold_date"
            ),
        )
    )
