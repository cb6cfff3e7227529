"""Reports on salespeople."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, year

from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordering import add_running_totals
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import order_totals
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def sales_person_ranking(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Rank salespeople by sales within each year and include their prior-year rank. Ties share a rank."""
    sources = Sources(spark, source)
    yearly_sales = (
        order_totals(sources, span)
        .groupBy(year("date").alias("year"), "sales_person_id")
        .agg(count("*").alias("order_cnt"), F.sum("total_sales").alias("total_sales"))
    )
    columns = ["year", "sales_person_id", "sales_person", "order_cnt", "total_sales"]
    sales_people = broadcast_if_small(dimensions.get_known_sales_people(sources))
    sales_person_totals = materialize(
        yearly_sales.join(sales_people, "sales_person_id").select(*columns)
    )

    tie_counts = sales_person_totals.groupBy("year", "total_sales").agg(
        count("*").alias("tied")
    )
    cumulative_counts = add_running_totals(
        tie_counts, ["year"], [desc("total_sales")], at_or_above=col("tied")
    )
    prior_year_window = (
        Window.partitionBy("sales_person_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        sales_person_totals.join(cumulative_counts, ["year", "total_sales"])
        .select(*columns, (col("at_or_above") - col("tied") + 1).alias("sales_rank"))
        .withColumn("prior_rank", F.max("sales_rank").over(prior_year_window))
    )
