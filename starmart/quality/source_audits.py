"""Data quality checks on the raw order tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date

from starmart.functions.money import SALES, exact_amount, or_zero
from starmart.operators.joins import lookup_join
from starmart.plans import dimensions
from starmart.plans.facts import LINE_KEY, ORDER
from starmart.sources.tables import Source, Sources


def source_column_profile(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = ("sales_order_header", "sales_order_detail"),
) -> DataFrame:
    """Profile every column: row count, null count, exact distinct count and top value frequency.

    Each column is scanned and aggregated separately, in its native type. Parquet is columnar, so
    together these scans read each table once.
    """
    sources = Sources(spark, source)
    profiles = [
        _profile_column(sources[table], table, column)
        for table in tables
        for column in sources[table].columns
    ]
    measures = ("row_count", "null_count", "distinct_count", "top_value_rows")
    return reduce(DataFrame.union, profiles).select(
        "table_name", "column_name", *map(or_zero, measures)
    )


def _profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    frequencies = df.groupBy(col(column).alias("value")).agg(count("*").alias("n"))
    return frequencies.select(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        expr("sum(n) AS row_count"),
        expr("sum(n) FILTER (WHERE value IS NULL) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("max(n) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
    )


def repeated_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicated order lines and the amount by which they overstate sales."""
    # Duplicates are identical in every column, so this is equivalent to grouping by the line id.
    line_cols = [LINE_KEY, ORDER, "product_id"]
    line_counts = (
        Sources(spark, source)
        .lines.groupBy(*line_cols, "line_total")
        .agg(count("*").alias("copies"))
    )
    overstated_sales = ((col("copies") - 1) * col("line_total")).cast(SALES)
    return line_counts.filter(col("copies") > 1).select(
        *line_cols, "copies", overstated_sales.alias("overstated_sales")
    )


def line_pricing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct lines with a missing or misapplied offer, or a billed total off by more than 0.0001."""
    sources = Sources(spark, source)
    offers = dimensions.build_special_offer_dim(sources).withColumn(
        "special_offer_id", col("bk_spec_offer_id")
    )
    dated_lines = lookup_join(
        sources.lines,
        sources.headers.select(ORDER, to_date("order_date").alias("date")),
        ORDER,
    )

    quantity = col("order_qty")
    violations = {
        "outside_dates": ~col("date").between(col("start_date"), col("end_date")),
        "outside_qty": (quantity < col("min_qty")) | (quantity > col("max_qty")),
        "rate_differs": col("unit_price_discount") != col("discount_pct"),
    }
    # At this precision the difference keeps all eight decimal places; a total that overflows is flagged as a mismatch.
    total_diff = col("line_total").try_cast("decimal(37,8)") - exact_amount().cast(
        "decimal(37,8)"
    )
    flags = {
        "offer_missing": col("bk_spec_offer_id").isNull(),
        **{
            name: coalesce(violation, lit(False))
            for name, violation in violations.items()
        },
        "total_differs": coalesce(F.abs(total_diff) > expr("0.0001"), lit(True)),
    }
    return (
        lookup_join(dated_lines, offers, "special_offer_id", "left")
        .select(
            LINE_KEY,
            ORDER,
            "special_offer_id",
            *(flag.alias(name) for name, flag in flags.items())
        )
        .filter(reduce(or_, map(col, flags)))
        .dropDuplicates([LINE_KEY])
    )
