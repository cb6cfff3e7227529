"""Sales data exports for use outside the mart: a denormalized wide table and a stratified order sample."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nvl2, when, xxhash64, year

from starmart.functions.labels import channel
from starmart.functions.money import or_zero
from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.skew import hot_keys
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import LINE_KEY, ORDER, dated_orders, join_and_number_lines
from starmart.session import run_concurrently
from starmart.sources.tables import Source, Sources
from starmart.storage.files import Location
from starmart.storage.journal import Journal
from starmart.storage.scratch import materialize, new_scratch_path

_ORDER_LABELS = (
    "date",
    "channel",
    "sales_country",
    "sold_to_cust",
    "sales_person",
    "ship_method",
)
_LINE_LABELS = (
    "product_name",
    "product_category",
    "special_offer_desc",
    "order_qty",
    "line_total",
)


def sales_wide_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    span: CalendarSpan = DEFAULT_SPAN,
) -> DataFrame:
    """Overwrite `<target>/sales_wide` with all fact lines, partitioned by year, with labels in place of keys.

    Lines with unmatched dimension keys are kept with null labels. Orders are labelled before they
    are joined to their lines, and the write adds no shuffle beyond the join that numbers the lines.
    """
    sources = Sources(spark, source)
    wide_df = join_and_number_lines(
        _labelled_order_lines(sources),
        _labelled_orders(sources, span),
        hot_keys(sources.lines, ORDER),
    )
    wide_df = wide_df.select(
        ORDER, "line_item", *_ORDER_LABELS, *_LINE_LABELS, year("date").alias("year")
    )
    path = f"{target or new_scratch_path(spark, 'export')}/sales_wide"
    wide_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("year").parquet(path)
    return spark.read.schema(wide_df.schema).parquet(path)


def _labelled_orders(sources: Sources, span: CalendarSpan) -> DataFrame:
    orders = _join_labels(
        dated_orders(sources.headers, span),
        dimensions.get_known_sales_people(sources).select(
            "sales_person_id", "sales_person"
        ),
        dimensions.customers(sources).select("customer_id", "sold_to_cust"),
        dimensions.build_territory_dim(sources).select("territory_id", "sales_country"),
        dimensions.build_ship_method_dim(sources),
    )
    default_sales_person = lit(dimensions.NO_SALES_PERSON["sales_person"])
    return (
        orders.withColumn(
            "channel", when(col("online_order_flag").isNotNull(), channel())
        )
        .withColumn(
            "sales_person",
            nvl2("sales_person_id", "sales_person", default_sales_person),
        )
        .select(ORDER, *_ORDER_LABELS)
    )


def _labelled_order_lines(sources: Sources) -> DataFrame:
    return _join_labels(
        sources.lines,
        dimensions.build_product_dim(sources).select(
            "product_id", "product_name", "product_category"
        ),
        dimensions.build_special_offer_dim(sources).selectExpr(
            "bk_spec_offer_id AS special_offer_id", "special_offer_desc"
        ),
    ).select(ORDER, LINE_KEY, *_LINE_LABELS)


def _join_labels(df: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Left-join each lookup table, using its first column as the join key."""
    joined = df
    for lookup_df in lookup_dfs:
        joined = lookup_join(
            joined, lookup_df, lookup_df.columns[0], "left", keys_from=df
        )
    return joined


def stratified_order_sample(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample `1 / one_in` of the orders, rounded up, per year and channel, with all their lines.

    The sample is written to `target` as the two order tables of a source directory. It overwrites a
    previous sample there, but never any other tables. Returns the sampled orders with their line count
    and sample weight (the number of orders each represents). The orders with the lowest hashes in each
    stratum are selected, so the sample is deterministic and independent of row order.
    """
    sources = Sources(spark, source)
    strata_cols = ["year", "channel"]
    # This hash is collision-free for 64-bit ids, so no two orders tie at the cutoff.
    order_hash = xxhash64(lit(seed), ORDER)
    orders = sources.headers.select(
        "*", year("order_date").alias("year"), channel(), order_hash.alias("draw")
    )
    cutoffs = broadcast_if_small(
        materialize(
            exact_quantiles(orders, strata_cols, "draw", {"cut": Fraction(1, one_in)})
        )
    )
    sampled_orders = (
        orders.join(cutoffs, strata_cols)
        .filter(col("draw") <= col("cut"))
        .select(*sources.headers.columns)
    )
    # Lines include the order id, so most can be filtered out by hash before the join.
    max_cutoff = cutoffs.agg(F.max("cut")).first()[0]
    sampled_lines = lookup_join(
        sources.lines.filter(order_hash <= max_cutoff), sampled_orders, ORDER, "semi"
    )

    output_dir = target or new_scratch_path(spark, "sample")
    _write_sample(
        spark,
        output_dir,
        sales_order_header=sampled_orders,
        sales_order_detail=sampled_lines,
    )

    sample = Sources(spark, output_dir)
    line_counts = sample.lines.groupBy(ORDER).agg(count("*").alias("line_cnt"))
    weight = col("value_cnt") / expr(f"(value_cnt + {one_in - 1}) div {one_in}")
    return (
        sample.headers.select(ORDER, year("order_date").alias("year"), channel())
        .join(cutoffs, strata_cols)
        .join(line_counts, ORDER, "left")
        .select(ORDER, *strata_cols, or_zero("line_cnt"), weight.alias("sample_weight"))
    )


def _write_sample(spark: SparkSession, output_dir: str, **tables: DataFrame) -> None:
    tables_by_path = {f"{output_dir}/{name}.parquet": df for name, df in tables.items()}

    def check_no_existing_tables() -> None:
        if any(Location(spark, path).exists() for path in tables_by_path):
            raise FileExistsError(f"{output_dir} holds order tables that are no sample")

    Journal(spark, f"{output_dir}/_sample").once("claimed", check_no_existing_tables)
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, path, mode="overwrite")
            for path, df in tables_by_path.items()
        ],
    )
