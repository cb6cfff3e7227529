"""Market basket analysis. A basket is the distinct items on an order's lines, with or without a header."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators import cooccurrence
from starmart.operators.joins import lookup_join
from starmart.operators.skew import reduce_by_key
from starmart.plans.facts import ORDER
from starmart.session import run_concurrently
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def _build_baskets(
    lines: DataFrame, item_col: str, keys_from: DataFrame | None = None
) -> DataFrame:
    baskets = reduce_by_key(
        lines.select(ORDER, item_col), ORDER, lambda df: df.distinct(), keys_from
    )
    return materialize(baskets.toDF("basket", "item"))


def product_pairs(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    baskets = _build_baskets(Sources(spark, source).lines, "product_id")
    basket_sizes = cooccurrence.compute_basket_sizes(baskets)
    pairs = cooccurrence.find_frequent_pairs(baskets, basket_sizes, min_orders)
    pair_orders = col("pair_orders")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    ).withColumns(
        {
            "confidence_ab": pair_orders / orders_a,
            "confidence_ba": pair_orders / orders_b,
            "lift": pair_orders.cast("double")
            * basket_sizes.count()
            / (orders_a.cast("double") * orders_b),
        }
    )


def product_copurchase_rank(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score products by weighted PageRank on the co-purchase graph, which links products that share an order."""
    baskets = _build_baskets(Sources(spark, source).lines, "product_id")
    basket_sizes = cooccurrence.compute_basket_sizes(baskets)
    neighbour_counts, scores = run_concurrently(
        spark,
        [
            lambda: materialize(cooccurrence.count_neighbours(baskets, basket_sizes)),
            lambda: cooccurrence.page_rank(baskets, basket_sizes, iterations, damping),
        ],
    )
    return neighbour_counts.join(scores, "item").toDF(
        "product_id", "neighbour_cnt", "score"
    )


def frequent_subcategory_sets(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 200),
    min_orders: int = 10,
) -> DataFrame:
    """Find subcategory itemsets of any size in at least `min_support` of the baskets and `min_orders` orders."""
    sources = Sources(spark, source)
    subcategories = (
        sources["product"].select("product_id", "product_subcategory_id").dropna()
    )
    baskets = _build_baskets(
        lookup_join(sources.lines, subcategories, "product_id"),
        "product_subcategory_id",
        sources.lines,
    )
    min_count = max(
        min_orders, ceil(min_support * baskets.select("basket").distinct().count())
    )
    return cooccurrence.find_frequent_itemsets(baskets, min_count).toDF(
        "subcategory_ids", "set_size", "order_cnt"
    )
