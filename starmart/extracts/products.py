"""Product extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, replace

from starmart.operators.joins import lookup_join
from starmart.plans import dimensions
from starmart.reports.products import product_category_lookup
from starmart.sources.tables import Source, Sources


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return list prices using the product dimension's column names."""
    return Sources(spark, source)["product"].select(
        col("product_id").alias("bk_product_id"),
        "product_id",
        col("name").alias("product_name"),
        "list_price",
    )


PRICE_LIST_SQL = "SELECT product_id AS bk_product_id, product_id, name AS product_name, list_price FROM product"


def compact_product_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Remove dashes from product numbers to match the format used by labels and scanners."""
    compact_number = replace("product_number", lit("-"), lit(""))
    return Sources(spark, source)["product"].select(
        "product_id", compact_number.alias("compact_number")
    )


COMPACT_PRODUCT_NUMBERS_SQL = (
    "SELECT product_id, replace(product_number, '-', '') AS compact_number FROM product"
)


def products_with_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join products to subcategories, returning all product columns and the subcategory name."""
    sources = Sources(spark, source)
    product = sources["product"].alias("p")
    subcategory = sources["product_subcategory"].alias("s")
    join_condition = col("p.product_subcategory_id") == col("s.product_subcategory_id")
    return product.join(subcategory, join_condition).select(
        "p.*", col("s.name").alias("subcategory")
    )


PRODUCTS_WITH_SUBCATEGORY_SQL = """
    SELECT product.*, product_subcategory.name AS subcategory
    FROM product JOIN product_subcategory USING (product_subcategory_id)
"""


def product_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each categorized product's hierarchy path as "category > subcategory > product"."""
    path = concat_ws(" > ", "product_category", "product_sub_category", "product_name")
    return dimensions.build_product_dim(Sources(spark, source)).select(
        "product_id", path.alias("path")
    )


PRODUCT_PATHS_SQL = """
    SELECT product_id, product_category.name || ' > ' || product_subcategory.name || ' > ' || product.name AS path
    FROM product
    JOIN product_subcategory USING (product_subcategory_id)
    JOIN product_category USING (product_category_id)
"""


def products_with_own_category(spark: SparkSession, source: Source) -> DataFrame:
    """Run `product_category_lookup` with each product's actual category ID as the join key."""
    sources = Sources(spark, source)
    subcategories = sources["product_subcategory"].select(
        "product_subcategory_id", "product_category_id"
    )
    tables = {
        "product": lookup_join(
            sources["product"], subcategories, "product_subcategory_id", "left"
        ),
        "product_category": sources["product_category"],
    }
    lookup_result = product_category_lookup(
        spark, tables, match_on="product_category_id"
    )
    return lookup_result.select("k_prod", "k_cat", "category_name", "category_desc")


PRODUCTS_WITH_OWN_CATEGORY_SQL = """
    SELECT product_id AS k_prod, c.product_category_id AS k_cat, c.name AS category_name, description AS category_desc
    FROM product
    LEFT JOIN product_subcategory AS s USING (product_subcategory_id)
    LEFT JOIN product_category AS c ON s.product_category_id = c.product_category_id
"""
