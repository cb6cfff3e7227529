"""The product, customer, salesperson, territory, channel, ship method and offer dimensions.

Dimensions exposed as views are defined in SQL (see `starmart.storage.views`), and materialized ones
as DataFrames. The `build_*_dim` functions and `customers` build them directly from the source tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starmart.functions.labels import CHANNEL_SQL, decode_sql, full_name_sql
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_unknown_member
from starmart.plans.variants import MAIN, Variant
from starmart.sources.tables import Sources
from starmart.storage.views import evaluate_view

PRODUCT_TABLES = ("product", "product_subcategory", "product_category")

# Attributes of the unknown member, used for orders without a salesperson.
NO_SALES_PERSON = {"sales_person": "No SalesPerson", "person_type": "NS"}

CHANNEL_VIEW = f"""
    SELECT online_order_flag, {CHANNEL_SQL} AS channel
    FROM (SELECT DISTINCT online_order_flag FROM @stg.sales_order_header)
"""

SHIP_METHOD_VIEW = "SELECT ship_method_id, name AS ship_method FROM @stg.ship_method"

SPECIAL_OFFER_VIEW = """
    SELECT special_offer_id AS bk_spec_offer_id, description AS special_offer_desc, discount_pct,
           offer_type AS special_offer_type, category AS special_offer_category,
           date(start_date) AS start_date, date(end_date) AS end_date, min_qty, max_qty
    FROM @stg.special_offer
"""


def territory_view_sql(variant: Variant) -> str:
    """Return the territory view SQL, decoding country codes with the variant's mapping."""
    country = decode_sql(
        "country_region_code", variant.countries, variant.other_country
    )
    return f"""
        SELECT territory_id, name AS sales_territory, country_region_code AS country_code,
               {country} AS sales_country, territory_group AS sales_group
        FROM @stg.sales_territory
    """


# An account's sold-to party is its store if that store exists and has a name, otherwise its person.
# Most accounts have no store, so the customer id replaces the null join key to avoid shuffle
# skew. The IS NOT NULL condition prevents false matches on the substituted key.
SOLD_TO_VIEW = """
    SELECT customer_id, person_id, store.name AS store_name,
           nvl2(store.name, store_id, person_id) AS sold_to_id,
           int(store.name IS NOT NULL) AS store_flag
    FROM @stg.sales_customer
    LEFT JOIN @stg.store AS store
      ON store_id IS NOT NULL AND coalesce(store_id, customer_id) = store.business_entity_id
"""


def customer_view_sql(variant: Variant) -> str:
    """Return the customer view SQL: every account with the id and name of its sold-to party."""
    return f"""
        SELECT customer_id, coalesce(person_type, 'NA') AS person_type, sold_to_id,
               coalesce(store_name, {full_name_sql(variant.skip_null_name_parts)}) AS sold_to_cust,
               store_flag
        FROM ({SOLD_TO_VIEW})
        LEFT JOIN @stg.person
          ON person_id IS NOT NULL AND coalesce(person_id, customer_id) = business_entity_id
    """


def flatten_products(
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    keep_orphans: bool = False,
) -> DataFrame:
    """Denormalize the hierarchy to one row per product with its subcategory and category.

    Products with no matching subcategory or category are dropped unless `keep_orphans` is set. Only
    a null subcategory id flags a product as an orphan; a dangling foreign key does not.
    """
    how = "left" if keep_orphans else "inner"
    categories = category.select(
        col("product_category_id").alias("_category"),
        "product_category_id",
        col("name").alias("product_category"),
    )
    subcategories = subcategory.select(
        col("product_subcategory_id").alias("_subcategory"),
        col("product_category_id").alias("_category"),
        "product_subcategory_id",
        col("name").alias("product_sub_category"),
    )
    hierarchy = lookup_join(subcategories, categories, "_category", how)
    products = product.select(
        "product_id",
        "name",
        "product_number",
        col("product_subcategory_id").alias("_subcategory"),
    )
    return lookup_join(products, hierarchy, "_subcategory", how).select(
        col("product_id").alias("bk_product_id"),
        "product_category_id",
        "product_category",
        "product_subcategory_id",
        "product_sub_category",
        "product_id",
        col("name").alias("product_name"),
        "product_number",
        when(col("_subcategory").isNull(), "Y").otherwise("N").alias("orphan_products"),
    )


def build_product_dim(sources: Sources, keep_orphans: bool = False) -> DataFrame:
    return flatten_products(*(sources[table] for table in PRODUCT_TABLES), keep_orphans)


def get_products_with_subcategory(sources: Sources) -> DataFrame:
    """Return `product_id` and `product_subcategory_id` for products whose subcategory exists."""
    subcategory_ids = sources["product_subcategory"].select("product_subcategory_id")
    product = sources["product"].select("product_id", "product_subcategory_id")
    return lookup_join(product, subcategory_ids, "product_subcategory_id", "semi")


def get_known_sales_people(sources: Sources) -> DataFrame:
    """Return the salespeople who have a person record, with their full names."""
    sales_person_ids = sources["sales_person"].select("business_entity_id")
    sales_people = sources["person"].join(sales_person_ids, "business_entity_id")
    return sales_people.select(
        col("business_entity_id").alias("sales_person_id"),
        expr(full_name_sql()).alias("sales_person"),
        "person_type",
    )


def build_sales_person_dim(sources: Sources) -> DataFrame:
    return with_unknown_member(
        get_known_sales_people(sources), "sales_person_id", **NO_SALES_PERSON
    )


def customers(sources: Sources, variant: Variant = MAIN) -> DataFrame:
    return _evaluate_on_sources(customer_view_sql(variant), sources)


def get_sold_to_parties(sources: Sources) -> DataFrame:
    return _evaluate_on_sources(SOLD_TO_VIEW, sources).select(
        "customer_id", "store_flag", "sold_to_id"
    )


def build_territory_dim(sources: Sources, variant: Variant = MAIN) -> DataFrame:
    return _evaluate_on_sources(territory_view_sql(variant), sources)


def build_channel_dim(sources: Sources) -> DataFrame:
    return _evaluate_on_sources(CHANNEL_VIEW, sources)


def build_ship_method_dim(sources: Sources) -> DataFrame:
    return _evaluate_on_sources(SHIP_METHOD_VIEW, sources)


def build_special_offer_dim(sources: Sources) -> DataFrame:
    return _evaluate_on_sources(SPECIAL_OFFER_VIEW, sources)


def _evaluate_on_sources(view_sql: str, sources: Sources) -> DataFrame:
    return evaluate_view(
        sources.spark, view_sql, lambda table: sources[table.removeprefix("stg.")]
    )
