"""Extracts that write to a mart under `target` and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from starmart.mart.products import store_with_unique_key
from starmart.mart.refresh import count_rows, refresh
from starmart.mart.staging import snapshot, stage
from starmart.operators.keys import build_unknown_member
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN
from starmart.plans.facts import ORDER, order_totals
from starmart.sources.arrivals import HISTORY_LOADS
from starmart.sources.tables import Source, Sources, load_catalog_tables
from starmart.storage.catalog import Mart


def products_from_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage the products, then read them from the staging schema as a downstream job would."""
    mart = Mart(spark, target)
    stage(mart, "product", Sources(spark, source)["product"])
    return Sources(spark, load_catalog_tables(spark, mart.qualified("stg")))["product"]


PRODUCTS_FROM_CATALOG_SQL = "SELECT * FROM product"


def staged_order_headers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage a snapshot of the order headers with all rows and columns."""
    mart = Mart(spark, target)
    stage(mart, "sales_order_header", Sources(spark, source).headers)
    return mart.read("stg.sales_order_header")


STAGED_ORDER_HEADERS_SQL = "SELECT * FROM sales_order_header"


def staged_stores(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage a snapshot of the stores, excluding their XML data."""
    mart = Mart(spark, target)
    stage(mart, "store", Sources(spark, source)["store"])
    return mart.read("stg.store")


STAGED_STORES_SQL = "SELECT business_entity_id, name, sales_person_id FROM store"


def staged_order_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage order totals instead of order lines, for consumers that only need the order grain."""
    totals = order_totals(Sources(spark, source), DEFAULT_SPAN)
    mart = Mart(spark, target)
    mart.replace(
        "stg.order_totals", totals.select(ORDER, "date", "line_item_cnt", "total_sales")
    )
    return mart.read("stg.order_totals")


STAGED_ORDER_TOTALS_SQL = """
    SELECT sales_order_id, order_date::DATE AS date, count(*) AS line_item_cnt, sum(line_total) AS total_sales
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
    GROUP BY ALL
"""


def restaged_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the staged accounts with each load's snapshot in turn and return the final table."""
    accounts = Sources(spark, source)["sales_customer"]
    mart = Mart(spark, target)
    for load in HISTORY_LOADS:
        stage(mart, "sales_customer", load.snapshot(accounts))
    return mart.read("stg.sales_customer")


RESTAGED_ACCOUNTS_SQL = "SELECT * FROM sales_customer"


def store_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the store dimension and append an unknown member for accounts without a store."""
    stores = snapshot("store", Sources(spark, source)["store"])
    mart = Mart(spark, target)
    mart.replace("dim.store", stores)
    mart.append(
        "dim.store", build_unknown_member(stores, "business_entity_id", name="No Store")
    )
    return mart.read("dim.store")


STORE_DIMENSION_SQL = f"{STAGED_STORES_SQL} UNION ALL SELECT -99, 'No Store', NULL"


def published_resellers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the accounts whose sold-to party is a store as a view over the customer view."""
    mart = Mart(spark, target)
    refresh(Sources(spark, source), mart, only=["vw.dim_customer"])
    mart.publish(
        "vw.resellers",
        "SELECT customer_id, sold_to_cust FROM @vw.dim_customer WHERE store_flag = 1",
    )
    return mart.read("vw.resellers")


PUBLISHED_RESELLERS_SQL = """
    SELECT customer_id, name AS sold_to_cust
    FROM sales_customer JOIN store ON store_id = business_entity_id
    WHERE name IS NOT NULL
"""


def stored_sold_to_parties(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each account's sold-to party, validating key uniqueness and sorting by key for lookups."""
    mart = Mart(spark, target)
    store_with_unique_key(
        mart,
        "dim.sold_to",
        dimensions.get_sold_to_parties(Sources(spark, source)),
        "customer_id",
    )
    return mart.read("dim.sold_to")


STORED_SOLD_TO_PARTIES_SQL = """
    SELECT customer_id, (name IS NOT NULL)::INT AS store_flag, if(name IS NULL, person_id, store_id) AS sold_to_id
    FROM sales_customer LEFT JOIN store ON store_id = business_entity_id
"""


def product_rows_by_layer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the product rows in the staging, dimension and view layers."""
    mart = Mart(spark, target)
    refresh(Sources(spark, source), mart, only=["vw.dim_product"])
    return count_rows(mart, ["stg.product", "dim.product", "vw.dim_product"])


PRODUCT_ROWS_BY_LAYER_SQL = """
    WITH categorized AS (
        FROM product JOIN product_subcategory USING (product_subcategory_id)
        SEMI JOIN product_category USING (product_category_id)
    )
    SELECT 'stg' AS layer, 'product' AS object_name, count(*) AS row_count FROM product
    UNION ALL SELECT 'dim', 'product', count(*) FROM categorized
    UNION ALL SELECT 'vw', 'dim_product', count(*) FROM categorized
"""


def orders_stored_by_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the orders sorted by date so that queries on a narrow date range can skip most files."""
    orders = Sources(spark, source).headers.select("order_date", ORDER, "customer_id")
    mart = Mart(spark, target)
    mart.replace("stg.orders_by_date", orders.orderBy("order_date", ORDER))
    return mart.read("stg.orders_by_date")


ORDERS_STORED_BY_DATE_SQL = (
    "SELECT order_date, sales_order_id, customer_id FROM sales_order_header"
)
