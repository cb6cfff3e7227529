"""The product dimension, which is materialized with a unique key rather than recomputed on every read."""

from pyspark.sql import DataFrame

from starmart.operators.keys import require_unique
from starmart.plans.dimensions import flatten_products, build_product_dim
from starmart.sources.schemas import validate_schema
from starmart.sources.tables import Sources
from starmart.storage.catalog import Mart

PRODUCT_VIEW = "SELECT * FROM @dim.product"

_KEY = "bk_product_id"
_REQUIRED_COLUMNS = ("product_id", "name", "product_number", "product_subcategory_id")


def store_with_unique_key(mart: Mart, table: str, df: DataFrame, key: str) -> None:
    """Write `df` sorted by `key`, so key lookups skip most files. Duplicate keys raise before the write."""
    require_unique(df, key)
    mart.replace(table, df.orderBy(key))


def check_product_key(sources: Sources) -> None:
    """Raise `DuplicateKeyError` if the sources would produce duplicate keys in the dimension."""
    require_unique(build_product_dim(sources), _KEY)


def store_product_dimension(mart: Mart) -> None:
    """Rebuild `dim.product` from staging, sorted by key. Key uniqueness must already be validated."""
    mart.replace(
        "dim.product",
        _build_product_dimension(mart, mart.read("stg.product")).orderBy(_KEY),
    )


def reload_products(mart: Mart, products: DataFrame) -> None:
    """Overwrite the staged products, then rebuild and republish the dimension.

    Raises `MissingColumnError` or `DuplicateKeyError` before anything is modified if the load
    would break the dimension.
    """
    validate_schema(products, "product", _REQUIRED_COLUMNS)
    require_unique(_build_product_dimension(mart, products), _KEY)
    mart.withdraw("vw.dim_product")
    mart.replace("stg.product", products)
    store_product_dimension(mart)
    mart.publish("vw.dim_product", PRODUCT_VIEW)


def _build_product_dimension(mart: Mart, products: DataFrame) -> DataFrame:
    return flatten_products(
        products,
        mart.read("stg.product_subcategory"),
        mart.read("stg.product_category"),
    )
