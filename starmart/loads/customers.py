"""Stateful customer dimensions: late-arriving members, surrogate keys and territory history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, max_by, row_number, to_date, when

from starmart.loads.loader import Loader
from starmart.operators.keys import key_bucket
from starmart.operators.ordering import add_running_totals
from starmart.plans.facts import ORDER
from starmart.sources.arrivals import HISTORY_LOADS_WITH_RETRY, LoadWindow
from starmart.sources.schemas import schema_ddl
from starmart.sources.tables import Source, Sources
from starmart.storage.catalog import Mart
from starmart.storage.partitioned import AppendTable, UpsertTable

_ATTRIBUTES = ("person_id", "store_id", "territory_id")


class CustomerLoader(Loader):
    """Maintains a customer dimension with a matching member for every loaded order.

    `load(load_no, accounts, headers)` upserts the accounts and adds a 'placeholder' (inferred member)
    for each customer seen only in orders. It becomes 'completed' when its account arrives.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        account_schema = schema_ddl("sales_customer", ["customer_id", *_ATTRIBUTES])
        schema = f"{account_schema}, first_load int, first_account_load int, last_account_load int"
        path = f"{self.root}/dim_customer"
        self._members = UpsertTable(
            spark, path, schema, "bucket", key_bucket("customer_id"), _merge_members
        )

    def read(self) -> DataFrame:
        first_account_load = col("first_account_load")
        state = when(first_account_load.isNull(), "placeholder").when(
            first_account_load > col("first_load"), "completed"
        )
        return self._members.current().select(
            "customer_id",
            *_ATTRIBUTES,
            "first_load",
            state.otherwise("regular").alias("state"),
        )

    def _apply(self, load_no: int, accounts: DataFrame, headers: DataFrame) -> None:
        current_load = lit(load_no)
        updates = (
            accounts.select("customer_id", *_ATTRIBUTES)
            .withColumns(
                {"first_account_load": current_load, "last_account_load": current_load}
            )
            .unionByName(
                headers.select("customer_id").distinct(), allowMissingColumns=True
            )
            .withColumn("first_load", current_load)
        )
        self._members.merge(load_no, updates)


def _merge_members(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("customer_id").agg(
        *(max_by(name, "last_account_load").alias(name) for name in _ATTRIBUTES),
        F.min("first_load").alias("first_load"),
        F.min("first_account_load").alias("first_account_load"),
        F.max("last_account_load").alias("last_account_load"),
    )


class SurrogateKeyLoader(Loader):
    """Assigns stable, gapless surrogate keys 1 to n. `load(load_no, snapshot)` adds new business keys."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        business_key: str = "customer_id",
        surrogate_key: str = "customer_key",
    ):
        super().__init__(spark, root)
        self._id, self._key = business_key, surrogate_key
        self._keys = AppendTable(
            spark, f"{self.root}/keys", f"{business_key} bigint, {surrogate_key} bigint"
        )

    def read(self) -> DataFrame:
        return self._keys.read()

    def _apply(self, load_no: int, snapshot: DataFrame) -> None:
        existing_keys = self._keys.before_load(load_no)
        new_ids = (
            snapshot.select(self._id).distinct().join(existing_keys, self._id, "anti")
        )
        numbered_ids = add_running_totals(new_ids, [], [self._id], number=lit(1))
        self._keys.write_partition(
            load_no,
            numbered_ids.withColumn(self._key, col("number") + existing_keys.count()),
        )


def dim_customer_late_members(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[LoadWindow] = HISTORY_LOADS_WITH_RETRY,
) -> DataFrame:
    """Load the customer dimension, adding placeholders for accounts that arrive after their orders."""
    sources = Sources(spark, source)
    loader = CustomerLoader(spark, target)
    for load in loads:
        loader.load(
            load.number,
            load.new_rows(sources["sales_customer"]),
            load.new_rows(sources.headers),
        )
    return loader.read()


def dim_customer_surrogate_keys(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[LoadWindow] = HISTORY_LOADS_WITH_RETRY,
) -> DataFrame:
    """Assign stable, gapless surrogate keys to the accounts in each load's full snapshot."""
    accounts = Sources(spark, source)["sales_customer"]
    loader = SurrogateKeyLoader(spark, target)
    for load in loads:
        loader.load(load.number, load.snapshot(accounts))
    return loader.read()


def customer_territory_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each customer's territory, derived from their orders.

    The last order of a day determines that day's territory, and `valid_to` is exclusive. Window
    functions run over one row per customer and order date rather than over individual orders.
    """
    daily_territories = (
        Sources(spark, source)
        .headers.filter(col("territory_id").isNotNull())
        .groupBy("customer_id", to_date("order_date").alias("valid_from"))
        .agg(max_by("territory_id", ORDER).alias("territory_id"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    territory_changed = ~col("territory_id").eqNullSafe(
        lag("territory_id").over(customer_window)
    )
    history = (
        daily_territories.withColumn("moved", territory_changed)
        .filter("moved")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            "territory_id",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    mart = Mart(spark, target)
    mart.replace("dim.customer_territory_history", history)
    return mart.read("dim.customer_territory_history")
