"""Customer tables updated incrementally from the order header stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct, to_date

from starmart.loads.loader import Loader
from starmart.operators.keys import UNKNOWN_KEY, key_bucket
from starmart.plans.facts import ORDER
from starmart.sources.schemas import schema_ddl
from starmart.sources.tables import Source, Sources
from starmart.storage.partitioned import UpsertTable
from starmart.streaming.runner import replay_history

_ORDER_ATTRIBUTES = ("online_order_flag", "territory_id", "sales_person_id")


class LatestOrderLoader(Loader):
    """Maintain each customer's order count and latest order, ranked by order date and then id, not by arrival."""

    reads = ("customer_id", ORDER, "order_date", *_ORDER_ATTRIBUTES)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        order_schema = schema_ddl(
            "sales_order_header", [ORDER, "order_date", *_ORDER_ATTRIBUTES]
        )
        schema = f"customer_id bigint, order_cnt bigint, {order_schema}"
        path = f"{self.root}/latest_orders"
        self._latest = UpsertTable(
            spark,
            path,
            schema,
            "bucket",
            key_bucket("customer_id"),
            _aggregate_latest_orders,
        )

    def read(self) -> DataFrame:
        return self._latest.current()

    def _apply(self, load_no: int, headers: DataFrame) -> None:
        orders = headers.withColumn("order_cnt", lit(1)).fillna(
            UNKNOWN_KEY, "sales_person_id"
        )
        self._latest.merge(load_no, _aggregate_latest_orders(orders))


def _aggregate_latest_orders(orders: DataFrame) -> DataFrame:
    # Structs compare field by field, and taking the max struct ensures all attributes come from the same order.
    latest_order = F.max(struct("order_date", ORDER, *_ORDER_ATTRIBUTES))
    return (
        orders.groupBy("customer_id")
        .agg(F.sum("order_cnt").alias("order_cnt"), latest_order.alias("latest"))
        .select("customer_id", "order_cnt", "latest.*")
    )


class PurchaseSessionLoader(Loader):
    """Sessionize each customer's orders, starting a new session after a gap of more than `max_gap_days`."""

    reads = ("customer_id", "order_date")

    def __init__(
        self, spark: SparkSession, root: str | None = None, max_gap_days: int = 90
    ):
        super().__init__(spark, root)
        self._max_gap_days = max_gap_days
        schema = "customer_id bigint, first_date date, last_date date, order_cnt bigint"
        path = f"{self.root}/spells"
        self._spells = UpsertTable(
            spark, path, schema, "bucket", key_bucket("customer_id"), self._join_spells
        )

    def read(self) -> DataFrame:
        return self._spells.current()

    def _apply(self, load_no: int, headers: DataFrame) -> None:
        single_day_sessions = (
            headers.groupBy("customer_id", to_date("order_date").alias("first_date"))
            .agg(count("*").alias("order_cnt"))
            .withColumn("last_date", col("first_date"))
        )
        self._spells.merge(load_no, single_day_sessions)

    def _join_spells(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the maximum gap, so a late-arriving order can bridge two."""
        customer_window = Window.partitionBy("customer_id").orderBy("first_date")
        prev_max_date = F.max("last_date").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_pause",
                datediff("first_date", prev_max_date) > self._max_gap_days,
            )
            .withColumn("spell", count_if("after_pause").over(customer_window))
            .groupBy("customer_id", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("order_cnt").alias("order_cnt"),
            )
            .drop("spell")
        )


def stream_customer_latest_order(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the order headers into a table of each customer's latest order."""
    return replay_history(
        LatestOrderLoader(spark, target), Sources(spark, source), "sales_order_header"
    )


def stream_customer_buying_spells(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the order headers into a table of purchase sessions, to track customer churn and reactivation."""
    return replay_history(
        PurchaseSessionLoader(spark, target),
        Sources(spark, source),
        "sales_order_header",
    )
