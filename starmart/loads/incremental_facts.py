"""Incremental loads of the sales fact tables, where a line may arrive before or long after its header."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from starmart.functions.dates import date_key, days_to_ship
from starmart.functions.money import sub_total
from starmart.loads.loader import Loader
from starmart.operators.joins import lookup_join, near_keys
from starmart.operators.keys import UNKNOWN_KEY
from starmart.operators.skew import expand_hot_key_counts
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import LINE_KEY, ORDER, in_calendar
from starmart.session import run_concurrently
from starmart.sources.arrivals import HISTORY_LOADS_WITH_RETRY, LoadWindow
from starmart.sources.tables import Source, Sources
from starmart.storage.partitioned import AppendTable, UpsertTable
from starmart.storage.scratch import materialize, release_materialized

_ORDER_KEYS = """bk_date_key int, online_order_flag boolean, customer_id bigint, sales_person_id bigint,
    territory_id bigint, ship_method_id bigint"""
_LINE_KEYS = "product_id bigint, special_offer_id bigint"
_LINE_MEASURES = "order_qty int, sub_total decimal(19,4), line_total decimal(38,6)"
_ORDER_MEASURES = "line_item_cnt bigint, total_amount decimal(38,4)"


class HeaderMatcher:
    """Joins rows to their order header, regardless of which arrives first.

    State is kept in three tables under `root`, and each load writes only its own partition: `orders`
    holds the load's headers, `awaited` the order ids with no header yet, and `early_rows` the rows
    that reference those ids. Each header arrives once, so its buffered rows are emitted exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        span: CalendarSpan,
        order_schema: str,
        row_schema: str,
    ):
        self._spark = spark
        self._span = span
        self._orders = AppendTable(
            spark, f"{root}/orders", f"{ORDER} bigint, {order_schema}"
        )
        self._awaited = AppendTable(spark, f"{root}/awaited", f"{ORDER} bigint")
        self._early_rows = AppendTable(
            spark, f"{root}/early_rows", f"{ORDER} bigint, {row_schema}"
        )

    def waiting(self) -> DataFrame:
        """Return the rows whose header still hasn't arrived."""
        return lookup_join(self._early_rows.read(), self._orders.read(), ORDER, "anti")

    def match(
        self,
        load_no: int,
        headers: DataFrame,
        df: DataFrame,
        sink: Callable[[DataFrame], None],
    ) -> None:
        """Pass the rows matched in this load to `sink`, joined with their order's columns."""
        # Keep orders outside the calendar with a null date key, so that their rows don't stay pending.
        keyed_headers = headers.withColumns(
            {
                "bk_date_key": when(in_calendar(self._span), date_key("order_date")),
                "sales_person_id": coalesce("sales_person_id", lit(UNKNOWN_KEY)),
                "days_to_ship": days_to_ship(),
            }
        ).to(self._orders.columns)
        # Every scan of a streaming input reads the whole micro-batch, so later steps use the stored orders.
        self._orders.write_partition(load_no, keyed_headers)
        # The empty side of the union isn't scanned, but counts toward join size estimates, keeping tasks small.
        new_orders = self._orders.of_load(load_no).union(keyed_headers.limit(0))
        df = df.to(self._early_rows.columns)
        # One aggregation determines which stored orders to read, which are missing and which are hot keys.
        counts_by_order = materialize(df.groupBy(ORDER).count())
        hot_order_keys = expand_hot_key_counts(counts_by_order, ORDER)
        orders, early_rows = new_orders, df.limit(0)
        if load_no > 1:
            existing_orders, early_rows = run_concurrently(
                self._spark,
                [
                    partial(
                        near_keys,
                        self._orders.before_load(load_no),
                        counts_by_order,
                        ORDER,
                    ),
                    partial(
                        near_keys,
                        self._early_rows.before_load(load_no),
                        new_orders,
                        ORDER,
                    ),
                ],
            )
            orders = orders.union(existing_orders)

        def write_matched_rows() -> None:
            has_date_key = col("bk_date_key").isNotNull()
            matched_df = lookup_join(
                df, orders.filter(has_date_key), ORDER, keys_from=hot_order_keys
            )
            sink(
                matched_df.union(
                    lookup_join(early_rows, new_orders.filter(has_date_key), ORDER)
                )
            )

        def buffer_unmatched_rows() -> None:
            self._awaited.write_partition(
                load_no, counts_by_order.join(orders, ORDER, "anti")
            )
            unmatched_df = lookup_join(
                df,
                self._awaited.of_load(load_no),
                ORDER,
                "semi",
                keys_from=hot_order_keys,
            )
            self._early_rows.write_partition(load_no, unmatched_df)

        run_concurrently(self._spark, [write_matched_rows, buffer_unmatched_rows])
        release_materialized(counts_by_order)


class LineFactLoader(Loader):
    """Maintains the order line fact table. `load(load_no, headers, lines)` appends one partition per load."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        span: CalendarSpan = DEFAULT_SPAN,
    ):
        super().__init__(spark, root)
        line_schema = f"{LINE_KEY} bigint, {_LINE_KEYS}, {_LINE_MEASURES}"
        self.matcher = HeaderMatcher(
            spark, self.root, span, f"{_ORDER_KEYS}, days_to_ship int", line_schema
        )
        schema = f"{ORDER} bigint, {LINE_KEY} bigint, {_ORDER_KEYS}, {_LINE_KEYS}, days_to_ship int, {_LINE_MEASURES}"
        self._fact = AppendTable(spark, f"{self.root}/fact_sales", schema)

    def read(self) -> DataFrame:
        return self._fact.read()

    def _apply(self, load_no: int, headers: DataFrame, lines: DataFrame) -> None:
        lines_with_sub_total = lines.withColumn("sub_total", sub_total())
        self.matcher.match(
            load_no,
            headers,
            lines_with_sub_total,
            partial(self._fact.write_partition, load_no),
        )


class OrderFactLoader(Loader):
    """Maintains the order fact table. `load(load_no, headers, lines)` rewrites only month partitions with new lines.

    Each load's lines are aggregated by order first, so lines without a header are buffered as totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        span: CalendarSpan = DEFAULT_SPAN,
    ):
        super().__init__(spark, root)
        self.matcher = HeaderMatcher(
            spark, self.root, span, "bk_date_key int", _ORDER_MEASURES
        )
        schema = f"{ORDER} bigint, bk_date_key int, {_ORDER_MEASURES}, inserted_load int, updated_load int"
        path = f"{self.root}/fact_sales_summary"
        self._summary = UpsertTable(
            spark,
            path,
            schema,
            "month_key",
            expr("bk_date_key div 100"),
            _merge_order_totals,
        )

    def read(self) -> DataFrame:
        return self._summary.current()

    def _apply(self, load_no: int, headers: DataFrame, lines: DataFrame) -> None:
        def upsert_totals(updates: DataFrame) -> None:
            updates_with_load_no = updates.withColumns(
                {"inserted_load": lit(load_no), "updated_load": lit(load_no)}
            )
            self._summary.merge(load_no, updates_with_load_no)

        order_totals = lines.groupBy(ORDER).agg(
            count("*").alias("line_item_cnt"), F.sum(sub_total()).alias("total_amount")
        )
        self.matcher.match(load_no, headers, order_totals, upsert_totals)


def _merge_order_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(ORDER, "bk_date_key").agg(
        F.sum("line_item_cnt").alias("line_item_cnt"),
        F.sum("total_amount").alias("total_amount"),
        F.min("inserted_load").alias("inserted_load"),
        F.max("updated_load").alias("updated_load"),
    )


def fact_sales_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[LoadWindow] = HISTORY_LOADS_WITH_RETRY,
) -> DataFrame:
    """Incrementally load the order line fact table, buffering lines until their header arrives."""
    fact = _apply_loads(LineFactLoader(spark, target), Sources(spark, source), loads)
    measures = ["order_qty", "sub_total", "line_total"]
    return fact.select(
        ORDER,
        LINE_KEY,
        "bk_date_key",
        "customer_id",
        "product_id",
        *measures,
        "load_no",
    )


def summary_merge_late_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[LoadWindow] = HISTORY_LOADS_WITH_RETRY,
) -> DataFrame:
    """Upsert each load into the order fact table, so that late-arriving lines update their orders."""
    return _apply_loads(OrderFactLoader(spark, target), Sources(spark, source), loads)


def _apply_loads(
    loader: Loader, sources: Sources, loads: Sequence[LoadWindow]
) -> DataFrame:
    for load in loads:
        loader.load(
            load.number, load.new_rows(sources.headers), load.new_rows(sources.lines)
        )
    return loader.read()
