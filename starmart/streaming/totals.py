"""Sales totals by period, updated incrementally from the order line stream.

Each batch is pre-aggregated before it is joined to a static table. Its totals are added to the
stored ones, so a late-arriving line updates the period that it belongs to.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, dayofweek, explode, year

from starmart.loads.loader import Loader
from starmart.operators.joins import lookup_join, near_keys
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import ORDER, dated_orders, total_by_order
from starmart.reports.trends import aggregate_daily_country_sales
from starmart.sources.tables import Source, Sources
from starmart.storage.partitioned import UpsertTable
from starmart.streaming.runner import replay_history


def _sum_by_keys(keys: Sequence[str], parts: DataFrame) -> DataFrame:
    return parts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in parts.columns if name not in keys)
    )


_sum_by_day = partial(_sum_by_keys, ["date", "sales_country", "channel"])
_sum_by_window = partial(_sum_by_keys, ["window_start", "product_subcategory_id"])


class DailySalesLoader(Loader):
    """Maintain fact line counts and sales per order date, country and channel. Headers and territories are static."""

    reads = (ORDER, "line_total")

    def __init__(
        self,
        sources: Sources,
        root: str | None = None,
        span: CalendarSpan = DEFAULT_SPAN,
    ):
        super().__init__(sources.spark, root)
        self._orders = dated_orders(sources.headers, span)
        self._territories = dimensions.build_territory_dim(sources)
        schema = "date date, sales_country string, channel string, line_item_cnt bigint, total_sales decimal(38,6)"
        self._days = UpsertTable(
            self.spark,
            f"{self.root}/daily_sales",
            schema,
            "year",
            year("date"),
            _sum_by_day,
        )

    def read(self) -> DataFrame:
        return self._days.current()

    def _apply(self, load_no: int, lines: DataFrame) -> None:
        order_totals = total_by_order(lines, near_keys(self._orders, lines, ORDER))
        daily_sales = aggregate_daily_country_sales(
            order_totals, self._territories
        ).drop("order_cnt")
        self._days.merge(load_no, daily_sales)


class DemandLoader(Loader):
    """Maintain line counts, units and sales per subcategory over sliding windows.

    Windows are `weeks` weeks long and start every Sunday, with `modified_date` as the event time.
    The product table is static; a line whose product is unknown or has no subcategory is
    assigned to the unknown member.
    """

    reads = ("product_id", "order_qty", "line_total", "modified_date")

    def __init__(self, sources: Sources, root: str | None = None, weeks: int = 4):
        super().__init__(sources.spark, root)
        self._products = sources["product"].select(
            "product_id", "product_subcategory_id"
        )
        self._weeks = weeks
        schema = """window_start date, product_subcategory_id bigint, line_cnt bigint, units bigint,
            total_sales decimal(38,6)"""
        path = f"{self.root}/demand"
        self._windows = UpsertTable(
            self.spark, path, schema, "year", year("window_start"), _sum_by_window
        )

    def read(self) -> DataFrame:
        return self._windows.current()

    def _apply(self, load_no: int, lines: DataFrame) -> None:
        week_start = date_sub("modified_date", dayofweek("modified_date") - 1)
        weekly_product_totals = lines.groupBy(
            week_start.alias("window_start"), "product_id"
        ).agg(
            count("*").alias("line_cnt"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("total_sales"),
        )
        window_starts = array(
            *(
                date_sub("window_start", 7 * week_offset)
                for week_offset in range(self._weeks)
            )
        )
        window_totals = (
            lookup_join(weekly_product_totals, self._products, "product_id", "left")
            .drop("product_id")
            .fillna(UNKNOWN_KEY, "product_subcategory_id")
            .transform(_sum_by_window)
            .withColumn("window_start", explode(window_starts))
        )
        self._windows.merge(load_no, window_totals)


def stream_daily_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the order lines into a table of daily sales by country and channel."""
    sources = Sources(spark, source)
    return replay_history(
        DailySalesLoader(sources, target), sources, "sales_order_detail"
    )


def stream_subcategory_demand(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the order lines into a table of demand per subcategory over sliding four-week windows."""
    sources = Sources(spark, source)
    return replay_history(DemandLoader(sources, target), sources, "sales_order_detail")
