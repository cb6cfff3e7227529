"""An order line fact table partitioned by month, with support for backfilling a range of months."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starmart.functions.dates import date_key, in_date_range
from starmart.functions.money import sub_total
from starmart.operators.joins import lookup_join, near_keys
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan, month_keys
from starmart.plans.facts import LINE_KEY, ORDER, dated_orders
from starmart.sources.arrivals import HISTORY_LOADS, LoadWindow
from starmart.sources.tables import Source, Sources
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import new_scratch_path

_FACT_SCHEMA = f"""{ORDER} bigint, {LINE_KEY} bigint, bk_date_key int, customer_id bigint, product_id bigint,
    order_qty int, sub_total decimal(19,4), line_total decimal(38,6)"""


class MonthlyFact:
    """The order line fact table, partitioned by order month."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        span: CalendarSpan = DEFAULT_SPAN,
    ):
        self.path = f"{root or new_scratch_path(spark, 'load')}/fact_sales_by_month"
        self._span = span
        self._table = PartitionedTable(
            spark, self.path, _FACT_SCHEMA, "month_key", expr("bk_date_key div 100")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, headers: DataFrame, lines: DataFrame) -> None:
        """Overwrite all partitions."""
        self._table.replace(self._fact_lines(headers, lines))

    def rebuild(
        self, headers: DataFrame, lines: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Overwrite only the partitions from the month of `start_date` through the month of `end_date`."""
        months = month_keys(start_date, end_date)
        if not months:
            raise ValueError(f"{end_date} lies in a month before {start_date}")
        next_month_start = (end_date.replace(day=1) + timedelta(days=31)).replace(day=1)
        headers_in_range = headers.filter(
            in_date_range("order_date", start_date.replace(day=1), next_month_start)
        )
        self._table.replace_partitions(
            months,
            self._fact_lines(
                headers_in_range, near_keys(lines, headers_in_range, ORDER)
            ),
        )

    def _fact_lines(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        orders = dated_orders(headers, self._span).withColumn(
            "bk_date_key", date_key("date")
        )
        return lookup_join(lines, orders, ORDER).withColumn("sub_total", sub_total())


def fact_month_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start_date: date = date(2016, 12, 1),
    end_date: date = date(2017, 12, 1),
    baseline_load: LoadWindow = HISTORY_LOADS[1],
    num_runs: int = 2,
) -> DataFrame:
    """Demonstrate backfilling a stale fact table for the months from `start_date` through `end_date`.

    Builds a `MonthlyFact` from the snapshot as of `baseline_load`, rebuilds the range from the
    full source tables `num_runs` times, and returns the stored line count and total sales per month.
    """
    sources = Sources(spark, source)
    fact = MonthlyFact(spark, target)
    fact.build(
        baseline_load.snapshot(sources.headers), baseline_load.snapshot(sources.lines)
    )
    for _ in range(num_runs):
        fact.rebuild(sources.headers, sources.lines, start_date, end_date)
    return (
        fact.read()
        .groupBy("month_key")
        .agg(count("*").alias("line_cnt"), F.sum("line_total").alias("total_sales"))
        .withColumn("rebuilt", col("month_key").isin(month_keys(start_date, end_date)))
    )
