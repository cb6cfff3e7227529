"""Tables at line and order grain, updated incrementally from the order line stream."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, rand, when

from starmart.loads.incremental_facts import LineFactLoader
from starmart.loads.loader import Loader
from starmart.operators.joins import near_keys
from starmart.operators.keys import key_bucket
from starmart.operators.skew import (
    expand_hot_key_counts,
    reduce_by_key,
    get_sample_fraction,
)
from starmart.plans.facts import LINE_KEY, ORDER
from starmart.session import run_concurrently
from starmart.sources.schemas import schema_ddl
from starmart.sources.tables import Source, Sources
from starmart.storage.partitioned import AppendTable, UpsertTable
from starmart.storage.scratch import materialize, release_materialized
from starmart.streaming.runner import replay_history


def line_status() -> Column:
    """Return 'staged' for a valid order line, or the first validation rule that it fails."""
    return (
        when(col("order_qty") <= 0, "bad_quantity")
        .when(col("unit_price") <= 0, "bad_price")
        .when(~col("unit_price_discount").between(0, 1), "bad_discount")
        .otherwise("staged")
    )


def _append_new_lines(
    table: AppendTable,
    load_no: int,
    lines: DataFrame,
    keys_from: DataFrame | None = None,
) -> None:
    """Deduplicate `lines` within the batch and against all earlier loads, then append the result."""
    new_lines = reduce_by_key(
        lines.to(table.columns),
        LINE_KEY,
        lambda df: df.dropDuplicates([LINE_KEY]),
        keys_from,
    )
    if load_no > 1:
        new_lines = new_lines.join(
            near_keys(table.before_load(load_no), lines, LINE_KEY), LINE_KEY, "anti"
        )
    table.write_partition(load_no, new_lines)


class LineStagingLoader(Loader):
    """Deduplicate order lines, routing valid ones to `staged` and invalid ones to `quarantine`."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = schema_ddl("sales_order_detail")
        self.staged = AppendTable(spark, f"{self.root}/staged", schema)
        self.quarantine = AppendTable(
            spark, f"{self.root}/quarantine", f"{schema}, status string"
        )

    def read(self) -> DataFrame:
        return (
            self.staged.read()
            .withColumn("status", lit("staged"))
            .unionByName(self.quarantine.read())
        )

    def _apply(self, load_no: int, lines: DataFrame) -> None:
        # Duplicates of a line get the same status, so each table can be deduplicated independently.
        lines = lines.withColumn("status", line_status())
        is_valid = col("status") == "staged"
        # Every pass scans the whole batch, so materialize the invalid lines and a hot-key sample in a single pass.
        fraction = get_sample_fraction(self.spark)
        invalid_and_sampled = materialize(
            lines.filter(~is_valid | (rand(seed=0) < fraction)).to(
                self.quarantine.columns
            )
        )
        estimated_counts = (
            invalid_and_sampled.filter(is_valid)
            .groupBy(LINE_KEY)
            .agg(ceil(count("*") / fraction).alias("count"))
        )
        run_concurrently(
            self.spark,
            [
                partial(
                    _append_new_lines,
                    self.staged,
                    load_no,
                    lines.filter(is_valid),
                    expand_hot_key_counts(estimated_counts, LINE_KEY),
                ),
                partial(
                    _append_new_lines,
                    self.quarantine,
                    load_no,
                    invalid_and_sampled.filter(~is_valid),
                ),
            ],
        )
        release_materialized(invalid_and_sampled)


class OrderTotalsLoader(Loader):
    """Maintain per-order totals over deduplicated lines, including orders that have no header."""

    reads = (LINE_KEY, ORDER, "order_qty", "line_total", "modified_date")

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._counted = AppendTable(
            spark,
            f"{self.root}/counted_lines",
            schema_ddl("sales_order_detail", self.reads),
        )
        schema = f"""{ORDER} bigint, line_item_cnt bigint, units bigint, total_sales decimal(38,6),
            first_modified timestamp_ntz, last_modified timestamp_ntz"""
        path = f"{self.root}/order_totals"
        self._totals = UpsertTable(
            spark, path, schema, "bucket", key_bucket(ORDER), _combine_totals
        )

    def read(self) -> DataFrame:
        return self._totals.current()

    def _apply(self, load_no: int, lines: DataFrame) -> None:
        _append_new_lines(self._counted, load_no, lines)
        per_line_totals = (
            self._counted.of_load(load_no)
            .select(
                ORDER,
                lit(1),
                "order_qty",
                "line_total",
                "modified_date",
                "modified_date",
            )
            .toDF(*self._totals.columns.names)
        )
        self._totals.merge(load_no, _combine_totals(per_line_totals))


def _combine_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(ORDER).agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("line_item_cnt", "units", "total_sales")
        ),
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


def stream_stage_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream deduplicated order lines into the staging and quarantine tables, and return their union."""
    lines = replay_history(
        LineStagingLoader(spark, target), Sources(spark, source), "sales_order_detail"
    )
    measure_cols = ["order_qty", "unit_price", "unit_price_discount", "line_total"]
    return lines.select(LINE_KEY, ORDER, "product_id", *measure_cols, "status")


def stream_fact_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the order line fact table from the header and line streams, regardless of arrival order."""
    fact = replay_history(
        LineFactLoader(spark, target),
        Sources(spark, source),
        "sales_order_header",
        "sales_order_detail",
    )
    return fact.drop("load_no")


def stream_order_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the order lines into a table of order totals that counts each line once."""
    return replay_history(
        OrderTotalsLoader(spark, target), Sources(spark, source), "sales_order_detail"
    )
