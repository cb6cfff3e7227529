"""Mart refresh: stage the sources, write the calendar and product dimensions, and publish the views."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.mart.products import (
    PRODUCT_VIEW,
    check_product_key,
    store_product_dimension,
)
from starmart.mart.staging import get_source_tables, build_staging_table
from starmart.operators.skew import hot_keys, salted_repartition, estimate_task_count
from starmart.plans import dimensions, facts
from starmart.plans.calendar import CalendarSpan, calendar
from starmart.plans.variants import MAIN, Variant
from starmart.session import run_concurrently
from starmart.sources.tables import Sources
from starmart.storage.catalog import BucketSpec, Mart
from starmart.storage.files import Location, estimate_input_bytes
from starmart.storage.journal import Journal
from starmart.storage.views import inputs

_HEADERS = "stg.sales_order_header"
_LINES = "stg.sales_order_detail"
_PRODUCT_INPUTS = [f"stg.{table}" for table in dimensions.PRODUCT_TABLES]


class UnfinishedMartError(RuntimeError):
    """Raised when the target contains no mart or its last refresh did not complete."""


def get_view_definitions(
    variant: Variant, only: Collection[str] | None = None
) -> dict[str, str]:
    """Return the variant's views in publishing order, limited to `only` and their dependencies if given."""
    views = {
        "vw.dim_calendar": "SELECT * FROM @dim.calendar",
        "vw.dim_product": PRODUCT_VIEW,
        "vw.dim_customer": dimensions.customer_view_sql(variant),
        "vw.dim_sales_person": "SELECT * FROM @stg.sales_person",
        "vw.dim_sales_territory": dimensions.territory_view_sql(variant),
        "vw.dim_channel": (
            "SELECT * FROM @stg.channel"
            if variant.stages_channel
            else dimensions.CHANNEL_VIEW
        ),
        "vw.dim_ship_method": dimensions.SHIP_METHOD_VIEW,
        "vw.dim_special_offer": dimensions.SPECIAL_OFFER_VIEW,
        "vw.fact_sales": facts.sales_view_sql(variant),
    }
    if variant.has_summary:
        views["vw.fact_sales_summary"] = facts.SUMMARY_VIEW
    if only is None:
        return views
    required = {name for view in only for name in (view, *inputs(views[view]))}
    return {view: definition for view, definition in views.items() if view in required}


def refresh(
    sources: Sources,
    mart: Mart,
    variant: Variant = MAIN,
    span: CalendarSpan | None = None,
    only: Collection[str] | None = None,
    order_buckets: int | None = None,
) -> None:
    """Rebuild the mart from the sources. The refresh is idempotent.

    All sources and the product key are validated before anything is modified. The views are unpublished
    while their tables are overwritten, so readers never see a mix of old and new data. Progress is
    journaled in the target: after an interrupted run, the next one reuses the completed tables, provided
    that its arguments and the source files are unchanged.

    Args:
        span: overrides the variant's calendar span.
        only: rebuild just these views, e.g. "vw.dim_customer", and their dependencies. Other published
            views that share a source with them are rebuilt too, as are those of an interrupted run.
        order_buckets: bucket both staged order tables by order id into this many buckets. This costs one
            shuffle at write time and avoids it in every query on the facts.
    """
    variant = replace(variant, span=span or variant.span)
    run_no = _last_run_no(mart)
    last_run = _journal(mart, run_no)
    inherited = {"tables": {}, "views": {}}
    if only is not None:
        # A partial refresh carries over the objects that it doesn't rebuild.
        inherited = next(
            (last_run[step] for step in ("finished", "inherited") if step in last_run),
            inherited,
        )
        pending_views = last_run["started"]["views"] if _is_unfinished(last_run) else []
        only = _with_dependents(
            variant,
            {*only, *(get_view_definitions(variant).keys() & pending_views)},
            inherited["views"],
        )
    views = get_view_definitions(variant, only)
    source_tables = sorted(_get_upstream_sources(views) - {"dim.calendar"})
    sources.check(source_tables)
    if "vw.dim_product" in views:
        check_product_key(sources)

    run_inputs = {
        "rules": repr(variant),
        "views": list(views),
        "order_buckets": order_buckets,
        "sources": {table: sources.signature(table) for table in source_tables},
    }
    journal = (
        last_run if _can_resume(last_run, run_inputs) else _journal(mart, run_no + 1)
    )
    journal.once("started", lambda: run_inputs)
    inherited = journal.once("inherited", lambda: inherited)

    refresh_run = _RefreshRun(sources, mart, variant, views, journal, order_buckets)
    refresh_run.run()
    if "vw.fact_sales" in views:
        inherited["tables"].pop(facts.LONG_ORDER_LINES, None)
    journal.record(
        "finished",
        {
            "tables": inherited["tables"] | refresh_run.tables,
            "views": inherited["views"] | refresh_run.views,
        },
    )


def open_mart(spark: SparkSession, root: str, name: str | None = None) -> Mart:
    """Register a completed mart in a session catalog that doesn't have it yet, without rewriting data."""
    mart = Mart(spark, root, name)
    journal = _journal(mart, _last_run_no(mart))
    if "finished" not in journal:
        raise UnfinishedMartError(f"{root} holds no finished mart; refresh it first")
    manifest = journal["finished"]
    run_concurrently(
        spark,
        [
            partial(mart.attach, table, buckets)
            for table, buckets in manifest["tables"].items()
        ],
    )
    for view, definition in manifest["views"].items():
        mart.publish(view, definition)
    return mart


def build_inventory(mart: Mart, variant: Variant = MAIN) -> DataFrame:
    """Count the rows of every staging table, the calendar and every view by reading them."""
    views = get_view_definitions(variant)
    return count_rows(mart, [*_get_input_tables(views), *views])


def count_rows(mart: Mart, objects: Collection[str]) -> DataFrame:
    """Return the `layer`, `object_name` and `row_count` of each of the given mart objects."""
    count_queries = []
    for name in objects:
        layer, _, object_name = name.partition(".")
        count_queries.append(
            f"SELECT '{layer}' AS layer, '{object_name}' AS object_name, count(*) AS row_count "
            f"FROM {mart.qualified(name)}"
        )
    return mart.spark.sql(" UNION ALL ".join(count_queries))


@dataclass
class _RefreshRun:
    """Performs the writes of one refresh. Afterwards `tables` and `views` list what it wrote and published."""

    sources: Sources
    mart: Mart
    variant: Variant
    views: dict[str, str]
    journal: Journal
    order_buckets: int | None
    tables: dict[str, BucketSpec | None] = field(default_factory=dict)

    def run(self) -> None:
        loaders = []
        if "vw.fact_sales" in self.views:
            loaders.append(self._load_lines)
        if "vw.dim_product" in self.views:
            loaders.append(self._load_products)
        other_tables = [
            table
            for table in _get_input_tables(self.views)
            if table not in (_LINES, *_PRODUCT_INPUTS)
        ]
        loaders += [partial(self._load, table) for table in other_tables]

        for view in reversed(self.views):
            self.mart.withdraw(view)
        run_concurrently(self.mart.spark, loaders)
        for view, definition in self.views.items():
            self.mart.publish(view, definition)

    def _load_products(self) -> None:
        run_concurrently(
            self.mart.spark, [partial(self._load, table) for table in _PRODUCT_INPUTS]
        )
        store_product_dimension(self.mart)
        self.tables["dim.product"] = None

    def _load_lines(self) -> None:
        long_orders = self.journal.once(
            "long_orders", partial(hot_keys, self.sources.lines, facts.ORDER)
        )
        self._load(_LINES, long_orders)
        if long_orders:
            self._store(
                facts.LONG_ORDER_LINES,
                facts.number_long_order_lines(self.mart.read(_LINES), long_orders),
            )
        else:
            self.mart.retire(facts.LONG_ORDER_LINES)
        order_bytes = estimate_input_bytes(self.sources.lines) + estimate_input_bytes(
            self.sources.headers
        )
        # Bucketing already distributes the orders across tasks, without a shuffle.
        num_tasks = (
            None
            if self.order_buckets
            else estimate_task_count(self.mart.spark, order_bytes)
        )
        self.views["vw.fact_sales"] = facts.sales_view_sql(
            self.variant, long_orders, num_tasks
        )

    def _load(self, table: str, long_orders: Collection[int] = ()) -> None:
        if table == "dim.calendar":
            df = calendar(self.mart.spark, self.variant.span).orderBy("date")
        else:
            df = build_staging_table(table.removeprefix("stg."), self.sources)
        if self.order_buckets and table in (_HEADERS, _LINES):
            # Align partitions with buckets so each task writes one file rather than one per bucket.
            df = salted_repartition(df, self.order_buckets, facts.ORDER, long_orders)
            self._store(table, df, (facts.ORDER, self.order_buckets))
        else:
            self._store(table, df)

    def _store(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> None:
        if table in self.journal:
            self.mart.attach(table, buckets)
        else:
            self.mart.replace(table, df, buckets)
            self.journal.record(table)
        self.tables[table] = buckets


def _get_input_tables(views: Mapping[str, str]) -> list[str]:
    """Return the tables behind `views` that are loaded from outside the mart: staging and the calendar."""
    tables = [
        name
        for name in inputs(" ".join(views.values()))
        if name.startswith("stg.") or name == "dim.calendar"
    ]
    return tables + _PRODUCT_INPUTS if "vw.dim_product" in views else tables


def _get_upstream_sources(views: Mapping[str, str]) -> set[str]:
    """Return the source tables upstream of `views`, plus the calendar if they read it."""
    return {
        source
        for table in _get_input_tables(views)
        for source in get_source_tables(table.removeprefix("stg."))
    }


def _with_dependents(
    variant: Variant, requested: set[str], published: Collection[str]
) -> set[str]:
    """Extend `requested` with the published views that would go stale when its sources are reloaded."""
    reloaded = _get_upstream_sources(get_view_definitions(variant, requested))
    other_views = (get_view_definitions(variant).keys() & published) - requested
    stale = {
        view
        for view in other_views
        if reloaded & _get_upstream_sources(get_view_definitions(variant, [view]))
    }
    return (
        _with_dependents(variant, requested | stale, published) if stale else requested
    )


def _is_unfinished(journal: Journal) -> bool:
    return "started" in journal and "finished" not in journal


def _can_resume(journal: Journal, run_inputs: dict) -> bool:
    """Return whether the run is unfinished and had the same inputs. Only file sources can be verified."""
    return (
        _is_unfinished(journal)
        and all(run_inputs["sources"].values())
        and journal["started"] == run_inputs
    )


def _last_run_no(mart: Mart) -> int:
    return Location(mart.spark, f"{mart.root}/_refresh").count_entries("run-*")


def _journal(mart: Mart, run_no: int) -> Journal:
    return Journal(mart.spark, f"{mart.root}/_refresh/run-{run_no}")
