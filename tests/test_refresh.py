import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart import MAIN, CalendarSpan, Mart, Sources, open_mart, refresh
from starmart.crosscheck import get_crosscheck_sql
from starmart.jobs import discover_jobs
from starmart.mart.products import reload_products
from starmart.mart.refresh import (
    UnfinishedMartError,
    build_inventory,
    get_view_definitions,
)
from starmart.operators.keys import DuplicateKeyError
from starmart.operators.skew import get_hot_group_threshold
from starmart.reports.orders import build_order_report
from starmart.sources.schemas import SCHEMAS, MissingColumnError, SchemaError
from starmart.sources.tables import load_catalog_tables
from starmart.storage.catalog import NameInUseError
from tests.odd_rows import build_edge_case_tables
from tests.rows import header, line, rows_from_tuples, write_source
from tests.support import (
    assert_tables_equal,
    list_data_files,
    expected_table,
    get_executed_plan,
    query_duckdb,
    sorted_rows,
)


class SimulatedCrashError(Exception):
    pass


class FailingMart(Mart):
    """Simulate an interrupted run by writing one row of the `stop_at` table and then raising."""

    stop_at = "stg.sales_order_header"

    def replace(self, table, df, buckets=None):
        super().replace(table, df.limit(1) if table == self.stop_at else df, buckets)
        if table == self.stop_at:
            raise SimulatedCrashError


def assert_matches_crosscheck(df, job: str, source_dir: str):
    assert_tables_equal(
        df.toArrow(),
        expected_table(source_dir, get_crosscheck_sql(discover_jobs()[job])),
    )


@pytest.fixture(scope="module")
def mart(strained, odd_dir):
    refreshed_mart = Mart(strained)
    refresh(Sources(strained, odd_dir), refreshed_mart)
    return refreshed_mart


@pytest.mark.parametrize(
    "view", [view for view in get_view_definitions(MAIN) if view != "vw.dim_calendar"]
)
def test_view_matches_crosscheck_and_reads_only_mart_files(mart, odd_dir, view):
    assert mart.spark.catalog.getTable(mart.qualified(view)).tableType == "VIEW"
    assert_matches_crosscheck(mart.read(view), view.removeprefix("vw."), odd_dir)
    assert {mart.root in file for file in mart.read(view).inputFiles()} == {True}


def test_calendar_view_has_all_attributes_for_every_date(mart, source):
    source_dir = source(
        sales_order_header=[header(year, f"{year}-06-01") for year in range(2011, 2018)]
    )
    assert_matches_crosscheck(mart.read("vw.dim_calendar"), "dim_calendar", source_dir)


def test_xml_is_not_staged(mart):
    assert (
        "demographics"
        not in mart.read("stg.person").columns + mart.read("stg.store").columns
    )


@pytest.mark.parametrize(
    ("table", "key"), [("dim.calendar", "date"), ("dim.product", "bk_product_id")]
)
def test_table_is_stored_in_key_order(mart, table, key):
    files = sorted(Path(mart.path(table)).glob("*.parquet"))
    keys = [value for file in files for value in pq.read_table(file)[key].to_pylist()]
    assert len(keys) > 10
    assert keys == sorted(keys)


def test_line_numbers_are_precomputed_only_for_skewed_orders(mart, odd_dir):
    skewed_orders_sql = f"""
        SELECT sales_order_id, count(*) FROM sales_order_detail
        GROUP BY 1 HAVING count(*) >= {get_hot_group_threshold(mart.spark)} ORDER BY 1
    """
    line_counts = mart.read("work.long_order_lines").groupBy("sales_order_id").count()
    assert sorted_rows(line_counts) == query_duckdb(odd_dir, skewed_orders_sql)


def test_mart_opens_in_empty_catalog_without_rewriting_files(mart, odd_dir):
    files = list_data_files(mart.root)
    reopened_mart = open_mart(mart.spark, mart.root)
    assert reopened_mart.name != mart.name
    assert_matches_crosscheck(
        build_order_report(reopened_mart), "sales_by_order", odd_dir
    )
    assert list_data_files(mart.root) == files


def test_bucketed_order_tables_produce_same_fact_without_shuffle(strained, odd_dir):
    bucketed_mart = Mart(strained)
    refresh(
        Sources(strained, odd_dir),
        bucketed_mart,
        only=["vw.fact_sales"],
        order_buckets=5,
    )
    assert len(list_data_files(bucketed_mart.path("stg.sales_order_header"))) == 5
    for mart in (bucketed_mart, open_mart(strained, bucketed_mart.root)):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            mart.read("vw.fact_sales")
        )
        assert_matches_crosscheck(mart.read("vw.fact_sales"), "fact_sales", odd_dir)


def test_refresh_accepts_custom_calendar_span(spark, odd_dir):
    mart = Mart(spark)
    refresh(
        Sources(spark, odd_dir),
        mart,
        span=CalendarSpan(date(2018, 1, 1), 1),
        only=["vw.fact_sales"],
    )
    assert mart.read("dim.calendar").count() == 365
    assert sorted_rows(mart.read("vw.fact_sales").select("bk_date_key")) == [
        (20180101,)
    ]


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda df: df.drop("min_qty"), MissingColumnError),
        (lambda df: df.withColumn("min_qty", lit("1")), SchemaError),
    ],
)
def test_invalid_source_schema_fails_before_any_write(
    spark, odd_dir, tmp_path, spoil, error
):
    tables = {
        table: spark.read.parquet(f"{odd_dir}/{table}.parquet") for table in SCHEMAS
    }
    tables["special_offer"] = spoil(tables["special_offer"])
    with pytest.raises(error, match="min_qty"):
        refresh(Sources(spark, tables), Mart(spark, str(tmp_path)))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "stop_at", ["stg.sales_order_header", "stg.sales_person", "dim.product"]
)
def test_resumed_refresh_skips_completed_tables_and_matches_uninterrupted_run(
    spark, odd_dir, stop_at
):
    failing_mart = FailingMart(spark)
    failing_mart.stop_at = stop_at
    with pytest.raises(SimulatedCrashError):
        refresh(Sources(spark, odd_dir), failing_mart)
    with pytest.raises(UnfinishedMartError):
        open_mart(spark, failing_mart.root)
    completed_files = list_data_files(failing_mart.path("stg.sales_order_detail"))

    mart = Mart(spark, failing_mart.root)
    refresh(Sources(spark, odd_dir), mart)
    assert (
        completed_files
        and list_data_files(mart.path("stg.sales_order_detail")) == completed_files
    )
    assert_matches_crosscheck(build_inventory(mart), "mart_refresh", odd_dir)


def test_completed_tables_are_rebuilt_when_sources_change(spark, tmp_path):
    tables = build_edge_case_tables()
    source_dir = write_source(tmp_path, **tables)
    mart = Mart(spark)
    refresh(Sources(spark, source_dir), mart, only=["vw.fact_sales"])
    with pytest.raises(SimulatedCrashError):
        refresh(
            Sources(spark, source_dir),
            FailingMart(spark, mart.root, mart.name),
            only=["vw.fact_sales"],
        )
    assert not spark.catalog.tableExists(mart.qualified("vw.fact_sales"))

    write_source(
        tmp_path, **{**tables, "sales_order_detail": tables["sales_order_detail"][:100]}
    )
    refresh(Sources(spark, source_dir), mart, only=["vw.fact_sales"])
    assert_matches_crosscheck(mart.read("vw.fact_sales"), "fact_sales", source_dir)


def test_individually_refreshed_views_stay_published(spark, odd_dir):
    mart = Mart(spark)
    for view in ("vw.dim_ship_method", "vw.dim_channel"):
        refresh(Sources(spark, odd_dir), mart, only=[view])
    reopened_mart = open_mart(spark, mart.root)
    assert_matches_crosscheck(
        reopened_mart.read("vw.dim_ship_method"), "dim_ship_method", odd_dir
    )
    assert_matches_crosscheck(
        reopened_mart.read("vw.dim_channel"), "dim_channel", odd_dir
    )


def test_partial_refresh_with_new_channel_preserves_all_orders(strained, source):
    territories = rows_from_tuples("sales_territory", (1, "North", "US", "America"))
    online_tables = {
        "sales_order_header": [header(1)],
        "sales_order_detail": [line(1, i) for i in range(30)],
    }
    mart = Mart(strained)
    refresh(
        Sources(strained, source(sales_territory=territories, **online_tables)), mart
    )
    territory_files = list_data_files(mart.path("stg.sales_territory"))
    assert strained.catalog.tableExists(mart.qualified("work.long_order_lines"))

    orders = [header(1), header(2, online_order_flag=False)]
    updated_dir = source(
        sales_order_header=orders, sales_order_detail=[line(1, 1), line(2, 2)]
    )
    refresh(Sources(strained, updated_dir), mart, only=["vw.fact_sales"])

    for current_mart in (mart, open_mart(strained, mart.root)):
        joined_df = current_mart.read("vw.fact_sales_summary").join(
            current_mart.read("vw.dim_channel"), "online_order_flag"
        )
        for report in (joined_df, build_order_report(current_mart)):
            assert sorted_rows(report.select("sales_order_id", "channel")) == [
                (1, "Online"),
                (2, "Retail"),
            ]
        assert not strained.catalog.tableExists(
            current_mart.qualified("work.long_order_lines")
        )
    assert list_data_files(mart.path("stg.sales_territory")) == territory_files


def test_duplicate_product_key_leaves_mart_unchanged(mart, odd_dir, source):
    tables = build_edge_case_tables()
    files = list_data_files(mart.root)
    with pytest.raises(DuplicateKeyError):
        refresh(
            Sources(mart.spark, source(**{**tables, "product": tables["product"] * 2})),
            mart,
        )
    assert list_data_files(mart.root) == files
    for current_mart in (mart, open_mart(mart.spark, mart.root)):
        assert_matches_crosscheck(
            build_inventory(current_mart), "mart_refresh", odd_dir
        )


def test_refresh_resumes_only_when_catalog_sources_are_unchanged(spark, odd_dir):
    def run_interrupted_refresh():
        with pytest.raises(SimulatedCrashError):
            refresh(
                Sources(spark, load_catalog_tables(spark, erp.qualified("src"))),
                failing_mart,
                only=["vw.fact_sales"],
            )
        return list_data_files(failing_mart.path("stg.sales_order_detail"))

    erp = Mart(spark)
    failing_mart = FailingMart(spark)
    sources = Sources(spark, odd_dir)
    erp.replace("src.sales_order_header", sources.headers)
    erp.replace("src.sales_order_detail", sources.lines)
    initial_files = run_interrupted_refresh()
    assert initial_files and run_interrupted_refresh() == initial_files
    erp.append("src.sales_order_detail", sources.lines.limit(1))
    assert run_interrupted_refresh().isdisjoint(initial_files)


def test_open_mart_rejects_name_used_by_another_mart(spark, odd_dir):
    first_mart, second_mart = Mart(spark), Mart(spark)
    for mart in (first_mart, second_mart):
        refresh(Sources(spark, odd_dir), mart, only=["vw.dim_ship_method"])
    open_mart(spark, first_mart.root, first_mart.name)
    with pytest.raises(NameInUseError):
        open_mart(spark, second_mart.root, first_mart.name)


def test_product_reload_is_rejected_or_fully_applied(spark, odd_dir):
    sources = Sources(spark, odd_dir)
    mart = Mart(spark)
    refresh(sources, mart, only=["vw.dim_product"])
    products = sources["product"]
    files = list_data_files(mart.root)

    with pytest.raises(MissingColumnError):
        reload_products(mart, products.drop("name"))
    with pytest.raises(DuplicateKeyError):
        reload_products(mart, products.union(products.filter("product_id = 3")))
    assert list_data_files(mart.root) == files
    assert_matches_crosscheck(mart.read("vw.dim_product"), "dim_product", odd_dir)

    # The dimension does not use list_price, and product 15 may be duplicated because it has no subcategory.
    product_subset = products.filter("product_id IN (2, 15)").union(
        products.filter("product_id = 15")
    )
    reload_products(mart, product_subset.drop("list_price"))
    assert mart.read("stg.product").count() == 3
    assert sorted_rows(mart.read("vw.dim_product").select("bk_product_id")) == [(2,)]


def test_mart_name_must_be_an_identifier(spark):
    with pytest.raises(ValueError, match="identifier"):
        Mart(spark, name="sales; other")


def test_relative_root_resolves_against_working_directory(spark, tmp_path):
    mart = Mart(spark, os.path.relpath(tmp_path / "Bo's mart"))
    mart.replace("stg.numbers", spark.range(3))
    mart.attach("stg.numbers")
    assert list_data_files(tmp_path / "Bo's mart" / "stg" / "numbers")
