"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from starmart import Sources
from starmart.jobs import discover_jobs
from starmart.mart.jobs import fact_sales, fact_sales_summary
from starmart.plans.dimensions import customers
from starmart.reports.orders import monthly_order_count, sales_by_order
from starmart.reports.products import top_products_per_category
from starmart.sources.schemas import SCHEMAS
from tests.rows import account, header, line, person, store
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large source tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)#", get_executed_plan(df))


def test_fact_sales_shuffles_each_order_table_once(at_scale, small_dir):
    assert get_shuffle_keys(fact_sales(at_scale, small_dir)) == [
        "sales_order_id",
        "sales_order_id",
    ]


def test_fact_sales_date_filter_is_pushed_below_join(at_scale, small_dir):
    plan = get_executed_plan(
        fact_sales(at_scale, small_dir).filter("bk_date_key >= 20170101")
    )
    assert plan.index("SortMergeJoin") < plan.index("20170101")


def test_fact_sales_summary_reuses_join_partitioning_and_has_no_window(
    at_scale, small_dir
):
    summary = fact_sales_summary(at_scale, small_dir)
    assert get_shuffle_keys(summary) == ["sales_order_id", "sales_order_id"]
    assert "Window" not in get_executed_plan(summary)


def test_order_report_prunes_line_columns_and_preaggregates_before_shuffle(
    at_scale, small_dir
):
    plan = get_executed_plan(sales_by_order(at_scale, small_dir))
    assert "ReadSchema: struct<sales_order_id:bigint,line_total:decimal(38,6)>" in plan
    assert re.search(
        r"Exchange hashpartitioning\(sales_order_id.*\n.*HashAggregate.*partial_sum",
        plan,
    )
    assert "SortMergeJoin [online_order_flag" not in plan


def test_year_filter_is_pushed_down_to_scan(at_scale, small_dir):
    assert "GreaterThanOrEqual(o_orderdate,1996-01-01" in get_executed_plan(
        monthly_order_count(at_scale, small_dir)
    )


def test_top_products_applies_group_limit_before_shuffle(at_scale, small_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(top_products_per_category(at_scale, small_dir)),
    )


@pytest.mark.parametrize(
    "job", ["monthly_sales_growth", "line_pricing_audit", "star_integrity_audit"]
)
def test_line_header_join_salts_skewed_orders(strained, odd_dir, job):
    plan = get_executed_plan(discover_jobs()[job](strained, odd_dir))
    assert re.search(r"SortMergeJoin \[sales_order_id#\w+, _salt#", plan)
    assert "modified_date" not in plan


def test_order_report_scans_headers_once(at_scale, small_dir):
    assert (
        get_executed_plan(sales_by_order(at_scale, small_dir)).count(
            "sales_order_header.parquet"
        )
        == 1
    )


def test_line_filters_are_pushed_down_through_salted_join(strained, odd_dir):
    plan = get_executed_plan(discover_jobs()["discount_response"](strained, odd_dir))
    assert "_salt" in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(order_qty,0\)", plan)


@pytest.mark.parametrize("job", ["discount_response", "monthly_sales_growth"])
def test_lines_are_preaggregated_before_product_join(strained, odd_dir, job):
    plan = get_executed_plan(discover_jobs()[job](strained, odd_dir))
    aggregate_pos = re.search(
        r"HashAggregate\(keys=\[product_id#.*partial_sum", plan
    ).start()
    assert plan.index("SortMergeJoin [product_id") < aggregate_pos
    assert (
        "Exchange"
        not in plan[aggregate_pos : plan.index("SortMergeJoin [sales_order_id")]
    )


def test_last_lines_uses_single_aggregation(strained, odd_dir):
    result = discover_jobs()["last_lines"](strained, odd_dir)
    assert get_shuffle_keys(result) == ["sales_order_id"]
    assert not re.search("Window|Join", get_executed_plan(result))


def test_recommendations_salt_every_rank_shuffle_for_identical_customers(
    strained, source
):
    orders = [header(i, customer_id=i) for i in range(100)]
    source_dir = source(
        sales_order_header=orders, sales_order_detail=[line(i, i) for i in range(100)]
    )
    plan = get_executed_plan(
        discover_jobs()["product_recommendations"](strained, source_dir)
    )
    rank_shuffles = [
        keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
        if "rank#" in keys
    ]
    assert rank_shuffles and all("_salt#" in keys for keys in rank_shuffles)


@pytest.mark.parametrize(
    ("job", "join_key"),
    [
        ("account_owners", "coalesce(store_id"),
        ("customers", "coalesce(person_id"),
        ("customer_account_groups", "kind"),
        ("duplicate_person_candidates", "name_id"),
        ("retail_price_as_of", "product_id"),
    ],
)
def test_aqe_splits_skewed_partitions_in_unsalted_joins(spark, source, job, join_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    # AQE splits a skewed partition by map task, so even small stages must keep multiple tasks.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = range(3000)
    source_dir = source(
        sales_customer=[account(i, 1, 1) for i in ids],
        store=[store(1, "Cog Shop")],
        person=[person(i, "Jon", "Doe") for i in ids],
        sales_order_header=[header(1, online_order_flag=False)],
        sales_order_detail=[line(1, i) for i in ids],
    )
    tables = {
        table: session.read.parquet(f"{source_dir}/{table}.parquet").repartition(8)
        for table in SCHEMAS
    }
    result = (
        customers(Sources(session, tables))
        if job == "customers"
        else discover_jobs()[job](session, tables)
    )
    assert len(result.collect()) == len(ids)
    assert f"SortMergeJoin(skew=true) [{join_key}" in get_executed_plan(result)
