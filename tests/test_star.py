"""Test dimension, fact and order report business rules on datasets small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starmart import ALT, MAIN, Sources
from starmart.mart.jobs import fact_sales, fact_sales_summary
from starmart.plans import dimensions
from starmart.quality.mart_audits import fact_rejected_lines
from starmart.reports.orders import monthly_order_count, sales_by_order
from starmart.reports.products import product_category_lookup
from starmart.reports.shipping import freight_allocation
from tests.rows import account, header, line, rows_from_tuples, person, product, store
from tests.support import query_duckdb, sorted_rows

WEST = rows_from_tuples("sales_territory", (1, "West", "US", "A"))


@pytest.mark.parametrize(
    ("variant", "half_name", "no_name"), [(MAIN, None, None), (ALT, "Oz", "")]
)
def test_sold_to_party_uses_named_store_and_falls_back_to_person(
    spark, source, variant, half_name, no_name
):
    foreign_keys = [
        (1, None),
        (None, 10),
        (2, 10),
        (1, 99),
        (1, 11),
        (3, None),
        (None, None),
    ]
    source_dir = source(
        person=[
            person(1, "Ada", "Ng"),
            person(2, "Bo", "Li", "SC"),
            person(3, None, "Oz"),
            person(7, "Cy", "Wu"),
        ],
        store=[
            store(10, "Cog Shop"),
            store(11, None),
            store(1, "Same id as an account"),
        ],
        sales_customer=[
            account(customer_id, *keys)
            for customer_id, keys in enumerate(foreign_keys, start=1)
        ],
    )
    assert sorted_rows(dimensions.customers(Sources(spark, source_dir), variant)) == [
        (1, "IN", 1, "Ada Ng", 0),
        (2, "NA", 10, "Cog Shop", 1),
        (3, "SC", 10, "Cog Shop", 1),
        (4, "IN", 1, "Ada Ng", 0),
        (5, "IN", 1, "Ada Ng", 0),
        (6, "IN", 3, half_name, 0),
        (7, "NA", None, no_name, 0),
    ]


def test_only_products_with_null_subcategory_id_are_flagged_as_orphans(spark, source):
    source_dir = source(
        product=[product(1, 1), product(2, None), product(3, 404), product(4, 2)],
        product_subcategory=rows_from_tuples(
            "product_subcategory", (1, 1, "Pots"), (2, 77, "Strays")
        ),
        product_category=rows_from_tuples("product_category", (1, "Kitchen")),
    )
    sources = Sources(spark, source_dir)
    columns = [
        "product_id",
        "product_sub_category",
        "product_category",
        "orphan_products",
    ]
    assert sorted_rows(dimensions.build_product_dim(sources).select(*columns)) == [
        (1, "Pots", "Kitchen", "N")
    ]
    assert sorted_rows(
        dimensions.build_product_dim(sources, keep_orphans=True).select(*columns)
    ) == [
        (1, "Pots", "Kitchen", "N"),
        (2, None, None, "Y"),
        (3, None, None, "N"),
        (4, "Strays", None, "N"),
    ]


def test_variant_can_override_country_mapping(spark, source):
    source_dir = source(
        sales_territory=rows_from_tuples(
            "sales_territory", (1, "Bay", "JP", "A"), (2, "West", "US", "A")
        )
    )
    variant = replace(MAIN, countries={"JP": "Japan {east}"}, other_country="Elsewhere")
    countries_df = dimensions.build_territory_dim(
        Sources(spark, source_dir), variant
    ).select("territory_id", "sales_country")
    assert sorted_rows(countries_df) == [(1, "Japan {east}"), (2, "Elsewhere")]


def test_fact_keeps_duplicates_and_drops_orders_outside_calendar(spark, source):
    source_dir = source(
        sales_order_header=[
            header(1),
            header(2, "2014-03-05 10:00"),
            header(3, "2018-01-01"),
            header(4),
        ],
        sales_order_detail=[
            line(1, 9, 5),
            line(1, 8, 6),
            line(1, 8, 6),
            line(2, 10),
            line(3, 11),
            line(5, 12),
        ],
    )
    fact_df = fact_sales(spark, source_dir).select(
        "line_item", "product_id", "bk_date_key", "sales_person_id", "days_to_ship"
    )
    assert sorted_rows(fact_df) == [
        (1, 6, 20140305, -99, None),
        (2, 6, 20140305, -99, None),
        (3, 5, 20140305, -99, None),
    ]
    rejected_df = fact_rejected_lines(spark, source_dir).select(
        "sales_order_id", "reason"
    )
    assert sorted_rows(rejected_df) == [
        (2, "time_of_day"),
        (3, "outside_calendar"),
        (5, "no_header"),
    ]


def test_summary_sums_subtotals_and_report_sums_billed_totals(spark, source):
    source_dir = source(
        sales_order_header=[
            header(1),
            header(2, territory_id=None),
            header(3, online_order_flag=None),
        ],
        sales_order_detail=[
            line(1, 1, line_total="11.5"),
            line(1, 2),
            line(2, 3),
            line(3, 4),
        ],
        sales_territory=WEST,
    )
    summary_df = fact_sales_summary(spark, source_dir).select(
        "sales_order_id", "line_item_cnt", "total_amount"
    )
    assert sorted_rows(summary_df) == [(1, 2, 20), (2, 1, 10), (3, 1, 10)]
    assert sorted_rows(sales_by_order(spark, source_dir)) == [
        (
            1,
            2014,
            "Q1",
            1,
            date(2014, 3, 5),
            3,
            "March",
            "United States",
            "Online",
            2,
            Decimal("21.5"),
        )
    ]


def test_report_is_sorted_by_order_id(strained, small_dir):
    ids = [row.sales_order_id for row in sales_by_order(strained, small_dir).collect()]
    assert len(ids) > 1000
    assert ids == sorted(ids)


def test_monthly_order_count_respects_year_boundaries(strained, odd_dir):
    assert sorted_rows(monthly_order_count(strained, odd_dir)) == [(1, 1), (12, 1)]
    assert sorted_rows(monthly_order_count(strained, odd_dir, year=1995)) == [(12, 1)]


def test_category_lookup_uses_configured_join_key(spark, source):
    source_dir = source(
        product=[product(1, 2)],
        product_category=rows_from_tuples("product_category", (1, "One"), (2, "Two")),
    )
    assert product_category_lookup(spark, source_dir).first().category_name == "One"
    assert (
        product_category_lookup(spark, source_dir, match_on="product_subcategory_id")
        .first()
        .category_name
        == "Two"
    )


def test_allocated_freight_sums_to_header_freight(strained, odd_dir):
    allocated = sorted_rows(
        freight_allocation(strained, odd_dir)
        .groupBy("sales_order_id")
        .sum("line_freight")
    )
    assert len(allocated) > 50
    assert set(allocated) <= set(
        query_duckdb(odd_dir, "SELECT sales_order_id, freight FROM sales_order_header")
    )
