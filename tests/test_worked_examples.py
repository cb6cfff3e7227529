"""Test each job's boundary conditions on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart.jobs import discover_jobs
from tests.rows import account, header, line, rows_from_tuples, person, product, store
from tests.support import sorted_rows

TERRITORIES = rows_from_tuples("sales_territory", (1, "North", "US", "America"))
PRODUCT_TABLES = {
    "product": [product(1, 10), product(2, 11), product(3, None)],
    "product_subcategory": rows_from_tuples(
        "product_subcategory", (10, 7, "Pots"), (11, 7, "Pots")
    ),
    "product_category": rows_from_tuples("product_category", (7, "Kitchen")),
}


@pytest.fixture
def run(spark, source):
    """Run a job by name on the given tables and return its sorted rows."""
    return lambda job_name, **tables: sorted_rows(
        discover_jobs()[job_name](spark, source(**tables))
    )


def sales(*orders: tuple) -> dict[str, list[dict]]:
    """Build single-line orders with IDs starting at 1 from (date, amount[, header overrides]) tuples."""
    indexed_orders = list(enumerate(orders, start=1))
    return {
        "sales_order_header": [
            header(i, day, **dict(*overrides))
            for i, (day, _, *overrides) in indexed_orders
        ],
        "sales_order_detail": [
            line(i, i, price=str(amount)) for i, (_, amount, *_) in indexed_orders
        ],
    }


def test_rollup_counts_distinct_orders_at_each_level(run):
    lines = [line(1, 1, 1, qty=3), line(1, 2, 2), line(2, 3, 2, qty=-2), line(2, 4, 3)]
    orders = {"sales_order_header": [header(1), header(2)], "sales_order_detail": lines}
    assert run("category_sales_rollup", **orders, **PRODUCT_TABLES) == [
        (2014, "category", 7, "Kitchen", 2, 1, 2, 20),
        (2014, "subcategory", 10, "Pots", 1, 1, 3, 30),
        (2014, "subcategory", 11, "Pots", 2, 1, -1, -10),
        (2014, "total", 0, "All", 2, 1, 2, 20),
    ]


def test_pivot_respects_quarter_boundaries_and_zero_fills_empty_quarters(run):
    orders = sales(
        ("2014-03-31", 1),
        ("2014-04-01", 2),
        ("2014-12-31", 4),
        ("2014-08-01", 8, {"territory_id": 9}),
    )
    pivot = run("quarterly_sales_pivot", sales_territory=TERRITORIES, **orders)
    assert pivot == [(1, 2014, "North", "America", 1, 2, 0, 4, 7)]


def test_rolling_windows_span_exactly_7_and_28_days(run):
    orders = sales(
        ("2014-01-01", 5),
        ("2014-01-03", 1, {"customer_id": 2}),
        ("2014-01-04", 2, {"customer_id": 2}),
    )
    sales_by_date = {
        row[1]: row[2:]
        for row in run("daily_rolling_sales", sales_territory=TERRITORIES, **orders)
    }
    expected = {
        1: (5, 5, 5, 1),
        7: (0, 8, 8, 2),
        8: (0, 3, 8, 2),
        28: (0, 0, 8, 2),
        29: (0, 0, 3, 1),
        31: (0, 0, 2, 1),
    }
    assert {day: sales_by_date[date(2014, 1, day)] for day in expected} == expected
    assert (len(sales_by_date), sales_by_date[date(2014, 2, 1)]) == (2557, (0, 0, 0, 0))


def test_iso_and_sunday_weeks_differ_at_year_boundary(run):
    assert run(
        "weekly_sales", **sales(("2011-01-01", 1), ("2011-01-02", 2), ("2011-01-03", 4))
    ) == [
        ("iso", 2010, 52, 2, 3),
        ("iso", 2011, 1, 1, 4),
        ("sunday", 2011, 1, 1, 1),
        ("sunday", 2011, 2, 2, 6),
    ]


def test_abc_classes_end_at_exactly_80_and_95_percent(run):
    amounts = {9: "80", 8: "15", 7: "2.5", 6: "2.5", 5: "0"}
    lines = [
        line(1, product_id, product_id, price=amount)
        for product_id, amount in amounts.items()
    ]
    assert run(
        "product_abc_classes", sales_order_header=[header(1)], sales_order_detail=lines
    ) == [
        (6, Decimal("2.5"), 3, pytest.approx(0.975), "C"),
        (7, Decimal("2.5"), 4, pytest.approx(1), "C"),
        (8, 15, 2, pytest.approx(0.95), "B"),
        (9, 80, 1, pytest.approx(0.8), "A"),
    ]


def test_tied_salespeople_share_rank_and_prior_rank_is_null_after_inactive_year(run):
    totals = [(2012, 1, 9), (2012, 2, 9), (2012, 3, 5), (2013, 3, 1), (2014, 1, 1)]
    ranking = run(
        "sales_person_ranking",
        sales_person=rows_from_tuples("sales_person", (1,), (2,), (3,)),
        person=[person(person_id, "Al", "Doe") for person_id in (1, 2, 3)],
        **sales(
            *(
                (f"{year}-05-05", amount, {"sales_person_id": rep_id})
                for year, rep_id, amount in totals
            )
        ),
    )
    assert [row[:5] for row in ranking] == [
        (year, rep_id, "Al Doe", 1, amount) for year, rep_id, amount in totals
    ]
    assert [row[5:] for row in ranking] == [
        (1, None),
        (1, None),
        (3, None),
        (1, 3),
        (1, None),
    ]


def test_offer_performance_computes_discount_amount_and_includes_unused_offers(run):
    lines = [
        line(1, 1, qty=2, rate="0.25"),
        line(1, 2),
        line(2, 3),
        line(2, 4, special_offer_id=9),
    ]
    offers = rows_from_tuples("special_offer", (1, "Sale"), (2, "Unused"))
    tables = {
        "sales_order_header": [header(1), header(2)],
        "sales_order_detail": lines,
        "special_offer": offers,
    }
    assert run("offer_performance", **tables) == [
        (1, "Sale", 3, 2, 1, 40, 35, 5),
        (2, "Unused", 0, 0, 0, 0, 0, 0),
    ]


def test_shipping_percentiles_are_discrete_and_exclude_unshipped_orders(run):
    ship_dates = [
        f"2014-03-{5 + days:02} 00:01" for days in (-1, 0, 1, 2, 3, 4, 6, 7, 8, 9, 20)
    ]
    orders = [
        header(order_id, ship_date=day)
        for order_id, day in enumerate([*ship_dates, None])
    ]
    assert run("shipping_time_stats", sales_order_header=orders) == [
        (1, 2014, 12, 1, 1, 6.0, 4, 9, 20)
    ]


def test_backlog_includes_order_until_day_before_ship_date(run):
    ship_dates = {
        1: "2014-03-07 23:00",
        2: None,
        4: "2014-03-05 09:00",
        8: "2014-03-01",
    }
    orders = sales(
        *(
            ("2014-03-05", amount, {"ship_date": day})
            for amount, day in ship_dates.items()
        )
    )
    backlog = run(
        "open_order_backlog",
        ship_method=rows_from_tuples("ship_method", (1, "Van")),
        **orders,
    )
    backlog_by_date = {row[1]: row[2:] for row in backlog}
    assert [backlog_by_date[date(2014, 3, day)] for day in (4, 5, 6, 7)] == [
        (0, 0),
        (2, 3),
        (2, 3),
        (1, 2),
    ]
    assert backlog_by_date[date(2017, 12, 31)] == (1, 2)


def test_lifetime_sales_aggregates_by_store_and_falls_back_to_person_if_unnamed(run):
    purchases = [
        ("2014-01-01", 1, 1),
        ("2014-01-11", 2, 2),
        ("2014-01-15", 4, 1),
        ("2014-02-01", 8, 3),
    ]
    lifetime_sales = run(
        "sold_to_lifetime_sales",
        sales_customer=[account(1, 5, 20), account(2, 6, 20), account(3, 20, 21)],
        store=[store(20, "Cog Shop"), store(21, None)],
        **sales(
            *(
                (day, amount, {"customer_id": customer})
                for day, amount, customer in purchases
            )
        ),
    )
    assert lifetime_sales == [
        (0, 20, 1, 1, 8, date(2014, 2, 1), date(2014, 2, 1), None),
        (1, 20, 2, 3, 7, date(2014, 1, 1), date(2014, 1, 15), 10),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    purchases = [(1, 31, 10), (1, 1, 30), (2, 31, 5), (3, 30, 5), (4, 22, 1)]
    orders = sales(
        *(
            (f"2017-12-{day:02}", amount, {"customer_id": customer})
            for customer, day, amount in purchases
        )
    )
    assert run("customer_rfm_scores", **orders) == [
        (1, 1, 2, 40, 3, 4, 4),
        (2, 1, 1, 5, 3, 1, 2),
        (3, 2, 1, 5, 2, 1, 2),
        (4, 10, 1, 1, 1, 1, 1),
    ]


def test_cohort_retention_spans_year_boundary(run):
    orders = sales(
        ("2013-12-31", 1),
        ("2013-12-01", 2, {"customer_id": 2}),
        ("2014-02-01", 4),
        ("2014-02-02", 8),
    )
    assert run("customer_cohort_retention", **orders) == [
        (201312, 0, 2, 2, 1.0, 3),
        (201312, 2, 2, 1, 0.5, 12),
    ]


def test_channel_migration_tracks_acquisition_channel_change_and_churn(run):
    flags = [(2012, False), (2013, False), (2013, True), (2014, None), (2017, True)]
    orders = [
        header(i, f"{year}-06-01", online_order_flag=flag)
        for i, (year, flag) in enumerate(flags)
    ]
    assert run("customer_channel_migration", sales_order_header=orders) == [
        (2012, "None", "Retail", 1),
        (2013, "Retail", "Both", 1),
        (2014, "Both", "None", 1),
        (2017, "None", "Online", 1),
    ]


def test_unsold_products_reports_last_sale_date_before_each_unsold_year(run):
    orders = sales(
        *((day, 0) for day in ("2012-03-01", "2012-12-31", "2015-01-01", "2016-07-07"))
    )
    last_sale_dates = {
        2011: None,
        2013: date(2012, 12, 31),
        2014: date(2012, 12, 31),
        2017: date(2016, 7, 7),
    }
    never_sold = [(2, year, 7, None) for year in range(2011, 2018)]
    sales_gaps = [(1, year, 7, day) for year, day in last_sale_dates.items()]
    assert run("unsold_products", **orders, **PRODUCT_TABLES) == sales_gaps + never_sold


def test_order_exactly_on_iqr_bound_is_not_an_outlier(run):
    amounts = ["3.99", 4, 10, 10, 11, 11, 11, 11, 12, 12, 18, "18.01"]
    assert run(
        "order_value_outliers", **sales(*(("2014-03-05", amount) for amount in amounts))
    ) == [
        (1, 2014, "Online", Decimal("3.99"), 10, 12, "low"),
        (12, 2014, "Online", Decimal("18.01"), 10, 12, "high"),
    ]


def test_reconciliation_accounts_for_all_dropped_rows(run):
    step_counts = run(
        "reconcile_counts",
        sales_order_header=[
            header(1),
            header(2, online_order_flag=None),
            header(3, "2014-03-05 10:00"),
            header(4),
        ],
        sales_order_detail=[line(1, 1), line(1, 1), line(2, 2), line(3, 3), line(9, 4)],
        sales_customer=[account(1)],
        sales_territory=TERRITORIES,
        **PRODUCT_TABLES,
    )
    assert step_counts == [
        ("dim_customer", 1, 1, 0),
        ("dim_product", 3, 2, 1),
        ("dim_sales_person", 0, 1, -1),
        ("dim_special_offer", 0, 0, 0),
        ("fact_sales", 4, 3, 1),
        ("fact_sales_summary", 4, 2, 2),
        ("header_match", 5, 4, 1),
        ("sales_by_order", 2, 1, 1),
    ]


def test_profile_is_case_sensitive_and_distinguishes_null_from_empty(run):
    comments = [None, None, None, "", "rush", "rush", "Rush"]
    profile = run(
        "source_column_profile",
        sales_order_header=[header(1, order_comment=text) for text in comments],
    )
    assert len(profile) == 20
    assert ("sales_order_header", "order_comment", 7, 3, 3, 2) in profile
    assert ("sales_order_header", "freight", 7, 7, 0, 0) in profile


def test_only_lines_with_same_id_are_duplicates(run):
    lines = [line(1, 1, qty=-2)] * 3 + [line(1, 2), line(1, 3)]
    assert run("repeated_line_audit", sales_order_detail=lines) == [(1, 1, 1, 3, -40)]


def test_variants_differ_in_discount_sign_and_calendar_range(run):
    orders = [header(1, "2014-12-31"), header(2, "2015-01-01")]
    lines = [line(1, 1, rate="0.1"), line(1, 2), line(2, 3)]
    assert run(
        "variant_comparison", sales_order_header=orders, sales_order_detail=lines
    ) == [
        (201412, 2, 2, 1, 19, 21, 2),
        (201501, 1, 0, 0, 10, 0, -10),
    ]


def test_territory_history_uses_last_order_per_day_and_adds_version_on_revert(run):
    updates = [(1, 9), (1, 1), (2, 1), (3, None), (4, 2), (5, 1)]
    orders = [
        header(i, f"2014-03-0{day}", territory_id=territory)
        for i, (day, territory) in enumerate(updates)
    ]
    assert run("customer_territory_history", sales_order_header=orders) == [
        (1, 1, 1, date(2014, 3, 1), date(2014, 3, 4), False),
        (1, 2, 2, date(2014, 3, 4), date(2014, 3, 5), False),
        (1, 3, 1, date(2014, 3, 5), None, True),
    ]


def test_discount_response_regression_requires_two_distinct_discounts(run):
    points = [
        (1, 1, "0"),
        (1, 3, "0"),
        (1, 5, "0.1"),
        (1, 0, "0.5"),
        (1, 9, "1.5"),
        (2, 1, "0.1"),
        (2, 7, "0.1"),
    ]
    lines = [
        line(1, line_id, product_id, qty, rate=rate)
        for line_id, (product_id, qty, rate) in enumerate(points)
    ]
    assert run(
        "discount_response",
        sales_order_header=[header(1)],
        sales_order_detail=lines,
        **PRODUCT_TABLES,
    ) == [
        (10, "Online", 3, pytest.approx(2), pytest.approx(8)),
        (11, "Online", 2, None, None),
    ]


def test_pagerank_on_star_graph(run):
    lines = [
        line(spoke, 0, product_id) for spoke in (2, 3, 4) for product_id in (1, spoke)
    ] + [line(5, 0, 5)]
    # Each iteration updates the hub's score h to 0.15 / 4 + 0.85 * (1 - h), starting from 1 / 4.
    fixed_point = 0.8875 / 1.85
    hub_score = fixed_point + (0.25 - fixed_point) * 0.85**10
    spoke_rows = [(spoke, 1, pytest.approx((1 - hub_score) / 3)) for spoke in (2, 3, 4)]
    assert run("product_copurchase_rank", sales_order_detail=lines) == [
        (1, 3, pytest.approx(hub_score)),
        *spoke_rows,
    ]


def test_calendar_covers_extreme_order_dates(run):
    orders = [header(1, "1753-01-01"), header(2, "9999-12-31 23:59")]
    counts = run("orders_per_day", sales_order_header=orders)
    assert (len(counts), counts[0], counts[-1]) == (
        730,
        (date(1753, 1, 1), 1),
        (date(9999, 12, 31), 1),
    )
    assert [row[1] for row in run("dim_calendar", sales_order_header=orders)] == [
        day for day, _ in counts
    ]


def test_calendar_accepts_custom_start_date_and_length(spark, empty_dir):
    calendar_df = discover_jobs()["dim_calendar"](
        spark, empty_dir, date(1800, 3, 1), 400
    )
    stats_df = calendar_df.selectExpr(
        "count(*)", "min(bk_date_key)", "max(bk_date_key)"
    )
    assert sorted_rows(stats_df) == [(146_097, 18000301, 22000228)]


def test_order_register_is_sorted_by_order_id(strained, odd_dir):
    ids = [
        row.sales_order_id
        for row in discover_jobs()["order_register"](strained, odd_dir).collect()
    ]
    assert (
        ids
        == sorted(ids)
        != pq.read_table(f"{odd_dir}/sales_order_header.parquet")[
            "sales_order_id"
        ].to_pylist()
    )


def test_orders_are_stored_in_date_order_across_files(strained, odd_dir, tmp_path):
    discover_jobs()["orders_stored_by_date"](strained, odd_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    dates = [
        order_date
        for file in files
        for order_date in pq.read_table(file)["order_date"].to_pylist()
    ]
    assert len(files) > 1
    assert dates == sorted(dates)
