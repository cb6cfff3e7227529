"""Compare sketch estimates with exact results computed in DuckDB and Python."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from starmart.sketches.customers import (
    approx_distinct_customers,
    approx_subcategory_customer_overlap,
)
from starmart.sketches.orders import (
    approx_frequent_products,
    approx_order_value_quantiles,
)
from tests.rows import create_df, line
from tests.support import FACT_LINES_SQL, query_duckdb, sorted_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, folder):
    exact_sql = """
        SELECT coalesce(territory_id, -99), period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'All']) AS period
              FROM sales_order_header)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    exact = query_duckdb(folder, exact_sql)
    estimated = sorted_rows(approx_distinct_customers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(0.05 * expected[3], 2)
        for actual, expected in zip(estimated, exact)
    )


def test_subcategory_overlap(spark, folder):
    buyers_sql = f"""
        SELECT product_subcategory_id, list(DISTINCT customer_id)
        FROM ({FACT_LINES_SQL}) JOIN product USING (product_id) JOIN product_subcategory USING (product_subcategory_id)
        GROUP BY 1 ORDER BY 1
    """
    buyers = {
        subcategory: set(customers)
        for subcategory, customers in query_duckdb(folder, buyers_sql)
    }
    estimated = sorted_rows(approx_subcategory_customer_overlap(spark, folder))
    assert [row[:2] for row in estimated] == list(combinations(buyers, 2))
    for a, b, union_size, intersection_size in estimated:
        tolerance = 0.05 * len(buyers[a] | buyers[b]) + 2
        assert abs(union_size - len(buyers[a] | buyers[b])) <= tolerance
        assert abs(intersection_size - len(buyers[a] & buyers[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_sql = f"""
        SELECT year(order_date), if(online_order_flag, 'Online', 'Retail'), list(total ORDER BY total)
        FROM (SELECT sales_order_id, order_date, online_order_flag, sum(line_total) AS total
              FROM ({FACT_LINES_SQL}) WHERE online_order_flag IS NOT NULL GROUP BY ALL)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    groups = {
        (year, channel): values
        for year, channel, values in query_duckdb(folder, values_sql)
    }
    estimated = sorted_rows(approx_order_value_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (*group, percent) for group in groups for percent in (25, 50, 75, 90, 99)
    ]
    for year, channel, percent, order_cnt, value in estimated:
        values = groups[year, channel]
        assert order_cnt == len(values)
        assert value in values
        assert 100 * bisect_right(values, value) >= (percent - 0.5) * order_cnt
        assert 100 * bisect_left(values, value) <= (percent + 0.5) * order_cnt


def test_frequent_products(spark, folder):
    counts = dict(
        query_duckdb(
            folder, "SELECT product_id, count(*) FROM sales_order_detail GROUP BY 1"
        )
    )
    total = sum(counts.values())
    reported = sorted_rows(approx_frequent_products(spark, folder))
    assert {row[0] for row in reported} >= {
        product for product, count in counts.items() if count >= 0.005 * total
    }
    for product, estimate, total_lines in reported:
        assert total_lines == total
        assert counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_frequent_product_is_detected_in_high_cardinality_input(spark):
    template_df = create_df(spark, "sales_order_detail", [line(1, 1)])
    row_id = col("id")
    product_id = when(row_id < 5000, -1).when(row_id >= 996_001, -2).otherwise(row_id)
    lines_df = spark.range(0, 1_000_000, numPartitions=3).select(
        product_id.alias("product_id")
    )
    lines_df = lines_df.unionByName(template_df.limit(0), allowMissingColumns=True)
    ((frequent_id, estimate, total),) = sorted_rows(
        approx_frequent_products(spark, {"sales_order_detail": lines_df})
    )
    assert (frequent_id, total) == (-1, 1_000_000)
    assert abs(estimate - 5000) <= 1000
