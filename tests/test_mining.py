from collections import Counter
from fractions import Fraction

import pytest

from starmart.mining.accounts import customer_account_groups
from starmart.mining.baskets import frequent_subcategory_sets
from starmart.quality.duplicates import duplicate_person_candidates
from tests.rows import account, line, person, product
from tests.support import query_duckdb, sorted_rows


def brute_force_frequent_itemsets(source_dir: str) -> list[tuple]:
    """Find frequent itemsets by extending each with every larger ID and intersecting order IDs to count support."""
    orders_sql = """
        SELECT product_subcategory_id, list(sales_order_id) FROM sales_order_detail JOIN product USING (product_id)
        WHERE product_subcategory_id IS NOT NULL GROUP BY 1
    """
    orders_by_subcategory = {
        subcategory: set(orders)
        for subcategory, orders in query_duckdb(source_dir, orders_sql)
    }
    baskets = set().union(*orders_by_subcategory.values())
    min_support_count = max(10, Fraction(len(baskets), 200))
    frequent_itemsets = [((), baskets)]
    for itemset, orders in frequent_itemsets:
        for subcategory, subcategory_orders in orders_by_subcategory.items():
            if (not itemset or subcategory > itemset[-1]) and len(
                orders & subcategory_orders
            ) >= min_support_count:
                frequent_itemsets.append(
                    ((*itemset, subcategory), orders & subcategory_orders)
                )
    return sorted(
        (",".join(map(str, itemset)), len(itemset), len(orders))
        for itemset, orders in frequent_itemsets[1:]
    )


@pytest.mark.parametrize("case", ["medium_dir", "odd_dir", "empty_dir"])
def test_frequent_subcategory_sets(spark, request, case):
    source_dir = request.getfixturevalue(case)
    assert sorted_rows(
        frequent_subcategory_sets(spark, source_dir)
    ) == brute_force_frequent_itemsets(source_dir)


def test_itemset_at_min_support_is_frequent(spark, source):
    orders_by_product = {2: range(2200), 10: range(11), 30: range(10), 404: range(9000)}
    lines = [
        line(order_id, 0, product_id)
        for product_id, orders in orders_by_product.items()
        for order_id in orders
    ]
    source_dir = source(
        sales_order_detail=[
            {**row, "sales_order_detail_id": line_id}
            for line_id, row in enumerate(lines)
        ],
        product=[product(product_id, product_id) for product_id in (2, 10, 30)],
    )
    assert sorted_rows(frequent_subcategory_sets(spark, source_dir)) == [
        ("10", 1, 11),
        ("2", 1, 2200),
        ("2,10", 2, 11),
    ]


def test_account_groups_handle_long_chain_and_high_degree_store(spark, source):
    chained_accounts = [account(5000 - i, (i + 1) // 2, i // 2) for i in range(400)]
    same_store_accounts = [account(10_000 + i, 10_000 + i, 9999) for i in range(3000)]
    isolated_accounts = [
        account(1),
        account(2),
        account(3, 9999),
        account(4, None, 10_000),
    ]
    groups = sorted_rows(
        customer_account_groups(
            spark,
            source(
                sales_customer=chained_accounts
                + same_store_accounts
                + isolated_accounts
            ),
        )
    )
    expected_sizes = {1: 1, 2: 1, 3: 1, 4: 1, 4601: 400, 10_000: 3000}
    assert Counter(row[1:] for row in groups) == {
        (group_id, size): size for group_id, size in expected_sizes.items()
    }


def test_counts_duplicates_of_common_name_without_pairwise_comparison(spark, source):
    same_name_count = 100_000
    people = [
        person(person_id, "Jon", "Doe") for person_id in range(1, same_name_count + 1)
    ] + [person(0, "John", "Doe")]
    matches = sorted_rows(duplicate_person_candidates(spark, source(person=people)))
    assert matches[:2] == [
        (0, same_name_count, 0, 1),
        (1, same_name_count, same_name_count - 1, 2),
    ]
    assert matches[2:] == [
        (person_id, same_name_count, same_name_count - 1, 1)
        for person_id in range(2, same_name_count + 1)
    ]
