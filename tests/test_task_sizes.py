"""Test that large inputs use fixed-size partitions and minimal shuffles without changing results."""

import random
import re
import shutil
from pathlib import Path

import numpy as np
import pytest

from starmart import Sources
from starmart.crosscheck import get_crosscheck_sql
from starmart.jobs import discover_jobs
from starmart.mart.refresh import refresh
from starmart.models import recommendations
from starmart.operators import ordering, propagation
from starmart.operators.joins import CODE_TABLE_BYTES_SETTING
from starmart.operators.skew import (
    HOT_GROUP_ROWS_SETTING,
    TASK_BYTES_SETTING,
    explode_range,
)
from starmart.storage.catalog import Mart
from starmart.storage.scratch import materialize
from starmart.streaming.lines import LineStagingLoader
from starmart.streaming.runner import read_file_stream, start_loader_stream
from tests.rows import header, line
from tests.support import (
    assert_tables_equal,
    expected_table,
    get_executed_plan,
    sorted_rows,
)


def create_small_task_session(spark, source_dir: str):
    """Return a session configured so the order lines need more tasks than cores, along with the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 8
    session = spark.newSession()
    session.conf.set(
        TASK_BYTES_SETTING,
        Path(source_dir, "sales_order_detail.parquet").stat().st_size // num_tasks,
    )
    session.conf.set(HOT_GROUP_ROWS_SETTING, "25")
    session.conf.set(CODE_TABLE_BYTES_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session, num_tasks


def assert_partitioning_and_result(
    spark, source_dir: str, job_name: str, *partition_keys: str
) -> None:
    session, num_tasks = create_small_task_session(spark, source_dir)
    job = discover_jobs()[job_name]
    result_df = job(session, source_dir)
    exchanges = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(result_df),
    )
    assert {
        key for key, num_partitions in exchanges if int(num_partitions) >= num_tasks
    } == set(partition_keys)
    assert_tables_equal(
        result_df.toArrow(), expected_table(source_dir, get_crosscheck_sql(job))
    )


def test_rollup_partition_count_scales_with_input_size(spark, odd_dir):
    assert_partitioning_and_result(
        spark,
        odd_dir,
        "category_sales_rollup",
        "product_id",
        "sales_order_id",
        "customer_id",
    )


def test_copurchase_rank_matches_numpy_without_materializing_each_iteration(
    spark, source, monkeypatch
):
    rng = random.Random(6)
    baskets = [{0, *rng.sample(range(70), rng.randrange(4))} for _ in range(120)]
    baskets += [set(range(40)), set(range(30, 65)), {70}]
    weights = np.zeros((71, 71))
    for basket in baskets:
        weights[np.ix_(list(basket), list(basket))] += 1
    np.fill_diagonal(weights, 0)
    items = np.flatnonzero(weights.any(axis=0))
    weights, scores = weights[np.ix_(items, items)], np.full(len(items), 1 / len(items))
    for _ in range(3):
        scores = 0.15 / len(items) + 0.85 * weights @ (scores / weights.sum(axis=0))

    lines = [
        line(order_id, 100 * order_id + item, item)
        for order_id, basket in enumerate(baskets)
        for item in basket
    ]
    source_dir = source(sales_order_detail=lines)
    materialized_columns = []
    # Cap the task count: tiny files are mostly Parquet footer, so each materialization would increase it.
    monkeypatch.setattr("starmart.operators.skew._MAX_SIZED_TASKS", 6)
    monkeypatch.setattr(
        propagation,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    result_df = discover_jobs()["product_copurchase_rank"](
        create_small_task_session(spark, source_dir)[0], source_dir, iterations=3
    )
    expected_scores = [pytest.approx(score, rel=1e-9) for score in scores]
    assert sorted_rows(result_df) == list(
        zip(items, np.count_nonzero(weights, axis=0), expected_scores)
    )
    assert materialized_columns == [["item", "score"]]


def test_freight_partition_count_scales_with_input_size(spark, odd_dir):
    assert_partitioning_and_result(
        spark, odd_dir, "freight_allocation", "sales_order_id", "_group"
    )


def test_large_micro_batch_is_deduplicated_in_parallel(spark, source, tmp_path):
    source_dir = source(
        sales_order_detail=[
            line(1, line_id) for line_id in [*range(2000), *[7] * 100, 8]
        ]
    )
    session, num_tasks = create_small_task_session(spark, source_dir)
    loader = LineStagingLoader(session)
    for file_index in range(3):
        shutil.copy(
            f"{source_dir}/sales_order_detail.parquet",
            tmp_path / f"{file_index}.parquet",
        )
    start_loader_stream(
        loader,
        read_file_stream(
            session, str(tmp_path), "sales_order_detail", files_per_batch=2
        ),
    ).awaitTermination()
    assert sorted_rows(loader.read().select("sales_order_detail_id")) == [
        (line_id,) for line_id in range(2000)
    ]
    assert len(loader.staged.of_load(1).inputFiles()) >= num_tasks


def test_only_customers_with_many_products_are_exploded_by_rank(spark, monkeypatch):
    rng = random.Random(7)
    purchases = {
        customer: rng.sample(range(30), 20 if customer == 0 else 3)
        for customer in range(40)
    }
    values = ", ".join(
        f"({customer}L, {item}L, {1 + item % 3}L)"
        for customer in purchases
        for item in purchases[customer]
    )
    exploded_customer_counts = []

    def explode_range_spy(customers_df, *bounds):
        exploded_customer_counts.append(customers_df.count())
        return explode_range(customers_df, *bounds)

    def get_recommendations(skew_threshold):
        session = spark.newSession()
        session.conf.set(HOT_GROUP_ROWS_SETTING, skew_threshold)
        purchases_df = session.sql(f"VALUES {values}").toDF(
            "customer_id", "product_id", "times"
        )
        return sorted_rows(recommendations.recommend_products(purchases_df, 5))

    monkeypatch.setattr(recommendations, "explode_range", explode_range_spy)
    high_threshold_rows = get_recommendations(800)
    low_threshold_rows = get_recommendations(100)
    assert exploded_customer_counts == [1, 40]
    assert high_threshold_rows == low_threshold_rows and len(low_threshold_rows) == 200


def test_monthly_sales_partition_count_scales_with_input_size(spark, odd_dir):
    assert_partitioning_and_result(
        spark, odd_dir, "monthly_sales_growth", "sales_order_id", "product_id"
    )


def test_line_numbering_partition_count_scales_with_input_size(spark, odd_dir):
    assert_partitioning_and_result(
        spark, odd_dir, "line_numbers", "sales_order_id", "_group"
    )


def test_skewed_order_is_counted_and_sorted_in_fixed_size_partitions(
    spark, source, monkeypatch
):
    lines = [line(1, line_id) for line_id in [*range(2000), *[7] * 100, 8]]
    source_dir = source(sales_order_header=[header(1)], sales_order_detail=lines)
    materialized_dfs = []
    session, num_tasks = create_small_task_session(spark, source_dir)
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    job = discover_jobs()["line_numbers"]
    result_df = job(session, source_dir)
    (sliced_df,) = materialized_dfs
    assert (
        max(size for _, size in sorted_rows(sliced_df.groupBy("_slice").count()))
        < 2 * len(lines) / num_tasks
    )
    for step_df, key in ((sliced_df, "_hash"), (result_df, "_slice")):
        assert (
            int(
                re.search(
                    rf"{key}#\d+, (\d+)\), REPARTITION_BY_NUM",
                    get_executed_plan(step_df),
                )[1]
            )
            >= num_tasks
        )
    assert_tables_equal(
        result_df.toArrow(), expected_table(source_dir, get_crosscheck_sql(job))
    )


def test_large_bucketed_fact_requires_no_shuffle(spark, source, tmp_path):
    source_dir = source(
        sales_order_header=[header(1)], sales_order_detail=[line(1, 1), line(1, 2)]
    )
    session, _ = create_small_task_session(spark, source_dir)
    mart = Mart(session, str(tmp_path))
    refresh(Sources(session, source_dir), mart, only=["vw.fact_sales"], order_buckets=2)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        mart.read("vw.fact_sales")
    )
