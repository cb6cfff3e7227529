"""Tests for load idempotency, ordering, crash recovery and output files."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from math import ceil

import pytest
from pyspark.sql.functions import desc

from starmart import Mart, Sources
from starmart.loads.backfill import MonthlyFact
from starmart.loads.conformed import DIMENSION_BY_KEY, store_conformed_star
from starmart.loads.customers import CustomerLoader, SurrogateKeyLoader
from starmart.loads.exports import sales_wide_export, stratified_order_sample
from starmart.loads.incremental_facts import LineFactLoader, OrderFactLoader
from starmart.loads.loader import LoadOrderError
from starmart.loads.snapshots import SnapshotLoader
from starmart.storage.journal import Journal
from starmart.streaming.customers import PurchaseSessionLoader, LatestOrderLoader
from starmart.streaming.lines import OrderTotalsLoader
from tests.rows import account, create_df, header, line
from tests.support import list_data_files, query_duckdb, sorted_rows


class SimulatedCrashError(Exception):
    pass


@contextmanager
def crash_at_journal_entry(number: int):
    """Inject and expect a crash just before the block's n-th journal entry, after that step's writes complete."""
    original_record, calls = Journal.record, []

    def record_or_crash(self, *args):
        calls.append(args)
        if len(calls) == number:
            raise SimulatedCrashError
        original_record(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Journal, "record", record_or_crash)
        yield


def create_batch(spark, headers=(), lines=()):
    return create_df(spark, "sales_order_header", headers), create_df(
        spark, "sales_order_detail", lines
    )


def test_buffers_lines_for_late_headers_without_rewriting_earlier_loads(spark):
    loader = LineFactLoader(spark)
    loader.load(
        1,
        *create_batch(
            spark,
            [header(1), header(9, "2009-01-01")],
            [line(1, 1), line(2, 2), line(3, 3)],
        ),
    )
    initial_files = list_data_files(f"{loader.root}/fact_sales")
    loader.load(2, *create_batch(spark, [], [line(9, 4)]))
    loader.load(3, *create_batch(spark, [header(2)], [line(1, 1)]))
    loader.load(4, *create_batch(spark, [header(0), header(4)], [line(2, 5)]))

    assert sorted_rows(loader.read().select("sales_order_detail_id", "load_no")) == [
        (1, 1),
        (1, 3),
        (2, 3),
        (5, 4),
    ]
    assert sorted_rows(loader.matcher.waiting().select("sales_order_detail_id")) == [
        (3,)
    ]
    assert initial_files < list_data_files(f"{loader.root}/fact_sales")


def test_load_is_idempotent_and_rejects_skipped_load_number(spark):
    inputs = create_batch(spark, [header(1)], [line(1, 1)])
    loader = LineFactLoader(spark)
    loader.load(1, *inputs)
    files = list_data_files(loader.root)
    LineFactLoader(spark, loader.root).load(1, *inputs)
    with pytest.raises(LoadOrderError):
        loader.load(3, *inputs)
    assert list_data_files(loader.root) == files


def test_line_load_retry_after_crash_adds_no_duplicates(spark):
    loader = LineFactLoader(spark)
    loader.load(1, *create_batch(spark, [header(1)], [line(2, 1)]))
    second_batch = create_batch(spark, [header(2)], [line(1, 2), line(2, 3)])
    with crash_at_journal_entry(1):
        loader.load(2, *second_batch)
    LineFactLoader(spark, loader.root).load(2, *second_batch)
    assert sorted_rows(loader.read().select("sales_order_detail_id")) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("entry", [1, 2])
def test_merge_retry_does_not_double_count_or_rewrite_other_partitions(spark, entry):
    loader = OrderFactLoader(spark)
    orders = [header(1, "2014-01-05"), header(2, "2014-02-05"), header(3, "2014-02-06")]
    loader.load(1, *create_batch(spark, orders, [line(1, 1), line(2, 2), line(3, 3)]))
    january_files = list_data_files(
        f"{loader.root}/fact_sales_summary/month_key=201401"
    )

    second_batch = create_batch(
        spark, [header(4, "2014-03-05")], [line(2, 4, price="5"), line(4, 5)]
    )
    with crash_at_journal_entry(entry):
        loader.load(2, *second_batch)
    OrderFactLoader(spark, loader.root).load(2, *second_batch)

    assert sorted_rows(loader.read()) == [
        (1, 20140105, 1, 10, 1, 1),
        (2, 20140205, 2, 15, 1, 2),
        (3, 20140206, 1, 10, 1, 1),
        (4, 20140305, 1, 10, 2, 2),
    ]
    assert (
        january_files
        and list_data_files(f"{loader.root}/fact_sales_summary/month_key=201401")
        == january_files
    )


@pytest.mark.parametrize(
    ("make_loader", "table", "inputs", "counted"),
    [
        (OrderFactLoader, "fact_sales_summary", ["headers", "lines"], "line_item_cnt"),
        (CustomerLoader, "dim_customer", ["accounts", "headers"], "1"),
        (OrderTotalsLoader, "order_totals", ["lines"], "line_item_cnt"),
        (LatestOrderLoader, "latest_orders", ["headers"], "order_cnt"),
        (PurchaseSessionLoader, "spells", ["headers"], "order_cnt"),
    ],
)
def test_loads_of_any_size_are_visible_to_plain_parquet_readers(
    spark, make_loader, table, inputs, counted
):
    loader = make_loader(spark)
    for load_no, ids in enumerate(
        [range(5000), range(5000, 5001), range(5001, 5003)], start=1
    ):
        headers_df, lines_df = create_batch(
            spark, [header(i, customer_id=i) for i in ids], [line(i, i) for i in ids]
        )
        tables = {
            "headers": headers_df,
            "lines": lines_df,
            "accounts": create_df(spark, "sales_customer", []),
        }
        loader.load(load_no, *(tables[name] for name in inputs))
        output_df = spark.read.parquet(f"{loader.root}/{table}")
        assert sorted_rows(output_df.selectExpr("count(*)", f"sum({counted})")) == [
            (ids.stop, ids.stop)
        ]


def test_customer_upsert_completes_placeholders_and_updates_accounts(spark):
    def load_and_read(number, accounts, order_customer_ids):
        orders = [
            header(customer_id, customer_id=customer_id)
            for customer_id in order_customer_ids
        ]
        loader.load(
            number,
            create_df(spark, "sales_customer", accounts),
            create_df(spark, "sales_order_header", orders),
        )
        return sorted_rows(loader.read().drop("territory_id"))

    loader = CustomerLoader(spark)
    assert load_and_read(1, [account(1, 10, 20)], [1, 2]) == [
        (1, 10, 20, 1, "regular"),
        (2, None, None, 1, "placeholder"),
    ]
    updated = load_and_read(2, [account(1, 11), account(2, 12)], [1])
    assert updated == [(1, 11, None, 1, "regular"), (2, 12, None, 1, "completed")]


def test_surrogate_keys_are_stable_and_contiguous(strained):
    loader = SurrogateKeyLoader(strained, business_key="id", surrogate_key="key")
    loader.load(1, strained.range(500, 700))
    initial_keys = sorted_rows(loader.read())
    with crash_at_journal_entry(1):
        loader.load(2, strained.range(0, 600))
    loader.load(2, strained.range(0, 600))

    keys = sorted_rows(loader.read())
    assert [row for row in keys if row[2] == 1] == initial_keys
    assert [row[0] for row in keys] == list(range(700))
    assert sorted(row[1] for row in keys) == list(range(1, 701))


@pytest.mark.parametrize("entry", [1, 2, 3])
def test_snapshot_merge_recovers_from_crash_at_any_step(spark, entry):
    # Keys a million apart fall into different buckets: one unchanged, one emptied, one updated, one new.
    deleted_id = 10**6
    unchanged_id = 2 * 10**6
    commented_id = 2 * 10**6 + 1
    cleared_id = 2 * 10**6 + 2
    inserted_id = 3 * 10**6
    unchanged_rows = [header(1), header(unchanged_id)]
    old_rows = [
        *unchanged_rows,
        header(deleted_id),
        header(commented_id),
        header(cleared_id, freight="1"),
    ]
    new_rows = [
        *unchanged_rows,
        header(commented_id, order_comment=""),
        header(cleared_id),
        header(inserted_id),
    ]
    old_df, new_df = (
        create_df(spark, "sales_order_header", rows) for rows in (old_rows, new_rows)
    )
    loader = SnapshotLoader(spark, "sales_order_header")
    loader.load(1, old_df)
    unchanged_files = list_data_files(f"{loader.root}/sales_order_header/bucket=0")
    with crash_at_journal_entry(entry):
        loader.load(2, new_df)
    loader.load(2, new_df)

    assert sorted_rows(loader.read()) == sorted_rows(new_df)
    assert (
        unchanged_files
        and list_data_files(f"{loader.root}/sales_order_header/bucket=0")
        == unchanged_files
    )
    changes = [
        (deleted_id, "delete", 2),
        (commented_id, "update", 2),
        (cleared_id, "update", 2),
        (inserted_id, "insert", 2),
    ]
    assert sorted_rows(loader.changes().drop("before", "after")) == changes


def test_snapshot_merge_is_idempotent(spark):
    snapshot_df = create_df(
        spark, "sales_order_header", [header(1), header(2, territory_id=None)]
    )
    loader = SnapshotLoader(spark, "sales_order_header")
    loader.load(1, snapshot_df)
    files = list_data_files(f"{loader.root}/sales_order_header")
    loader.load(2, snapshot_df)
    assert sorted_rows(loader.outcome(2).select("sales_order_id", "change_type")) == [
        (1, "unchanged"),
        (2, "unchanged"),
    ]
    assert list_data_files(f"{loader.root}/sales_order_header") == files


def test_backfill_overwrites_or_clears_only_partitions_in_range(spark):
    orders = [header(month, f"2014-{month:02}-28") for month in (1, 2, 3, 4)]
    fact = MonthlyFact(spark)
    fact.build(
        *create_batch(spark, orders, [line(month, month) for month in (1, 2, 3, 4)])
    )
    out_of_range_files = {
        file
        for file in list_data_files(fact.path)
        if file.startswith(("month_key=201401", "month_key=201404"))
    }

    corrected_lines = [line(1, 1), line(1, 5), line(2, 2), line(2, 6)]
    fact.rebuild(
        *create_batch(spark, orders, corrected_lines),
        date(2014, 2, 28),
        date(2014, 3, 1),
    )
    actual = sorted_rows(fact.read().select("month_key", "sales_order_detail_id"))
    assert actual == [(201401, 1), (201402, 2), (201402, 6), (201404, 4)]
    assert len(out_of_range_files) == 2
    assert out_of_range_files < list_data_files(fact.path)


def test_every_conformed_key_matches_exactly_one_dimension_row(spark, odd_dir):
    mart = Mart(spark)
    store_conformed_star(Sources(spark, odd_dir), mart)
    fact = mart.read("star.fact_sales").toArrow()
    for key, table in DIMENSION_BY_KEY.items():
        key_counts = Counter(
            dim_key for (dim_key,) in sorted_rows(mart.read(table).select(key))
        )
        assert {
            key_counts[foreign_key] for foreign_key in [-99, *fact[key].to_pylist()]
        } == {1}


def test_export_overwrites_all_existing_year_partitions(spark, source, tmp_path):
    for years in ((2012, 2013), (2013, 2015)):
        orders = [header(year, f"{year}-06-01") for year in years]
        source_dir = source(
            sales_order_header=orders,
            sales_order_detail=[line(year, year) for year in years],
        )
        sales_wide_export(spark, source_dir, str(tmp_path))
    assert sorted(path.name for path in (tmp_path / "sales_wide").glob("year=*")) == [
        "year=2013",
        "year=2015",
    ]


def test_sample_selects_ten_percent_of_orders_per_stratum_with_all_lines(
    strained, odd_dir, tmp_path
):
    sample = sorted_rows(stratified_order_sample(strained, odd_dir, str(tmp_path)))
    strata_sql = """
        SELECT sales_order_id, year(order_date), if(online_order_flag IS FALSE, 'Retail', 'Online')
        FROM sales_order_header
    """
    orders = query_duckdb(odd_dir, strata_sql)
    stratum_sizes = Counter(order[1:] for order in orders)
    assert {row[:3] for row in sample} <= set(orders)
    assert Counter(row[1:3] for row in sample) == {
        stratum: ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert [row[4] for row in sample] == [
        stratum_sizes[row[1:3]] / ceil(stratum_sizes[row[1:3]] / 10) for row in sample
    ]

    sampled_ids = {row[0] for row in sample}
    full_sources = Sources(strained, odd_dir)
    sampled_sources = Sources(strained, str(tmp_path))
    lines = [row for row in sorted_rows(full_sources.lines) if row[0] in sampled_ids]
    assert sorted_rows(sampled_sources.headers) == [
        row for row in sorted_rows(full_sources.headers) if row[0] in sampled_ids
    ]
    assert sorted_rows(sampled_sources.lines) == lines
    assert Counter({row[0]: row[3] for row in sample}) == Counter(
        row[0] for row in lines
    )


def test_sample_overwrites_previous_sample_but_not_source_tables(
    spark, source, tmp_path
):
    for order_id in (1, 2):
        source_dir = source(
            sales_order_header=[header(order_id)],
            sales_order_detail=[line(order_id, 1)],
        )
        assert sorted_rows(
            stratified_order_sample(spark, source_dir, str(tmp_path))
        ) == [(order_id, 2014, "Online", 1, 1.0)]
    with pytest.raises(FileExistsError):
        stratified_order_sample(spark, source_dir, source_dir)


def test_sample_is_uniform_over_ids_and_independent_of_row_order(spark, large_dir):
    sources = Sources(spark, large_dir)
    sample = sorted_rows(stratified_order_sample(spark, large_dir))
    reordered = {
        "sales_order_header": sources.headers.orderBy(desc("freight")),
        "sales_order_detail": sources.lines,
    }
    assert sorted_rows(stratified_order_sample(spark, reordered)) == sample

    medians_sql = """
        SELECT year(order_date), median(sales_order_id) FROM sales_order_header
        WHERE online_order_flag IS NOT FALSE GROUP BY 1 HAVING count(*) >= 10000
    """
    medians = query_duckdb(large_dir, medians_sql)
    assert medians
    for year, median in medians:
        ids = [row[0] for row in sample if row[1:3] == (year, "Online")]
        assert 0.45 < sum(order_id <= median for order_id in ids) / len(ids) < 0.55
