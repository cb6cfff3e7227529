"""Streaming output must not depend on batch boundaries, arrival order, restarts or replayed batches."""

import os

import pyarrow.parquet as pq
import pytest
from starmart.loads.incremental_facts import LineFactLoader
from starmart.streaming.customers import (
    PurchaseSessionLoader,
    LatestOrderLoader,
    stream_customer_latest_order,
)
from starmart.streaming.lines import LineStagingLoader, OrderTotalsLoader
from starmart.streaming.runner import read_file_stream, start_loader_stream
from starmart.streaming.totals import DailySalesLoader, DemandLoader
from tests.rows import create_arrow_table, create_df, header
from tests.support import sorted_rows

HEADERS = "sales_order_header"
LINES = "sales_order_detail"

# Job name -> (loader factory taking the sources and a root directory, streamed input tables).
STREAMS = {
    "stream_stage_lines": (
        lambda sources, root: LineStagingLoader(sources.spark, root),
        [LINES],
    ),
    "stream_fact_sales": (
        lambda sources, root: LineFactLoader(sources.spark, root),
        [HEADERS, LINES],
    ),
    "stream_order_summary": (
        lambda sources, root: OrderTotalsLoader(sources.spark, root),
        [LINES],
    ),
    "stream_daily_sales": (DailySalesLoader, [LINES]),
    "stream_subcategory_demand": (DemandLoader, [LINES]),
    "stream_customer_latest_order": (
        lambda sources, root: LatestOrderLoader(sources.spark, root),
        [HEADERS],
    ),
    "stream_customer_buying_spells": (
        lambda sources, root: PurchaseSessionLoader(sources.spark, root),
        [HEADERS],
    ),
}


def crash_after_writing(loader, failing_load_id: int):
    """Patch the loader to fail after fully writing the given load but before recording it in the journal."""
    original_record = loader.journal.record

    def record_or_crash(step, detail=None):
        if step == f"load-{failing_load_id}":
            raise RuntimeError("power cut")
        original_record(step, detail)

    loader.journal.record = record_or_crash
    return loader


def test_late_order_merges_two_sessions_in_running_stream(spark, tmp_path):
    def process_batch(name, *orders):
        pq.write_table(
            create_arrow_table(HEADERS, orders), tmp_path / f"{name}.parquet"
        )
        (tmp_path / f"{name}.parquet").rename(tmp_path / "landing" / f"{name}.parquet")
        query.processAllAvailable()
        return [
            (str(start), str(end), count)
            for _, start, end, count in sorted_rows(loader.read())
        ]

    loader = PurchaseSessionLoader(spark)
    query = start_loader_stream(
        loader,
        read_file_stream(spark, str(tmp_path / "landing"), HEADERS),
        interval="100 milliseconds",
    )
    try:
        initial_sessions = process_batch(
            "first", header(1, "2015-01-01"), header(3, "2015-06-30 23:00")
        )
        merged_sessions = process_batch("second", header(2, "2015-04-01"))
    finally:
        query.stop()
    assert initial_sessions == [
        ("2015-01-01", "2015-01-01", 1),
        ("2015-06-30", "2015-06-30", 1),
    ]
    assert merged_sessions == [("2015-01-01", "2015-06-30", 3)]


def test_replay_into_same_target_is_idempotent(spark, odd_dir, tmp_path):
    initial_rows = sorted_rows(
        stream_customer_latest_order(spark, odd_dir, str(tmp_path))
    )
    assert (
        sorted_rows(stream_customer_latest_order(spark, odd_dir, str(tmp_path)))
        == initial_rows
    )


def test_batch_and_streaming_loads_can_be_interleaved(spark, tmp_path):
    loader = LatestOrderLoader(spark)
    stream = read_file_stream(spark, str(tmp_path), HEADERS)
    for order_id in (1, 3):
        loader.load(order_id, create_df(spark, HEADERS, [header(order_id)]))
        pq.write_table(
            create_arrow_table(HEADERS, [header(order_id + 1)]),
            tmp_path / f"{order_id}.parquet",
        )
        start_loader_stream(loader, stream).awaitTermination()
        assert sorted_rows(loader.read().select("order_cnt", "sales_order_id")) == [
            (order_id + 1, order_id + 1)
        ]


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    loader = LatestOrderLoader(spark)
    for order_id, mtime in ((1, 1_700_000_000), (2, 1_500_000_000)):
        pq.write_table(
            create_arrow_table(HEADERS, [header(order_id)]),
            tmp_path / f"{order_id}.parquet",
        )
        os.utime(tmp_path / f"{order_id}.parquet", (mtime, mtime))
        start_loader_stream(
            loader, read_file_stream(spark, str(tmp_path), HEADERS)
        ).awaitTermination()
    assert sorted_rows(loader.read().select("order_cnt")) == [(2,)]
