"""Check that loaders limit input scans and handle edge cases identically on small- and large-input code paths."""

import pyarrow.parquet as pq
import pytest

from starmart.loads.incremental_facts import LineFactLoader
from starmart.operators.skew import among, salted_join
from starmart.plans.facts import LINE_KEY
from starmart.streaming.lines import LineStagingLoader
from starmart.streaming.runner import read_file_stream, start_loader_stream
from tests.rows import create_arrow_table, create_df, header, line
from tests.support import sorted_rows
from tests.test_task_sizes import create_small_task_session

HEADERS = "sales_order_header"
LINES = "sales_order_detail"


def create_df_with_read_counter(spark, table: str, rows: list[dict]):
    """Return a DataFrame of the rows and a function that reports how many times it has been scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = create_df(spark, table, rows).coalesce(1)
    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / len(rows)


def test_load_scans_headers_once(strained):
    loader = LineFactLoader(strained)
    for load_no in (1, 2):
        headers_df, get_scan_count = create_df_with_read_counter(
            strained, HEADERS, [header(load_no)]
        )
        loader.load(
            load_no,
            headers_df,
            create_df(strained, LINES, [line(1, load_no), line(2, 10 + load_no)]),
        )
        assert get_scan_count() == 1
    assert sorted_rows(loader.read().select(LINE_KEY, "load_no")) == [
        (1, 1),
        (2, 2),
        (11, 2),
        (12, 2),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_streaming_fact_handles_null_keys_duplicate_ids_and_empty_batch(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    # Synthetic rows that deliberately violate source constraints.
    first_headers = [
        header(1),
        header(2),
        header(2),
        header(None),
        header(5, order_date=None),
    ]
    first_lines = [
        line(1, 1),
        line(1, 1),
        line(2, 2),
        line(3, 3),
        line(None, 4),
        line(5, 5),
        line(6, 6),
    ]
    last_lines = [line(1, 7), line(None, 8), line(3, None)]
    batches = [
        (first_headers, first_lines),
        ([], []),
        ([header(1, customer_id=2), header(3)], last_lines),
    ]

    loader = LineFactLoader(spark)
    streams = [
        read_file_stream(spark, str(tmp_path / table), table)
        for table in (HEADERS, LINES)
    ]
    for batch_id, batch in enumerate(batches):
        for table, rows in zip((HEADERS, LINES), batch):
            pq.write_table(
                create_arrow_table(table, rows),
                tmp_path / table / f"{batch_id}.parquet",
            )
        start_loader_stream(loader, *streams).awaitTermination()

    actual = sorted_rows(loader.read().select(LINE_KEY, "customer_id", "load_no"))
    assert actual == [
        (None, 1, 3),
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (7, 1, 3),
        (7, 2, 3),
    ]
    assert sorted_rows(loader.matcher.waiting().select(LINE_KEY)) == [(6,)]


def test_load_scans_lines_at_most_three_times_and_salts_skewed_orders(
    strained, monkeypatch
):
    join_calls = []

    def spy_salted_join(left_df, right_df, key, hot, how):
        join_calls.append((how, hot))
        return salted_join(left_df, right_df, key, hot, how)

    monkeypatch.setattr("starmart.operators.joins.salted_join", spy_salted_join)
    loader = LineFactLoader(strained)
    for load_no in (1, 2):
        # Include as many synthetic lines with a null order ID as there are for the hot key.
        lines_df, get_scan_count = create_df_with_read_counter(
            strained, LINES, [*[line(1, 1)] * 30, line(2, 2), *[line(None, 3)] * 30]
        )
        join_calls.clear()
        loader.load(load_no, create_df(strained, HEADERS, [header(load_no)]), lines_df)
        assert ("inner", {1: 4}) in join_calls and ("semi", {1: 4}) in join_calls
        assert get_scan_count() <= 3
    assert sorted_rows(loader.read().groupBy(LINE_KEY, "load_no").count()) == [
        (1, 1, 30),
        (1, 2, 30),
        (2, 2, 2),
    ]


def test_staging_limits_scans_of_large_batch_and_detects_hot_keys(
    spark, source, monkeypatch
):
    lines = [line(1, line_id) for line_id in [*range(2000), *[7] * 100]] + [
        line(1, 2000, qty=0)
    ] * 2
    session, _ = create_small_task_session(spark, source(sales_order_detail=lines))
    detected_hot_keys = []
    monkeypatch.setattr(
        "starmart.operators.skew.among",
        lambda key, hot: detected_hot_keys.append(hot) or among(key, hot),
    )
    monkeypatch.setattr("starmart.operators.skew._MAX_SIZED_TASKS", 4)
    loader = LineStagingLoader(session)
    # One scan each for quarantined lines, hot keys and remaining keys; later loads add two for key ranges.
    for load_no, max_scans in ((1, 3), (2, 5)):
        batch_df, get_scan_count = create_df_with_read_counter(session, LINES, lines)
        detected_hot_keys.clear()
        loader.load(load_no, batch_df)
        assert [7] in detected_hot_keys
        assert get_scan_count() <= max_scans
    assert sorted_rows(loader.staged.read().select(LINE_KEY)) == [
        (line_id,) for line_id in range(2000)
    ]
    assert sorted_rows(loader.quarantine.read().select(LINE_KEY, "status")) == [
        (2000, "bad_quantity")
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_staging_handles_nulls_conflicting_ids_and_empty_load(request, session):
    spark = request.getfixturevalue(session)
    # Synthetic rows that deliberately violate source constraints.
    null_id_lines = [line(1, None), line(1, None), line(1, None, rate="2")]
    null_amounts_line = line(
        1, 3, order_qty=None, unit_price=None, unit_price_discount=None
    )
    first_batch = [
        line(1, 1),
        line(1, 1, qty=0),
        line(1, 2, price="0"),
        null_amounts_line,
        *null_id_lines,
    ]

    loader = LineStagingLoader(spark)
    for load_no, lines in enumerate(
        [first_batch, [], [*first_batch, line(1, 2)]], start=1
    ):
        loader.load(load_no, create_df(spark, LINES, lines))

    assert sorted_rows(loader.staged.read().select(LINE_KEY, "load_no")) == [
        (None, 1),
        (None, 3),
        (1, 1),
        (2, 3),
        (3, 1),
    ]
    rejected = [
        (None, "bad_discount", 1),
        (None, "bad_discount", 3),
        (1, "bad_quantity", 1),
        (2, "bad_price", 1),
    ]
    assert (
        sorted_rows(loader.quarantine.read().select(LINE_KEY, "status", "load_no"))
        == rejected
    )
