from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from starmart import Mart
from starmart.mart.staging import stage, stage_csv
from starmart.sources.arrivals import build_load_windows
from starmart.sources.csv_extracts import write_extract
from starmart.sources.schemas import MissingColumnError
from starmart.storage.scratch import materialize, get_checkpoint_dir
from tests.rows import create_df, header, person
from tests.support import sorted_rows

# Synthetic strings that CSV readers commonly corrupt.
EDGE_CASE_TEXTS = [
    *(None, "", " ", "NULL", "null", "\\N", "n/a", "#note", "\t", "  padded  "),
    *(
        '"',
        '""',
        '"quoted"',
        'a "b", c',
        '",',
        ',"',
        ",",
        "\\",
        '\\"',
        "ends with \\",
        "\\\\,",
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\r\nb",
        "a\rb",
        "\n\nblank lines\n\n",
        '"\n"',
        "裏口 \U0001f600 é",
        "﻿mark",
        "a\0b",
    ),
    "long " * 5000,
]


def test_csv_round_trip_preserves_all_values(strained, tmp_path):
    orders = [
        header(
            order_id,
            "2011-12-30 01:02:03.000004",
            order_comment=text,
            freight="-0.0001",
            online_order_flag=None,
        )
        for order_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    headers_df = create_df(strained, "sales_order_header", orders)
    write_extract(headers_df, str(tmp_path / "extract"))
    staged_df = stage_csv(
        Mart(strained), "sales_order_header", str(tmp_path / "extract")
    )
    assert sorted_rows(staged_df) == [
        (*row, "staged") for row in sorted_rows(headers_df)
    ]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic malformed records: a non-numeric ID, an extra field and a missing field.
    (tmp_path / "part.csv").write_text(
        "ship_method_id,name\n1,Van\ntwo,Boat\n3,Air,extra\n4\n"
    )
    mart = Mart(spark)
    stage_csv(mart, "ship_method", str(tmp_path))
    assert sorted_rows(mart.read("stg.ship_method")) == [(1, "Van")]
    quarantined = sorted_rows(mart.read("stg.ship_method_quarantine"))
    assert [(key, name, raw.strip()) for key, name, raw in quarantined] == [
        (None, "Boat", "two,Boat"),
        (3, "Air", "3,Air,extra"),
        (4, None, "4"),
    ]


def test_csv_header_mismatch_leaves_staging_table_unchanged(spark, tmp_path):
    mart = Mart(spark)
    stage(
        mart,
        "ship_method",
        create_df(spark, "ship_method", [{"ship_method_id": 1, "name": "Van"}]),
    )
    (tmp_path / "part.csv").write_text("name,ship_method_id\n7,2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        stage_csv(mart, "ship_method", str(tmp_path))
    assert sorted_rows(mart.read("stg.ship_method")) == [(1, "Van")]


def test_missing_column_leaves_staging_table_unchanged(spark):
    mart = Mart(spark)
    stage(mart, "person", create_df(spark, "person", [person(1, "Ada", "Ng")]))
    with pytest.raises(MissingColumnError, match="person lacks suffix"):
        stage(
            mart,
            "person",
            create_df(spark, "person", [person(2, "Bo", "Li")]).drop("suffix"),
        )
    assert sorted_rows(mart.read("stg.person").select("first_name")) == [("Ada",)]


def test_load_windows_have_no_gaps_or_overlaps(spark):
    timestamps = [
        "2015-12-31 23:59:59.999999",
        "2016-01-01",
        "2016-12-31 23:59:59.999999",
        "2017-01-01",
    ]
    headers_df = create_df(
        spark, "sales_order_header", [header(i, ts) for i, ts in enumerate(timestamps)]
    )
    windows = build_load_windows(date(2017, 1, 1), date(2016, 1, 1))
    assert [
        [row[0] for row in sorted_rows(window.new_rows(headers_df))]
        for window in windows
    ] == [[0], [1, 2], [3]]
    assert [window.snapshot(headers_df).count() for window in windows] == [1, 3, 4]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
