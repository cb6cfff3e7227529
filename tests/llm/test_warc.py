from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from starmart.llm import warc
from tests.llm.support import sorted_rows, create_df

SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. One URL and one payload contain injected WARC headers.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>Grüße</p>")
        for page_id in range(-2, 60)
    ),
    (
        100,
        "http://example.org/\r\nWARC-Refers-To: <urn:page:7:x>",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\0",
    ),
    (101, None, None),
    (102, "", ""),
    (103, "http://example.org/long", "x" * 3_000_000),
    (104, "http://example.org/twice", "twice"),
    (104, "http://example.org/twice", "twice"),
    (None, "http://example.org/a", "twice"),
    (None, "http://example.org/b", "alone"),
]


def expected(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        ]
        response_id = (
            max(same_payload_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference, payload


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_archive_round_trips_pages_and_deduplicates_payloads(
    strained, tmp_path, min_revisit_bytes
):
    pages_df = create_df(strained, PAGES, SCHEMA).withColumns(
        {"payload": lit(1), "sha256": lit(2)}
    )
    warc.archive_pages(pages_df, str(tmp_path), min_revisit_bytes)

    records_df = warc.read_archive(strained, str(tmp_path))

    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted_rows(actual_df) == sorted_rows(expected(min_revisit_bytes))
    assert strained.read.parquet(f"{tmp_path}/payloads").count() == 6


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_export_and_reimport_preserves_record_bytes(spark, tmp_path, compression):
    warc.archive_pages(create_df(spark, PAGES, SCHEMA), f"{tmp_path}/first")
    binary_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:256\r\n\r\n",
        bytes(range(256)),
    )
    records_df = warc.read_archive(spark, f"{tmp_path}/first").select("head", "body")
    records_df = records_df.union(
        create_df(spark, [binary_record], "head binary, body binary")
    )

    warc.write_warc_files(records_df, f"{tmp_path}/files", compression)
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/second"
    )

    assert sorted_rows(
        warc.read_archive(spark, f"{tmp_path}/second").select("head", "body")
    ) == sorted_rows(records_df)


def test_read_raises_on_corrupted_payload(spark, tmp_path):
    warc.archive_pages(create_df(spark, PAGES[:1], SCHEMA), f"{tmp_path}/good")
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", lit(b"other")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/bad").select("page_id").collect()


def test_write_raises_on_digest_collision(spark, tmp_path):
    payloads_df = create_df(
        spark, [("same", b"one"), ("same", b"two")], "sha256 string, payload binary"
    )
    with pytest.raises(warc.ArchiveError, match="different payloads"):
        warc._write_archive(payloads_df.select("sha256"), payloads_df, str(tmp_path))


def test_empty_input(spark, tmp_path):
    warc.archive_pages(create_df(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
