"""WARC records (ISO 28500) in a content-addressed archive with deduplicated payloads.

Records are rows of `head`, the raw bytes of the WARC and HTTP headers, and `body`, the bytes after
them. A revisit record has an empty body and refers to a response with an identical payload.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from starmart.llm.frames import freeing_shuffles, store
from starmart.operators.joins import lookup_join_by_keys

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

# The base-32 alphabet used by `conv`, and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADERS_SCHEMA = "head binary, has_body boolean, sha256 string"
_PAYLOADS_SCHEMA = "sha256 string, payload binary"
_BATCH_BYTES = 1 << 22


class ArchiveError(ValueError):
    """A WARC file is malformed, or two different payloads have the same digest."""


def archive_pages(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
) -> None:
    """Write one record for each row of `page_id`, `url` and `html` to a new archive directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at
    least `min_revisit_bytes`, the one with the largest id becomes a response record and the rest become
    revisit records. All records use the timestamp `captured`, which defaults to the current time.

    Null ids sort lowest, and rows that tie for the largest id are all responses; duplicate rows
    produce duplicate records. A null URL is written as "about:blank", and line breaks in a URL are
    percent-encoded. Other columns are ignored. Empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    pages = pages.withColumn("sha256", sha2("payload", 256))
    version_hash = substring(sha2(concat_ws(" ", "sha256", "url"), 256), 1, 32)
    captures = pages.withColumns(
        {
            "record_id": format_string("<urn:page:%s:%s>", "page_id", version_hash),
            "size": octet_length("payload"),
            "sha1": sha1("payload"),
        }
    )
    captures = store(captures.drop("payload"))

    dedup_candidates = captures.filter(col("size") >= min_revisit_bytes)
    responses = store(
        dedup_candidates.groupBy("sha256").agg(
            F.max(struct("page_id", "record_id")).alias("response")
        )
    )
    is_revisit = col("response").isNotNull() & ~col("response.page_id").eqNullSafe(
        col("page_id")
    )
    headers = lookup_join_by_keys(captures, responses, ["sha256"], "left").select(
        _build_page_header(is_revisit, captured or datetime.now(UTC)).alias("head"),
        (~is_revisit).alias("has_body"),
        "sha256",
    )
    _write_archive(headers, pages.select("sha256", "payload"), target)


def archive_records(records: DataFrame, target: str) -> None:
    """Write arbitrary records, such as those from `read_warc_files`, to a new archive directory, byte for byte."""
    records = records.select("head", coalesce("body", lit(b"")).alias("payload"))
    records = records.withColumn("sha256", sha2("payload", 256))
    _write_archive(
        records.select("head", lit(True).alias("has_body"), "sha256"),
        records.select("sha256", "payload"),
        target,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild an archive's records by joining headers to payloads. A missing or corrupt payload fails the job.

    Returns `head` and `body`, the full `payload`, its size `payload_bytes`, its base32 SHA-1
    `payload_digest`, and the parsed header fields: `record_type`, `url`, and for archived pages `page_id`
    and `refers_to`, the page id of the response that a revisit refers to.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    payloads = payloads.withColumns(
        {"intact": sha2("payload", 256) == col("sha256"), "sha1": sha1("payload")}
    )
    integrity_error = raise_error(concat(lit("missing or damaged payload "), "sha256"))
    joined = lookup_join_by_keys(headers, payloads, ["sha256"], "left").filter(
        when(col("intact"), True).otherwise(integrity_error)
    )
    return joined.select(
        _extract_page_id("WARC-Record-ID").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Type").alias("record_type"),
        _extract_page_id("WARC-Refers-To").alias("refers_to"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        _hex_to_base32("sha1").alias("payload_digest"),
        "payload",
        "head",
        when(col("has_body"), col("payload")).otherwise(lit(b"")).alias("body"),
    )


def write_warc_files(
    records: DataFrame, target: str, compression: str = "none"
) -> None:
    """Write one standard WARC file per partition, uncompressed or "gzip", to a new directory."""
    content = records.select(concat("head", "body").cast("string"))
    content.write.text(target, compression, lineSep=_BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as records. Tasks load whole files, so each must be under 2 GB on disk."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for head, body in _split_records(content.as_py()):
                buffer.append({"head": head, "body": body})
                buffered_bytes += len(head) + len(body)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_batches, "head binary, body binary")
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, target: str) -> None:
    """Write payloads and headers. Payloads are deduplicated by content, so any duplicate digest is a hash collision."""
    with freeing_shuffles(payloads.sparkSession):
        payloads.distinct().write.parquet(f"{target}/payloads", compression="zstd")
    stored_payloads = headers.sparkSession.read.schema(_PAYLOADS_SCHEMA).parquet(
        f"{target}/payloads"
    )
    if (
        collision := stored_payloads.groupBy("sha256")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ArchiveError(f"different payloads have the digest {collision.sha256}")
    headers.write.parquet(f"{target}/headers", compression="zstd")


def _build_page_header(is_revisit: Column, captured: datetime) -> Column:
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response.record_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            octet_length(http_header) + when(is_revisit, 0).otherwise(col("size"))
        ).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _extract_header_field(name: str) -> Column:
    """Return the value of a WARC header field, or an empty string if it is absent."""
    warc_header = substring_index(col("head").cast("string"), _BLANK_LINE.decode(), 1)
    return regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)


def _extract_page_id(field: str) -> Column:
    return regexp_extract(
        _extract_header_field(field), "^<urn:page:(-?[0-9]+):", 1
    ).try_cast("bigint")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    chunks = [
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    while head := stream.readline():
        if not head.startswith(b"WARC/"):
            raise ArchiveError(f"expected a WARC record, not {head[:40]!r}")
        while not head.endswith(_BLANK_LINE) and (line := stream.readline()):
            head += line
        if not (
            length_match := re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", head)
        ):
            raise ArchiveError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ArchiveError("a record doesn't end where its Content-Length says")
        is_http = (
            re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", head)
            and _BLANK_LINE in block
        )
        body_start = block.index(_BLANK_LINE) + len(_BLANK_LINE) if is_http else 0
        yield head + block[:body_start], block[body_start:]
