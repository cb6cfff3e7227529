"""Corpus-wide aggregation over word n-grams, shuffling about six bytes per n-gram.

A corpus has as many n-grams as words, too many to shuffle as individual rows, so documents are grouped
into shards. Each shard sends one request per distinct n-gram, which avoids hot keys, and the
requests are routed in compressed blocks to the shards that own their keys.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from starmart.llm.arrays import runs
from starmart.llm.frames import store
from starmart.operators.skew import get_shuffle_partitions

SHARD_BYTES = 1 << 22
MAX_FAN_OUT = 512

BLOCKS = "shard bigint, block binary"


def pack(columns: np.ndarray) -> bytes:
    """Compress equal-length int64 columns, first grouping their bytes by significance (byte shuffle)."""
    byte_planes = (
        np.ascontiguousarray(columns, np.int64)
        .view(np.uint8)
        .reshape(*columns.shape, 8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(byte_planes.ravel(), 1)


def unpack_blocks(blocks: pa.Table, n_columns: int) -> np.ndarray:
    """Decompress all blocks and concatenate them into `n_columns` columns."""
    byte_planes = [
        np.frombuffer(zstandard.decompress(block), np.uint8)
        for block in blocks["block"].to_pylist()
    ]
    byte_planes = [
        np.empty((n_columns, 8, 0), np.uint8),
        *(part.reshape(n_columns, 8, -1) for part in byte_planes),
    ]
    return (
        np.concatenate(byte_planes, axis=2)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[:, :, 0]
    )


def to_block_table(
    shard_ids: list[int] | np.ndarray, payloads: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int64()),
            "block": pa.array(map(pack, payloads), pa.binary()),
        }
    )


def unpack_sorted_responses(responses: pa.Table, values: int) -> np.ndarray:
    """Unpack a shard's responses into a sorted key column followed by `values` value columns."""
    columns = unpack_blocks(responses, 2 + values)[1:]
    return columns[:, np.argsort(columns[0])]


@dataclass(frozen=True)
class Shards:
    """Hash-partitions documents by id and range-partitions 64-bit keys."""

    count: int

    @classmethod
    def sized_for(cls, docs: DataFrame) -> "Shards":
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        return cls(
            max(
                ceil(total_bytes / SHARD_BYTES),
                get_shuffle_partitions(docs.sparkSession),
            )
        )

    def group(self, docs: DataFrame) -> GroupedData:
        """Group documents with a non-null id and non-empty text by shard."""
        valid_docs = docs.filter(col("doc_id").isNotNull() & (col("text") != ""))
        return valid_docs.withColumn(
            "shard", pmod(xxhash64("doc_id"), self.count)
        ).groupBy("shard")

    def ask(
        self,
        groups: GroupedData,
        map_fn: Callable[[pa.Table], np.ndarray],
        reduce_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        values: int,
    ) -> DataFrame:
        """Aggregate all shards' requests by key and materialize the responses as `BLOCKS`.

        `map_fn` maps a shard's rows to requests: a column of distinct keys and `values` value columns.
        `reduce_fn` receives the value columns from all shards, sorted by key, and each key's start offset.
        For each key it returns whether to send a response, and the response's `values` columns.
        Read the result with `unpack_sorted_responses`.
        """
        n_shards, (stride, *remaining_strides) = self.count, _hop_strides(self.count)

        def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
            shard_id = group_key[0].as_py()
            columns = map_fn(rows)
            owner_shards = ((columns[0] >> 32) + (1 << 31)) * n_shards >> 32
            return _pack_for_next_hop(
                shard_id,
                np.vstack(
                    [owner_shards, np.full_like(owner_shards, shard_id), columns]
                ),
                stride,
            )

        def build_responses(group_key: tuple, blocks: pa.Table) -> pa.Table:
            columns = unpack_blocks(blocks, 3 + values)
            columns = columns[1:].take(np.argsort(columns[2]), axis=1)
            key_offsets, request_counts = runs(columns[1])
            should_respond, aggregates = reduce_fn(columns[2:], key_offsets)
            responses = [
                columns[:2, np.repeat(should_respond, request_counts)],
                np.repeat(
                    aggregates[:, should_respond],
                    request_counts[should_respond],
                    axis=1,
                ),
            ]
            return _pack_for_next_hop(
                group_key[0].as_py(), np.vstack(responses), stride
            )

        requests = _route_blocks(
            groups.applyInArrow(build_requests, BLOCKS), 3 + values, remaining_strides
        )
        return store(
            _route_blocks(
                requests.groupBy("shard").applyInArrow(build_responses, BLOCKS),
                2 + values,
                remaining_strides,
            )
        )

    def repeated_keys(
        self, docs: DataFrame, count_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return, per shard, the total count of each of its keys that occurs more than once in the corpus."""

        def sum_counts(
            counts: np.ndarray, key_offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            totals = np.add.reduceat(counts, key_offsets, axis=1)
            return totals[0] > 1, totals

        return self.ask(self.group(docs), count_keys, sum_counts, values=1)


def _hop_strides(n_shards: int) -> list[int]:
    """Return the stride of each routing hop.

    With very many shards, multi-hop routing keeps blocks large. Each hop resolves one digit of the destination id.
    """
    n_hops = max(ceil(log(n_shards, MAX_FAN_OUT)), 1)
    return [ceil(n_shards ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))]


def _pack_for_next_hop(shard_id: int, columns: np.ndarray, stride: int) -> pa.Table:
    """Pack records into one block per next-hop shard. The first column holds each record's destination."""
    next_hops = columns[0] // stride * stride + shard_id % stride
    sort_order = np.argsort(next_hops, kind="stable")
    block_offsets, _ = runs(next_hops[sort_order])
    return to_block_table(
        next_hops[sort_order[block_offsets]],
        np.split(columns.take(sort_order, axis=1), block_offsets, axis=1)[1:],
    )


def _route_blocks(blocks: DataFrame, n_columns: int, strides: list[int]) -> DataFrame:
    def forward_blocks(group_key: tuple, incoming_blocks: pa.Table) -> pa.Table:
        return _pack_for_next_hop(
            group_key[0].as_py(), unpack_blocks(incoming_blocks, n_columns), strides[0]
        )

    return (
        _route_blocks(
            blocks.groupBy("shard").applyInArrow(forward_blocks, BLOCKS),
            n_columns,
            strides[1:],
        )
        if strides
        else blocks
    )
