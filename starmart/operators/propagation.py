"""Block-partitioned message passing between items and baskets, without reshuffling the membership rows.

Items and baskets are each hash-partitioned into blocks of a few million rows, which are packed once and
cached. A `wire` is a message slot that carries one value between two blocks. There is one slot per item
and basket block containing it, however many of that block's baskets do. Sender and receiver order their
slots identically, so an iteration shuffles only arrays of doubles. All items in a block share one `bundled`
slot for a very large basket, so neither such a basket nor a hot item has more than one slot per block.
"""

import sys
from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from starmart.operators.skew import among, get_hot_group_threshold, hot_keys
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_MEMBERS = 4_000_000
_LINK = ["block", "peer", "bundled", "wire", "node"]
_MESSAGE = "block int, peer int, amounts binary"

# Sentinel peer id for the message an item block sends itself to carry its scores into the next iteration.
_ITSELF = -1


def compute_page_rank_scores(
    members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute and materialize the PageRank `score` of each `item`, given the members of baskets with `size` > 1."""
    spark = members.sparkSession
    hot_threshold = get_hot_group_threshold(members.sparkSession)
    member_count, non_null_count = members.agg(count("*"), count("item")).first()
    num_blocks = max(
        ceil(member_count / _BLOCK_MEMBERS),
        min(member_count // hot_threshold, spark.sparkContext.defaultParallelism),
        1,
    )
    item_block, basket_block = (
        pmod(xxhash64(key), lit(num_blocks)).cast("int") for key in ("item", "basket")
    )
    is_bundled = col("size") > hot_threshold
    slot_key = when(is_bundled, col("basket")).otherwise(col("item"))
    links = members.filter(col("item").isNotNull())

    basket_links = links.select(
        basket_block, item_block, is_bundled, slot_key, "basket"
    ).toDF(*_LINK)
    basket_links = basket_links.filter("NOT bundled").union(
        basket_links.filter("bundled").distinct()
    )
    item_links = links.select(
        item_block, basket_block, is_bundled, slot_key, "item", col("size") - 1, lit(1)
    )
    item_links = item_links.toDF(*_LINK, "strength", "baskets")
    is_hot = among("node", hot_keys(links, "item"))
    item_links = item_links.filter(~is_hot).union(
        item_links.filter(is_hot).groupBy(*_LINK).sum("strength", "baskets")
    )

    baskets = _build_cached_blocks(basket_links, num_blocks)
    items = _build_cached_blocks(item_links, num_blocks, "node", "strength", "baskets")
    try:
        _, item_count_row = run_concurrently(
            spark, [baskets.count, items.agg(F.sum("nodes")).first]
        )
        # The null item counts towards the uniform initial distribution but propagates no score.
        even_share = 1 / max(
            (item_count_row[0] or 0) + (non_null_count < member_count), 1
        )
        next_scores = partial(_compute_next_scores, even_share, damping)
        messages = spark.createDataFrame([], _MESSAGE).limit(0)
        for _ in range(iterations):
            messages = _process_block_messages(
                messages, items, partial(_send_shares, next_scores), _MESSAGE
            )
            messages = _process_block_messages(
                messages, baskets, _send_totals, _MESSAGE
            )
        return materialize(
            _process_block_messages(
                messages,
                items,
                partial(_build_score_table, next_scores),
                "item bigint, score double",
            )
        )
    finally:
        baskets.unpersist()
        items.unpersist()


def _build_cached_blocks(
    links: DataFrame, num_blocks: int, *node_cols: str
) -> DataFrame:
    """Cache one row of packed arrays per block, partitioned so that only the messages are shuffled."""
    array_schema = ", ".join(
        f"{name} binary" for name in ("peers", "starts", "wires", "places", *node_cols)
    )
    grouped = links.repartition(2 * num_blocks, "block").groupBy("block")
    packed = grouped.applyInArrow(
        lambda block: _pack_block(block, node_cols),
        f"block int, nodes int, {array_schema}",
    )
    return packed.repartition(2 * num_blocks, "block").persist()


def _process_block_messages(
    messages: DataFrame,
    blocks: DataFrame,
    handler: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, received: handler(block, received), schema
    )


def _pack_block(links: pa.Table, node_cols: tuple[str, ...]) -> pa.Table:
    """Index a block's slots and nodes and pack them into one row. Link i connects slot `wires[i]` to node `places[i]`."""
    links = links.sort_by([(name, "ascending") for name in _LINK[1:]])
    peer, is_bundled, slot_key, node = (links[name].to_numpy() for name in _LINK[1:])
    is_new_slot = np.r_[
        True,
        (peer[1:] != peer[:-1])
        | (is_bundled[1:] != is_bundled[:-1])
        | (slot_key[1:] != slot_key[:-1]),
    ]
    is_new_link = is_new_slot | np.r_[True, node[1:] != node[:-1]]
    nodes, node_indices = np.unique(node, return_inverse=True)
    peers, peer_offsets = np.unique(peer[is_new_slot], return_index=True)
    index_arrays = {
        "peers": peers,
        "starts": peer_offsets,
        "wires": np.cumsum(is_new_slot)[is_new_link] - 1,
        "places": node_indices[is_new_link],
    }
    arrays = {name: values.astype(np.int32) for name, values in index_arrays.items()}
    arrays |= {
        name: (
            nodes
            if name == "node"
            else np.bincount(node_indices, links[name].to_numpy())
        )
        for name in node_cols
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {
            "block": links["block"][:1],
            "nodes": pa.array([len(nodes)], pa.int32()),
            **packed,
        }
    )


def _unpack_array(block: pa.Table, name: str, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(block[name][0].as_py(), kind)


def _sum_incoming_messages(block: pa.Table, messages: pa.Table) -> np.ndarray:
    """Sum the values received in each node's slots."""
    amounts = np.frombuffer(b"".join(messages.sort_by("peer")["amounts"].to_pylist()))
    return np.bincount(
        _unpack_array(block, "places"), amounts[_unpack_array(block, "wires")]
    )


def _build_outgoing_messages(block: pa.Table, amounts: np.ndarray) -> pa.Table:
    """Build one message per peer block, adding each node's amount to all of its slots."""
    slot_totals = np.bincount(
        _unpack_array(block, "wires"), amounts[_unpack_array(block, "places")]
    )
    payloads = np.split(slot_totals, _unpack_array(block, "starts")[1:])
    return _build_message_table(
        _unpack_array(block, "peers"), block["block"][0].as_py(), payloads
    )


def _build_message_table(
    receivers: np.ndarray, sender: int, payloads: list[np.ndarray]
) -> pa.Table:
    senders = np.full(len(payloads), sender, np.int32)
    return pa.table(
        {
            "block": receivers,
            "peer": senders,
            "amounts": [payload.tobytes() for payload in payloads],
        }
    )


def _split_self_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_self_message = messages["peer"].to_numpy() == _ITSELF
    return messages.filter(is_self_message), messages.filter(~is_self_message)


def _compute_next_scores(
    even_share: float, damping: float, items: pa.Table, messages: pa.Table
) -> np.ndarray:
    weighted_degree = _unpack_array(items, "strength", float)
    if not messages.num_rows:
        return np.full(len(weighted_degree), even_share)
    self_messages, basket_totals = _split_self_messages(messages)
    self_contribution = (
        _unpack_array(items, "baskets", float)
        * _unpack_array(self_messages, "amounts", float)
        / weighted_degree
    )
    return (1 - damping) * even_share + damping * (
        _sum_incoming_messages(items, basket_totals) - self_contribution
    )


def _send_shares(
    next_scores: Callable[..., np.ndarray], items: pa.Table, messages: pa.Table
) -> pa.Table:
    scores = next_scores(items, messages)
    self_messages = _build_message_table(items["block"].to_numpy(), _ITSELF, [scores])
    return pa.concat_tables(
        [
            self_messages,
            _build_outgoing_messages(
                items, scores / _unpack_array(items, "strength", float)
            ),
        ]
    )


def _send_totals(baskets: pa.Table, messages: pa.Table) -> pa.Table:
    self_messages, contributions = _split_self_messages(messages)
    return (
        pa.concat_tables(
            [
                self_messages,
                _build_outgoing_messages(
                    baskets, _sum_incoming_messages(baskets, contributions)
                ),
            ]
        )
        if baskets.num_rows
        else self_messages
    )


def _build_score_table(
    next_scores: Callable[..., np.ndarray], items: pa.Table, messages: pa.Table
) -> pa.Table:
    return pa.table(
        {
            "item": _unpack_array(items, "node", np.int64),
            "score": next_scores(items, messages),
        }
    )
