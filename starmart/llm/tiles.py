"""Verify candidate links in tiles of bounded size and group linked nodes into connected components.

Members are partitioned into blocks. A tile pairs a block with itself or with another block. Each tile is
compared as a matrix within one task and emits a spanning forest and link counts instead of pairs, so even
a very large cluster of near-duplicates is distributed across tasks without materializing every pair.

A block may belong to a `core`, a set of members whose internal links are already resolved.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, lit

from starmart.llm.frames import store
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.skew import spread

BLOCK_MEMBERS = 256

BlockComparator = Callable[
    [pa.StructArray, pa.StructArray], tuple[pa.StructArray, pa.StructArray, np.ndarray]
]
"""Takes the contents of two blocks and returns their members (with `node` and `copies`) and an adjacency matrix."""


def find_candidate_block_pairs(
    probes: DataFrame, postings: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join probes to postings on `join_keys`, prefixing the postings' non-key columns with "other_".

    Both inputs have `block` and a nullable `core`. Pairs within the same core are pruned before the join.
    """
    prefixed_postings = postings.toDF(
        *(name if name in join_keys else f"other_{name}" for name in postings.columns)
    )
    cores = prefixed_postings.select(
        *join_keys, col("other_core").alias("met_core")
    ).distinct()
    unresolved = probes.join(cores, list(join_keys)).filter(
        "core IS NULL OR NOT core <=> met_core"
    )
    return unresolved.join(prefixed_postings, list(join_keys)).filter(
        "met_core <=> other_core AND block != other_block"
    )


def verify_block_pairs(
    blocks: DataFrame, candidate_pairs: DataFrame, compare: BlockComparator
) -> DataFrame:
    """Compare every candidate block pair, and compare each block that has no core with itself.

    `blocks` has `block`, `core`, `n_members` and `content`. Returns one row per linked `node` per tile,
    with the `root` it is connected to and its number of `links` in that tile, counting all duplicates.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each tile's links. Its one or two blocks are consecutive rows but may span batches."""
        tile_blocks = []
        for batch in batches:
            tile_links = [np.empty((3, 0), np.int64)]
            for content, ends_tile in zip(
                batch["content"], batch["ends_tile"].to_pylist()
            ):
                tile_blocks.append(content.values)
                if ends_tile:
                    tile_links.append(_compute_tile_links(compare, *tile_blocks))
                    tile_blocks = []
            yield pa.record_batch(
                list(np.hstack(tile_links)), ["node", "root", "links"]
            )

    block_columns = ("block", "other_block")
    pairs = candidate_pairs.select(
        least(*block_columns).alias("low"), greatest(*block_columns).alias("high")
    ).distinct()
    exploded_pairs = pairs.withColumn("block", explode(array("low", "high")))
    cross_tiles = spread(blocks.select("block", "content"), "block").join(
        exploded_pairs, "block"
    )
    non_core_blocks = blocks.filter("core IS NULL AND n_members > 1")
    self_tiles = non_core_blocks.selectExpr(
        "block", "content", "block AS low", "block AS high"
    )
    tiles = spread(
        cross_tiles.unionByName(self_tiles), "low", "high"
    ).sortWithinPartitions("low", "high", "block")
    tiles = tiles.selectExpr("content", "block = high AS ends_tile")
    return store(
        tiles.mapInArrow(verify_tiles, "node bigint, root bigint, links bigint")
    )


def assign_component_ids(links: DataFrame) -> DataFrame:
    """Assign each linked `node` a `component_id`, the smallest node in its connected component."""
    components = store(connected_components(links.select("node", "root")))
    component_ids = store(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return lookup_join(components, component_ids, "component").select(
        "node", "component_id"
    )


def join_components_to_members(
    members: DataFrame, nodes: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Add `n_links` and `component_id` to each member. Its nullable `node` represents `copies` duplicate rows."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        nodes.select("node", "copies")
        .join(link_counts, "node", "left")
        .join(assign_component_ids(links), "node", "left")
    )
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    joined = lookup_join(members, store(nodes), "node", "left")
    return joined.withColumns(
        {
            "n_links": n_links,
            "component_id": coalesce("component_id", "node", id_column),
        }
    )


def _compute_tile_links(
    compare: BlockComparator, left: pa.StructArray, right: pa.StructArray | None = None
) -> np.ndarray:
    *sides, adjacency = compare(left, left if right is None else right)
    if right is None:
        sides, (src, dst) = sides[:1], np.nonzero(np.triu(adjacency, 1))
    else:
        src, dst = np.nonzero(adjacency)
        dst = dst + len(adjacency)
    nodes, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("node", "copies")
    )
    link_counts = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    return np.stack([nodes, min_nodes[root], link_counts])[:, link_counts > 0]
