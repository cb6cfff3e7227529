"""Distributed suffix array over multiple sequences, used to find the longest previous match at each position.

Suffixes are sorted by prefix doubling (Manber and Myers, 1990), with two doublings per pass over
the data as in Dementiev et al., "Better external memory suffix array construction" (2008). Identical
suffixes share one entry, so duplicates cause no task skew. Longest previous matches are computed blockwise
from LCP intervals (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
"""

from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    lead,
    lit,
    shiftright,
    struct,
    when,
    zip_with,
)

from starmart.llm.frames import add_ordered_id, store
from starmart.operators.joins import lookup_join, lookup_join_by_keys
from starmart.storage.scratch import release_materialized

BLOCK_ENTRIES = 1 << 15

_DOUBLINGS_PER_PASS = 2
_PARTS = 1 << _DOUBLINGS_PER_PASS
_BLOCKS_MERGED = 1 << 10
_POSITION_BITS = 33
_END = -1
_ENTRIES = (
    "place bigint, rank bigint, doc_id bigint, position bigint, lcp bigint,"
    " length bigint, source_id bigint, settled boolean"
)


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """Add the `length` and document (`source_id`) of the longest previous match starting at each symbol.

    `symbols` has `doc_id`, `position`, a non-negative `symbol`, and `remaining`, the suffix length at that
    position. A previous match starts in a document with a smaller ID, or earlier in the same document.
    """
    suffixes, levels = _sort_suffixes(symbols)
    first_occurrence = F.min(struct("doc_id", "position", "symbol")).alias("first")
    entries = _numbered(
        store(suffixes.groupBy("rank").agg(first_occurrence).select("rank", "first.*"))
    )
    lcps = _compute_lcp(entries, levels)
    matches = _resolve_previous_matches(
        entries.join(lcps, "place", "left").fillna({"lcp": 0}), entries.count()
    )
    matches = matches.select(
        "rank", struct("doc_id", "position", "length", "source_id").alias("first")
    )

    is_first = (col("doc_id") == col("first.doc_id")) & (
        col("position") == col("first.position")
    )
    return lookup_join(suffixes, matches, "rank").select(
        *symbols.columns,
        when(is_first, col("first.length")).otherwise(col("remaining")).alias("length"),
        when(is_first, col("first.source_id"))
        .otherwise(col("first.doc_id"))
        .alias("source_id"),
    )


def _sort_suffixes(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes with their lexicographic `rank`, and each pass's mapping from `parts` to `rank`.

    Stops early once a pass adds no distinct ranks, so long exact duplicates require no extra passes.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    n_ranks, max_length = symbols.agg(
        count_distinct("symbol"), F.max("remaining")
    ).first()
    suffixes = symbols.withColumn("rank", col("symbol"))
    levels = []
    materialized = []
    while (prefix_length := _PARTS ** len(levels)) < (max_length or 0):
        next_ranks = [
            when(
                col("remaining") > offset, lead("rank", offset).over(doc_window)
            ).otherwise(_END)
            for offset in range(prefix_length, _PARTS * prefix_length, prefix_length)
        ]
        prefixes = store(
            suffixes.select(
                *symbols.columns, "rank", array("rank", *next_ranks).alias("parts")
            )
        )
        release_materialized(*materialized)
        ranks = store(
            add_ordered_id(prefixes.select("parts").distinct(), "rank", "parts")
        )
        if n_ranks == (n_ranks := ranks.count()):
            return prefixes, levels
        suffixes = lookup_join_by_keys(prefixes.drop("rank"), ranks, ["parts"])
        materialized = [prefixes]
        levels.append(ranks)
    return store(suffixes.drop("parts")), levels


def _numbered(entries: DataFrame) -> DataFrame:
    """Add each entry's suffix array index as `place`. Ranks have gaps only between range partitions."""
    partition_id = shiftright("rank", _POSITION_BITS)
    partition_sizes = dict(entries.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id.cast("int")
    ]
    return entries.withColumn("place", offset + col("rank") % (1 << _POSITION_BITS))


def _compute_lcp(entries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the longest common prefix length (`lcp`) of each entry and its predecessor, omitting zeros.

    Both ranks are expanded into their parts level by level. Matching leading parts add to the LCP,
    and the first mismatched pair is compared at the next level down.
    """
    predecessors = entries.select(
        (col("place") + 1).alias("place"), "symbol", col("rank").alias("a")
    )
    neighbours = entries.select("place", "symbol", col("rank").alias("b")).join(
        predecessors, ["place", "symbol"]
    )
    pairs = store(
        neighbours.select("place", "a", "b", lit(0).cast("bigint").alias("lcp"))
    )
    for level in reversed(range(len(levels))):
        expanded = pairs
        for side in ("a", "b"):
            ranks = levels[level].select("rank", "parts").toDF(side, f"{side}_parts")
            expanded = lookup_join(expanded, ranks, side, "left", keys_from=pairs)
        n_matching = (
            array_position(zip_with("a_parts", "b_parts", lambda a, b: a == b), False)
            - 1
        ).cast("int")
        mismatched_ranks = [
            get(f"{side}_parts", n_matching).alias(side) for side in ("a", "b")
        ]
        lcp = col("lcp") + coalesce(n_matching, lit(0)) * _PARTS**level
        previous_pairs = pairs
        pairs = store(expanded.select("place", *mismatched_ranks, lcp.alias("lcp")))
        release_materialized(previous_pairs, levels[level])
    return pairs.select("place", "lcp")


def _resolve_previous_matches(entries: DataFrame, n_entries: int) -> DataFrame:
    """Resolve matches within each suffix array block, then rescan the few unresolved entries in larger blocks."""
    entries = entries.withColumns(
        {"length": lit(0).cast("bigint"), "source_id": lit(None).cast("bigint")}
    )
    resolved, block_size = [], BLOCK_ENTRIES
    while True:
        blocks = entries.withColumn("block", expr(f"place DIV {block_size}")).groupBy(
            "block"
        )
        scanned = store(blocks.applyInArrow(_scan_intervals, _ENTRIES))
        if block_size >= n_entries:
            return reduce(DataFrame.union, resolved, scanned)
        resolved.append(scanned.filter("settled"))
        entries = scanned.filter("NOT settled")
        block_size = block_size * _BLOCKS_MERGED


def _scan_intervals(block: pa.Table) -> pa.Table:
    """Find the nearest earlier-starting suffix on either side of each entry, and the depth of their LCP interval.

    An entry remains unresolved if an enclosing interval reaches the block boundary without containing an earlier
    start. Its `lcp` is recomputed against the previous unresolved entry, so these entries form a suffix array again.
    """
    block = block.sort_by("place")
    doc_ids, lcps, lengths, source_ids = (
        block[name].to_pylist() for name in ("doc_id", "lcp", "length", "source_id")
    )
    starts = list(zip(doc_ids, block["position"].to_pylist()))
    is_resolved = [True] * len(block)
    unknown_lcp = float("inf")
    for indices, adjacent_lcps in (
        (range(len(block)), lcps),
        (range(len(block))[::-1], [unknown_lcp, *lcps[:0:-1]]),
    ):
        stack: list[tuple[int, float]] = []
        for i, depth in zip(indices, adjacent_lcps):
            while stack and starts[stack[-1][0]] > starts[i]:
                depth = min(depth, stack.pop()[1])
            if not stack:
                is_resolved[i] &= depth == 0
            elif depth > lengths[i]:
                lengths[i], source_ids[i] = depth, doc_ids[stack[-1][0]]
            stack.append((i, depth))

    for i in range(1, len(block)):
        if is_resolved[i - 1]:
            lcps[i] = min(lcps[i], lcps[i - 1])
    result_columns = {
        "lcp": lcps,
        "length": lengths,
        "source_id": pa.array(source_ids, pa.int64()),
        "settled": is_resolved,
    }
    return pa.table(
        {name: block[name] for name in ("place", "rank", "doc_id", "position")}
        | result_columns
    )
