"""Exact Jaccard self-join of documents on word shingles, implemented as a grouped prefix join.

The method is from Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). When all sets use the
same global order, rare shingles first, two similar sets must share a prefix shingle. Sets are grouped by
size and prefix. Filters run on pairs of groups, and only the candidates that pass are expanded and verified.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from starmart.llm import tiles
from starmart.llm.arrays import find_key_indices, to_list_array, sizes_to_offsets, runs
from starmart.llm.frames import (
    add_ordered_id,
    deduplicate_by_key,
    store,
    transform_with_passthrough,
)
from starmart.llm.shards import Shards, unpack_sorted_responses
from starmart.llm.words import TokenizedTexts
from starmart.operators.joins import lookup_join, lookup_join_by_keys
from starmart.operators.skew import salted_join
from starmart.storage.scratch import release_materialized

_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, n_prefix bigint, family bigint, typicality double, shared array<bigint>"

_BLOCK_SHINGLE_BITS = 17
_MATRIX_COLUMNS = 4096

Number = np.ndarray | Column


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds implied by a minimum similarity of `top / bottom`, in exact integer arithmetic."""

    top: int
    bottom: int

    def reached(self, overlap: Number, size: Number, other_size: Number) -> Number:
        return overlap * self.bottom >= (size + other_size - overlap) * self.top

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size * (self.bottom - self.top) // self.bottom + 1

    def compare(
        self, left: pa.StructArray, right: pa.StructArray
    ) -> tuple[pa.StructArray, pa.StructArray, np.ndarray]:
        """Filter the group pairs of two blocks by size and prefix, then verify the remaining member pairs."""
        left_size = left.field("size").to_numpy()[:, None]
        right_size = right.field("size").to_numpy()[None, :]
        is_candidate = self.reached(
            np.minimum(left_size, right_size), left_size, right_size
        )
        is_candidate &= (
            _intersection_sizes(left.field("prefix"), right.field("prefix")) > 0
        )

        left_members = left.field("members")
        right_members = right.field("members")
        left_group = _parent_indices(left_members)
        right_group = _parent_indices(right_members)
        left_members = left_members.flatten()
        right_members = right_members.flatten()
        is_match = is_candidate[np.ix_(left_group, right_group)]
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        if len(rows):
            overlap = _intersection_sizes(
                left_members.field("shared").take(rows),
                right_members.field("shared").take(columns),
            )
            sizes = left_size[left_group[rows]], right_size[:, right_group[columns]]
            is_match[np.ix_(rows, columns)] &= self.reached(overlap, *sizes)
        return left_members, right_members, is_match


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    A set holds the 64-bit hashes of the distinct n-grams of `shingle_size` words, split on ASCII whitespace
    with A to Z lowercased; a shorter text is one shingle. Returns one row per document: `doc_id`,
    `n_shingles` and `component_id`, the smallest id in its connected component. The join is exact and uncapped.
    Exact duplicates need no comparison, and a large family of near duplicates usually needs one per member.
    `count_links` adds `n_links`, the number of directly linked documents, which requires comparing such
    families in full.

    Null texts and texts without words have empty sets and match nothing; text length is unlimited. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id match nothing and get a null
    `n_shingles` and `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    docs = deduplicate_by_key(docs, "doc_id", "text")
    shingle_sets = _build_ordered_shingle_sets(docs, shingle_size, bounds)

    candidates = shingle_sets.filter("n_prefix > 0")
    distinct_sets = store(
        candidates.groupBy("content").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    nodes = store(
        candidates.withColumnRenamed("doc_id", "node")
        .join(distinct_sets, ["node", "content"])
        .drop("content")
    )
    cores = (
        nodes.select("node", col("node").alias("core")).limit(0)
        if count_links
        else _assign_cores(nodes, bounds)
    )
    edges = _prefix_join(nodes.join(cores, "node", "left"), bounds)
    edges = edges.unionByName(cores.toDF("node", "root"), allowMissingColumns=True)

    doc_to_node = store(
        lookup_join_by_keys(
            candidates.select("doc_id", "content"), distinct_sets, ["content"]
        ).select("doc_id", "node")
    )
    doc_metadata = shingle_sets.select("doc_id", "size").join(
        doc_to_node, "doc_id", "left"
    )
    members = store(
        salted_join(docs.select("doc_id"), doc_metadata, "doc_id", hot={}, how="left")
    )
    n_shingles = when(col("doc_id").isNotNull(), coalesce("size", lit(0))).alias(
        "n_shingles"
    )
    clustered = tiles.join_components_to_members(
        members, distinct_sets, edges, "doc_id"
    )
    return clustered.select(
        "doc_id", n_shingles, "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` cluster, preserving all columns.

    Rows are deduplicated by id, keeping the greatest text. All rows with a null id are retained.
    """

    def keep_representatives(df: DataFrame) -> DataFrame:
        unique_docs = deduplicate_by_key(
            df, "doc_id", "text", carry=df.drop("doc_id", "text").columns
        )
        duplicate_ids = (
            cluster_by_jaccard(unique_docs, shingle_size, threshold)
            .filter("doc_id != component_id")
            .select("doc_id")
        )
        representatives = salted_join(
            unique_docs, store(duplicate_ids), "doc_id", hot={}, how="anti"
        )
        return representatives.withColumn(
            "doc_id", col("doc_id").cast(df.schema["doc_id"].dataType)
        )

    return transform_with_passthrough(docs, ["doc_id", "text"], keep_representatives)


def _build_ordered_shingle_sets(
    docs: DataFrame, shingle_size: int, bounds: _JaccardBounds
) -> DataFrame:
    """Return each set's size and the shingles it shares with other sets, ordered by approximate document frequency.

    Shingles unique to one document sort first and cannot match, so they are only counted. A set whose
    prefix consists entirely of them stores no shingles. Identical sets get the same `content` hash.
    """

    def count_document_frequencies(shard: pa.Table) -> np.ndarray:
        keys, _, shingle_idx = _distinct_shingles(shard, shingle_size)
        return np.stack([keys, np.bincount(shingle_idx, minlength=len(keys))])

    def sort_shingles(shard: pa.Table, responses: pa.Table) -> pa.Table:
        keys, doc_idx, shingle_idx = _distinct_shingles(shard, shingle_size)
        size = np.bincount(doc_idx, minlength=len(shard))
        shared_keys, doc_freq = unpack_sorted_responses(responses, 1)
        freq_bucket = np.frexp(doc_freq)[1].astype(np.int64)
        sort_order = np.argsort(freq_bucket, kind="stable")
        shared_keys = shared_keys[sort_order]
        freq_bucket = freq_bucket[sort_order]
        rank = np.full(len(keys), -1)
        rank[find_key_indices(keys, shared_keys)] = np.arange(len(shared_keys))
        rank = rank[shingle_idx]

        n_unshared = np.bincount(doc_idx[rank < 0], minlength=len(shard))
        n_prefix = np.clip(bounds.prefix_length(size) - n_unshared, 0, size)
        doc_idx, rank = np.divmod(
            np.sort((doc_idx << 32 | rank)[(rank >= 0) & (n_prefix > 0)[doc_idx]]),
            1 << 32,
        )
        n_shared = np.bincount(doc_idx, minlength=len(shard))
        family, typicality = _assign_families(
            n_shared, shared_keys[rank], freq_bucket[rank]
        )
        columns = {
            "size": size,
            "n_prefix": n_prefix,
            "family": family,
            "typicality": typicality / np.maximum(size, 1),
        }
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                **columns,
                "shared": to_list_array(n_shared, shared_keys[rank]),
            }
        )

    shards = Shards.sized_for(docs)
    repeated_shingles = shards.repeated_keys(docs, count_document_frequencies)
    shingle_sets = (
        shards.group(docs)
        .cogroup(repeated_shingles.groupBy("shard"))
        .applyInArrow(sort_shingles, _SHINGLE_SETS_SCHEMA)
    )
    id_if_unique = when(F.size("shared") < col("size"), col("doc_id"))
    content_hash = struct(
        *(
            xxhash64(lit(half), id_if_unique, "shared").alias(half)
            for half in ("high", "low")
        )
    )
    shingle_sets = store(shingle_sets.withColumn("content", content_hash))
    release_materialized(repeated_shingles)
    return shingle_sets


def _distinct_shingles(
    shard: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted shingle hashes and its distinct (document index, shingle index) pairs."""
    doc_idx, keys = TokenizedTexts(shard["text"], lower=True).shingles(shingle_size)
    keys, shingle_idx = np.unique(keys, return_inverse=True)
    pairs = np.sort(doc_idx << 32 | shingle_idx)
    pairs = pairs[runs(pairs)[0]]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _assign_families(
    sizes: np.ndarray, shingles: np.ndarray, freq_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's family key and the number of its shingles in the same or a higher frequency bucket.

    The key is the set's first shingle in its median frequency bucket, which near duplicates tend to
    share. It only determines which sets are co-located.
    """
    doc_idx = np.repeat(np.arange(len(sizes)), sizes)
    non_empty = np.flatnonzero(sizes)
    sort_keys = doc_idx << 8 | freq_buckets
    bucket_start = np.searchsorted(
        sort_keys, sort_keys[sizes_to_offsets(sizes)[non_empty] + sizes[non_empty] // 2]
    )
    family, n_frequent = np.zeros((2, len(sizes)), np.int64)
    family[non_empty], n_frequent[non_empty] = (
        shingles[bucket_start],
        sizes_to_offsets(sizes)[non_empty + 1] - bucket_start,
    )
    return family, n_frequent


def _assign_cores(nodes: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Pre-cluster families larger than a block: members that match the leader (highest `typicality`) form a `core`.

    Members of a core are already connected, so they need no pairwise comparison. Cores whose leaders
    match are merged.
    """
    sort_key = struct("typicality", "size", "node")
    families = nodes.groupBy("family").agg(
        count("*").alias("members"), F.max(sort_key)["node"].alias("node")
    )
    leaders = store(
        nodes.join(
            families.filter(col("members") > tiles.BLOCK_MEMBERS), "node", "semi"
        )
    )
    if leaders.isEmpty():
        return leaders.select("node", col("node").alias("core"))
    leader_components = tiles.assign_component_ids(
        _prefix_join(leaders.withColumn("core", lit(None).cast("bigint")), bounds)
    )
    leaders = leaders.join(leader_components, "node", "left").select(
        "family",
        coalesce("component_id", "node").alias("core"),
        struct("size", "shared").alias("leader"),
    )
    overlap = F.size(array_intersect("shared", "leader.shared")).cast("bigint")
    nodes_with_leader = lookup_join(nodes, store(leaders), "family")
    return store(
        nodes_with_leader.filter(
            bounds.reached(overlap, col("size"), col("leader.size"))
        ).select("node", "core")
    )


def _prefix_join(nodes: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Find all edges between sets that are not in the same core."""
    blocks = store(_build_group_blocks(nodes))
    group_columns = inline(
        arrays_zip("content.size", "content.n_shared", "content.prefix")
    )
    groups = blocks.select("block", "core", group_columns)
    prefix_entries = groups.select(
        "block",
        "core",
        "size",
        "n_shared",
        posexplode("prefix").alias("position", "shingle"),
    )
    # In the smaller set of a matching pair, the first common shingle is early enough to meet the threshold at that set's size.
    in_index_prefix = bounds.reached(
        col("n_shared") - col("position"), col("size"), col("size")
    )
    postings = store(
        prefix_entries.groupBy("shingle", "block", "core").agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            bool_or(in_index_prefix).alias("early"),
        )
    )
    candidate_pairs = tiles.find_candidate_block_pairs(
        postings.filter("early"), postings, ["shingle"]
    ).filter(
        (col("smallest") <= col("other_largest"))
        & (col("other_smallest") * bounds.top <= col("largest") * bounds.bottom)
    )
    edges = tiles.verify_block_pairs(blocks, candidate_pairs, bounds.compare)
    release_materialized(blocks, postings)
    return edges


def _build_group_blocks(nodes: DataFrame) -> DataFrame:
    """Group sets by size and prefix, and pack the groups of each family or core into blocks.

    Block capacity decreases as the sets get larger. A group that exceeds it is split across blocks.
    """
    nodes = nodes.withColumns(
        {
            "prefix": F.slice("shared", 1, col("n_prefix").cast("int")),
            "n_shared": F.size("shared").cast("bigint"),
            "family": when(col("core").isNull(), col("family")),
        }
    )
    raw_capacity = floor(F.pow(2, _BLOCK_SHINGLE_BITS - ceil(log2("n_shared"))))
    capacity = greatest(lit(1), least(raw_capacity, lit(tiles.BLOCK_MEMBERS))).alias(
        "capacity"
    )
    sort_keys = nodes.select(
        "core", "family", capacity, "size", xxhash64("prefix").alias("prefix"), "node"
    )
    block_assignments = add_ordered_id(sort_keys, "seat", *sort_keys.columns).select(
        "node", "capacity", expr("seat DIV capacity AS row")
    )
    block_keys = ["core", "family", "capacity", "row"]
    groups = (
        nodes.join(block_assignments, "node")
        .repartition(*block_keys)
        .groupBy(*block_keys, "size", "n_shared", "prefix")
        .agg(
            F.min("node").alias("node"),
            collect_list(struct("node", "copies", "shared")).alias("members"),
        )
    )
    return groups.groupBy(*block_keys).agg(
        F.min("node").alias("block"),
        F.sum(F.size("members")).alias("n_members"),
        collect_list(struct("size", "n_shared", "prefix", "members")).alias("content"),
    )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets))


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left set with every right set by multiplying indicator matrices."""
    shingles = [side.flatten().to_numpy() for side in (left, right)]
    vocabulary = np.sort(shingles[0])
    vocabulary = vocabulary[runs(vocabulary)[0]]
    coordinates = [
        (len(side), _parent_indices(side), find_key_indices(vocabulary, values))
        for side, values in zip((left, right), shingles)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        n_columns = min(_MATRIX_COLUMNS, len(vocabulary) - start)
        matrices = []
        for n_rows, row, column in coordinates:
            in_chunk = (column >= start) & (column < start + n_columns)
            matrices.append(np.zeros((n_rows, n_columns), np.float32))
            matrices[-1][row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
