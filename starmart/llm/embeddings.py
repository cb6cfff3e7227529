"""Exact near-duplicate search over embeddings with a pivot-permutation index.

Each vector is assigned to the inverted list of its nearest pivot (reference point). Two vectors with different
nearest pivots lie on opposite sides of the hyperplane bisecting those pivots, so one of them is at most half their
distance from it. Each vector therefore also probes every list whose bisecting hyperplane is within half the
threshold distance. This guarantees that every matching pair shares a list, regardless of the number of pivots.
The lists store compact quantized codes. A full vector is fetched only for the lists in which it has a candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, isqrt, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm import tiles
from starmart.llm.arrays import expand_indices, find_key_indices, to_list_array
from starmart.llm.frames import (
    broadcast,
    add_ordered_id,
    deduplicate_by_key,
    store,
    with_arrow_columns,
)
from starmart.operators.joins import lookup_join_by_keys
from starmart.operators.skew import salted_join, spread
from starmart.storage.scratch import release_materialized

_MIN_PIVOTS = 64
_MAX_PIVOT_NUMBERS = 1 << 24
_ROUNDING_MARGIN = 1e-9

_LIST_KEY = ("label", "length", "pivot")

# Vectors that only probe a list are compared with each other elsewhere, so within it they share one core id.
_VISITORS = -1

# Lists are prefiltered in tiles of about this many entries per side, each processed in matrices of bounded size.
_SCREENED_SIDE = 1 << 15
_SCREENED_AT_ONCE = 256


class ProjectionQuantizer:
    """Projects unit vectors onto the span of some pivots and quantizes them to one byte per four input dimensions.

    Projection and clipping never increase a distance, and rounding adds at most 1 per axis. Vectors whose
    codes are further apart than this allows can't meet the threshold, so the filter has no false negatives.
    """

    def __init__(self, pivots: np.ndarray, threshold: float):
        dim = pivots.shape[1]
        scale = 127 * max(1, sqrt(dim) / 4)
        self._axes = scale * np.linalg.qr(pivots[: ceil(dim / 4)].T).Q
        self._reach = scale * sqrt(2 - 2 * threshold + _ROUNDING_MARGIN) + sqrt(
            self._axes.shape[1]
        )

    def of(self, vectors: pa.ListArray) -> pa.ListArray:
        codes = np.zeros((len(vectors), self._axes.shape[1]), np.int8)
        for rows, unit_vectors in _group_by_dimension(vectors):
            codes[rows] = np.rint(
                unit_vectors @ self._axes[: unit_vectors.shape[1]]
            ).clip(-127, 127)
        return to_list_array(np.full(len(vectors), codes.shape[1]), codes.ravel())

    def may_link(
        self, codes: np.ndarray, other_codes: np.ndarray | None = None
    ) -> np.ndarray:
        left, right = (
            side.astype(np.float64)
            for side in (codes, codes if other_codes is None else other_codes)
        )
        sq_norms = [np.einsum("ij,ij->i", side, side) for side in (left, right)]
        return sq_norms[0][:, None] + sq_norms[1] - 2 * left @ right.T <= self._reach**2


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-permutation index for encoding vectors and generating candidate pairs.

    A vector's permutation lists its nearest pivot (`home`), followed by the pivots whose lists it probes,
    nearest first. Its length depends on the threshold. Pivots come from a sample of at most `max_pivots`
    vectors and 2**24 elements; they affect the cost, but not the result.
    """

    max_pivots: int = 32768

    def choose_pivots(self, vectors: DataFrame, min_angle: float) -> np.ndarray:
        """Sample pivots at least `min_angle` radians apart, so that a dense cluster gets only one."""
        count, dim = vectors.agg(
            F.count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample_size = min(
            max(isqrt(count), _MIN_PIVOTS), self.max_pivots, _MAX_PIVOT_NUMBERS // dim
        )
        sample_ids = vectors.select("node").orderBy(xxhash64("node")).limit(sample_size)
        sample = (
            vectors.join(F.broadcast(sample_ids), "node")
            .select("node", "embedding")
            .toArrow()
            .sort_by("node")
        )
        pivots = _normalize_rows(
            np.random.default_rng(0).normal(size=(max(sample_size, _MIN_PIVOTS), dim))
        )
        n_selected = 0
        for _, candidates in _group_by_dimension(sample["embedding"].combine_chunks()):
            for candidate in np.pad(
                candidates, [(0, 0), (0, dim - candidates.shape[1])]
            ):
                if not (pivots[:n_selected] @ candidate > cos(min_angle)).any():
                    pivots[n_selected] = candidate
                    n_selected += 1
        return pivots

    def describe(
        self, vectors: pa.ListArray, pivots: np.ndarray, threshold: float
    ) -> list[pa.Array | np.ndarray]:
        """Return each vector's pivot permutation and its cosine similarity to the nearest pivot."""
        probe_radius = sqrt(2 - 2 * threshold + _ROUNDING_MARGIN) / 2
        assignments = [np.empty((2, 0), np.int64)]
        max_cosines = np.zeros(len(vectors))
        for rows, unit_vectors in _group_by_dimension(vectors):
            points = pivots[:, : unit_vectors.shape[1]]
            cosines = unit_vectors @ points.T
            sq_norms = np.einsum("ij,ij->i", points, points)
            nearest, max_cosines[rows] = cosines.argmax(axis=1), cosines.max(axis=1)
            distances = np.sqrt(
                sq_norms[nearest, None]
                + sq_norms
                - 2 * points[nearest] @ points.T
                + _ROUNDING_MARGIN
            )
            row, pivot = np.nonzero(
                max_cosines[rows, None] - cosines <= probe_radius * distances
            )
            assignments.append(
                np.stack([rows[row], pivot])[
                    :, np.argsort(-cosines[row, pivot], stable=True)
                ]
            )
        row, pivot = np.hstack(assignments)
        permutations = pivot[np.argsort(row, stable=True)].astype(np.int32)
        return [
            to_list_array(np.bincount(row, minlength=len(vectors)), permutations),
            max_cosines,
        ]

    def candidates(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Return this list's candidate pair mask. Vectors that probe each other's lists pair only in the lower one."""

        def paired_in_lower_list(
            members: pa.StructArray, probes: pa.StructArray
        ) -> np.ndarray:
            nearest_pivots, inverse = np.unique(
                probes.field("home").to_numpy(), return_inverse=True
            )
            lower_pivots = members.field("lower_visits")
            row, _ = expand_indices(lower_pivots.value_lengths().to_numpy())
            pivot_indices = find_key_indices(
                nearest_pivots, lower_pivots.flatten().to_numpy()
            )
            is_probed = np.zeros((len(members), len(nearest_pivots)), bool)
            is_probed[row[pivot_indices >= 0], pivot_indices[pivot_indices >= 0]] = True
            return is_probed[:, inverse]

        return ~(
            paired_in_lower_list(left, right) | paired_in_lower_list(right, left).T
        )

    def screen(self, tile: pa.Table, quantizer: ProjectionQuantizer) -> np.ndarray:
        """Return a mask of the tile entries that may match an entry on the opposite side, as given by `hosts`."""
        node, space, is_member = (
            tile[name].to_numpy() for name in ("node", "space", "hosts")
        )
        codes = _to_matrix(tile["outline"].combine_chunks())
        has_candidate = np.zeros(len(tile), bool)
        order = np.argsort(space)
        members = order[is_member[order]]
        probes = order[~is_member[order]]
        spaces = space[probes]
        for start in range(0, len(members), _SCREENED_AT_ONCE):
            left = members[start : start + _SCREENED_AT_ONCE]
            batch_probes = probes[
                spaces.searchsorted(space[left[0]]) : spaces.searchsorted(
                    space[left[-1]], "right"
                )
            ]
            for right in np.split(
                batch_probes,
                range(_SCREENED_AT_ONCE, len(batch_probes), _SCREENED_AT_ONCE),
            ):
                is_candidate = quantizer.may_link(codes[left], codes[right])
                is_candidate &= (space[left, None] == space[right]) & (
                    node[left, None] != node[right]
                )
                has_candidate[left] |= is_candidate.any(axis=1)
                has_candidate[right] |= is_candidate.any(axis=0)
        return has_candidate


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link same-`label` vectors with cosine similarity of at least `threshold`, and return the connected components.

    `vectors` has `vec_id`, `embedding` and `label`. The result has one row per vector: `vec_id`, `n_links`,
    `component_id` (the smallest id in the component) and `kept` (true for the vector with that id). Every
    vector is indexed and every link is verified in double precision. The index has no false negatives. Lower
    thresholds make vectors probe more lists, and a large, diffuse cluster has nearly quadratic cost.

    Exact duplicates are compared once. Vectors within half the threshold angle of a pivot (its core) form
    a clique and are counted without comparison. Other long lists are verified exhaustively, in tiles.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null label or id
    gets no links and is kept. Vectors of different dimensions never link. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    angle = acos(threshold)
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding", "label")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.dropna(subset=["vec_id", "label"]).filter(
        is_finite & is_nonzero
    )
    duplicate_groups = valid_vectors.groupBy("label", "embedding")
    unique_vectors = store(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    pivots = index.choose_pivots(unique_vectors, min(2 * angle, pi / 4))
    pivots, quantizer = (
        broadcast(vectors.sparkSession, value)
        for value in (pivots, ProjectionQuantizer(pivots, threshold))
    )

    def encode_batch(batch: pa.ListArray) -> list[pa.Array | np.ndarray]:
        return [
            *index.describe(batch, pivots.value, threshold),
            quantizer.value.of(batch),
        ]

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        return tile.select(["pivot", "node"]).filter(
            index.screen(tile, quantizer.value)
        )

    def verify_pairs(
        left: pa.StructArray, right: pa.StructArray
    ) -> tuple[pa.StructArray, pa.StructArray, np.ndarray]:
        is_linked = index.candidates(left, right)
        if is_linked.any():
            unit_vectors = [
                _normalize_rows(_to_matrix(side.field("embedding")))
                for side in (left, right)
            ]
            is_linked &= unit_vectors[0] @ unit_vectors[1].T >= threshold
        return left, right, is_linked

    encoded = with_arrow_columns(
        unique_vectors.withColumn("length", size("embedding")),
        ["embedding"],
        encode_batch,
        "permutation array<int>, closeness double, outline array<tinyint>",
        keep=["node", "copies", "label", "length"],
        slice_size=1 << 17,
    )
    core = when(
        col("closeness") > cos(angle / 2) + _ROUNDING_MARGIN, col("permutation")[0]
    )
    nodes = store(encoded.withColumn("core", core).drop("closeness"))

    candidates = store(
        _build_inverted_list_tiles(nodes)
        .applyInArrow(prefilter_tile, "pivot int, node bigint")
        .distinct()
    )
    blocks = store(_build_inverted_list_blocks(candidates, nodes, unique_vectors))
    postings = blocks.select(*_LIST_KEY, "block", "core")
    links = tiles.verify_block_pairs(
        blocks,
        tiles.find_candidate_block_pairs(postings, postings, _LIST_KEY),
        verify_pairs,
    )
    release_materialized(candidates, blocks)

    duplicates = store(unique_vectors.filter("copies > 1"))
    id_to_node = store(
        lookup_join_by_keys(valid_vectors, duplicates, ["label", "embedding"]).select(
            "vec_id", "node"
        )
    )
    members = salted_join(
        vectors.select("vec_id"), id_to_node, "vec_id", hot={}, how="left"
    )
    members = store(members.withColumn("node", coalesce("node", "vec_id")))
    result = tiles.join_components_to_members(
        members, unique_vectors, links.unionByName(_build_core_links(nodes)), "vec_id"
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return result.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _build_inverted_list_tiles(nodes: DataFrame) -> GroupedData:
    """Add each vector's quantized code to its inverted lists, and partition each list into tiles of bounded size.

    One side holds the list's own members (`hosts`). The other holds probing vectors and members outside the core.
    """
    space = F.hash("label", "length").alias("space")
    ranked_pivots = posexplode("permutation").alias("rank", "pivot")
    entries = nodes.select("node", "core", "outline", space, ranked_pivots)
    is_member = expr("rank = 0")
    is_probe = expr("rank > 0 OR core IS NULL")
    grid_sizes = entries.groupBy("pivot").agg(
        F.ceil(count_if(is_member) / _SCREENED_SIDE).alias("n_rows"),
        F.ceil(count_if(is_probe) / _SCREENED_SIDE).alias("n_columns"),
    )
    entries = entries.join(
        F.broadcast(store(grid_sizes.filter("n_rows > 0 AND n_columns > 0"))), "pivot"
    )

    def build_side(
        is_member_side: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return entries.filter(is_member if is_member_side else is_probe).select(
            "pivot",
            "space",
            "node",
            "outline",
            lit(is_member_side).alias("hosts"),
            pmod(xxhash64("node"), col(f"n_{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    key = ["pivot", "row", "column"]
    return spread(
        build_side(True, "row", "column").unionByName(
            build_side(False, "column", "row")
        ),
        *key,
    ).groupBy(*key)


def _build_inverted_list_blocks(
    entries: DataFrame, nodes: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Join the entries to their embeddings, and partition each inverted list into blocks, grouped by core."""
    nearest = col("permutation")[0]
    is_member = col("pivot") == nearest
    lower_pivots = F.filter("permutation", lambda pivot: pivot < nearest)
    membership_cols = {
        "home": nearest,
        "core": when(is_member, col("core")).otherwise(_VISITORS),
        "lower_visits": when(is_member, lower_pivots).otherwise(array()),
    }
    enriched = (
        entries.join(nodes.drop("outline"), "node")
        .withColumns(membership_cols)
        .drop("permutation")
    )
    ordered = add_ordered_id(enriched, "seat", *_LIST_KEY, "core", "node").join(
        vectors.select("node", "embedding"), "node"
    )
    return ordered.groupBy(
        *_LIST_KEY, "core", expr(f"seat DIV {tiles.BLOCK_MEMBERS} AS row")
    ).agg(
        F.min("seat").alias("block"),
        F.count("*").alias("n_members"),
        collect_list(
            struct("node", "copies", "home", "lower_visits", "embedding")
        ).alias("content"),
    )


def _build_core_links(nodes: DataFrame) -> DataFrame:
    """Build the links within each core, which is a clique by the triangle inequality."""
    key = ["label", "length", "core"]
    core_nodes = nodes.filter(col("core").isNotNull()).select(*key, "node", "copies")
    cores = store(
        core_nodes.groupBy(*key).agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    n_links = (col("total") - col("copies")).alias("links")
    return store(
        lookup_join_by_keys(core_nodes, cores, key).select("node", "root", n_links)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, first dividing by their maximum absolute value to avoid overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _normalize_rows(_to_matrix(vectors.take(rows)))
