"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize, release_materialized

# The first passes order nodes by id, so star graphs and other shallow graphs converge immediately.
_PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the id of one of the component's nodes.

    `edges` has two bigint columns; self-loops and rows with a null are ignored. Each pass merges
    every node into its leader: the first node of its neighbourhood in a new random ordering. This
    shrinks any graph by a constant factor on average, so even a long chain takes a logarithmic
    number of passes, each smaller than the last. High-degree nodes and giant components are salted.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = lookup_join(edges, leaders.toDF("a", "new_a"), "a")
        contracted = lookup_join(
            contracted, leaders.toDF("b", "new_b"), "b", keys_from=edges
        )
        previous_edges = edges
        edges = materialize(
            _normalize_edges(contracted.select("new_a", "new_b").toDF("a", "b"))
        )
        release_materialized(previous_edges)

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_components = components.toDF("leader", "component")
        components = lookup_join(leaders, leader_components, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return col(node_col) if seed < _PASSES_BY_ID else xxhash64(lit(seed), node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", sort_key("leader")).alias("leader")
    )
