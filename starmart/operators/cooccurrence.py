"""Exact item co-occurrence statistics, computed without a self-join on baskets.

All functions take `members`: distinct rows of two bigint columns, `basket` and `item`, which they
scan several times. A basket with more than `TILE_ITEMS` items is *large*. Each function first prunes
the large baskets as far as it can without changing its result, then splits the remainder into tiles.
A unit of work is one tile or two tiles of a basket, and its pairs are counted in the task that generates them.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    lookup_join_by_keys,
)
from starmart.operators.propagation import compute_page_rank_scores
from starmart.operators.skew import reduce_by_key, repartition_by_size, spread
from starmart.storage.scratch import materialize, release_materialized

TILE_ITEMS = 256

# Approximate on-disk size of an item pair, since tasks are sized by on-disk bytes.
_PAIR_BYTES = 4


def compute_basket_sizes(members: DataFrame) -> DataFrame:
    """Compute and materialize the `size` of each basket."""
    counts = reduce_by_key(members, "basket", lambda df: df.groupBy("basket").count())
    return materialize(counts.toDF("basket", "size"))


def find_frequent_pairs(
    members: DataFrame, sizes: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs `a < b` in at least `min_support` baskets, with counts `shared`, `baskets_a` and `baskets_b`.

    Infrequent items are dropped first. Each remaining item skips up to `min_support - 1` of its large
    baskets, largest first, so a frequent pair is still generated from its smallest shared basket.
    Only generated pairs that could reach the minimum support are looked up in the skipped baskets.
    """
    counts = members.groupBy("item").agg(count("*").alias("baskets"))
    items = materialize(counts.filter(col("baskets") >= min_support))
    frequent_members = lookup_join(members, items, "item", "semi")
    large_baskets = materialize(sizes.filter(col("size") > tile_items))
    large_members = materialize(
        lookup_join(frequent_members, large_baskets, "basket", keys_from=members)
    )
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    skipped = materialize(
        large_members.withColumn("place", size_rank).filter(col("place") < min_support)
    )
    skipped_by_item = skipped.groupBy("item").agg(collect_list("basket").alias("skips"))
    items = items.join(skipped_by_item, "item", "left").withColumn(
        "skips", coalesce("skips", array())
    )

    remaining_large_members = large_members.join(
        skipped, ["basket", "item"], "anti"
    ).select("basket", "item")
    small_members = lookup_join(
        frequent_members, large_baskets, "basket", "anti", keys_from=members
    )
    candidates = materialize(
        _generate_basket_pairs(small_members)
        .union(_pairs_in_tiles(remaining_large_members, tile_items))
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
        .join(broadcast_if_small(items).toDF("a", "baskets_a", "skips_a"), "a")
        .join(broadcast_if_small(items).toDF("b", "baskets_b", "skips_b"), "b")
        .filter(
            col("shared") + greatest(F.size("skips_a"), F.size("skips_b"))
            >= min_support
        )
    )
    probes = candidates.withColumn("basket", explode(array_union("skips_a", "skips_b")))
    probes = probes.withColumn(
        "item", expr("if(array_contains(skips_a, basket), b, a)")
    )
    matches = lookup_join_by_keys(
        probes, large_members, ["basket", "item"], "semi"
    ).withColumn("shared", lit(1))
    return (
        candidates.unionByName(matches.select(*candidates.columns))
        .groupBy("a", "b", "baskets_a", "baskets_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_support)
        .select("a", "b", "shared", "baskets_a", "baskets_b")
    )


def count_neighbours(
    members: DataFrame, sizes: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count each item's `neighbours`: the distinct other items that share a basket with it.

    Identical baskets are deduplicated. Items in exactly the same large baskets form a group, and large
    baskets generate pairs of groups instead of items. Small baskets add the item pairs not already covered.
    """
    # Rebalance into few files so that a small result is estimated to fit the broadcast threshold.
    large_baskets = materialize(
        sizes.filter(col("size") > tile_items).hint("rebalance")
    )
    large_members = materialize(lookup_join(members, large_baskets, "basket", "semi"))
    distinct_baskets = (
        _compute_set_fingerprints(large_members, "basket", "item")
        .groupBy("high", "low")
        .agg(F.min("basket").alias("basket"))
    )
    large_members = materialize(
        lookup_join(large_members, distinct_baskets, "basket", "semi")
    )

    fingerprints = materialize(
        _compute_set_fingerprints(large_members, "item", "basket")
    )
    groups = materialize(
        fingerprints.groupBy("high", "low").agg(
            F.min("item").alias("group"), count("*").alias("items")
        )
    )
    item_groups = materialize(
        lookup_join_by_keys(fingerprints, groups, ["high", "low"]).select(
            "item", "group"
        )
    )
    representatives = lookup_join(
        large_members, groups.select(col("group").alias("item")), "item", "semi"
    ).select("basket", "item")
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("group", "other")
    self_pairs = groups.select("group", "group")
    adjacency = materialize(
        _pairs_in_tiles(representatives, tile_items)
        .distinct()
        .select(symmetric_pairs)
        .union(self_pairs)
    )
    neighbour_counts = lookup_join(
        adjacency, groups.select("group", "items").toDF("other", "items"), "other"
    )
    neighbour_counts = materialize(
        neighbour_counts.groupBy("group").agg((F.sum("items") - 1).alias("neighbours"))
    )

    small_members = lookup_join(
        members.filter(col("basket").isNotNull()), large_baskets, "basket", "anti"
    )
    with_groups = lookup_join(
        small_members, item_groups, "item", "left", keys_from=members
    )
    small_baskets = materialize(
        _collect_basket_items(
            repartition_by_size(with_groups, "basket").select(
                "basket", struct("item", "group").alias("item")
            )
        )
    )
    size = col("size")
    pair_count = (
        sizes.filter(size <= tile_items).agg(F.sum(size * (size - 1))).first()[0] or 0
    ) // 2
    pairs = materialize(
        _generate_distinct_pairs(
            small_baskets.filter(F.size("items") > 1), members, pair_count
        )
    )
    both_grouped = col("group").isNotNull()
    new_pairs = lookup_join_by_keys(
        pairs.filter(both_grouped), adjacency, ["group", "other"], "anti"
    )
    return (
        lookup_join(item_groups, neighbour_counts, "group")
        .select("item", "neighbours")
        .union(
            new_pairs.unionByName(pairs.filter(~both_grouped)).select(
                explode(array("a", "b")), lit(1)
            )
        )
        .union(
            small_baskets.filter(F.size("items") == 1).select(
                col("items")[0]["item"], lit(0)
            )
        )
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def page_rank(
    members: DataFrame, sizes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each item's PageRank `score`, with edges weighted by the number of shared baskets.

    The edge list is never built. An item contributes equally to every other item in each of its
    baskets, so it receives its baskets' totals minus its own contributions. Each iteration is
    therefore linear in the rows of `members`, regardless of basket size, and doesn't shuffle them.
    """
    linked_members = materialize(
        lookup_join(members, sizes.filter(col("size") > 1), "basket")
    )
    scores = compute_page_rank_scores(linked_members, iterations, damping)
    release_materialized(linked_members)
    return scores


def find_frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets in at least `min_support` baskets, returning `items` (e.g. "1,5,7"), `size` and `baskets`.

    Itemsets grow by one item per pass, and only those already known to be frequent are extended.
    Each pass materializes these, merging baskets with the same itemset and remaining items.
    FP-growth would instead build a tree of all baskets with a given item in the memory of one task.
    """

    def count_frequent(df: DataFrame) -> DataFrame:
        counts = df.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        return materialize(counts.filter(col("baskets") >= min_support))

    singletons = members.select(
        "*", col("item").cast("string").alias("items"), lit(1).alias("baskets")
    )
    levels = [count_frequent(singletons)]
    # Only frequent items are collected, so even the largest basket produces a short array.
    materialized = materialize(
        singletons.join(broadcast_if_small(levels[0]), "items", "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
        .transform(spread)
    )
    itemsets = _extend_itemsets(
        materialized.withColumn("items", lit(None).cast("string"))
    )
    while not levels[-1].isEmpty():
        extendable = itemsets.filter(F.size("rest") > 0).join(
            broadcast_if_small(levels[-1]), "items", "semi"
        )
        previous = materialized
        materialized = materialize(
            extendable.groupBy("items", "rest").agg(F.sum("baskets").alias("baskets"))
        )
        release_materialized(previous)
        itemsets = _extend_itemsets(materialized)
        levels.append(count_frequent(itemsets))
    release_materialized(materialized)
    levels_with_size = (
        level.select("items", lit(size).alias("size"), "baskets")
        for size, level in enumerate(levels, start=1)
    )
    return reduce(DataFrame.union, levels_with_size)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per item in `rest`, with that item appended."""
    return itemsets.select("*", posexplode("rest").alias("position", "item")).select(
        concat_ws(",", "items", col("item").cast("string")).alias("items"),
        F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def _compute_set_fingerprints(
    members: DataFrame, group_col: str, element_col: str
) -> DataFrame:
    """Compute a 128-bit hash (`high`, `low`) of each group's set of elements without collecting the set."""
    hash_halves = [
        bit_xor(xxhash64(lit(half), element_col)).alias(half)
        for half in ("high", "low")
    ]
    return members.groupBy(group_col).agg(*hash_halves)


def _generate_distinct_pairs(
    baskets: DataFrame, members: DataFrame, pair_count: int
) -> DataFrame:
    """Generate distinct pairs `a < b` from collected baskets, setting `group` and `other` if both have a group.

    Pairs are shuffled by `a` alone, so the pairs of one item stay adjacent and compress well.
    """
    distinct_baskets = reduce_by_key(
        baskets.withColumn("content", F.hash("items")),
        "content",
        lambda df: df.distinct(),
    )
    both_grouped = col("a.group").isNotNull() & col("b.group").isNotNull()
    group_cols = (when(both_grouped, col(f"{side}.group")) for side in "ab")
    pairs = (
        _explode_pairs(distinct_baskets)
        .select("a.item", "b.item", *group_cols)
        .toDF("a", "b", "group", "other")
    )
    items = members.select(col("item").alias("a"))
    return reduce_by_key(
        pairs, "a", lambda df: df.distinct(), items, pair_count * _PAIR_BYTES
    )


def _collect_basket_items(members: DataFrame) -> DataFrame:
    """Collect each basket into a sorted `items` array. The baskets must be small."""
    return (
        members.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items")
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    return baskets.select("items", posexplode("items").alias("position", "a")).select(
        "a", explode(F.slice("items", col("position") + 2, F.size("items"))).alias("b")
    )


def _generate_basket_pairs(members: DataFrame) -> DataFrame:
    """Generate item pairs `a < b`, once per basket that contains both. The baskets must be small."""
    return _explode_pairs(_collect_basket_items(members))


def _pairs_in_tiles(members: DataFrame, tile_items: int) -> DataFrame:
    """Generate item pairs `a < b` for baskets of any size, giving each pair of tiles its own join key."""
    members = materialize(members)
    tiled = lookup_join(members, compute_basket_sizes(members), "basket").withColumn(
        "tiles", ceil(col("size") / tile_items)
    )
    tiled = tiled.withColumn("tile", pmod(xxhash64("item"), "tiles"))
    tiles = (
        tiled.filter("tiles > 1")
        .groupBy("basket", "tiles", "tile")
        .agg(collect_list("item").alias("items"))
    )
    tile = col("tile")
    other_tile = col("other")
    join_keys = ["basket", "i", "j"]
    tile_pairs = tiles.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    left_tiles = (
        tile_pairs.filter(tile < other_tile)
        .select("basket", tile, other_tile, "items")
        .toDF(*join_keys, "xs")
    )
    right_tiles = (
        tile_pairs.filter(tile > other_tile)
        .select("basket", other_tile, tile, "items")
        .toDF(*join_keys, "ys")
    )
    cross_tile_pairs = (
        spread(left_tiles, *join_keys)
        .join(right_tiles, join_keys)
        .select(explode("xs").alias("x"), "ys")
        .select("x", explode("ys").alias("y"))
        .select(least("x", "y"), greatest("x", "y"))
    )
    return _generate_basket_pairs(
        tiled.select(struct("basket", "tile").alias("basket"), "item")
    ).union(cross_tile_pairs)
