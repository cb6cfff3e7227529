"""Test the generic operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from starmart.operators import cooccurrence
from starmart.operators.components import connected_components
from starmart.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_by_keys,
    near_keys,
)
from starmart.operators.keys import (
    DuplicateKeyError,
    conform_key,
    require_unique,
    with_unknown_member,
)
from starmart.operators.ordering import add_row_numbers, add_running_totals
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.skew import (
    HOT_GROUP_ROWS_SETTING,
    explode_range,
    hot_keys,
    estimate_salt_counts,
)
from starmart.storage.scratch import materialize, release_materialized
from tests.support import get_executed_plan, sorted_rows


def numbers(spark, column_names: str, rows):
    """Create a DataFrame of bigint columns with the given space-separated names."""
    schema = pa.schema([(name, pa.int64()) for name in column_names.split()])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_running_totals_accumulate_across_partitions(strained):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3 + step]), step, rng.randint(-5, 9))
        for step in range(400)
    ]
    expected = {}
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected |= {
            row: (total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        }

    result = add_running_totals(
        numbers(strained, "g step n", rows), ["g"], [desc("step")], through=col("n")
    )
    assert result.columns == ["g", "step", "n", "through", "through_total"]
    assert Counter(sorted_rows(result)) == Counter(
        row + totals for row, totals in expected.items()
    )


def test_add_row_numbers_assigns_consecutive_numbers_to_duplicates(strained):
    rows = (
        [(1, key, key % 4) for key in range(100)]
        + [(1, 50, 2)] * 130
        + [(2, 7, 3)] * 2
        + [(3, -1, 0)]
    )
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        running_totals = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, row_number, len(group_rows), total)
            for row_number, (row, total) in enumerate(
                zip(group_rows, running_totals), 1
            )
        ]

    result = add_row_numbers(
        numbers(strained, "g key n", rows), ["g"], ["key"], "place", through=col("n")
    )
    assert (
        sorted_rows(result.select("g", "key", "n", "place", "place_total", "through"))
        == expected
    )


def test_explode_range_distributes_large_range_across_partitions(strained):
    exploded_df = explode_range(
        numbers(strained, "last", [(1000,)]), lit(1), col("last"), "n"
    )
    rows = sorted_rows(exploded_df.select("n", spark_partition_id()))
    assert [value for value, _ in rows] == list(range(1, 1001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 500


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -7).otherwise(col("id")).alias("key")
    )
    assert hot_keys(df, "key") == [-7]


def test_exact_quantiles_use_nearest_rank(strained):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(size // 2 + 2) for _ in range(size))
        for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    fractions = {"low": Fraction(1, 10), "half": Fraction(1, 2), "top": Fraction(1)}
    assert sorted_rows(
        exact_quantiles(numbers(strained, "g value", rows), ["g"], "value", fractions)
    ) == [
        (
            size,
            size,
            *(values[ceil(size * fraction) - 1] for fraction in fractions.values()),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("arrangement", ["id", "999999 - id", "id * 7919 % 1000000"])
def test_exact_quantiles_handle_large_group_with_values_beyond_double_precision(
    spark, arrangement
):
    df = spark.range(0, 1_000_000, numPartitions=300).selectExpr(
        f"{2**62} + ({arrangement}) AS value"
    )
    fractions = {
        "first": Fraction(1, 10**6),
        "third": Fraction(1, 3),
        "beside": Fraction(334, 1000),
    }
    assert sorted_rows(
        exact_quantiles(
            df.withColumn("g", nullif("value", "value")), ["g"], "value", fractions
        )
    ) == [(None, 1_000_000, 2**62, 2**62 + 333_333, 2**62 + 333_999)]


def test_exact_quantiles_raise_when_rank_is_outside_bracket(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.quantiles._RANK_MARGIN", -0.2)
    with pytest.raises(SparkRuntimeException, match="outside its bracket"):
        exact_quantiles(
            spark.range(100).withColumn("g", lit(1)),
            ["g"],
            "id",
            {"half": Fraction(1, 2)},
        ).collect()


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    star = list(range(2000, 2300))
    cycle = [-1, -2, -3]
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], leaf) for leaf in star),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    components = defaultdict(list)
    for node, component in sorted_rows(
        connected_components(numbers(spark, "a b", [*edges, (5000, 5000)]))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [sorted(cycle), sorted(chain), star]
    assert all(component in nodes for component, nodes in components.items())


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets sharing a hot item, plus more large overlapping ones than the per-item skip limit."""
    rng = random.Random(4)
    small_baskets = [{0, *rng.sample(range(25), rng.randrange(4))} for _ in range(150)]
    large_baskets = [set(rng.sample(range(-10, 70), size)) for size in range(9, 64, 5)]
    return [*small_baskets, *large_baskets, {100}, {101, 102}]


@pytest.fixture(scope="module")
def members(strained, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(numbers(strained, "basket item", rows))


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_find_frequent_pairs(baskets, members, min_baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result = cooccurrence.find_frequent_pairs(
        members, cooccurrence.compute_basket_sizes(members), min_baskets, tile_items=6
    )
    assert sorted_rows(result) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_count_neighbours(baskets, members):
    cooccurring_items = defaultdict(set)
    for basket in baskets:
        for item in basket:
            cooccurring_items[item] |= basket
    result = cooccurrence.count_neighbours(
        members, cooccurrence.compute_basket_sizes(members), tile_items=6
    )
    assert sorted_rows(result) == sorted(
        (item, len(items) - 1) for item, items in cooccurring_items.items()
    )


def test_large_overlapping_baskets_avoid_pair_explosion(spark, monkeypatch):
    def record_pair_count(members, tile_items):
        pairs = original_pairs_in_tiles(members, tile_items)
        pair_counts.append(pairs.count())
        return pairs

    original_pairs_in_tiles = cooccurrence._pairs_in_tiles
    pair_counts = []
    monkeypatch.setattr(cooccurrence, "_pairs_in_tiles", record_pair_count)
    large_baskets = [range(500 * i, 500 * i + 2000) for i in range(20)]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate([*large_baskets, (5000, 5001)])
        for item in basket
    ]
    basket_items = materialize(numbers(spark, "basket item", rows))
    sizes = cooccurrence.compute_basket_sizes(basket_items)

    assert sorted_rows(cooccurrence.find_frequent_pairs(basket_items, sizes, 5)) == [
        (5000, 5001, 5, 5, 5)
    ]
    baskets_by_item = [
        [basket for basket in large_baskets if item in basket] for item in range(11_500)
    ]
    expected = [
        (item, baskets[-1].stop - baskets[0].start - 1)
        for item, baskets in enumerate(baskets_by_item)
    ]
    assert sorted_rows(cooccurrence.count_neighbours(basket_items, sizes)) == expected
    # Enumerating every item pair in these baskets would produce about 40 million rows.
    assert pair_counts == [0, 120]


def test_basket_containing_all_items_skips_pair_generation(spark):
    num_items = 300_000
    full_basket = spark.range(num_items).select(
        lit(-1).cast("long").alias("basket"), col("id").alias("item")
    )
    repeated_pair = numbers(
        spark, "basket item", [(basket, item) for basket in range(4) for item in (1, 2)]
    )
    basket_items = materialize(full_basket.union(repeated_pair))
    sizes = cooccurrence.compute_basket_sizes(basket_items)
    assert sorted_rows(cooccurrence.find_frequent_pairs(basket_items, sizes, 5)) == [
        (1, 2, 5, 5, 5)
    ]
    assert sorted_rows(
        cooccurrence.count_neighbours(basket_items, sizes).groupBy("neighbours").count()
    ) == [(num_items - 1, num_items)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    keys = [1] * 100 + [404] * 100 + [None] * 100 + list(range(10))
    df = numbers(strained, "id key", list(enumerate(keys)))
    lookup_df = numbers(strained, "key value", [(1, 10), (3, 30), (None, 0)])
    assert sorted_rows(lookup_join(df, lookup_df, "key", how)) == sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_on_composite_key_matches_unsalted_join(strained, how):
    df = numbers(strained, "x y id", [(i % 2 or None, i % 3, i) for i in range(300)])
    lookup_df = numbers(strained, "x y value", [(1, 0, 10), (1, 2, 12), (None, 0, 0)])
    joined_df = lookup_join_by_keys(df, lookup_df, ["x", "y"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, ["x", "y"], how))


def test_salt_count_scales_with_hot_key_row_count(strained):
    session = strained.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = numbers(
        session, "key", [(1,)] * 99 + [(2,)] * 100 + [(3,)] * 400 + [(4,)] * 5000
    )
    assert estimate_salt_counts(df, "key") == {2: 4, 3: 16, 4: 64}


def test_release_materialized_deletes_files_and_rejects_untracked_dataframes(spark):
    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in released_df.inputFiles()]
    release_materialized(released_df)
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(*retained_df.inputFiles()))
    assert files and not any(file.exists() for file in files)
    assert retained_df.count() == 3


@pytest.mark.parametrize("key", [7, None])
def test_lookup_join_distributes_duplicate_rows_across_partitions(strained, key):
    duplicates_df = strained.range(0, 3200, numPartitions=32).select(
        when(col("id") >= 0, key).cast("long").alias("id")
    )
    rows = sorted_rows(
        lookup_join(
            materialize(duplicates_df), strained.range(10), "id", "left"
        ).select("id", spark_partition_id())
    )
    assert len(rows) == 3200
    assert max(Counter(rows).values()) <= 2400


def test_fits_broadcast_accepts_small_join_and_rejects_large_table(spark):
    assert fits_broadcast(spark.range(50_000).join(spark.range(50_000), "id"))
    assert not fits_broadcast(spark.range(10**9))


def test_near_keys_keeps_requested_keys_and_prunes_most_others(strained):
    stored_df = materialize(strained.range(-5, 100_000))
    requested_keys = [-5, 17, 18, 40_000, *range(99_000, 100_500)]
    pruned_df = near_keys(
        stored_df, numbers(strained, "id", [(key,) for key in requested_keys]), "id"
    )
    retained_keys = {key for (key,) in sorted_rows(pruned_df)}
    assert retained_keys >= {key for key in requested_keys if key < 100_000}
    assert len(retained_keys) < 2000
    assert "PushedFilters: [Or(" in get_executed_plan(pruned_df)
    assert near_keys(stored_df, stored_df.limit(0), "id").isEmpty()


def test_unknown_member_is_added_once_and_used_for_unmatched_keys(spark):
    dimension = spark.range(1, 3).select(
        col("id").alias("key"), lit("known").alias("label")
    )
    for _ in range(2):
        dimension = with_unknown_member(dimension, "key", label="none")
    assert sorted_rows(dimension) == [(-99, "none"), (1, "known"), (2, "known")]
    facts = numbers(spark, "id key", [(1, 2), (2, 7), (3, None)])
    assert sorted_rows(conform_key(facts, dimension, "key").select("id", "key")) == [
        (1, 2),
        (2, -99),
        (3, -99),
    ]


def test_require_unique_reports_duplicate_key(spark):
    require_unique(spark.range(5), "id")
    with pytest.raises(DuplicateKeyError, match="id 4 occurs 2 times"):
        require_unique(spark.range(5).union(spark.range(4, 6)), "id")
