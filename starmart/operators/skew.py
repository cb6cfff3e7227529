"""Data skew handling: hot key detection, salting and size-based repartitioning."""

from collections.abc import Callable, Collection, Mapping, Sequence
from math import ceil, log2
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    nvl2,
    sequence,
    spark_partition_id,
    when,
)

from starmart.storage.files import estimate_input_bytes

HOT_GROUP_ROWS_SETTING = "spark.starmart.hotGroupRows"
TASK_BYTES_SETTING = "spark.starmart.taskBytes"
MAX_HOT_KEYS = 1000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_HOT_GROUP = 4
_MERGE_GROUPS = 256

# Every reduce task fetches a block from every map task, so only the session's shuffle partitions may exceed this cap.
_MAX_SIZED_TASKS = 20_000

# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Salting replicates the right side, so it only supports joins that never return unmatched right rows.
JoinKind = Literal["inner", "left", "semi", "anti"]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, "100000"))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_group_threshold(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int | None:
    """Return the task count for the target bytes per task, and at least the number of shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by compressed size, down to one per core,
    although sorts and hash tables need many times that much memory. Returns None to defer to AQE
    when one task per core is enough or the size is unknown.
    """
    required_tasks = ceil(
        stored_bytes / int(spark.conf.get(TASK_BYTES_SETTING, "4194304"))
    )
    if (
        required_tasks <= spark.sparkContext.defaultParallelism
        or stored_bytes >= _UNKNOWN_BYTES
    ):
        return None
    return max(min(required_tasks, _MAX_SIZED_TASKS), get_shuffle_partitions(spark))


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition large inputs by `keys` to the target task size before grouping. Assumes no hot keys."""
    num_tasks = estimate_task_count(rows.sparkSession, estimate_input_bytes(rows))
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Join on `keys`, first repartitioning large inputs to the target task size. Assumes no hot keys."""
    num_tasks = estimate_task_count(
        left.sparkSession, estimate_input_bytes(left) + estimate_input_bytes(right)
    )
    if num_tasks:
        left = left.repartition(num_tasks, *keys)
        right = right.repartition(num_tasks, *keys)
    return left.join(right, list(keys), how)


def reduce_by_key(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame | None = None,
    stored_bytes: int | None = None,
) -> DataFrame:
    """Apply `reduce_fn` in fixed-size tasks. It must process each value of the integer `key` independently.

    With high-cardinality keys, Spark's partial aggregation saves nothing and holds a whole input
    partition in memory. Only hot keys still take that path; all others are shuffled first. Hot keys
    are detected by sampling `keys_from`, which defaults to `rows`. If `rows` is much larger than its
    inputs, pass its estimated size as `stored_bytes`.
    """
    num_tasks = estimate_task_count(
        rows.sparkSession,
        estimate_input_bytes(rows) if stored_bytes is None else stored_bytes,
    )
    if not num_tasks:
        return reduce_fn(rows)
    is_hot = among(
        key, hot_keys(rows if keys_from is None else keys_from, key)
    ).eqNullSafe(True)
    return reduce_fn(rows.filter(~is_hot).repartition(num_tasks, key)).union(
        reduce_fn(rows.filter(is_hot))
    )


def estimate_salt_counts(rows: DataFrame, key: str) -> dict[int, int]:
    """Return the salt count for each integer key value with about `get_hot_group_threshold` rows or more.

    Row counts are estimated from a sample of the key column. Beyond the `MAX_HOT_KEYS` largest, no key
    can hold more than 0.1% of the rows. The estimates only choose between two exact execution
    strategies, so a wrong estimate can hurt performance but never changes the result.
    """
    threshold = get_hot_group_threshold(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = (
        rows.select(key)
        .filter(col(key).isNotNull())
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
    )
    hot_counts = sample_counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count"), key
    )
    samples_per_salt = threshold * fraction / _SALTS_PER_HOT_GROUP
    top_counts = sorted(hot_counts.take(MAX_HOT_KEYS))
    return {
        value: min(2 ** ceil(log2(count / samples_per_salt)), num_partitions)
        for value, count in top_counts
    }


def hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the hot key values found by `estimate_salt_counts`, in ascending order."""
    return list(estimate_salt_counts(rows, key))


def build_in_predicate(key: str, values: Collection[int]) -> str:
    """Build a SQL predicate that tests whether an integer key is in `values`."""
    return f"{key} IN ({', '.join(map(str, values))})" if values else "false"


def among(key: str, values: Collection[int]) -> Column:
    return expr(build_in_predicate(key, values))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Mapping[int, int],
    how: JoinKind = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with a unique key, salting each key in `hot` with its salt count.

    The salt is derived from the row's input partition id. Unlike a hash it also separates exact
    duplicates, and unlike a random number it is deterministic across task retries.
    Null keys are salted too if the join type preserves them.
    """
    keeps_nulls = how in ("left", "anti")
    if not hot and not keeps_nulls:
        return repartition_and_join(rows, lookup, [key, *extra_keys], how)
    num_salts = lit(1)
    for count in sorted(set(hot.values())):
        num_salts = when(
            among(key, [value for value in hot if hot[value] == count]), count
        ).otherwise(num_salts)
    salt = spark_partition_id() % nvl2(
        key, num_salts, lit(get_shuffle_partitions(rows.sparkSession))
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    lookup = lookup.withColumn("_salt", exploded_salts)
    return repartition_and_join(
        rows.withColumn("_salt", salt), lookup, [key, *extra_keys, "_salt"], how
    ).drop("_salt")


def salted_repartition(
    rows: DataFrame, num_partitions: int, key: str, hot: Collection[int]
) -> DataFrame:
    """Hash-partition by a bigint key, distributing the rows of `hot` keys across all partitions."""
    return rows.repartition(
        num_partitions, when(among(key, hot), spark_partition_id()).otherwise(col(key))
    )


def merge_group() -> Column:
    """Return an extra grouping key for pre-merging sketches, so no task receives one from every partition."""
    return spark_partition_id() % _MERGE_GROUPS


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` (default: all columns) across all shuffle partitions before a fan-out step.

    The explicit partition count stops AQE from coalescing partitions that are only small before the fan-out.
    """
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *(keys or rows.columns)
    )


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row over the inclusive range start..end, where start <= end. Long ranges are split across tasks."""
    chunk_size = get_hot_group_threshold(rows.sparkSession)
    chunks = spread(
        rows.withColumn("_from", explode(sequence(start, end, lit(chunk_size))))
    )
    chunk_values = sequence("_from", least(col("_from") + (chunk_size - 1), end))
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_from")


def expand_hot_key_counts(counts: DataFrame, key: str) -> DataFrame:
    """Repeat each hot key `count` times. Pass the result as `keys_from` to avoid rescanning the counted table."""
    hot_counts = counts.filter(
        col("count") >= get_hot_group_threshold(counts.sparkSession)
    )
    return explode_range(hot_counts, lit(1), col("count"), "_row").select(key)
