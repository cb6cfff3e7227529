"""Many-to-one joins from a large table to a lookup table with a unique key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, xxhash64

from starmart.operators.skew import JoinKind, estimate_salt_counts, salted_join
from starmart.storage.files import estimate_input_bytes

CODE_TABLE_BYTES_SETTING = "spark.starmart.codeTableBytes"

_KEY_RANGES = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within Spark's broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it never plans to broadcast a
    dimension built by joining small tables. The sum is a safe upper bound as long as no step
    multiplies rows. Code tables of a few kilobytes qualify even if automatic broadcasts are disabled.
    """
    spark = df.sparkSession
    code_table_bytes = int(spark.conf.get(CODE_TABLE_BYTES_SETTING, "65536"))
    return estimate_input_bytes(df) <= max(
        spark._jconf.autoBroadcastJoinThreshold(), code_table_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: JoinKind = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with a unique integer `key`, handling key skew in `df`.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with hot keys salted.
    Detecting hot keys takes an extra scan of the key column: if `df` is expensive to compute,
    pass the materialized table that its keys come from as `keys_from`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(
        df,
        lookup_df,
        key,
        estimate_salt_counts(df if keys_from is None else keys_from, key),
        how,
    )


def lookup_join_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Join like `lookup_join`, on a composite key or a key of any type. Hot keys are detected by their hash."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return salted_join(
        df, lookup_df, "_key_hash", estimate_salt_counts(df, "_key_hash"), how, keys
    ).drop("_key_hash")


def near_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a few ranges of an integer key that cover all keys in `batch`.

    Ids increase over time, so a batch contains mostly new ids and a few old ones. The range filters
    are pushed down to the Parquet scan, which skips the remaining history using row-group statistics.
    A table small enough to broadcast is returned unchanged.
    """
    if fits_broadcast(stored):
        return stored
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return stored.limit(0)
    range_id = floor(col(key) / float((max_key - min_key) // _KEY_RANGES + 1))
    ranges = batch.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    return stored.filter(
        reduce(or_, (col(key).between(lower, upper) for _, lower, upper in ranges))
    )
