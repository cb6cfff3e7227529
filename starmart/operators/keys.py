"""Dimension key utilities: uniqueness checks, the unknown member, and storage buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2

from starmart.operators.joins import lookup_join

UNKNOWN_KEY = -99

_BUCKETS_PER_DOUBLING = 16
_FIRST_DOUBLING = 1 << 18


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` with an example value if `key` contains duplicates."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def build_unknown_member(dimension: DataFrame, key: str, **labels: str) -> DataFrame:
    """Build one row with the schema of `dimension`: `UNKNOWN_KEY` as its key, the given labels and nulls elsewhere."""
    values = {**labels, key: UNKNOWN_KEY}
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in dimension.schema
    ]
    return dimension.sparkSession.range(0, 1, numPartitions=1).select(*columns)


def with_unknown_member(dimension: DataFrame, key: str, **labels: str) -> DataFrame:
    """Return the dimension with exactly one unknown member, replacing any existing one."""
    known_members = dimension.filter(~col(key).eqNullSafe(UNKNOWN_KEY))
    return known_members.unionByName(build_unknown_member(dimension, key, **labels))


def conform_key(
    df: DataFrame, dimension: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Set `key` to `UNKNOWN_KEY` where it is null or missing from the dimension, keeping every row."""
    dimension_keys = dimension.select(key, col(key).alias("_found"))
    joined = lookup_join(df, dimension_keys, key, "left", keys_from)
    return joined.withColumn(key, coalesce("_found", lit(UNKNOWN_KEY))).drop("_found")


def key_bucket(key: str) -> Column:
    """Map an integer key to a storage partition, using key ranges that are each about 4% wider than the last.

    With increasing ids, the newest range holds a few percent of the table regardless of its size,
    so loading recent keys rewrites little data. The full 64-bit key space needs at most 721 buckets.
    """
    return floor(_BUCKETS_PER_DOUBLING * log2(1 + F.abs(col(key) / _FIRST_DOUBLING)))
