"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.llm.arrays import iter_batch_slices
from starmart.storage.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Minimum size counted per row, which caps the number of rows in a slice of short texts.
_MIN_ROW_SIZE = 1024


class _PickleByValue:
    """Serializes a value with cloudpickle, including its class definition, and unpickles as the unwrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object from this package to executors that may not have the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def named(name: str) -> Column:
    """Return a column reference with `name` quoted, so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up the shuffle files used to compute it."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def deduplicate_by_key(
    df: DataFrame, key: str, *value_cols: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Select `key` as bigint, `value_cols` and `carry`, keeping one row per key with the greatest `value_cols`.

    All rows with a null key are kept. The values are shuffled only if the key column contains duplicates.
    """
    df = df.select(col(key).cast("bigint").alias(key), *value_cols, *carry)
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    deduped_df = keyed_df.groupBy(key).agg(
        max_by(struct(*value_cols, *carry), struct(*value_cols)).alias("row")
    )
    return store(
        deduped_df.select(key, "row.*").unionByName(df.filter(col(key).isNull()))
    )


def add_ordered_id(df: DataFrame, name: str, *order_cols: str) -> DataFrame:
    """Add an id that increases with the total order of `order_cols`: range partition index * 2**33 + row position."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return sorted_df.withColumn(name, monotonically_increasing_id())


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow arrays of `input_cols`.

    Each call receives about `slice_size` bytes or list elements of the first input. The columns in `keep`
    (default: all) are passed through, except that new columns replace those with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    keep_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    df = df.select(*map(named, dict.fromkeys([*keep_cols, *input_cols])))
    output_schema = StructType(df.schema.fields[: len(keep_cols)] + added_schema.fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_col = batch[input_cols[0]]
            sizes = (
                pc.list_value_length(first_col)
                if pa.types.is_list(first_col.type)
                else pc.binary_length(first_col)
            )
            for row_slice in iter_batch_slices(
                np.maximum(sizes.fill_null(0).to_numpy(), _MIN_ROW_SIZE), slice_size
            ):
                new_cols = compute(*(batch[name][row_slice] for name in input_cols))
                yield pa.record_batch(
                    [*batch[row_slice].columns[: len(keep_cols)], *new_cols],
                    output_schema.names,
                )

    return df.mapInArrow(append_columns, output_schema)


def transform_with_passthrough(
    df: DataFrame, input_cols: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` with all columns except `input_cols` temporarily aliased, so that it can't overwrite them."""
    aliases = [
        name if name.lower() in input_cols else f"_column_{index}"
        for index, name in enumerate(df.columns)
    ]
    return func(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a deterministic sample of at most `max_examples` labelled documents.

    Labels other than 0 and 1, and documents with conflicting labels, are excluded.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_ranges.filter("label = highest").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
