"""Row numbers and running totals for groups of any size.

A Spark window processes each group in a single task. That is fastest for small groups
(`add_window_totals`) but a bottleneck for large ones. `add_running_totals` instead range-partitions the
rows into even slices, applies the window within each, and offsets it by the totals of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct

from starmart.operators.skew import explode_range, reduce_by_key, estimate_task_count
from starmart.storage.files import estimate_input_bytes
from starmart.storage.scratch import materialize


def add_window_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """For each `name=amount`, add its running total as `name` and its group total as `name_total`.

    Each group is processed by a single task, so use this only when the groups are known to be small.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, amount in amounts.items():
        sums[name] = F.sum(amount).over(running_window)
        sums[f"{name}_total"] = F.sum(amount).over(group_window)
    return df.withColumns(sums)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    num_slices: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add the totals of `add_window_totals` for groups of any size. An empty `group_by` treats all rows as one group.

    `order_by` must be unique within each group, and the amounts must not be null. If `num_slices`
    is omitted, adaptive query execution chooses the number of partitions.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *group_by, *order_by)
        if num_slices
        else df.repartitionByRange(*group_by, *order_by)
    )
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced = materialize(
        partitioned.withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    keys = ["_group", "_slice"]
    slice_sums = sliced.groupBy(*keys).agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    slice_offsets = add_window_totals(
        slice_sums,
        ["_group"],
        ["_slice"],
        **{name: col(f"_{name}") for name in amounts},
    ).select(
        *keys,
        *((col(name) - col(f"_{name}")).alias(f"_before_{name}") for name in amounts),
        *(f"{name}_total" for name in amounts),
    )
    repartitioned = sliced.repartition(num_slices, *keys) if num_slices else sliced
    local_totals = add_window_totals(repartitioned, keys, order_by, **amounts).select(
        *sliced.columns, *amounts
    )
    return local_totals.join(slice_offsets, keys).select(
        *df.columns,
        *((col(f"_before_{name}") + col(name)).alias(name) for name in amounts),
        *(f"{name}_total" for name in amounts),
    )


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    number: str,
    **amounts: Column,
) -> DataFrame:
    """Add 1-based row numbers and running totals within groups of any size.

    Rows that tie on `order_by` must be exact duplicates. They are collapsed into one row, then
    expanded with consecutive row numbers, so any number of duplicates is supported. Large inputs
    are counted and sorted in fixed-size tasks.
    """
    hashed = df.withColumn("_hash", F.hash(*df.columns))
    deduplicated = reduce_by_key(
        hashed,
        "_hash",
        lambda subset: subset.groupBy(*subset.columns).agg(count("*").alias("_copies")),
    )
    num_slices = estimate_task_count(df.sparkSession, estimate_input_bytes(df))
    copies = col("_copies")
    last_row_number = col("_last")
    weighted_amounts = {name: amount * copies for name, amount in amounts.items()}
    with_totals = add_running_totals(
        deduplicated.drop("_hash"),
        group_by,
        order_by,
        num_slices,
        _last=copies,
        **weighted_amounts,
    )
    remaining_copies = last_row_number - col(number)
    return (
        explode_range(
            with_totals, last_row_number - copies + 1, last_row_number, number
        )
        .withColumns(
            {
                name: col(name) - amount * remaining_copies
                for name, amount in amounts.items()
            }
        )
        .withColumnRenamed("_last_total", f"{number}_total")
        .drop("_copies", "_last")
    )
