"""Approximate and exact quantiles for groups of any size, keyed by one or more columns."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    raise_error,
    when,
)

from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordering import add_running_totals
from starmart.operators.skew import merge_group
from starmart.storage.scratch import materialize

# A KLL sketch of this size takes about 100 KB. Its typical rank error is 0.03% of the group size,
# so the error never reaches `_RANK_MARGIN` in practice.
_SKETCH_SIZE = 4096
_RANK_MARGIN = 0.004


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return `value_cnt` and a `quantiles` array per group, with one input value (as a double) per probability.

    Equivalent to `percentile_approx`, whose runtime is quadratic in the number of partitions.
    """
    sketch = kll_sketch_agg_double(value.cast("double"), _SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return (
        df.filter(value.isNotNull())
        .withColumn("_merge_group", merge_group())
        .groupBy(*group_cols, "_merge_group")
        .agg(F.count("*").alias("value_cnt"), sketch.alias("sketch"))
        .groupBy(*group_cols)
        .agg(
            F.sum("value_cnt").alias("value_cnt"),
            kll_sketch_get_quantile_double(
                merged_sketch, lit(list(probabilities))
            ).alias("quantiles"),
        )
    )


def quantile_at(value_col: str, running_count_col: str, fraction: Fraction) -> Column:
    """Return an aggregate that uses a running count to select the value at rank `ceil(n * fraction)`."""
    return F.min(
        when(
            _reaches_fraction(
                col(running_count_col), col(f"{running_count_col}_total"), fraction
            ),
            col(value_col),
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count (`value_cnt`) and its quantile for each named fraction, without interpolation.

    A sketch gives lower and upper bounds for each quantile, so under 1% of the rows are sorted for it.
    If a quantile falls outside its bounds, the job fails instead of returning an approximate value.
    """
    counts = _count_near_quantiles(
        df.select(*group_cols, value_col).dropna(subset=value_col),
        group_cols,
        value_col,
        fractions.values(),
    )
    running_counts = add_running_totals(
        counts, group_cols, [value_col], through=col("count")
    )

    prior_count = col("through") - col("count")
    running_count = col("through")
    total = col("through_total")
    contains_quantile = (
        _reaches_fraction(running_count, total, q)
        & ~_reaches_fraction(prior_count, total, q)
        for q in fractions.values()
    )
    bounds_check = when(
        ~col("is_near") & reduce(or_, contains_quantile),
        raise_error("a quantile lies outside its bracket"),
    )
    return (
        running_counts.withColumn(value_col, bounds_check.otherwise(col(value_col)))
        .groupBy(*group_cols)
        .agg(
            F.max(total).alias("value_cnt"),
            *(
                quantile_at(value_col, "through", fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )


def _reaches_fraction(count: Column, total: Column, fraction: Fraction) -> Column:
    return count * fraction.denominator >= total * fraction.numerator


def _count_near_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Iterable[Fraction],
) -> DataFrame:
    """Count rows per value within the quantile bounds, collapsing each range outside them to its minimum value."""
    probabilities = [
        min(max(fraction + margin, 0.0), 1.0)
        for fraction in fractions
        for margin in (-_RANK_MARGIN, _RANK_MARGIN)
    ]
    double_value = col(value_col).cast("double")
    bounds = materialize(approx_quantiles(df, group_cols, double_value, probabilities))
    bounds = bounds.withColumnsRenamed({name: f"_{name}" for name in group_cols})
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_{name}")) for name in group_cols)
    )
    intervals = [
        (col("quantiles")[i], col("quantiles")[i + 1])
        for i in range(0, len(probabilities), 2)
    ]
    is_near = reduce(or_, (double_value.between(low, high) for low, high in intervals))
    bucket = sum((double_value > high).cast("int") for _, high in intervals)
    return (
        df.join(broadcast_if_small(bounds), join_condition)
        .groupBy(
            *group_cols, bucket, is_near.alias("is_near"), when(is_near, col(value_col))
        )
        .agg(F.min(value_col).alias(value_col), F.count("*").alias("count"))
        .select(*group_cols, value_col, "is_near", "count")
    )
