"""Subcategory prediction for products with a missing subcategory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    upper,
    when,
    xxhash64,
)

from starmart.functions.dates import midnight_timestamp
from starmart.operators.joins import lookup_join
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

# Smoothing pseudocount added to each token's total count to down-weight rare tokens.
_DOUBT = 2


def orphan_product_classifier(
    spark: SparkSession, source: Source, cutoff: date = date(2017, 1, 1)
) -> DataFrame:
    """Predict a subcategory from the words in a product's name and the letters in its product number.

    Trains on products with a valid subcategory that were modified before `cutoff`. Later labeled
    products are returned as the 'test' set with their true label, and unlabeled ones as 'orphan'.

    Each token votes for subcategories in proportion to how often it occurred with them. Summing
    the votes, rather than multiplying them as naive Bayes does, keeps brands and adjectives from
    outweighing the one word that identifies the product type.
    """
    sources = Sources(spark, source)
    actual_label = col("actual_subcategory_id")
    labels = sources["product_subcategory"].select(
        "product_subcategory_id",
        col("product_subcategory_id").alias("actual_subcategory_id"),
    )
    product_set = when(actual_label.isNull(), "orphan").when(
        col("modified_date") < midnight_timestamp(cutoff), "train"
    )
    tokens = materialize(
        lookup_join(sources["product"], labels, "product_subcategory_id", "left")
        .withColumn("token", explode(_product_tokens()))
        .withColumns(
            {"product_set": product_set.otherwise("test"), "token": xxhash64("token")}
        )
        .select("product_id", "product_set", actual_label, "token")
    )
    is_training = col("product_set") == "train"
    votes = materialize(
        _compute_token_votes(
            tokens.filter(is_training).select("token", actual_label.alias("label"))
        )
    )

    product_cols = ["product_id", "product_set", actual_label]
    return (
        lookup_join(tokens.filter(~is_training), votes, "token", "left")
        .select(*product_cols, inline_outer("votes"))
        .groupBy(*product_cols, "label")
        .agg(F.sum("vote").alias("vote"))
        .groupBy(*product_cols)
        .agg(F.max(struct("vote", "label"))["label"].alias("predicted_subcategory_id"))
    )


def _product_tokens() -> Column:
    """Return a product's distinct tokens, ignoring digits, which only encode sizes and serial numbers.

    Every product also gets the empty token, which acts as a prior when no other token was seen in training.
    """
    words = regexp_extract_all(upper(lower("name")), lit(r"[\p{L}\p{M}]+"), 0)
    code = concat(lit("#"), regexp_replace(upper("product_number"), r"\P{L}", ""))
    return array_union(words, array(code, lit("")))


def _compute_token_votes(training_df: DataFrame) -> DataFrame:
    """Compute each token's `votes`, one per label, as integer millionths so that their sums are exact."""
    token_count = F.sum("count").over(Window.partitionBy("token"))
    return (
        training_df.groupBy("token", "label")
        .count()
        .withColumn("vote", floor(1e6 * col("count") / (token_count + _DOUBT)))
        .groupBy("token")
        .agg(collect_list(struct("label", "vote")).alias("votes"))
    )
