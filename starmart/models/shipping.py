"""Regression model for the number of days an order takes to ship."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofweek, greatest, lit

from starmart.functions.dates import days_to_ship, midnight_timestamp
from starmart.models.features import build_additive_pipeline, factor_tokens
from starmart.plans.facts import ORDER
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

_FEATURE_COLUMNS = ("ship_method_id", "territory_id", "online_order_flag", "weekday")


def days_to_ship_model(
    spark: SparkSession, source: Source, cutoff: date = date(2017, 1, 1)
) -> DataFrame:
    """Return the predicted and actual days to ship for orders placed on or after `cutoff`.

    A ridge regression learns one additive effect per ship method, territory, channel and weekday
    from earlier orders that shipped on or after their order date. It is fitted to the mean of each
    feature combination, weighted by order count, so training scans the orders only once.
    """
    orders = Sources(spark, source).headers.withColumns(
        {"weekday": dayofweek("order_date"), "actual_days": days_to_ship()}
    )
    tokens = factor_tokens(**{feature: col(feature) for feature in _FEATURE_COLUMNS})
    is_before_cutoff = col("order_date") < midnight_timestamp(cutoff)
    training_df = materialize(
        orders.filter(is_before_cutoff & (col("actual_days") >= 0))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(avg("actual_days").alias("label"), count("*").alias("weight"))
        .withColumn("tokens", tokens)
    )

    test_df = orders.filter(~is_before_cutoff).withColumn("tokens", tokens)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = test_df.withColumn("prediction", lit(min_label or 0.0))
    else:
        predictions = (
            build_additive_pipeline(penalty=0.001).fit(training_df).transform(test_df)
        )
    return predictions.select(
        ORDER, "actual_days", greatest("prediction", lit(0.0)).alias("predicted_days")
    )
