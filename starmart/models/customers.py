"""Customer segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from starmart.functions.dates import day, in_year, midnight_timestamp
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.reports.customers import compute_customer_rfm
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def customer_segments(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by k-means on standardized, log-transformed recency, frequency and sales."""
    rfm = materialize(compute_customer_rfm(Sources(spark, source), span))
    log_features = [
        log1p(greatest(measure, lit(0)))
        for measure in ("recency_days", "order_cnt", "total_sales")
    ]
    means, stddevs = rfm.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return rfm.withColumn("segment", lit(0))

    with_features = rfm.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(
        k=segments, seed=seed, tol=0.01, maxIter=30, predictionCol="segment"
    ).fit(with_features)
    return model.transform(with_features).drop("features")


def repeat_purchase_model(
    spark: SparkSession, source: Source, year: int = 2017
) -> DataFrame:
    """Predict each existing customer's probability of ordering in `year`, alongside the actual outcome.

    A logistic regression is trained to predict the previous year's purchases from the history before it,
    and then scores customers on their history before `year`. Later orders never leak into the prediction.
    """
    headers = Sources(spark, source).headers
    log_odds = _fit_log_odds(materialize(_build_customer_features(headers, year - 1)))
    return _build_customer_features(headers, year).select(
        "customer_id",
        "prior_orders",
        "bought_again",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _build_customer_features(headers: DataFrame, year: int) -> DataFrame:
    """For customers with orders before `year`, build `features` from those orders and a label for buying in `year`."""
    cutoff = date(year, 1, 1)
    prior_order_date = when(
        F.col("order_date") < midnight_timestamp(cutoff), F.col("order_date")
    )
    feature_exprs = [
        count(prior_order_date),
        datediff(day(cutoff), F.max(prior_order_date)),
        datediff(day(cutoff), F.min(prior_order_date)),
        count_if(in_year("order_date", year - 1)),
        count_if(in_year("order_date", year - 2)),
    ]
    return (
        headers.groupBy("customer_id")
        .agg(
            count(prior_order_date).alias("prior_orders"),
            bool_or(in_year("order_date", year)).alias("bought_again"),
            array(*map(log1p, feature_exprs)).alias("features"),
        )
        .filter(F.col("prior_orders") > 0)
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    positives, negatives = examples.agg(
        count_if("bought_again"), count_if(~F.col("bought_again"))
    ).first()
    if not positives or not negatives:
        return log(lit((positives + 1) / (negatives + 1)))
    training_data = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3
    ).fit(training_data)
    # Rounding removes floating-point noise from the summation order, so predictions are reproducible.
    terms = (
        round(float(weight), 6) * F.col("features")[index]
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 6)))
