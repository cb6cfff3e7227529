"""Sales uplift estimation for special offers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofweek,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    month,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from starmart.functions.dates import day
from starmart.functions.labels import channel
from starmart.models.features import build_additive_pipeline, factor_tokens
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import add_running_totals
from starmart.plans import dimensions
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import fact_lines
from starmart.session import run_concurrently
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

_OFFER_KEY = "special_offer_id"

# A lower minimum quantity leaves too few quantities below it to estimate the decay in line counts.
_MIN_QUANTITY_THRESHOLD = 4


def offer_uplift(
    spark: SparkSession, source: Source, span: CalendarSpan = DEFAULT_SPAN
) -> DataFrame:
    """Estimate each offer's incremental net sales across the channels where it has order lines.

    `baseline_sales` is what `actual_sales` would have been without the offer, and `standard_error`
    is the approximate standard error of their difference. `status` identifies the method:

    - 'estimated': the channel's total sales on offer days are compared with its other days. Overlapping
      offers therefore share the uplift, and sales cannibalized from full-price lines don't count.
    - 'estimated_by_quantity': the offer was valid on every trading day, but has a minimum quantity.
      Its own lines are compared with those just below that threshold.
    - 'always_on': there are no control days or quantities, and so no baseline.
    - 'unused': no order line references the offer within its validity period.
    """
    sources = Sources(spark, source)
    offers = dimensions.build_special_offer_dim(sources).withColumnRenamed(
        "bk_spec_offer_id", _OFFER_KEY
    )
    line_total = col("line_total")
    usage = materialize(
        fact_lines(sources, span)
        .groupBy(channel(), "date", _OFFER_KEY, "order_qty")
        .agg(
            count("*").alias("lines"),
            F.sum(line_total).alias("sales"),
            F.sum(greatest(line_total.cast("double"), lit(0))).alias("sold"),
            F.sum(col("unit_price").cast("double")).alias("prices"),
        )
    )
    campaigns = materialize(_aggregate_campaigns(usage, offers))

    time_limited = campaigns.filter("NOT always_on")
    estimators = [
        partial(_estimate_effects_by_day, name, usage, time_limited, span)
        for name in ("Online", "Retail")
    ]
    estimators.append(
        partial(_estimate_effects_by_quantity, usage, campaigns.filter("always_on"))
    )
    effects = (
        reduce(
            DataFrame.unionByName,
            (df for df in run_concurrently(spark, estimators) if df is not None),
        )
        .groupBy(_OFFER_KEY)
        .agg(
            F.max("status").alias("status"),
            F.sum("days").alias("channel_days"),
            F.sum("sales").alias("actual_sales"),
            F.sum("uplift").alias("uplift_sales"),
            sqrt(F.sum("variance")).alias("standard_error"),
        )
    )
    baseline = col("actual_sales") - col("uplift_sales")
    return offers.join(effects, _OFFER_KEY, "left").select(
        _OFFER_KEY,
        "special_offer_desc",
        coalesce("status", lit("unused")).alias("status"),
        "channel_days",
        "actual_sales",
        baseline.alias("baseline_sales"),
        "uplift_sales",
        try_divide("uplift_sales", baseline).alias("uplift_rate"),
        "standard_error",
    )


def _aggregate_campaigns(usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate the order lines within each offer's validity period to one row per offer and channel."""
    trading_periods = usage.groupBy("channel").agg(
        F.min("date").alias("opened"),
        F.max("date").alias("closed"),
        count_distinct("date").alias("trading_days"),
    )
    qualifies = col("order_qty") >= col("min_qty")
    return (
        lookup_join(usage, offers, _OFFER_KEY)
        .filter("date BETWEEN start_date AND end_date")
        .groupBy(_OFFER_KEY, "channel", "start_date", "end_date", "min_qty", "max_qty")
        .agg(
            F.sum("sales").alias("own_sales"),
            F.sum(col("prices") * col("order_qty")).alias("undiscounted"),
            F.sum(
                when(
                    qualifies, expr("prices * (double(order_qty) - min_qty + 1)")
                ).otherwise(0)
            ).alias("top_up"),
        )
        .join(broadcast(trading_periods), "channel")
        .withColumn("always_on", expr("start_date <= opened AND closed <= end_date"))
    )


def _estimate_effects_by_day(
    name: str, usage: DataFrame, campaigns: DataFrame, span: CalendarSpan
) -> DataFrame | None:
    """Regress one channel's log daily sales, before returns, on trend, month, weekday and all its offers.

    Product returns count toward a day's net sales, but are assumed to be unaffected by offers.
    """
    in_channel = col("channel") == name
    first_day = greatest("start_date", "opened")
    last_day = least("end_date", "closed")
    offer_days = (
        campaigns.filter(in_channel)
        .withColumn("offset", explode(sequence(lit(0), datediff(last_day, first_day))))
        .select(
            _OFFER_KEY, "trading_days", date_add(first_day, col("offset")).alias("date")
        )
        .withColumn("token", concat(lit("offer="), _OFFER_KEY))
    )
    if offer_days.isEmpty():
        return None
    seasonal_tokens = factor_tokens(month=month("date"), weekday=dayofweek("date"))
    time = datediff("date", day(span.start)) / span.days - 0.5
    daily_sales = materialize(
        usage.filter(in_channel)
        .groupBy("date")
        .agg(F.sum("sales").alias("sales"), F.sum("sold").alias("sold"))
        .join(
            offer_days.groupBy("date").agg(collect_list("token").alias("offers")),
            "date",
            "left",
        )
        .select(
            "date",
            "sales",
            "sold",
            concat(seasonal_tokens, coalesce("offers", array())).alias("tokens"),
        )
        .withColumns(
            {
                "time": time,
                "time_squared": time * time,
                "label": log("sold"),
                "weight": lit(1.0),
            }
        )
    )

    # Exclude zero-sales days: their log is undefined, and they would have sold nothing under any offer.
    training_data = daily_sales.filter("sold > 0")
    if training_data.isEmpty():
        scored = offer_days.join(daily_sales, "date").withColumns(
            {"with_offer": lit(0.0), "prediction": lit(0.0)}
        )
    else:
        # The small ridge penalty splits the effect between collinear offers that run on identical days.
        model = build_additive_pipeline("time", "time_squared", penalty=1e-5).fit(
            training_data
        )
        fitted = model.transform(daily_sales).select(
            *daily_sales.columns, col("prediction").alias("with_offer")
        )
        baseline_tokens = array_except("tokens", array("token"))
        scored = model.transform(
            offer_days.join(fitted, "date").withColumn("tokens", baseline_tokens)
        )

    counterfactual_sales = col("sold") * exp(col("prediction") - col("with_offer"))
    squared_residuals = coalesce(
        F.sum(F.pow(col("label") - col("with_offer"), 2)), lit(0.0)
    )
    control_day_share = 1 - count("*") / col("trading_days")
    effects = scored.groupBy(_OFFER_KEY, "trading_days").agg(
        lit("estimated").alias("status"),
        count("*").alias("days"),
        F.sum("sales").alias("sales"),
        F.sum(col("sold") - counterfactual_sales).alias("uplift"),
        (
            F.pow(avg(counterfactual_sales), 2) * squared_residuals / control_day_share
        ).alias("variance"),
    )
    return effects.drop("trading_days")


def _estimate_effects_by_quantity(usage: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate uplift from the bunching of order lines in an offer's quantity range.

    Line counts decay as quantity rises. The decay between two bins below the minimum is extrapolated to
    a baseline count for the range. Excess lines are assumed to be topped up from just below the minimum,
    so both bins exclude that quantity. Uplift is the value of these top-ups, less the discount on all lines.
    """
    min_qty = col("min_qty").cast("bigint")
    upper_bound = coalesce(col("max_qty").cast("bigint") + 1, lit(2**31))
    bin_width = greatest(floor(min_qty / 5), lit(1))
    bin_edges = array(
        min_qty - 1 - 2 * bin_width,
        min_qty - 1 - bin_width,
        min_qty - 1,
        min_qty,
        upper_bound,
    )
    edge_rows = campaigns.select(
        _OFFER_KEY, "channel", posexplode(bin_edges).alias("edge", "order_qty")
    )
    qty_histogram = usage.groupBy("channel", "order_qty").agg(
        F.sum("lines").alias("lines")
    )
    combined = edge_rows.withColumn("lines", lit(0)).unionByName(
        qty_histogram, allowMissingColumns=True
    )
    cumulative = add_running_totals(
        combined,
        ["channel"],
        ["order_qty", "lines", _OFFER_KEY, "edge"],
        below=col("lines"),
    )
    counts_at_edges = sort_array(collect_list(struct("edge", "below")))["below"].alias(
        "below"
    )
    cumulative = (
        cumulative.filter("edge IS NOT NULL")
        .groupBy(_OFFER_KEY, "channel")
        .agg(counts_at_edges)
    )

    n_far, n_near, _, n_in_range = (
        col("below")[edge + 1] - col("below")[edge] for edge in range(4)
    )
    has_decay = (n_near > 0) & (n_near < n_far)
    decay = n_near / n_far
    tail_factor = (
        F.pow(decay, 1 + 1 / bin_width)
        * (1 - F.pow(decay, (upper_bound - min_qty) / bin_width))
        / (1 - decay)
    )
    baseline_share = when(
        has_decay & (n_in_range > 0), least(n_near * tail_factor / n_in_range, lit(1))
    ).otherwise(1)
    relative_variance = 1 / greatest(n_in_range, lit(1)) + when(
        has_decay, 1 / n_near + 1 / n_far
    ).otherwise(1)
    has_threshold = min_qty >= _MIN_QUANTITY_THRESHOLD
    uplift = (
        (1 - baseline_share) * col("top_up") + col("own_sales") - col("undiscounted")
    )
    return campaigns.join(cumulative, [_OFFER_KEY, "channel"]).select(
        _OFFER_KEY,
        when(has_threshold, "estimated_by_quantity")
        .otherwise("always_on")
        .alias("status"),
        col("trading_days").alias("days"),
        col("own_sales").alias("sales"),
        when(has_threshold, uplift).alias("uplift"),
        when(has_threshold, F.pow("top_up", 2) * relative_variance).alias("variance"),
    )
