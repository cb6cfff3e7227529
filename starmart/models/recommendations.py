"""Top-N recommendations of products that a customer hasn't bought yet.

A customer's *signature* is their most informative product, chosen by a TF-IDF-style weight: one they
buy often, with enough other buyers to learn from, but not bought by everyone. A product's score for
a customer is its affinity to the signature (the number of customers who have one of the two as their
signature and bought the other), plus a popularity prior that dominates when affinities are sparse or missing.

Every product has a score for every customer, but no step cross joins products with products or
customers with the catalogue, so the cost is linear in the number of purchases.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    log,
    max_by,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
)

from starmart.functions.dates import midnight_timestamp
from starmart.operators.joins import lookup_join, lookup_join_by_keys
from starmart.operators.ordering import add_running_totals
from starmart.operators.skew import (
    explode_range,
    get_hot_group_threshold,
    reduce_by_key,
)
from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan
from starmart.plans.facts import fact_lines
from starmart.session import run_concurrently
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize

# Shrinkage constant: a product with this many buyers gets half weight as a signature candidate.
_HALF_TRUST_BUYERS = 30

# Weight of the popularity prior, equivalent to this many purchases by customers with the same signature.
_POPULARITY_WEIGHT = 1000

# Nearly every customer needs the top of the popularity ranking, so this many ranks are broadcast.
_BROADCAST_RANKS = 10_000

# A top-N list is collected into one row, so its length is capped at the hot group threshold divided by this.
_HEADS_PER_HOT_GROUP = 100


def product_recommendations(
    spark: SparkSession,
    source: Source,
    span: CalendarSpan = DEFAULT_SPAN,
    cutoff: date = date(2017, 1, 1),
    places: int = 10,
) -> DataFrame:
    """Return each customer's top unpurchased products, based on the fact lines ordered before `cutoff`."""
    lines = fact_lines(Sources(spark, source), span).filter(
        col("order_date") < midnight_timestamp(cutoff)
    )
    return recommend_products(
        lines.groupBy("customer_id", "product_id").agg(count("*").alias("times")),
        places,
    )


def recommend_products(purchases: DataFrame, places: int) -> DataFrame:
    """Return each customer's top unpurchased products, given `customer_id`, `product_id` and `times` purchased."""
    purchases = materialize(purchases)
    products = materialize(
        purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    popularity = col("buyers") * (_POPULARITY_WEIGHT / max(purchases.count(), 1))
    customers = materialize(_compute_customer_signatures(purchases, products))

    symmetric_pairs = stack(
        lit(2), "signature", "product_id", "product_id", "signature"
    )
    affinities = materialize(
        lookup_join(purchases, customers, "customer_id")
        .select(symmetric_pairs.alias("signature", "product_id"))
        .groupBy("signature", "product_id")
        .count()
        .join(products, "product_id")
        .select("signature", "product_id", (col("count") + popularity).alias("score"))
    )

    # For a customer who owns m products, only the top m + places entries of each ranking are needed.
    customers = customers.select(
        "customer_id", "signature", (col("owned") + places).alias("depth")
    )
    top_list_length = max(
        get_hot_group_threshold(purchases.sparkSession) // _HEADS_PER_HOT_GROUP, 1
    )
    fits_top_list = (col("depth") <= top_list_length) & col("customer_id").isNotNull()
    overflow_customers = materialize(customers.filter(~fits_top_list))
    affinity_ranks, popularity_ranks = run_concurrently(
        purchases.sparkSession,
        [
            partial(
                _rank_scores,
                lookup_join(
                    affinities,
                    overflow_customers.select("signature").distinct(),
                    "signature",
                    "semi",
                ),
                "signature",
            ),
            partial(
                _rank_scores, products.select("product_id", popularity.alias("score"))
            ),
        ],
    )
    top_list_results = _recommend_from_top_lists(
        purchases,
        customers.filter(fits_top_list),
        affinities,
        popularity_ranks,
        top_list_length,
        places,
    )
    return top_list_results.union(
        _recommend_by_rank(
            purchases, overflow_customers, affinity_ranks, popularity_ranks, places
        )
    )


def _recommend_from_top_lists(
    purchases: DataFrame,
    customers: DataFrame,
    affinities: DataFrame,
    popularity_ranks: DataFrame,
    length: int,
    places: int,
) -> DataFrame:
    """Recommend for customers with `depth` up to `length`, using one row each to avoid shuffling candidates."""

    def build_candidate(cost: Column) -> Column:
        return struct("product_id", cost.cast("double").alias("cost"))

    top_list = sort_array(
        collect_list(struct("rank", build_candidate(-col("score")).alias("offer")))
    )["offer"]
    rank = row_number().over(
        Window.partitionBy("signature").orderBy(desc("score"), "product_id")
    )
    in_top_list = col("rank") <= length
    related = reduce_by_key(
        affinities,
        "signature",
        lambda df: df.withColumn("rank", rank)
        .filter(in_top_list)
        .groupBy("signature")
        .agg(top_list.alias("related")),
    )
    popular = (
        popularity_ranks.filter(in_top_list)
        .groupBy(ceil(col("rank") / length).alias("page"))
        .agg(top_list.alias("popular"))
    )
    customer_purchases = (
        lookup_join(purchases, customers, "customer_id")
        .groupBy(*customers.columns)
        .agg(collect_list(build_candidate(lit(None))).alias("owned"))
        .withColumn("page", ceil(col("depth") / length))
    )

    # Entries sort by product, then cost: the null that marks a purchase comes first, then the best score.
    truncated_lists = (
        F.slice(name, 1, col("depth").cast("int")) for name in ("related", "popular")
    )
    entries = sort_array(concat("owned", *truncated_lists)).alias("entries")
    unpurchased = expr(
        """filter(entries, (entry, i) ->
        entry.cost IS NOT NULL AND (i = 0 OR get(entries, i - 1).product_id IS DISTINCT FROM entry.product_id))"""
    )
    sorted_candidates = sort_array(
        transform(
            unpurchased,
            lambda entry: struct(
                entry.cost.alias("cost"), entry.product_id.alias("product_id")
            ),
        )
    )
    return (
        lookup_join(customer_purchases, related, "signature", keys_from=customers)
        .join(broadcast(popular), "page")
        .select("customer_id", entries)
        .select(
            "customer_id",
            posexplode(F.slice(sorted_candidates, 1, places)).alias("position", "best"),
        )
        .selectExpr(
            "customer_id",
            "position + 1 AS place",
            "best.product_id",
            "-best.cost AS score",
        )
    )


def _recommend_by_rank(
    purchases: DataFrame,
    customers: DataFrame,
    affinity_ranks: DataFrame,
    popularity_ranks: DataFrame,
    places: int,
) -> DataFrame:
    """Recommend for customers with any `depth` by exploding each into one row per required rank."""
    ranks = materialize(
        explode_range(customers, lit(1), col("depth"), "rank").drop("depth")
    )
    is_top_rank = col("rank") <= _BROADCAST_RANKS
    candidate_dfs = [
        lookup_join_by_keys(ranks, affinity_ranks, ["signature", "rank"]),
        ranks.filter(is_top_rank).join(
            broadcast(popularity_ranks.filter(is_top_rank)), "rank"
        ),
        lookup_join(
            ranks.filter(~is_top_rank),
            popularity_ranks.filter(~is_top_rank),
            "rank",
            "left",
        ).dropna(),
    ]
    candidates = reduce(
        DataFrame.union,
        (df.select("customer_id", "product_id", "score") for df in candidate_dfs),
    )
    owned = lookup_join(purchases, customers, "customer_id", "semi").unionByName(
        purchases.filter("customer_id IS NULL")
    )
    owned = owned.select("customer_id", "product_id", lit(None).alias("score"))
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        candidates.union(owned)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
        .select(
            "customer_id",
            row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(col("place") <= places)
    )


def _compute_customer_signatures(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each customer's `signature` product and number of products `owned`."""
    buyers = col("buyers")
    max_buyers = products.agg(F.max(buyers)).first()[0] or 0
    signature_weight = (
        col("times")
        * log((max_buyers + 1) / buyers)
        * buyers
        / (buyers + _HALF_TRUST_BUYERS)
    )
    return (
        lookup_join(purchases, products, "product_id")
        .groupBy("customer_id")
        .agg(
            max_by("product_id", struct(signature_weight, "product_id")).alias(
                "signature"
            ),
            count("*").alias("owned"),
        )
    )


def _rank_scores(scores: DataFrame, *group: str) -> DataFrame:
    ranked = add_running_totals(
        scores, group, [desc("score"), "product_id"], rank=lit(1)
    )
    return materialize(ranked.drop("rank_total"))
