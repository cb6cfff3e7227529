"""Model tests for holdout accuracy, data leakage, and behaviour with little or no training data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, upper

from starmart import CalendarSpan, Sources
from starmart.models.customers import customer_segments, repeat_purchase_model
from starmart.models.forecast import monthly_sales_forecast
from starmart.models.offers import offer_uplift
from starmart.models.products import orphan_product_classifier
from starmart.models.recommendations import product_recommendations
from starmart.models.shipping import days_to_ship_model
from tests.rows import header, line, rows_from_tuples, product
from tests.support import FACT_LINES_SQL, query_duckdb, sorted_rows

MODELS = [
    customer_segments,
    repeat_purchase_model,
    offer_uplift,
    monthly_sales_forecast,
    orphan_product_classifier,
    product_recommendations,
    days_to_ship_model,
]


def table(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("model", MODELS)
def test_model_returns_no_rows_for_empty_sources(spark, empty_dir, model):
    assert sorted_rows(model(spark, empty_dir)) == []


@pytest.mark.parametrize(
    ("model", "output", "lowest", "highest"),
    [
        (customer_segments, "segment", 0, 4),
        (repeat_purchase_model, "probability", 0, 1),
        (monthly_sales_forecast, "forecast_sales", 0, 1e15),
        (orphan_product_classifier, "predicted_subcategory_id", 1, 4),
        (days_to_ship_model, "predicted_days", 0, 100),
    ],
)
def test_model_output_stays_in_range_for_edge_cases(
    strained, odd_dir, model, output, lowest, highest
):
    values = table(model(strained, odd_dir))[output]
    assert len(values) > 0
    assert values.between(lowest, highest).all()


@pytest.mark.parametrize("case", ["medium_dir", "large_dir"])
def test_segments_explain_most_of_the_variance(spark, request, case):
    customers = table(customer_segments(spark, request.getfixturevalue(case)))
    log_rfm = np.log1p(
        customers[["recency_days", "order_cnt", "total_sales"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    inertia = (
        ((features - features.groupby(customers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(customers.segment) == set(range(5))
    assert inertia <= 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_customers_share_a_segment(spark, source, kinds):
    source_dir = source(
        sales_order_header=[header(i, customer_id=i) for i in range(6)],
        sales_order_detail=[line(i, i, qty=i % kinds * 50 - 1) for i in range(6)],
    )
    customers = table(customer_segments(spark, source_dir))
    assert (
        customers.segment.nunique()
        == len(customers[["total_sales", "segment"]].drop_duplicates())
        == kinds
    )


@pytest.mark.parametrize("case", ["small_dir", "large_dir"])
def test_shipping_model_beats_mean_baseline(spark, request, case):
    source_dir = request.getfixturevalue(case)
    mean_sql = """
        SELECT avg(ship_date::DATE - order_date::DATE) FROM sales_order_header
        WHERE year(order_date) < 2017 AND ship_date::DATE >= order_date::DATE
    """
    [(mean,)] = query_duckdb(source_dir, mean_sql)
    orders = table(days_to_ship_model(spark, source_dir))
    assert [(len(orders),)] == query_duckdb(
        source_dir,
        "SELECT count(*) FROM sales_order_header WHERE year(order_date) >= 2017",
    )
    shipped = orders[orders.actual_days >= 0]
    mae = (shipped.actual_days - shipped.predicted_days).abs().mean()
    assert mae <= 0.5 * (shipped.actual_days - mean).abs().mean()


def test_shipping_model_ignores_holdout_ship_dates_and_handles_unseen_keys(
    spark, source
):
    train_orders = [
        header(1, ship_date="2014-03-07"),
        header(2, ship_date="2014-03-15", ship_method_id=2),
    ]
    test_orders = [
        header(3, "2017-03-01", ship_date="2017-09-01"),
        header(
            4, "2017-03-02", ship_method_id=7, territory_id=None, online_order_flag=None
        ),
    ]
    predictions = sorted_rows(
        days_to_ship_model(spark, source(sales_order_header=train_orders + test_orders))
    )
    assert predictions == [
        (3, 184, pytest.approx(2, abs=0.1)),
        (4, None, pytest.approx(6, abs=0.1)),
    ]
    assert sorted_rows(
        days_to_ship_model(spark, source(sales_order_header=test_orders))
    ) == [(3, 184, 0), (4, None, 0)]


def test_shipping_model_learns_high_cardinality_territory_effects(spark, source):
    true_days = {territory: territory * 7 % 20 for territory in range(3000)}
    train_orders = [
        header(key, territory_id=key, ship_date=f"2014-03-{5 + days:02}")
        for key, days in true_days.items()
    ]
    test_orders = [
        header(10_000 + key, "2017-03-01", territory_id=key) for key in true_days
    ]
    predictions = sorted_rows(
        days_to_ship_model(spark, source(sales_order_header=train_orders + test_orders))
    )
    assert [days for _, _, days in predictions] == pytest.approx(
        list(true_days.values()), abs=0.05
    )


@pytest.mark.parametrize("case", ["medium_dir", "large_dir"])
def test_repeat_purchase_model_meets_auc_threshold_and_is_calibrated(
    spark, request, case
):
    customers = table(repeat_purchase_model(spark, request.getfixturevalue(case)))
    positives = customers.bought_again.sum()
    negatives = (~customers.bought_again).sum()
    rank_sum = customers.probability.rank()[customers.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8
    assert abs(customers.probability.mean() - customers.bought_again.mean()) <= 0.1


def test_repeat_purchase_model_has_no_leakage_from_holdout_orders(spark, medium_dir):
    train_tables = {
        "sales_order_header": Sources(spark, medium_dir).headers.where(
            "year(order_date) < 2017"
        )
    }
    full, train_only = (
        sorted_rows(repeat_purchase_model(spark, source).drop("bought_again"))
        for source in (medium_dir, train_tables)
    )
    assert full == train_only
    prior_sql = "SELECT customer_id, count(*) FROM sales_order_header WHERE year(order_date) < 2017 GROUP BY 1"
    assert [row[:2] for row in full] == sorted(query_duckdb(medium_dir, prior_sql))


def test_forecast_beats_prior_year_mean_without_leakage(spark, large_dir):
    sales_sql = f"SELECT territory_id, year(order_date), sum(line_total) FROM ({FACT_LINES_SQL}) GROUP BY 1, 2"
    yearly_sales = defaultdict(
        int,
        {
            (territory, year): sales
            for territory, year, sales in query_duckdb(large_dir, sales_sql)
        },
    )
    forecasts = sorted_rows(monthly_sales_forecast(spark, large_dir))
    territories = {row[0] for row in forecasts}
    assert (
        len(forecasts)
        == 12 * query_duckdb(large_dir, "SELECT count(*) FROM sales_territory")[0][0]
    )
    assert sum(row[2] for row in forecasts) == sum(
        yearly_sales[territory, 2017] for territory in territories
    )
    error = sum(abs(float(actual) - forecast) for _, _, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - Decimal(yearly_sales[territory, 2016]) / 12)
        for territory, _, actual, _ in forecasts
    )
    assert error <= 0.8 * float(baseline_error)
    assert {
        forecast
        for territory, _, _, forecast in forecasts
        if not yearly_sales[territory, 2016]
    } == {0}

    sources = Sources(spark, large_dir)
    train_tables = {
        name: sources[name] for name in ("sales_order_detail", "sales_territory")
    }
    train_tables["sales_order_header"] = sources.headers.where(
        "year(order_date) < 2017"
    )
    train_only_forecasts = sorted_rows(monthly_sales_forecast(spark, train_tables))
    assert [row[3] for row in train_only_forecasts] == pytest.approx(
        [row[3] for row in forecasts]
    )


def test_classifier_meets_holdout_accuracy_and_is_case_insensitive(spark, large_dir):
    predictions = sorted_rows(orphan_product_classifier(spark, large_dir))
    is_correct = [
        actual == predicted
        for _, product_set, actual, predicted in predictions
        if product_set == "test"
    ]
    assert len(is_correct) >= 500
    assert sum(is_correct) >= 0.72 * len(is_correct)

    sources = Sources(spark, large_dir)
    uppercase_df = sources["product"].withColumn(
        "name", concat(lit(" "), upper("name"))
    )
    tables = {
        "product": uppercase_df,
        "product_subcategory": sources["product_subcategory"],
    }
    assert sorted_rows(orphan_product_classifier(spark, tables)) == predictions


def test_classifier_handles_single_class_and_empty_training_sets(spark, source):
    to_predict = [
        product(2, None, ""),
        product(3, 2**62, modified_date="2017-01-01"),
        product(4, 404),
    ]
    subcategories = rows_from_tuples(
        "product_subcategory", (2**62, 1, "Pots"), (2**62 + 1, 1, "Pans")
    )
    for training, label in (([product(1, 2**62 + 1)], 2**62 + 1), ([], None)):
        result = orphan_product_classifier(
            spark,
            source(product=training + to_predict, product_subcategory=subcategories),
        )
        assert sorted_rows(result) == [
            (2, "orphan", None, label),
            (3, "test", 2**62, label),
            (4, "orphan", None, label),
        ]


def get_purchases_by_customer(source_dir: str, year_filter: str) -> dict[int, set[int]]:
    sql = f"SELECT customer_id, list(product_id) FROM ({FACT_LINES_SQL}) WHERE year(order_date) {year_filter} GROUP BY 1"
    return {
        customer: set(products) for customer, products in query_duckdb(source_dir, sql)
    }


def get_validated_recommendations(spark, source_dir: str) -> dict[int, list[int]]:
    """Return recommendations by customer, asserting they are complete, not yet purchased and sorted by score."""
    recommendations = defaultdict(list)
    for customer, *row in sorted_rows(product_recommendations(spark, source_dir)):
        recommendations[customer].append(row)
    train_purchases = get_purchases_by_customer(source_dir, "< 2017")
    catalogue = set().union(*train_purchases.values())
    assert set(recommendations) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        ranks, products, scores = (
            [row[column] for row in recommendations[customer]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalogue) - len(purchased)) + 1))
        assert len((set(products) & catalogue) - purchased) == len(products)
        assert scores == sorted(scores, reverse=True)
    return {
        customer: [row[1] for row in rows] for customer, rows in recommendations.items()
    }


def test_recommendation_lists_are_short_only_when_candidates_are_exhausted(
    strained, odd_dir
):
    lengths = {
        len(products)
        for products in get_validated_recommendations(strained, odd_dir).values()
    }
    assert min(lengths) < 10 == max(lengths)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommendations = get_validated_recommendations(spark, large_dir)
    train_purchases = get_purchases_by_customer(large_dir, "< 2017")
    test_purchases = get_purchases_by_customer(large_dir, "= 2017")
    buyer_counts = Counter(
        item for purchased in train_purchases.values() for item in purchased
    )
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = baseline_hits = 0
    for customer in train_purchases.keys() & test_purchases.keys():
        most_popular = islice(
            (item for item in popular_items if item not in train_purchases[customer]),
            10,
        )
        hits += not test_purchases[customer].isdisjoint(recommendations[customer])
        baseline_hits += not test_purchases[customer].isdisjoint(most_popular)
    assert hits > 1.1 * baseline_hits


def test_uplift_recovers_true_effects_with_trend_seasonality_and_overlapping_offers(
    spark, source
):
    true_effects = {
        2: (date(2013, 11, 1), date(2013, 12, 31), 0.5),
        3: (date(2013, 12, 1), date(2014, 1, 31), 0.2),
        4: (date(2015, 12, 1), date(2015, 12, 31), 0.0),
        5: (date(2016, 5, 1), date(2016, 6, 15), -0.25),
    }
    rng = random.Random(5)
    headers, lines = [], []
    for i in range(2557):
        order_date = date(2011, 1, 1) + timedelta(days=i)
        active_offers = [
            offer
            for offer, (start, end, _) in true_effects.items()
            if start <= order_date <= end
        ]
        sales = (
            (100 + i / 20)
            * (2 if order_date.month == 12 else 1)
            * (0.7 if order_date.weekday() == 6 else 1)
        )
        sales *= np.prod(
            [1 + true_effects[offer][2] for offer in active_offers]
        ) * rng.uniform(0.95, 1.05)
        headers.append(header(i, order_date.isoformat()))
        lines.append(
            line(
                i,
                i,
                price=f"{sales:.2f}",
                special_offer_id=rng.choice([1, *active_offers]),
            )
        )
    other_offers = {
        1: ("2010-01-01", "2019-01-01"),
        6: ("2012-01-01", "2012-02-01"),
        7: ("2020-01-01", "2020-02-01"),
    }
    offers = rows_from_tuples(
        "special_offer",
        *(
            (offer, "Sale", "0.1", "Fair", "Any", *map(str, terms[:2]))
            for offer, terms in (true_effects | other_offers).items()
        ),
    )
    source_dir = source(
        sales_order_header=headers, sales_order_detail=lines, special_offer=offers
    )

    result = table(offer_uplift(spark, source_dir)).set_index("special_offer_id")
    assert result.status.to_dict() == {
        1: "always_on",
        6: "unused",
        7: "unused",
        **dict.fromkeys(true_effects, "estimated"),
    }
    for offer, (start, end, rate) in true_effects.items():
        assert result.channel_days[offer] == (end - start).days + 1
        assert result.uplift_rate[offer] == pytest.approx(rate, abs=0.04)
    assert (
        abs(result.uplift_sales[4])
        < 3 * result.standard_error[4]
        < result.uplift_sales[3]
    )


def test_uplift_scales_to_thousands_of_offers(spark, source):
    span = CalendarSpan(date(1990, 1, 1), 25)
    headers = []
    lines = []
    offers = []
    true_rates = {i: i % 5 / 10 for i in range(3, 8403, 2)}
    for i in range(span.days):
        order_date = str(span.start + timedelta(days=i))
        rate = true_rates.get(i, 0)
        headers.append(header(i, order_date))
        lines.append(line(i, i, price=f"{100 * (1 + rate):.2f}", special_offer_id=i))
        offers += [(i, "Sale", "0.1", "Fair", "Any", order_date, order_date)] * (
            i in true_rates
        )
    tables = {"sales_order_header": headers, "sales_order_detail": lines}
    result = offer_uplift(
        spark,
        source(special_offer=rows_from_tuples("special_offer", *offers), **tables),
        span,
    )
    assert dict(
        sorted_rows(result.select("special_offer_id", "uplift_rate"))
    ) == pytest.approx(true_rates, abs=0.02)


def test_uplift_handles_low_volume_channel_negative_sales_days_and_long_running_offer(
    spark, source
):
    headers, lines = [], []
    for i in range(365):
        order_date = str(date(2014, 1, 1) + timedelta(days=i))
        offer = 2 if 15 <= i < 350 else 1
        headers += [
            header(i, order_date),
            header(1000 + i, order_date, online_order_flag=False),
        ]
        lines += [line(i, 0, special_offer_id=offer)] * 9
        lines.append(
            line(
                1000 + i,
                0,
                price="150" if offer == 2 else "100",
                special_offer_id=offer,
            )
        )
    lines.append(line(100, 0, qty=-50))
    offers = rows_from_tuples(
        "special_offer", (2, "Sale", "0.1", "Fair", "Any", "2014-01-16", "2014-12-16")
    )
    source_dir = source(
        sales_order_header=headers, sales_order_detail=lines, special_offer=offers
    )

    [result] = offer_uplift(
        spark, source_dir, CalendarSpan(date(2014, 1, 1), 1)
    ).collect()

    assert (result.channel_days, result.actual_sales) == (
        2 * 335,
        335 * (90 + 150) - 500,
    )
    assert result.uplift_sales == pytest.approx(335 * 50, rel=0.02)


@pytest.mark.parametrize("topped_up", [0, 48])
def test_always_on_volume_offer_uplift_is_incremental_sales_minus_discount(
    spark, source, topped_up
):
    counts = Counter({quantity: 2 ** (13 - quantity) for quantity in range(1, 14)})
    counts.update({7: -topped_up, 8: topped_up})
    lines = [
        (
            line(1, 0, qty=quantity, rate="0.05", special_offer_id=2)
            if quantity == 8
            else line(1, 0, qty=quantity)
        )
        for quantity in counts.elements()
    ]
    offers = rows_from_tuples(
        "special_offer",
        (2, "Eight", "0.05", "Volume", "Any", "2010-01-01", "2019-01-01", 8, 8),
    )
    source_dir = source(
        sales_order_header=[header(1)], sales_order_detail=lines, special_offer=offers
    )

    [result] = offer_uplift(spark, source_dir).collect()

    assert (result.status, result.actual_sales) == (
        "estimated_by_quantity",
        counts[8] * 76,
    )
    assert result.uplift_sales == pytest.approx(topped_up * 10 - counts[8] * 4)


def test_uplift_handles_edge_cases(strained, odd_dir):
    result = table(offer_uplift(strained, odd_dir)).set_index("special_offer_id")
    assert result.status.to_dict() == {1: "always_on", 2: "estimated", 3: "unused"}
    assert np.isfinite(result.uplift_sales[2])
