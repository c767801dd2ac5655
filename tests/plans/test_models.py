"""Tests for the ML models, with predictions evaluated on holdout orders."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    Record,
    timestamp_at,
    movement,
    order,
    make_payment,
    create_records_df,
    collect_sorted_rows,
    run_sql,
)
from topicworks.plans.bank.movements import valid_movements
from topicworks.plans.bank.queries import account_segments
from topicworks.plans.bank.segmentation import segment_accounts
from topicworks.plans.orders.jobs import score_orders, train_payment_model
from topicworks.plans.orders.queries import payment_likelihood, product_recommendations
from topicworks.plans.orders.recommendations import recommend_products
from topicworks.plans.orders.records import valid_orders

HOLDOUT_OUTCOMES_SQL = """
    SELECT msg_partition, msg_offset, order_id,
           EXISTS (FROM paid_reports p WHERE p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000)
               AS paid
    FROM valid_orders o WHERE msg_key IS NOT NULL AND utc_day >= DATE '2025-03-24'"""
PURCHASES_SQL = """
    SELECT utc_day >= DATE '2025-03-24', msg_key, unnest(products)
    FROM valid_orders WHERE msg_key IS NOT NULL"""


def get_validated_scores(spark, data_dir):
    scores = payment_likelihood(spark, data_dir).toArrow()
    outcomes = run_sql(data_dir, HOLDOUT_OUTCOMES_SQL)
    assert collect_sorted_rows(scores, *outcomes.column_names) == collect_sorted_rows(
        outcomes
    )
    return scores["probability"].to_numpy(), scores["paid"].to_numpy()


def test_payment_model_meets_auc_and_mean_calibration_thresholds(spark, sample_data):
    probabilities, is_paid = get_validated_scores(spark, sample_data)
    area_under_curve = np.mean(
        probabilities[is_paid][:, None] > probabilities[~is_paid]
    )
    assert area_under_curve >= 0.6
    assert probabilities.mean() == pytest.approx(is_paid.mean(), abs=0.06)


def test_edge_case_orders_get_valid_probabilities(spark, awkward_data):
    probabilities, _ = get_validated_scores(spark, awkward_data)
    assert ((probabilities >= 0) & (probabilities <= 1)).all()


def test_saved_model_scores_orders_without_payment_data(spark, topic, output):
    profiles_path = topic(
        "profiles", Record("prompt", "gold"), Record("slow", "trial")
    ).location
    training_orders = [
        order(user, f"{user}{n}") for user in ("prompt", "slow") for n in range(20)
    ]
    train_payment_model(
        spark,
        orders=topic("history", *training_orders).location,
        profiles=profiles_path,
        payments=topic(
            "payments", *(make_payment(f"prompt{n}") for n in range(20))
        ).location,
        model=f"{output}/model",
    )
    new_orders = topic(
        "new",
        *(
            order(user, user, time=timestamp_at(days=1))
            for user in ("prompt", "slow", "new")
        ),
    )
    scores_df = score_orders(
        spark,
        orders=new_orders.location,
        profiles=profiles_path,
        model=f"{output}/model",
        output=output,
    )
    probabilities = dict(collect_sorted_rows(scores_df, "order_id", "probability"))
    assert probabilities["slow"] < probabilities["new"] < probabilities["prompt"]


def test_segments_explain_at_least_forty_percent_of_variance(spark, sample_data):
    accounts_pdf = account_segments(spark, sample_data).toPandas()
    features = np.column_stack(
        [
            np.log(accounts_pdf.movements),
            np.log1p(accounts_pdf.mean_size),
            accounts_pdf.debit_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [features[accounts_pdf.segment == segment_id] for segment_id in range(4)]
    assert sorted(accounts_pdf.segment.unique()) == [0, 1, 2, 3]
    assert (
        sum(((s - s.mean(axis=0)) ** 2).sum() for s in segments)
        <= 0.6 * (features**2).sum()
    )


def test_accounts_with_identical_features_share_a_segment(spark):
    movements = [
        movement(*entry) for entry in [("", -4), ("", 2), ("b", 4), ("b", -2), ("c", 0)]
    ]
    segments_df = segment_accounts(
        valid_movements(create_records_df(spark, *movements, movement(None, 1))), 4
    )
    first, second, third = collect_sorted_rows(segments_df)
    assert [first[:4], second[:4], third[:4]] == [
        ("", 2, 3, 0.5),
        ("b", 2, 3, 0.5),
        ("c", 1, 0, 0),
    ]
    assert first[4] == second[4] != third[4]


def get_validated_suggestions(spark, data_dir):
    """Return validated recommendations, training purchases and holdout purchases by user."""
    recommendations = defaultdict(list)
    training_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for is_holdout, user, product in collect_sorted_rows(
        run_sql(data_dir, PURCHASES_SQL)
    ):
        (holdout_purchases if is_holdout else training_purchases)[user].add(product)
    for user, rank, product in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(product)
        assert rank == len(set(recommendations[user]))

    catalogue = set().union(*training_purchases.values())
    assert set(recommendations) <= set(training_purchases)
    for user, products in training_purchases.items():
        assert set(recommendations[user]) <= catalogue - products
        assert len(recommendations[user]) == min(5, len(catalogue - products))
    return recommendations, training_purchases, holdout_purchases


def test_products_from_similar_users_rank_above_best_sellers(spark):
    baskets = {
        "new camper": ["tent", "tent"],
        "camper": ["tent", "tent", "stove"],
        "": ["tea", ""],
        "drinker": ["tea"],
        "browser": [],
        None: ["only unkeyed"],
    }
    records = [
        order(user, "o", products=products) for user, products in baskets.items()
    ]
    recommendations = collect_sorted_rows(
        recommend_products(valid_orders(create_records_df(spark, *records)), 5)
    )
    assert [p for user, _, p in recommendations if user == "new camper"] == [
        "stove",
        "tea",
        "",
    ]
    assert {user for user, _, _ in recommendations} == {
        "new camper",
        "camper",
        "",
        "drinker",
    }


def test_recommendations_outperform_popularity_baseline(spark, sample_data):
    recommendations, training_purchases, holdout_purchases = get_validated_suggestions(
        spark, sample_data
    )
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: [p for p in ranked_products if p not in training_purchases[user]][:5]
        for user in training_purchases
    }

    def count_hits(products_by_user):
        return sum(
            not holdout_purchases[user].isdisjoint(products)
            for user, products in products_by_user.items()
        )

    assert count_hits(recommendations) > count_hits(baseline)


@pytest.mark.usefixtures("as_if_large")
def test_recommends_remaining_products_when_few_are_unpurchased(spark, awkward_data):
    recommendations, _, _ = get_validated_suggestions(spark, awkward_data)
    assert any(recommendations.values()) and not all(recommendations.values())
