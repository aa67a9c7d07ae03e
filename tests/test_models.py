"""Validate models against brute-force results where possible, and otherwise on holdout accuracy."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.chains import win_chances
from tests.support import (
    collect_sorted,
    create_table_df,
    run_sql,
    side_by_side,
    collect_tuples,
)
from tillhouse.catalogue import QUERIES
from tillhouse.models import (
    forecast,
    propensity,
    queries,
    recommendations,
    robots,
    segments,
)
from tillhouse.models.registry import TRAINING_CUTOFF, before, load_model
from tillhouse.models.robot_classifier import train_and_score_sessions
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.markov import START
from tillhouse.schema import OUTLET_TABLES, PAGEVIEWS, SESSIONS
from tillhouse.sources.shop import Shop

MODELS = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


@pytest.fixture
def shop(spark, sample_dir) -> Shop:
    return Shop.from_export(spark, sample_dir)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def get_model_metrics(warehouse, name: str) -> dict:
    return dict(warehouse.table(f"{name}_quality").collect())


def compute_holdout_baseline(labelled_sql: str, data_dir: str) -> pd.DataFrame:
    """Return holdout rows scored with their group's positive rate in the training data.

    `labelled_sql` must select (id, created_at, label, cell), where `cell` is the grouping key.
    """
    query = f"""
        SELECT id, label, coalesce(avg(known) OVER (PARTITION BY cell), avg(known) OVER ()) AS rate
        FROM (SELECT *, IF(created_at < '{TRAINING_CUTOFF}', label, NULL) AS known
              FROM ({labelled_sql}))
        QUALIFY created_at >= '{TRAINING_CUTOFF}' ORDER BY id"""
    return run_sql(query, data_dir).to_pandas()


def assert_comparable_to_baseline(
    scores_df, baseline: pd.DataFrame, margin: float
) -> float:
    scored = scores_df.toDF("id", "label", "score").orderBy("id").toArrow().to_pandas()
    assert scored[["id", "label"]].equals(baseline[["id", "label"]])
    assert scored.score.between(0, 1).all()
    auc = area_under_roc(scored.label, scored.score)
    assert auc >= area_under_roc(baseline.label, baseline.rate) - margin
    return auc


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    def count_rows(session, name: str) -> int:
        return QUERIES[name](session, empty_dir).count()

    with side_by_side(spark, count_rows, [(name,) for name in MODELS]) as futures:
        counts = {name: future.result() for (name,), future in futures.items()}
    assert counts == dict.fromkeys(MODELS, 0)


@pytest.mark.parametrize("shop_dir", ["sample_dir", "awkward_dir"])
def test_page_purchase_probabilities_match_reference_solution(spark, request, shop_dir):
    data_dir = request.getfixturevalue(shop_dir)
    query = """SELECT list([pageview_url] ORDER BY created_at, website_pageview_id)
               FROM (SELECT DISTINCT * FROM website_pageviews WHERE COLUMNS(*) IS NOT NULL)
               GROUP BY website_session_id"""
    goal, paths = ("/confirmation",), []
    for (pages,) in collect_tuples(run_sql(query, data_dir)):
        pages = list(map(tuple, pages))
        paths.append(
            (pages[: pages.index(goal) + 1], True) if goal in pages else (pages, False)
        )

    rows = collect_tuples(queries.page_purchase_probability(spark, data_dir))
    assert {(url,): views for url, views, _ in rows} == Counter(
        p for ps, _ in paths for p in ps
    )
    expected = {
        page: prob for page, prob in win_chances(paths).items() if page != START
    }
    assert {(url,): prob for url, _, prob in rows} == pytest.approx(
        expected, rel=1e-6, abs=0
    )


def test_source_removal_effects_match_reference_solution(
    spark, awkward_dir, as_if_large
):
    query = """
        SELECT list([utm_source] ORDER BY created_at, website_session_id),
               list(website_session_id IN (SELECT website_session_id FROM shop_orders)
                    ORDER BY created_at, website_session_id)
        FROM (SELECT DISTINCT * FROM website_sessions)
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id"""
    paths = []
    for sources, converted in collect_tuples(run_sql(query, awkward_dir)):
        length = converted.index(True) + 1 if any(converted) else len(sources)
        paths.append((list(map(tuple, sources[:length])), any(converted)))
    journey_counts = Counter(source for sources, _ in paths for source in set(sources))
    p_base = win_chances(paths)[START]

    rows = collect_tuples(queries.source_removal_effect(spark, awkward_dir))
    assert {row[:1]: row[1] for row in rows} == journey_counts
    for row in rows:
        p_removed = win_chances(paths, blocked={row[:1]})[START]
        assert row[2:] == pytest.approx(
            (p_base, p_removed, 1 - p_removed / p_base), rel=1e-7
        )


def test_conversion_model_is_comparable_to_baseline_and_reloadable(
    shop, sample_dir, warehouse
):
    labelled_sql = """
        SELECT website_session_id AS id, s.created_at, (count(order_id) > 0)::INT AS label,
               [device_type, utm_campaign] AS cell
        FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id) GROUP BY ALL"""
    scores_df = propensity.conversion_propensity(shop.sessions, shop.orders, warehouse)
    baseline = compute_holdout_baseline(labelled_sql, sample_dir)
    auc = assert_comparable_to_baseline(scores_df, baseline, margin=0.02)
    metrics = get_model_metrics(warehouse, "conversion_propensity")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    model = load_model(warehouse, "conversion_propensity")
    holdout_df = shop.sessions.where(~before(TRAINING_CUTOFF)).distinct()
    rescored_df = propensity.score(propensity.CONVERSION_SPEC, model, holdout_df)
    assert collect_sorted(
        rescored_df["website_session_id", "probability"]
    ) == collect_sorted(scores_df.drop("ordered"))


def test_holdout_orders_do_not_leak_into_conversion_scores(shop, warehouse):
    scores_df = propensity.conversion_propensity(shop.sessions, shop.orders, warehouse)
    train_orders_df = shop.orders.join(scores_df, "website_session_id", "left_anti")
    rescored_df = propensity.conversion_propensity(
        shop.sessions, train_orders_df, warehouse
    )
    assert rescored_df.where("ordered = 1").isEmpty()
    probabilities = dict(collect_tuples(scores_df.drop("ordered")))
    assert dict(collect_tuples(rescored_df.drop("ordered"))) == pytest.approx(
        probabilities
    )


def test_refund_model_is_comparable_to_baseline_without_label_leakage(
    shop, sample_dir, warehouse
):
    labelled_sql = """
        SELECT order_item_id AS id, i.created_at, (count(order_item_refund_id) > 0)::INT AS label,
               product_id AS cell
        FROM order_items i LEFT JOIN order_item_refunds USING (order_id, order_item_id)
        GROUP BY ALL"""
    scores_df = propensity.refund_risk(shop.items, shop.refunds, warehouse)
    baseline = compute_holdout_baseline(labelled_sql, sample_dir)
    assert_comparable_to_baseline(scores_df, baseline, margin=0.05)

    train_refunds_df = shop.refunds.join(scores_df, "order_item_id", "left_anti")
    rescored_df = propensity.refund_risk(shop.items, train_refunds_df, warehouse)
    risks = dict(collect_tuples(scores_df.drop("refunded")))
    assert dict(collect_tuples(rescored_df.drop("refunded"))) == pytest.approx(risks)


def test_segments_are_converged_clusters_of_exact_rfm_features(
    shop, sample_dir, warehouse
):
    query = """
        SELECT user_id, max(max(created_at::DATE)) OVER () - max(created_at::DATE), count(*),
               coalesce(sum(price_usd), 0)
        FROM (SELECT DISTINCT * FROM shop_orders)
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id"""
    result_df = segments.customer_segments(shop.orders, warehouse)
    assert collect_sorted(result_df.drop("segment")) == collect_sorted(
        run_sql(query, sample_dir)
    )

    buyers = np.array(collect_tuples(result_df), dtype=float)
    features, labels = np.log1p(buyers[:, 1:4].clip(0)), buyers[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2

    model = load_model(warehouse, segments.MODEL_NAME)
    assert collect_sorted(
        segments.assign_segments(model, result_df.drop("segment"))
    ) == collect_sorted(result_df)


def test_recommendations_match_brute_force_scoring(spark, as_if_large):
    rng = random.Random(6)
    baskets = {
        user: set(rng.choices(range(40), k=rng.randrange(1, 5))) for user in range(60)
    }
    baskets |= {60: set(range(39)), 61: {40}, 62: set(range(30))}
    buyers = defaultdict(set)
    for user, basket in baskets.items():
        for product in basket:
            buyers[product].add(user)

    def affinity(purchased: int, candidate: int) -> float:
        prior = len(buyers[candidate]) * 50 / len(baskets)
        return (len(buyers[purchased] & buyers[candidate]) + prior) / (
            len(buyers[purchased]) + 50
        )

    expected = []
    for user, basket in baskets.items():
        ranking = sorted(
            (-max(affinity(p, c) for p in basket), c) for c in set(buyers) - basket
        )
        expected += [
            (user, rank, p, -score) for rank, (score, p) in enumerate(ranking[:3], 1)
        ]

    purchases = [
        (user, product) for user, basket in baskets.items() for product in basket
    ]
    recommendations_df = recommendations.recommend(
        create_small_dataframe(spark, purchases, "user_id long, product_id long")
    )
    assert collect_sorted(recommendations_df) == collect_sorted(expected)


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    shop, sample_dir, warehouse
):
    query = f"""
        SELECT DISTINCT user_id, product_id, o.created_at < '{TRAINING_CUTOFF}'
        FROM shop_orders o JOIN order_items USING (order_id)
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND o.created_at IS NOT NULL"""
    purchases = collect_tuples(run_sql(query, sample_dir))
    train, holdout = (
        {row[:2] for row in purchases if row[2] == flag} for flag in (True, False)
    )
    popularity = Counter(product for _, product in train)
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    users = {user for user, _ in train}
    popularity_baseline = {
        (user, product)
        for user in users
        for product in [p for p in best_sellers if (user, p) not in train][:3]
    }

    recommendations_df = recommendations.product_recommendations(
        shop.orders, shop.items, warehouse
    )
    recommended = set(collect_tuples(recommendations_df["user_id", "product_id"]))
    assert Counter(user for user, _ in recommended) == dict.fromkeys(users, 3)
    assert not recommended & train
    hits = len({user for user, _ in recommended & holdout})
    assert hits >= 0.8 * len({user for user, _ in popularity_baseline & holdout}) > 0
    assert get_model_metrics(warehouse, recommendations.TABLE_NAME)["hits"] == hits


def test_holdout_orders_do_not_leak_into_recommendations(shop, warehouse):
    train_orders_df = shop.orders.where(before(TRAINING_CUTOFF))
    assert not shop.orders.where(~before(TRAINING_CUTOFF)).isEmpty()
    with_holdout, without_holdout = (
        collect_sorted(
            recommendations.product_recommendations(orders_df, shop.items, warehouse)
        )
        for orders_df in (shop.orders, train_orders_df)
    )
    assert with_holdout == without_holdout != []


def test_forecast_beats_trailing_mean_without_test_period_leakage(
    shop, sample_dir, warehouse
):
    query = """SELECT utm_source, created_at::DATE, count(DISTINCT website_session_id)
               FROM website_sessions WHERE utm_source IS NOT NULL AND created_at IS NOT NULL
               GROUP BY ALL"""
    counts = Counter(
        {row[:2]: row[2] for row in collect_tuples(run_sql(query, sample_dir))}
    )
    lookback_days = [
        max(day for _, day in counts) - timedelta(days) for days in range(56)
    ]
    test_days = lookback_days[:28]
    baseline_days = lookback_days[28:]
    sources = {source for source, day in counts if day < min(test_days)}
    means = {
        source: sum(counts[source, day] for day in baseline_days) / 28
        for source in sources
    }

    rows = collect_tuples(forecast.backtest(shop.sessions, warehouse))
    ground_truth = [
        (source, day, counts[source, day]) for source in sources for day in test_days
    ]
    assert collect_sorted(row[:3] for row in rows) == collect_sorted(ground_truth)
    error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert error <= sum(abs(actual - means[source]) for source, _, actual, _ in rows)
    assert get_model_metrics(warehouse, forecast.TABLE_NAME)["absolute_error"] == error

    history_df = forecast.daily_sessions(shop.sessions).where(
        col("date") < min(test_days)
    )
    assert collect_sorted(
        forecast.forecast(history_df, min(test_days))
    ) == collect_sorted(r[:2] + r[3:] for r in rows)


def test_flags_each_crawler_type_but_not_active_shoppers(spark):
    noon = datetime(2024, 1, 1, 12)
    traffic_patterns = {
        "keen shopper": (40, timedelta(seconds=50)),
        "never loaded a page": (0, timedelta()),
        "burst scraper": (29, timedelta(seconds=1)),
        "daily monitor": (14, timedelta(days=1)),
        "slow crawler": (400, timedelta(seconds=30)),
    }
    events = [
        (session_id, noon + interval * step)
        for session_id, (count, interval) in enumerate(traffic_patterns.values())
        for step in range(count)
    ]
    views = [
        (view_id, *view)
        for view_id, view in enumerate([*events, (0, None), (None, noon)])
    ]
    sessions_df = create_table_df(
        spark, SESSIONS, "website_session_id device_type", enumerate(traffic_patterns)
    )
    columns = "website_pageview_id website_session_id created_at"
    scores_df = robots.session_scores(
        sessions_df, create_table_df(spark, PAGEVIEWS, columns, views * 10)
    )

    assert scores_df.count() == len(traffic_patterns)
    assert dict(scores_df.where("is_robot")["device_type", "main_sign"].collect()) == {
        "burst scraper": "rapid_pageviews",
        "daily monitor": "active_days",
        "slow crawler": "pageviews",
    }


def test_classifier_detects_robots_in_holdout_sessions(shop, warehouse):
    sessions_df, pageviews_df, labels_df = (shop[table] for table in OUTLET_TABLES)
    scores = (
        train_and_score_sessions(sessions_df, pageviews_df, labels_df, warehouse)
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == sessions_df.distinct().count()
    holdout = scores[scores.held_out]
    auc = area_under_roc(holdout.label, holdout.robot_probability)
    assert auc > 0.9
    assert get_model_metrics(warehouse, "robot_classifier")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)
