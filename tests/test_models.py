"""Holdout accuracy of the models, and checks for data leakage past the cutoff."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from shoptrail.plans.models import departments, forecasts, propensity, recommendations
from shoptrail.plans.models.forecasts import FIRST_FORECAST_DAY
from shoptrail.plans.models.propensity import PREDICTION_CUTOFF
from tests.comparing import fetch_sql_rows
from tests.samples import (
    MICROSECOND,
    at,
    make_multi_visitor_hits,
    make_df,
    hit,
    collect_sorted_tuples,
)


def test_propensity_scores_meet_auc_threshold(spark, large_shop):
    scored = propensity.predict_return_purchase(spark, large_shop).toPandas()
    num_pos = scored.bought.sum()
    num_neg = (~scored.bought).sum()
    rank_sum = scored.score.rank()[scored.bought].sum()
    assert scored.score.between(0, 1).all()
    assert (rank_sum - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg) >= 0.7


def test_propensity_scores_ignore_hits_at_or_after_cutoff(spark):
    hits = [
        row
        for row in make_multi_visitor_hits(1500, visitors=200)
        if row.get("hit_time")
    ]
    with_future, without_future = (
        dict(
            collect_sorted_tuples(
                propensity.predict_purchase_propensity(make_df(spark, rows)),
                "full_visitor_id",
                "score",
            )
        )
        for rows in (hits, [row for row in hits if row["hit_time"] < PREDICTION_CUTOFF])
    )
    assert len(set(without_future.values())) > 1
    assert with_future == pytest.approx(without_future)


def test_feature_and_label_windows_include_start_and_exclude_end(spark):
    period = timedelta(days=28)
    hits = [
        hit("too early", hit_time=PREDICTION_CUTOFF - period - MICROSECOND),
        hit("buys", hit_time=PREDICTION_CUTOFF - period),
        hit("buys", hit_time=PREDICTION_CUTOFF, action_type=6),
        hit("buys too late", hit_time=PREDICTION_CUTOFF - MICROSECOND),
        hit("buys too late", hit_time=PREDICTION_CUTOFF + period, action_type=6),
        hit("newcomer", hit_time=PREDICTION_CUTOFF, action_type=6),
    ]
    scored_df = propensity.predict_purchase_propensity(make_df(spark, hits))
    assert collect_sorted_tuples(scored_df, "full_visitor_id", "bought") == [
        ("buys", True),
        ("buys too late", False),
    ]


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    views_sql = f"""
        SELECT DISTINCT full_visitor_id, product_sku, hit_time < '{PREDICTION_CUTOFF}' FROM lake_hits
        WHERE hit_type = 'PAGE' AND COLUMNS('full_visitor_id|product_sku|hit_time') IS NOT NULL
    """
    seen, holdout = defaultdict(set), defaultdict(set)
    for visitor, sku, is_before_cutoff in fetch_sql_rows(views_sql, large_shop):
        (seen if is_before_cutoff else holdout)[visitor].add(sku)
    viewers = Counter(sku for skus in seen.values() for sku in skus)
    popular = sorted(viewers, key=lambda sku: (-viewers[sku], sku))

    recommended = defaultdict(dict)
    for visitor, _, sku, score in collect_sorted_tuples(
        recommendations.recommend_products(spark, large_shop)
    ):
        recommended[visitor][sku] = score
    assert recommended.keys() == seen.keys()
    for visitor, scores in recommended.items():
        assert seen[visitor].isdisjoint(scores)
        assert len(scores) == min(5, len(viewers) - len(seen[visitor]))
        assert list(scores.values()) == sorted(scores.values(), reverse=True)

    def count_successes(recommend) -> int:
        return sum(
            not holdout[visitor].isdisjoint(recommend(visitor)) for visitor in seen
        )

    baseline = count_successes(
        lambda v: islice((s for s in popular if s not in seen[v]), 5)
    )
    assert count_successes(recommended.get) > 1.5 * baseline


def test_recommendations_use_only_pre_cutoff_views_and_may_return_fewer_than_limit(
    spark,
):
    viewed = {"all": "abc", "one": "a", None: "x"}
    hits = [
        hit(visitor, product_sku=sku)
        for visitor, skus in viewed.items()
        for sku in skus
    ]
    hits += [hit("one", product_sku=sku, hit_time=PREDICTION_CUTOFF) for sku in "bz"]
    result_df = recommendations.recommendations(make_df(spark, hits))
    assert collect_sorted_tuples(result_df.drop("score")) == [
        ("one", 1, "b"),
        ("one", 2, "c"),
    ]


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    categories = {
        f"sku {n}": rng.choice(["Hats/", "Cups/", "", None]) for n in range(60)
    }
    seen = {
        str(n): set(rng.sample(sorted(categories), rng.randint(1, 9)))
        for n in range(40)
    }
    viewers = Counter(sku for skus in seen.values() for sku in skus)

    def score(visitor: str, sku: str) -> float:
        similar = {other for other in viewers if categories[other] == categories[sku]}
        affinity = 0 if categories[sku] is None else len(similar & seen[visitor])
        return viewers[sku] * (
            affinity / sum(map(viewers.get, similar)) + 2 / viewers.total()
        )

    hits = [
        hit(v, product_sku=s, product_category=categories[s])
        for v in seen
        for s in seen[v]
    ]
    rows = collect_sorted_tuples(
        recommendations.recommendations(make_df(spark, hits * 2))
    )
    assert len(rows) == 5 * len(seen)
    for visitor, rank, sku, actual_score in rows:
        all_scores = sorted(
            score(visitor, other) for other in viewers.keys() - seen[visitor]
        )
        assert score(visitor, sku) == pytest.approx(actual_score) == all_scores[-rank]


def test_forecast_beats_mean_baseline(spark, large_shop):
    means_sql = f"""
        SELECT channel_grouping, count(DISTINCT (visit_date, full_visitor_id)) / 28 FROM lake_hits
        WHERE DATE '{FIRST_FORECAST_DAY}' - visit_date BETWEEN 1 AND 28
            AND full_visitor_id IS NOT NULL GROUP BY 1
    """
    means = defaultdict(float, fetch_sql_rows(means_sql, large_shop))
    rows = collect_sorted_tuples(forecasts.forecast_daily_visitors(spark, large_shop))
    model_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert model_error < 0.8 * sum(
        abs(means[channel] - actual) for channel, _, _, actual in rows
    )


def test_forecast_repeats_weekly_seasonality_and_ignores_future_data(spark):
    def make_hits(channel: str, day: int, num_visitors: int) -> list[dict]:
        date = FIRST_FORECAST_DAY + timedelta(days=day)
        return [
            hit(str(n), channel_grouping=channel, visit_date=date)
            for n in range(num_visitors)
        ] * 2

    hits = [row for day in range(-21, 0) for row in make_hits("Mail", day, day % 7)]
    hits += (
        make_hits("Mail", 0, 50) + make_hits("New", 1, 3) + make_hits("Gone", -400, 9)
    )
    rows = collect_sorted_tuples(forecasts.forecast_visitors(make_df(spark, hits)))
    assert [row[0] for row in rows] == ["Gone"] * 14 + ["Mail"] * 14
    assert [row[2] for row in rows] == pytest.approx([0] * 14 + [*range(7)] * 2)
    assert [row[3] for row in rows] == [0] * 14 + [50] + [0] * 13


def test_department_predictions_for_new_products_meet_accuracy_threshold(
    spark, large_shop
):
    predictions_df = departments.predict_product_department(spark, large_shop)
    pairs = collect_sorted_tuples(
        predictions_df, "known_department", "predicted_department"
    )
    is_correct = [
        label == prediction for label, prediction in pairs if label is not None
    ]
    assert len(is_correct) >= 300
    assert np.mean(is_correct) >= 0.75


def test_department_classifier_trains_only_on_old_products(spark):
    def make_product_hit(sku, name, category, days):
        time = at(days=days)
        return hit(
            product_sku=sku, product_name=name, product_category=category, hit_time=time
        )

    hits = [
        make_product_hit("1", "Red Mug", "/Kitchen/Cups/", -9),
        make_product_hit("2", "Red Cap", "Hats", -9),
        make_product_hit("3", "Blue Cap", "Hats/", -9),
        make_product_hit("uncategorized", "red MUG", "/", -9),
        make_product_hit("mislabelled", "Cap", "Garden", 0),
        make_product_hit("nameless", "", None, 0),
    ]
    assert collect_sorted_tuples(
        departments.predict_departments(make_df(spark, hits))
    ) == [
        ("mislabelled", "Cap", "Garden", "Hats"),
        ("nameless", "", None, "Hats"),
        ("uncategorized", "red MUG", None, "Kitchen"),
    ]
    untrained_df = departments.predict_departments(make_df(spark, hits[3:]))
    assert collect_sorted_tuples(untrained_df, "predicted_department") == [(None,)] * 3


def test_forecast_uses_long_term_history(spark):
    def run_forecast(first_week_visitors: int) -> float:
        hits = [
            hit(
                str(n),
                channel_grouping="Mail",
                visit_date=FIRST_FORECAST_DAY - timedelta(weeks=week),
            )
            for week in range(1, 17)
            for n in range(first_week_visitors if week == 16 else 10)
        ]
        return collect_sorted_tuples(forecasts.forecast_visitors(make_df(spark, hits)))[
            0
        ][2]

    assert run_forecast(10) == pytest.approx(10)
    assert run_forecast(5) > 10.01
