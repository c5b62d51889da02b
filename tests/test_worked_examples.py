"""Test reports on small synthetic datasets with boundary values and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from shoptrail.plans.commerce.carts import abandoned_items
from shoptrail.plans.commerce.catalogue import price_periods
from shoptrail.plans.commerce.orders import buyer_scores, revenue_by_day
from shoptrail.plans.journeys.attribution import order_credit
from shoptrail.plans.journeys.funnels import purchase_funnel
from shoptrail.plans.quality.copies import (
    reports_without_noise,
    retries_by_horizon,
    revised_fields,
)
from shoptrail.plans.quality.stored import page_shortfalls
from shoptrail.plans.reports.trends import active_visitors, hourly_anomalies
from shoptrail.schema import ENVELOPE_SCHEMA
from tests.samples import (
    NOON,
    MICROSECOND,
    append_file,
    at,
    make_df,
    hit,
    message,
    collect_sorted_tuples,
)

DETAIL, ADD, REMOVE, CHECKOUT, PURCHASE, REFUND = range(2, 8)
MIDNIGHT = at(hours=12)


def day(offset: int) -> date:
    return NOON.date() + timedelta(days=offset)


def make_purchase(
    visitor: str, order_id: str, revenue: float | None, hit_time=NOON, **fields
) -> dict:
    fields = {"currency_code": "EUR", "transaction_revenue": revenue, **fields}
    return hit(
        visitor,
        action_type=PURCHASE,
        transaction_id=order_id,
        hit_time=hit_time,
        **fields,
    )


def test_attribution_credits_visits_within_720_hour_lookback(spark):
    hits = [
        hit(
            visit_id=1,
            channel_grouping="Too early",
            hit_time=at(hours=-720) - MICROSECOND,
        ),
        hit(visit_id=2, channel_grouping="Mail", hit_time=at(hours=-720)),
        hit(visit_id=3, hit_time=at(hours=-1)),
        make_purchase("v", "A", 1, visit_id=4, channel_grouping="Search"),
        hit(visit_id=5, channel_grouping="Mail"),
        hit(visit_id=6, channel_grouping="Too late", hit_time=NOON + MICROSECOND),
        make_purchase("v", "A", 1, at(days=1), visit_id=6),
    ]
    actual = collect_sorted_tuples(order_credit(make_df(spark, hits * 2)))
    assert actual == [(None, 0, 0, 0.25), ("Mail", 1, 1, 0.5), ("Search", 0, 0, 0.25)]


def test_funnel_requires_ordered_stages_and_allows_timestamp_ties(spark):
    visits = {
        "all at once": {DETAIL: 0, ADD: 0, CHECKOUT: 0, PURCHASE: 0},
        "adds too early": {DETAIL: 1, ADD: 0, CHECKOUT: 2, PURCHASE: 3},
        "skips checkout": {DETAIL: 0, ADD: 1, PURCHASE: 2},
        "never views": {ADD: 0},
    }
    hits = [
        hit(
            visitor,
            channel_grouping="Mail",
            action_type=action,
            hit_time=NOON + offset * MICROSECOND,
        )
        for visitor, stages in visits.items()
        for action, offset in stages.items()
    ]
    assert collect_sorted_tuples(purchase_funnel(make_df(spark, hits * 2))) == [
        ("Mail", 4, 3, 2, 1, 1, 0.25)
    ]


def test_cart_abandonment_window_is_exactly_168_hours(spark):
    hits = [hit(action_type=ADD, product_sku=sku) for sku in "abcde"] + [
        hit(action_type=PURCHASE, product_sku="a", visit_id=2, hit_time=at(hours=168)),
        hit(
            action_type=PURCHASE,
            product_sku="b",
            visit_id=2,
            hit_time=at(hours=168) + MICROSECOND,
        ),
        hit(action_type=REMOVE, product_sku="c"),
        hit(action_type=REMOVE, product_sku="d", visit_id=2),
        hit(action_type=REMOVE, product_sku="e"),
        hit(action_type=ADD, product_sku="e", hit_time=NOON + MICROSECOND),
        hit(action_type=ADD, product_sku="f", hit_time=NOON + 2 * MICROSECOND),
    ]
    actual = collect_sorted_tuples(
        abandoned_items(make_df(spark, hits)), "product_sku", "still_open"
    )
    assert actual == [("b", False), ("d", False), ("e", False), ("f", True)]


def test_revenue_counts_an_order_once_on_its_first_utc_day(spark):
    refunds = [("A", "x", 10), ("A", "x", 30), ("A", None, 5), ("unknown", "x", 99)]
    hits = [
        make_purchase("v", "A", 90, MIDNIGHT - MICROSECOND, currency_code="USD"),
        make_purchase("v", "A", 100, MIDNIGHT),
        make_purchase("v", "B", None),
        make_purchase("v", "C", 7, MIDNIGHT),
        *(
            hit(
                action_type=REFUND,
                transaction_id=order_id,
                product_sku=sku,
                product_refund_amount=amount,
            )
            for order_id, sku, amount in refunds
        ),
    ]
    actual = collect_sorted_tuples(revenue_by_day(make_df(spark, hits * 2)))
    assert actual == [(day(0), "EUR", 2, 100, 35, 50), (day(1), "EUR", 1, 7, 0, 7)]


def test_rfm_scores_depend_on_strictly_lower_ranked_buyers_per_currency(spark):
    hits = [
        make_purchase("a", "1", 10.9),
        make_purchase("a", "2", 10.9, at(days=2)),
        make_purchase("b", "3", 20, at(days=2)),
        make_purchase("c", "4", None),
        make_purchase("c", "5", 1, at(days=3), currency_code="USD"),
    ]
    assert collect_sorted_tuples(buyer_scores(make_df(spark, hits * 2))) == [
        ("a", "EUR", 1, 2, 20, 2, 4, 2),
        ("b", "EUR", 1, 1, 20, 2, 1, 2),
        ("c", "EUR", 3, 1, 0, 1, 1, 1),
        ("c", "USD", 0, 1, 1, 1, 1, 1),
    ]


def test_price_period_spans_date_gaps_and_ends_at_next_price_change(spark):
    prices_by_day = {0: [5, 7], 3: [5, 0, 0], 4: [5, 7, 7], 5: [0], 6: [5]}
    hits = [
        hit(
            product_sku="a",
            currency_code="EUR",
            product_price=price,
            hit_time=at(days=offset),
        )
        for offset, prices in prices_by_day.items()
        for price in prices
    ]
    actual = [
        row[2:] for row in collect_sorted_tuples(price_periods(make_df(spark, hits)))
    ]
    assert actual == [
        (day(0), day(4), 5, 2),
        (day(4), day(6), 7, 1),
        (day(6), None, 5, 1),
    ]


def test_active_visitor_windows_are_exactly_7_and_28_days(spark):
    days_by_visitor = {"a": [0], "b": [6, 7], "c": [27, 28]}
    hits = [
        hit(visitor, visit_date=day(n))
        for visitor, days in days_by_visitor.items()
        for n in days
    ]
    assert collect_sorted_tuples(active_visitors(make_df(spark, hits * 2))) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 0.5),
        (day(7), 1, 1, 2, 0.5),
        (day(27), 1, 1, 3, pytest.approx(1 / 3)),
        (day(28), 1, 1, 2, 0.5),
    ]


def test_hourly_anomaly_threshold_is_twice_baseline_plus_three(spark):
    weekly_visitors = {0: (1, 2, 6), 1: (1, 2, 5), 2: (3, 3, 0), 3: (4, 5, 1)}
    hits = [
        hit(str(visitor), hit_time=at(weeks=week, hours=hour))
        for hour, counts in weekly_visitors.items()
        for week, count in enumerate(counts)
        for visitor in range(count)
    ]
    assert collect_sorted_tuples(hourly_anomalies(make_df(spark, hits * 2))) == [
        (at(weeks=2), 6, 1.5, "spike"),
        (at(weeks=2, hours=1), 5, 1.5, "normal"),
        (at(weeks=2, hours=2), 0, 3, "drop"),
        (at(weeks=2, hours=3), 1, 4.5, "normal"),
    ]


def test_retry_delay_is_measured_from_first_occurrence(spark):
    times = [
        NOON,
        NOON,
        at(seconds=1),
        at(seconds=1) + MICROSECOND,
        at(days=7),
        at(days=7) + MICROSECOND,
    ]
    messages = [message("a", sent=time) for time in times]
    messages += map(message, ["b", None, None])
    actual = collect_sorted_tuples(
        retries_by_horizon(make_df(spark, messages, ENVELOPE_SCHEMA))
    )
    assert actual == [
        (1, 2, 3),
        (60, 3, 2),
        (3600, 3, 2),
        (86_400, 3, 2),
        (604_800, 4, 1),
    ]


def test_field_counts_as_revised_when_it_differs_between_hit_versions(spark):
    hits = [
        *(hit("a", pageviews=count, city="Port") for count in (1, 2, 3)),
        *(hit(None, pageviews=1, city=city) for city in ("Port", None)),
        *(hit("copied", pageviews=1) for _ in range(2)),
        *(hit("two hits", pageviews=n, product_sku=str(n)) for n in range(2)),
    ]
    actual = collect_sorted_tuples(
        revised_fields(make_df(spark, hits)).filter("revised_hits > 0")
    )
    assert actual == [("city", 1), ("pageviews", 1)]


def test_noise_filter_removes_empty_hits_duplicates_revisions_and_bots(spark, tmp_path):
    hits = [hit("robot", hit_time=at(seconds=n)) for n in range(20)]
    hits += [hit("quick", hit_time=at(seconds=n)) for n in range(19)]
    hits += [hit("slow", pageviews=n) for n in (1, 1, 2)] + [
        {"city": "None", "loaded_at": NOON}
    ]
    append_file(tmp_path / "lake_hits.parquet", hits)
    totals_df = reports_without_noise(spark, str(tmp_path)).filter("report = 'totals'")
    assert collect_sorted_tuples(totals_df, "item", "amount") == [
        ("product_views", 20),
        ("unique_visitors", 2),
    ]


def test_page_shortfalls_count_distinct_pageview_timestamps_per_visit(spark):
    hits = [
        *(hit("short", pageviews=4, product_sku=sku) for sku in "ab"),
        hit("short", pageviews=3, hit_time=MIDNIGHT),
        hit("short", hit_type="EVENT", hit_time=at(hours=1)),
        *(hit("overfull", pageviews=1, hit_time=at(minutes=n)) for n in range(2)),
        hit("whole", pageviews=1, hit_time=MIDNIGHT),
        hit("not counted by the tracker"),
    ]
    actual = collect_sorted_tuples(page_shortfalls(make_df(spark, hits)))
    assert actual == [(day(0), 2, 1, 2, 1), (day(1), 1, 0, 0, 0)]
