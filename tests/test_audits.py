"""Tests for audit queries on small datasets with known defects. The misspellings are synthetic."""

from datetime import date

import pytest

from shoptrail.functions.fingerprints import fingerprint
from shoptrail.plans.commerce.orders import unbalanced_orders
from shoptrail.plans.journeys.first_purchase import first_purchase_curve
from shoptrail.plans.journeys.funnels import checkout_steps
from shoptrail.plans.quality.drift import weekly_drift
from shoptrail.plans.quality.spellings import suggested_recodes
from shoptrail.plans.quality.stored import wrong_clocks
from shoptrail.schema import Action
from tests.samples import at, make_df, hit, table, collect_sorted_tuples


def test_flags_only_rare_near_matches_of_long_names_as_typos(spark):
    valid = {"Portland": 30, "Cortland": 4, "Rome": 30}
    typos = dict.fromkeys(["Protland", "Portlnd", "Porttland", "portlend "], 1)
    others = {
        "ROME ": 5,
        "Nome": 1,
        "Ptrolnad": 1,
        "None": 1,
        "none": 2,
        " ": 1,
        None: 1,
    }
    hits = [
        hit(city=city)
        for city, count in (valid | typos | others).items()
        for _ in range(count)
    ]

    actual = collect_sorted_tuples(
        suggested_recodes(make_df(spark, hits)), "old_value", "new_value", "kind"
    )
    expected = [
        ("ROME ", "Rome", "format"),
        *((typo, "Portland", "typo") for typo in typos),
    ]
    assert actual == sorted(expected)


def test_drift_compares_only_consecutive_weeks(spark):
    weeks = {0: "aabb", 1: "ab", 2: ["a", "a", None, "c"], 4: "z"}
    hits = [
        hit(country=name, loaded_at=at(weeks=week))
        for week in weeks
        for name in weeks[week]
    ]
    assert collect_sorted_tuples(weekly_drift(make_df(spark, hits), ["country"])) == [
        ("country", date(2025, 3, 10), 0, 0, "a", 0.0),
        ("country", date(2025, 3, 17), 2, 1, "b", 0.5),
    ]


def test_unbalanced_orders_ignores_common_fees(spark):
    def make_order_line(
        order_id: str, amount: float | None, total: float, currency: str = "AAA"
    ) -> dict:
        revenue_fields = {
            "product_revenue": amount,
            "transaction_revenue": total,
            "currency_code": currency,
        }
        return hit(
            action_type=Action.PURCHASE, transaction_id=order_id, **revenue_fields
        )

    balanced = [make_order_line("exact", 100, 100)] * 2 + [
        make_order_line(f"with fee {n}", n, n + 5) for n in range(3)
    ]
    unbalanced = [
        make_order_line("lost", None, 70),
        make_order_line("too much", 90, 80),
        make_order_line("abroad", 1, 6, "BBB"),
    ]
    result_df = unbalanced_orders(make_df(spark, balanced + unbalanced))
    assert collect_sorted_tuples(
        result_df, "transaction_id", "unpriced_lines", "surplus"
    ) == [
        ("abroad", 0, 5.0),
        ("lost", 1, 70.0),
        ("too much", 0, -10.0),
    ]


def test_drop_off_is_attributed_to_highest_checkout_step(spark):
    steps = {"buys": [1, 2], "goes back": [1, 2, 1], "leaves": [1, None]}
    hits = [
        hit(visitor, action_type=Action.CHECKOUT, action_step=step)
        for visitor in steps
        for step in steps[visitor]
    ]
    result_df = checkout_steps(
        make_df(spark, [*hits, hit("buys", action_type=Action.PURCHASE)])
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 3, 1, 1, pytest.approx(1 / 3)),
        (2, 2, 1, 1, 0.5),
    ]


def test_censored_visitors_do_not_lower_first_purchase_curve(spark):
    early_hits = [hit(visitor) for visitor in ("quick", "slow", "never")]
    recent_hit = hit("recent", hit_time=at(days=9))
    purchases = [
        hit(visitor, hit_time=at(days=days), action_type=Action.PURCHASE)
        for visitor, days in [("quick", 0), ("quick", 3), ("slow", 5)]
    ]
    curve_df = first_purchase_curve(
        make_df(spark, [*early_hits, recent_hit, *purchases])
    )
    assert collect_sorted_tuples(curve_df, "day_no", "waiting", "bought_share") == [
        (0, 4, 0.25),
        (5, 2, 0.625),
    ]


def test_one_on_time_hit_rules_out_clock_skew(spark):
    times = {
        "fast": [at(days=2)],
        "slow": [at(days=-365)],
        "delayed": [at(days=-365), at()],
    }
    hits = [
        hit(visitor, hit_time=time, loaded_at=at())
        for visitor in times
        for time in times[visitor]
    ]
    actual = collect_sorted_tuples(
        wrong_clocks(make_df(spark, hits)), "full_visitor_id", "offset_hours", "verdict"
    )
    assert actual == [("fast", 48, "ahead"), ("slow", -365 * 24, "behind")]


def test_distinct_fingerprint_count_matches_distinct_row_count(spark):
    strings = [None, "", "a", "b", "ab"]
    rows = [
        (a, b, number)
        for a in strings
        for b in strings
        for number in (None, 0.0, -0.0, 1.0)
    ]
    df = table(spark, "a string, b string, number double", rows)
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(set(rows))
