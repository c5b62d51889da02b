"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.catalog import load_sql
from shoptrail.plans.estimates import sketched
from shoptrail.streaming.visitors import stream_approx_visitors
from tests.comparing import fetch_sql_rows
from tests.samples import collect_sorted_tuples


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def near(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_visitors_by_period(spark, shop):
    exact = fetch_sql_rows(
        """
        SELECT grain, CAST(date_trunc(grain, visit_date) AS DATE), channel_grouping,
            count(*), count(DISTINCT full_visitor_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM lake_hits)
        WHERE visit_date IS NOT NULL AND full_visitor_id IS NOT NULL GROUP BY ALL
        """,
        shop,
    )
    actual = collect_sorted_tuples(sketched.approx_visitors_by_period(spark, shop))
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: near(row[4]) for row in exact
    }
    assert min(row[4] for row in actual) >= 1


def test_stream_approx_visitors(spark, shop):
    exact = fetch_sql_rows(
        """
        SELECT if(grouping(channel_grouping) = 0, 'channel', 'total'), channel_grouping,
            count(*), count(DISTINCT full_visitor_id)
        FROM lake_hits GROUP BY ROLLUP (channel_grouping)
        """,
        shop,
    )
    actual = collect_sorted_tuples(stream_approx_visitors(spark, shop))
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: near(row[3]) for row in exact
    }


def test_approx_top_products(spark, shop):
    exact = dict(fetch_sql_rows(load_sql("viewers_per_product"), shop))
    ranks, names, estimates = zip(
        *collect_sorted_tuples(sketched.approx_top_products_by_viewers(spark, shop))
    )
    assert ranks == (1, 2, 3, 4, 5)
    assert (
        list(estimates)
        == sorted(estimates, reverse=True)
        == [near(exact[n]) for n in names]
    )
    max_omitted_count = max(count for name, count in exact.items() if name not in names)
    assert max_omitted_count <= 1.11 * min(exact[name] for name in names) + 4


def test_approx_heavy_hitters(spark, shop):
    actual = collect_sorted_tuples(sketched.approx_heavy_values(spark, shop))
    for column in sketched.HEAVY_HITTER_COLUMNS:
        counts_sql = f"SELECT {column}, count(*) FROM lake_hits WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(fetch_sql_rows(counts_sql, shop))
        tolerance = 0.0025 * sum(exact.values())
        estimates = {value: count for name, value, count in actual if name == column}
        assert {
            value for value, count in exact.items() if count >= 2 * tolerance
        } <= estimates.keys()
        for value, count in estimates.items():
            assert abs(count - exact[value]) <= tolerance <= exact[value]


def test_approx_quantiles(spark, shop):
    minutes_sql = """
        SELECT country, list(minutes ORDER BY minutes)
        FROM (
            SELECT country, max(time_on_site) / 60 AS minutes FROM lake_hits
            WHERE full_visitor_id IS NOT NULL AND visit_id IS NOT NULL AND time_on_site IS NOT NULL
            GROUP BY country, full_visitor_id, visit_id
        )
        GROUP BY country
    """
    exact = dict(fetch_sql_rows(minutes_sql, shop))
    actual = collect_sorted_tuples(sketched.approx_minutes_quantiles(spark, shop))
    assert {row[:2] for row in actual} == {
        (name, len(values)) for name, values in exact.items()
    }
    for country, count, *estimates in actual:
        values = exact[country]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1
