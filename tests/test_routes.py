"""Check frequent section sequences against hand-computed results and brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations, groupby

from pyspark.sql.functions import col, lit, timestamp_seconds, when

from shoptrail.plans.journeys.routes import common_sequences
from tests.samples import at, make_df, hit, collect_sorted_tuples


def views(routes: list[str], minutes_apart: int = 1) -> list[dict]:
    return [
        hit(
            visit_id=visit_id,
            hit_time=at(minutes=step * minutes_apart),
            page_path_level1=section,
        )
        for visit_id, route in enumerate(routes)
        for step, section in enumerate(route)
    ]


def test_sequences_allow_gaps_and_collapse_consecutive_duplicates(spark):
    hits = make_df(spark, views(["aba", "acba", "aab", "c"]) * 2)
    assert collect_sorted_tuples(common_sequences(hits, min_visits=2)) == [
        ("a|a", 2, 2, 0.5),
        ("a|b", 2, 3, 0.75),
        ("a|b|a", 3, 2, 0.5),
        ("b|a", 2, 2, 0.5),
    ]


def test_single_page_visits_raise_min_support_threshold(spark):
    def find_sequences(bounces: int) -> list[tuple]:
        hits = make_df(spark, views(["ab"] * 2 + ["c"] * bounces))
        return collect_sorted_tuples(
            common_sequences(hits, min_visits=2, one_visit_in=5), "paths"
        )

    assert find_sequences(bounces=8) == [("a|b",)]
    assert find_sequences(bounces=9) == []


def test_routes_over_several_hours_match_brute_force(spark):
    rng = random.Random(4)
    routes = ["".join(rng.choices("abcd", k=rng.randint(1, 11))) for _ in range(40)]
    counts = Counter()
    for route in routes:
        collapsed = [section for section, _ in groupby(route)]
        counts.update(
            {"|".join(seq) for n in range(2, 12) for seq in combinations(collapsed, n)}
        )

    actual = common_sequences(
        make_df(spark, views(routes, minutes_apart=17)), min_visits=3
    )
    assert dict(collect_sorted_tuples(actual, "paths", "visits")) == {
        k: n for k, n in counts.items() if n >= 3
    }


def test_sequences_include_last_step_of_very_long_visit(spark):
    section = (
        when(col("id") == 200_000, "z").when(col("id") % 2 == 0, "a").otherwise("b")
    )
    crawler_hits = spark.range(200_001).select(
        lit("robot").alias("full_visitor_id"),
        lit(1).alias("visit_id"),
        lit("PAGE").alias("hit_type"),
        timestamp_seconds("id").alias("hit_time"),
        section.alias("page_path_level1"),
    )
    hits = make_df(spark, views(["baz"])).unionByName(
        crawler_hits, allowMissingColumns=True
    )
    actual = collect_sorted_tuples(common_sequences(hits, min_visits=2), "paths")
    assert actual == [("a|z",), ("b|a",), ("b|a|z",), ("b|z",)]
