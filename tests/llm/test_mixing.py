"""Tests for curriculum-based source mixing."""

import random
from collections import Counter

import pytest

from shoptrail.llm.mixing import (
    Curriculum,
    mix_sources,
    plan_draws,
    build_tiered_schedules,
)
from shoptrail.workspace import session_settings
from tests.llm.samples import documents
from tests.samples import collect_dicts, table, collect_sorted_tuples

SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_caps_targets_and_redistributes_excess_by_weight(spark):
    sources = ["Z"] * 84 + ["a"] * 9 + ["é"] * 2 + [None] * 5
    rows = [(n % 7 or None, "w " * 10, source) for n, source in enumerate(sources)]
    docs_df = documents(spark, [*rows, (1, None, "Z"), (2, " ", "a")])
    draws = collect_dicts(plan_draws(docs_df, build_tiered_schedules(docs_df)))

    words_by_source = Counter()
    for draw in draws:
        words_by_source[draw["row"]["source"]] += draw["size"] * len(draw["positions"])
    expected = {"Z": 520, "a": 270, "é": 60, None: 150}
    assert {draw["row"]["source"]: draw["target"] for draw in draws} == pytest.approx(
        expected
    )
    assert words_by_source == expected
    assert [draw["positions"] for draw in draws if not draw["size"]] == [[], []]


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs_df = documents(
        spark, [(n, "word", source) for source in "abc" for n in range(50)]
    )
    weights = [("a", [0.0, 2.0]), ("b", [1.0]), ("c", [4.0, None, -1.0])]
    draws = collect_dicts(plan_draws(docs_df, table(spark, SCHEDULE_SCHEMA, weights)))

    quantiles = [(n + 0.5) / 50 for n in range(50)]
    inverse_cdfs = {
        "a": lambda y: y**0.5,
        "b": lambda y: y,
        "c": lambda y: (1 - (1 - y) ** 0.5) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        positions = sorted(
            p for d in draws if d["row"]["source"] == source for p in d["positions"]
        )
        assert positions == pytest.approx(list(map(inverse_cdf, quantiles)))


def test_mix_follows_schedule_regardless_of_partitioning(spark, plan_of):
    rng = random.Random(5)
    sources = ["early", "late", "late", "unscheduled"]
    rows = [(n, "w " * rng.randint(1, 30), rng.choice(sources)) for n in range(600)]
    schedules_df = table(
        spark, SCHEDULE_SCHEMA, [("early", [2.0, 0.0, 0.0]), ("late", [0.0, 0.0, 2.0])]
    )
    mixed_df = mix_sources(documents(spark, rows), schedules_df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        rerun_rows = collect_dicts(
            mix_sources(documents(spark, rows[::-1], tasks=5), schedules_df)
        )

    assert collect_dicts(mixed_df) == rerun_rows
    assert mixed_df.columns == documents(spark, rows).columns
    assert [row["source"] for row in rerun_rows] == sorted(
        row["source"] for row in rerun_rows
    )
    target_words = sum(len(text) for _, text, _ in rows) / 4
    for source in ("early", "late"):
        assert (
            abs(
                sum(len(r["text"]) / 2 for r in rerun_rows if r["source"] == source)
                - target_words
            )
            <= 15
        )
    assert "Python" not in plan_of(mixed_df)


def test_budget_exceeding_available_data_uses_max_epochs(spark):
    docs_df = documents(spark, [(1, "w " * 200_000, "a"), (2, "w", "b")])
    mixed_df = mix_sources(
        docs_df, build_tiered_schedules(docs_df), Curriculum(budget=9, most_epochs=2)
    )
    assert collect_sorted_tuples(mixed_df, "doc_id") == [(1,), (1,), (2,), (2,)]
