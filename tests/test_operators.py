"""Compare the distributed operators with single-machine reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lit

from shoptrail.operators.cooccurrence import find_recurring_pairs, count_shared_groups
from shoptrail.operators.graphs import connected_components, page_rank
from shoptrail.operators.joins import look_up
from shoptrail.operators.markov import compute_hitting_probabilities
from shoptrail.operators.ranking import compute_medians
from shoptrail.operators.sequences import with_previous, with_running_totals
from shoptrail.plans.commerce.carts import cart_bundles
from shoptrail.plans.commerce.catalogue import browsing_centrality, viewed_together
from shoptrail.plans.journeys.attribution import compute_removal_effects
from shoptrail.plans.maintenance.cleanup import first_versions
from shoptrail.schema import VISIT_KEY
from tests.samples import (
    at,
    make_edge_case_hits,
    make_multi_visitor_hits,
    collect_dicts,
    make_df,
    hit,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def numbered(spark):
    rng = random.Random(4)
    steps = rng.sample(range(500), 200)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), n, rng.randrange(-5, 9)) for n in steps
    ]
    return table(spark, "key string, step int, amount int", [*rows, ("alone", 1, 1)])


@pytest.mark.parametrize("block_size", [1, 16, 1000])
def test_blockwise_lag_and_running_totals_match_window_functions(numbered, block_size):
    block = floor(col("step") / block_size)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("step")

    lagged_df = with_previous(numbered, ["key"], block, ["step"], ["amount"])
    expected_df = numbered.select("key", "step", lag("amount").over(ordered_window))
    assert collect_sorted_tuples(
        lagged_df, "key", "step", "previous.amount"
    ) == collect_sorted_tuples(expected_df)

    totals_df = with_running_totals(
        numbered, ["key"], block, ["step"], {"sum": col("amount")}
    )
    preceding_sum = F.sum("amount").over(ordered_window) - col("amount")
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        numbered.select("*", preceding_sum, F.sum("amount").over(key_window))
    )


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "odd": [rng.uniform(-1e6, 1e6) for _ in range(101)],
        "even": [float(rng.randrange(5)) for _ in range(40)],
        "close": [1.0, 1.0 + 2**-40],
        None: [0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual = compute_medians(
        table(spark, "key string, value double", rows), "value", ["key"]
    )
    assert dict(collect_sorted_tuples(actual)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_first_versions_keeps_whole_row_for_custom_key_and_order(spark):
    hits = make_df(
        spark, [hit(city=None, pageviews=1), hit(city="Port", pageviews=2, visit_id=2)]
    )
    earliest_df = first_versions(hits, ["full_visitor_id"], ["pageviews"])
    latest_df = first_versions(hits, ["full_visitor_id"], [desc("pageviews")])
    assert collect_sorted_tuples(earliest_df, "city", "pageviews") == [(None, 1)]
    assert collect_sorted_tuples(latest_df, "city", "pageviews") == [("Port", 2)]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [*range(-20_000, 0), *random.Random(6).sample(range(300), 300)]
    star = [(1050, leaf) for leaf in range(1000, 1100)]
    cycle = [(2002, 2001), (2001, 2003), (2003, 2002), (2001, 2002)]
    roots = connected_components(
        table(spark, "a int, b int", [*pairwise(chain), *star, *cycle])
    )
    assert collect_sorted_tuples(roots) == [
        *((node, -20_000) for node in range(-19_999, 300)),
        *((node, 1000) for node in range(1001, 1100)),
        (2002, 2001),
        (2003, 2001),
    ]


@pytest.mark.parametrize("limits", [(1, 0, 0), (1, 99, 99), (4, 3, 9), (99, 99, 99)])
def test_recurring_pairs_are_exact_across_size_and_skew_thresholds(spark, limits):
    rng = random.Random(7)
    groups = [rng.sample(range(40), size) for size in [40, 25, 25, 9, 1, *[3] * 30]]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    pairs = Counter(pair for group in groups for pair in permutations(group, 2))

    actual = find_recurring_pairs(table(spark, "group int, item int", members), *limits)
    assert collect_sorted_tuples(actual) == sorted(
        (*pair, n) for pair, n in pairs.items() if n >= 2
    )


@pytest.mark.parametrize("chunk_items", [1, 4, 99])
def test_shared_group_counts_are_exact_across_chunk_sizes(spark, chunk_items):
    rng = random.Random(8)
    groups = [rng.sample(range(12), size) for size in [12, 9, 1, *[2, 3] * 40]]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    pairs = Counter(pair for group in groups for pair in combinations(sorted(group), 2))

    actual = count_shared_groups(
        table(spark, "group int, item int", members), chunk_items
    )
    assert collect_sorted_tuples(actual) == sorted(
        (*pair, n) for pair, n in pairs.items()
    )


def test_single_huge_group_does_not_cause_pair_explosion(spark):
    huge_group = spark.range(300_000).select(
        lit(0).alias("group"), col("id").alias("item")
    )
    members = huge_group.union(table(spark, "group int, item bigint", [(1, 5), (1, 6)]))
    assert collect_sorted_tuples(find_recurring_pairs(members)) == [
        (5, 6, 2),
        (6, 5, 2),
    ]


@pytest.mark.parametrize("limits", [(4, 99, 99), (4, 2, 9)])
def test_top_k_recurring_pairs_match_brute_force(spark, limits):
    rng = random.Random(9)
    groups = [rng.sample(range(80), size) for size in [70, 60, 50, *[3] * 40]]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    pairs = Counter(pair for group in groups for pair in permutations(group, 2))

    expected = []
    for item in range(80):
        ranked = sorted(
            (-n, other) for (key, other), n in pairs.items() if key == item and n >= 2
        )
        expected += [
            (item, other, -n, rank) for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    actual = find_recurring_pairs(
        table(spark, "group int, item int", members), *limits, best=3
    )
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_long_visit_pairs_are_pruned_and_joined_without_string_columns(
    spark, monkeypatch
):
    rng = random.Random(10)
    skus = [f"{letter}{n}" for letter in "aBé" for n in range(30)]
    visits = [rng.sample(skus, size) for size in [*[60] * 12, *[3] * 20]]
    hits = [
        hit(visit_id=visit_id, product_sku=sku, action_type=2)
        for visit_id, visit in enumerate(visits)
        for sku in visit
    ]
    pairs = Counter(pair for visit in visits for pair in permutations(visit, 2))
    expected, join_inputs = [], []
    for sku in skus:
        ranked = sorted(
            (-n, other) for (key, other), n in pairs.items() if key == sku and n >= 2
        )
        expected += [
            (sku, other, rank, -n) for rank, (n, other) in enumerate(ranked[:5], 1)
        ]

    def look_up_spy(left_df, right_df, *args):
        join_inputs.extend(df for df in (left_df, right_df) if "in_large" in df.columns)
        return look_up(left_df, right_df, *args)

    monkeypatch.setattr("shoptrail.operators.cooccurrence.look_up", look_up_spy)
    actual = viewed_together(make_df(spark, hits))
    assert collect_sorted_tuples(actual.drop("similarity")) == sorted(expected)
    assert sum(df.count() for df in join_inputs) < 0.7 * len(pairs)
    assert all(dtype != "string" for df in join_inputs for _, dtype in df.dtypes)


@pytest.mark.parametrize("count", [3, 33, 200])
def test_multiple_huge_groups_do_not_cause_pair_explosion(spark, count):
    huge_groups = spark.range(100_000).selectExpr(
        f"explode(sequence(1, {count})) AS group", "id AS item"
    )
    members = huge_groups.union(
        table(spark, "group int, item bigint", [(0, 500), (0, 600)])
    )
    actual = collect_sorted_tuples(
        find_recurring_pairs(members, best=1).groupBy("other", "shared").count()
    )
    assert actual == [
        (0, count, 99_997),
        (1, count, 1),
        (500, count + 1, 1),
        (600, count + 1, 1),
    ]


def test_cart_containing_all_products_increments_each_bundle_count(spark):
    carts = [[f"{n}a", f"{n}b"] for n in range(900)]
    carts.append([sku for cart in carts for sku in cart])
    hits = [
        hit(visit_id=visit_id, product_sku=sku, action_type=3)
        for visit_id, cart in enumerate(carts)
        for sku in cart
    ]
    actual = collect_sorted_tuples(cart_bundles(make_df(spark, hits)), "skus", "carts")
    assert actual == sorted((f"{n}a|{n}b", 2) for n in range(900))


def test_hitting_probabilities_match_matrix_inverse_with_near_absorbing_state(spark):
    rng, num_states = random.Random(5), 600
    transitions = np.zeros((num_states, num_states))
    for source in range(num_states - 1):
        transitions[source, rng.sample(range(num_states), 3)] = [0.5, 0.3, 0.1]
    transitions[0] *= 1e-6
    transitions[0, 0] = 1 - 1e-6
    rows = [
        (str(a), str(b), transitions[a, b]) for a, b in zip(*np.nonzero(transitions))
    ]

    actual = np.zeros((num_states, num_states))
    probabilities_df = compute_hitting_probabilities(
        table(spark, "source string, target string, chance double", rows)
    )
    for row in collect_dicts(probabilities_df):
        actual[int(row["source"]), int(row["target"])] = row["chance"]
    fundamental_matrix = np.linalg.inv(np.eye(num_states) - transitions)
    np.testing.assert_allclose(
        actual, fundamental_matrix / np.diag(fundamental_matrix), atol=1e-12
    )


def group_hits_by_visit(hits: list[dict], *required: str) -> dict[tuple, list[dict]]:
    visits = defaultdict(list)
    for row in hits:
        if all(
            row.get(name) is not None for name in (*VISIT_KEY, "hit_time", *required)
        ):
            visits[row["full_visitor_id"], row["visit_id"]].append(row)
    return visits


def test_centrality_matches_random_walk_stationary_distribution(spark):
    viewed = {
        "dead end": ["A", "last"],
        "isolated": ["alone"],
        "cycle": ["x", "y", "x", "x"],
    }
    hits = make_edge_case_hits(400) + [
        hit(visitor, product_sku=sku, action_type=2, hit_time=at(hours=hour))
        for visitor, skus in viewed.items()
        for hour, sku in enumerate(skus)
    ]
    detail_views = [row for row in hits if row.get("action_type") == 2]
    paths = [
        [
            sku
            for _, sku in sorted(
                {(row["hit_time"], row["product_sku"]) for row in rows}
            )
        ]
        for rows in group_hits_by_visit(detail_views, "product_sku").values()
    ]
    skus = sorted({sku for path in paths for sku in path})
    counts = np.zeros((len(skus), len(skus)))
    for source, target in (edge for path in paths for edge in pairwise(path)):
        counts[skus.index(source), skus.index(target)] += source != target
    transitions = np.array(
        [row / row.sum() if row.any() else row + 1 / len(skus) for row in counts]
    )
    stationary = np.linalg.matrix_power(0.85 * transitions + 0.15 / len(skus), 1024)[0]

    actual = collect_sorted_tuples(browsing_centrality(make_df(spark, hits)))
    assert [row[:3] for row in actual] == list(zip(skus, counts.sum(0), counts.sum(1)))
    assert [row[3] for row in actual] == pytest.approx(stationary, rel=1e-7)


def buy_chance(journeys: list[list], removed=None) -> float:
    transition_counts = Counter(
        edge for journey in journeys for edge in pairwise(journey)
    )
    out_counts = Counter(state for journey in journeys for state in journey[:-1])
    probs = Counter()
    for _ in range(2000):
        prev_probs, probs = probs, Counter({"buy": 1.0})
        for (source, target), count in transition_counts.items():
            probs[source] += (
                (target != removed) * prev_probs[target] * count / out_counts[source]
            )
    return probs["start"]


def test_removal_effects_match_reference_markov_chain(spark):
    hits = make_multi_visitor_hits(500, visitors=60)
    touchpoints = defaultdict(list)
    for (visitor, visit_id), rows in group_hits_by_visit(
        hits, "channel_grouping"
    ).items():
        start_time, channel = min(
            (row["hit_time"], row["channel_grouping"]) for row in rows
        )
        bought = any(row["action_type"] == 6 for row in rows)
        touchpoints[visitor].append(
            (start_time, visit_id, [(channel,), "buy"] if bought else [(channel,)])
        )
    journeys = []
    for visits in touchpoints.values():
        states = [
            "start",
            *(state for *_, states in sorted(visits) for state in states),
            "lost",
        ]
        journeys.append(
            states[: states.index("buy") + 1] if "buy" in states else states
        )

    actual = collect_dicts(compute_removal_effects(make_df(spark, hits)))
    channels = {state for journey in journeys for state in journey[1:-1]}
    assert sorted((row["channel_grouping"],) for row in actual) == sorted(channels)
    for row in actual:
        channel = (row["channel_grouping"],)
        assert row["journeys"] == sum(channel in journey for journey in journeys)
        assert row["buy_chance"] == pytest.approx(buy_chance(journeys), rel=1e-9)
        assert row["buy_chance_without"] == pytest.approx(
            buy_chance(journeys, channel), rel=1e-9
        )


@pytest.mark.parametrize(("action", "chance"), [(6, 0.5), (0, 0.0)])
def test_removing_only_channel_gives_zero_conversion_probability(spark, action, chance):
    hits = [
        hit(channel_grouping="Mail", action_type=action),
        hit("b", channel_grouping="Mail"),
    ]
    assert collect_sorted_tuples(compute_removal_effects(make_df(spark, hits))) == [
        ("Mail", 2, chance, 0.0)
    ]


def test_page_rank_is_exact_when_high_degree_node_is_split(spark):
    edges = [(0, n, n) for n in range(1, 30)] + [(n, n // 2, 1) for n in range(1, 20)]
    transitions = np.zeros((31, 31))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(31) - 0.5 * transitions.T, np.ones(31))

    edges_df = table(spark, "source long, target long, weight long", edges)
    ranks_df = page_rank(
        spark.range(31).toDF("node"), edges_df, damping=0.5, edges_per_part=4
    )
    assert [rank for _, rank in collect_sorted_tuples(ranks_df)] == pytest.approx(
        expected / expected.sum()
    )
