"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shoptrail.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.samples import documents, replace_words, prose, runs, split
from tests.samples import collect_sorted_tuples


def cluster_by_brute_force(texts: list[str | None], join: JaccardJoin) -> list[tuple]:
    shingle_sets = [
        set(runs([word.lower() for word in split(text)], join.width)) for text in texts
    ]
    roots = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(join.threshold)) * len(
            left | right
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (n, len(shingles), root)
        for n, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def test_clusters_transitive_matches_threshold_ties_and_edge_cases(spark):
    rng = random.Random(1)
    words = prose(200, "chain").split()
    long_text = prose(100_000, "long")
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É a",
        "é a",
        "é\xa0a",
    ]
    # Adjacent texts share six of eight shingles, which is exactly the threshold.
    texts += [
        " ".join(words[start : start + 11]) for start in [*range(0, 60, 2), 61, 63]
    ]
    texts += [
        long_text,
        replace_words(long_text, *range(0, 100_000, 50)),
        replace_words(long_text, *range(7, 100_000, 30)),
    ]
    for group in range(8):
        base = prose(60, group) + " " + prose(20, "boilerplate")
        texts += [
            replace_words(base, *rng.sample(range(80), rng.randrange(6)))
            for _ in range(15)
        ]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(clusters_df) == cluster_by_brute_force(
        texts, JaccardJoin()
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(1, 0.6, most_matches=6, tile=7, passes=1),
        JaccardJoin(1, 0.7, 1, passes=3),
    ],
)
def test_clusters_match_brute_force_when_all_shingles_are_frequent(spark, join):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(24)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 14))) for _ in range(250)]
    expected = cluster_by_brute_force(texts, join)
    assert 50 < len({root for _, _, root in expected}) < 240
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), join
    )
    assert collect_sorted_tuples(clusters_df) == expected


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(3)
    sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(200)
    ]
    canonical_ids = [sets.index(tokens) for tokens in sets]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    docs_df = documents(spark, [(n, " ".join(tokens)) for n, tokens in enumerate(sets)])
    pairs_df, members_df = find_similar_pairs(docs_df, JaccardJoin(width=1, tile=16))
    assert collect_sorted_tuples(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    assert collect_sorted_tuples(members_df) == list(enumerate(canonical_ids))


def test_large_near_duplicate_cluster_does_not_cause_join_explosion(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{prose(30, 0)} ' || id AS text"
    )
    assert collect_sorted_tuples(
        cluster_near_duplicates(docs_df).groupBy("component_id").count()
    ) == [(0, 30_000)]


def test_deduplication_handles_null_negative_and_duplicate_ids(spark):
    text = prose(100, 0)
    expected = [
        (None, text),
        (None, text),
        (-5, text),
        (2, None),
        (3, None),
        (4, "alone"),
    ]
    docs_df = documents(
        spark, [*expected, (-5, text), (9, replace_words(text, 50)), (4, "alone")]
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(documents(spark, expected))


def test_duplicate_id_tiebreak_is_independent_of_row_order(spark):
    rows = [(1, prose(30, 0), source) for source in ("forum", None, "news")]
    forward_df, reversed_df = (
        drop_near_duplicates(documents(spark, rows[::step], 1)) for step in (1, -1)
    )
    assert len(collect_sorted_tuples(forward_df)) == 1
    assert collect_sorted_tuples(forward_df) == collect_sorted_tuples(reversed_df)


def test_treats_rows_with_same_id_as_one_document(spark):
    docs_df = documents(spark, [(1, prose(10, 0)), (1, prose(10, 1))])
    assert collect_sorted_tuples(cluster_near_duplicates(docs_df)) == [(1, 6, 1)]
