"""Tests for the containment search, checked against a brute-force item-document comparison."""

import random
from fractions import Fraction

import pytest

from shoptrail.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import documents, replace_words, prose, runs
from tests.samples import table, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(3, 0.5, miss_chance=0)]
)
def test_finds_all_leaks_across_item_sizes(spark, search):
    rng = random.Random(4)
    items = [prose(size, size) for size in (5, 6, 8, 12, 19, 20, 36, 67, 68, 150, 600)]
    texts = []
    for n in range(200):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: rng.randint(len(words) // 2, len(words))])
        texts.append(
            f"{prose(n, f'a{n}')} {replace_words(excerpt, rng.randrange(80))} {prose(9, f'b{n}')}"
        )
    texts.append(f"{prose(150_000, 'long')} {items[0]} {items[3]}")

    expected = []
    for doc_id, text in enumerate(texts):
        doc_ngrams = set(runs(text.split(), search.width))
        for item_id, item in enumerate(items):
            item_ngrams = set(runs(item.split(), search.width))
            if (
                Fraction(len(item_ngrams & doc_ngrams), len(item_ngrams))
                >= search.threshold
            ):
                expected.append(
                    (doc_id, item_id, len(item_ngrams), len(item_ngrams & doc_ngrams))
                )
    docs_df = documents(spark, list(enumerate(texts)))
    items_df = table(spark, ITEM_SCHEMA, list(enumerate(items)))
    assert (
        collect_sorted_tuples(find_leaks(docs_df, items_df, search).drop("containment"))
        == expected
    )


def test_ignores_formatting_and_keeps_clean_edge_case_rows(spark, plan_of):
    item = prose(20, 0)
    items_df = table(
        spark,
        ITEM_SCHEMA,
        [(None, item), (None, item), (1, None), (2, ""), (3, "Yes, it is")],
    )
    clean = [
        (None, None),
        (1, ""),
        (2, "yes it is so"),
        (2, "yes it is so"),
        (4, prose(20, 1)),
    ]
    contaminated = [
        (None, item),
        (3, "yes it is!"),
        *[(4, item.upper().replace(" ", ",\n"))] * 2,
    ]
    docs_df = documents(spark, clean + contaminated)

    leaks_df = find_leaks(docs_df, items_df)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (None, None),
        (3, 3),
        (4, None),
    ]
    assert "Python" not in plan_of(leaks_df)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items_df)
    ) == collect_sorted_tuples(documents(spark, clean))


def test_scales_to_document_containing_entire_benchmark(spark):
    items = [prose(30, n) for n in range(5000)]
    dump_df = documents(spark, [(1, "\n".join(items))])
    leaks_df = find_leaks(dump_df, table(spark, ITEM_SCHEMA, list(enumerate(items))))
    assert collect_sorted_tuples(leaks_df, "item_id", "containment") == [
        (n, 1.0) for n in range(5000)
    ]


def test_shared_instruction_does_not_cause_join_explosion(spark):
    instruction = prose(30, "instruction")
    items = [(n, f"{instruction} {prose(15, n)}") for n in range(10_000)]
    texts = [(n, f"{instruction} {prose(15, f'other{n}')}") for n in range(10_000)]
    leaks_df = find_leaks(
        documents(spark, [*texts, (-1, items[7][1])]), table(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [(-1, 7)]


def test_shared_passage_matches_all_items_meeting_threshold(spark):
    passage = prose(604, "passage")
    items = [(extra, f"{passage} {prose(extra, extra)}") for extra in (150, 200, 201)]
    leaks_df = find_leaks(
        documents(spark, [(1, passage)]), table(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted_tuples(leaks_df, "item_id", "containment") == [
        (150, 0.8),
        (200, 0.75),
    ]


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), table(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
