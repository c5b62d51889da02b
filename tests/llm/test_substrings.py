"""Tests for substring deduplication, checked against a brute-force search over all windows."""

import random

import pytest

from shoptrail.llm.substrings import remove_repeated_passages
from tests.llm.samples import documents, prose, runs, split
from tests.samples import collect_dicts, collect_sorted_tuples


@pytest.mark.parametrize(("tasks", "passes"), [(1, 1), (7, 3)])
def test_removed_spans_match_brute_force(spark, tasks, passes):
    rng, width = random.Random(3), 6
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(40))) for _ in range(120)]
    seen, expected = set(), []
    for words in map(split, texts):
        windows = runs(words, width) if len(words) >= width else []
        removed = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        expected.append(
            ([word for n, word in enumerate(words) if n not in removed], removed)
        )
        seen.update(windows)

    deduped_df = remove_repeated_passages(
        documents(spark, list(enumerate(texts)), tasks), width, passes
    )
    for row, (expected_words, removed) in zip(
        collect_dicts(deduped_df.orderBy("doc_id")), expected, strict=True
    ):
        assert split(row["text"]) == expected_words
        assert [s["start"] for s in row["removed"]] == sorted(
            n for n in removed if n - 1 not in removed
        )
        assert [s["end"] for s in row["removed"]] == sorted(
            {n + 1 for n in removed} - removed
        )


def test_handles_edge_cases_and_fifty_word_threshold(spark):
    passage = prose(50, 0)
    other_passage = prose(50, 1)
    long_text = prose(700_000, 2)
    cases = [
        (None, other_passage, other_passage),
        (-1, passage, passage),
        (-1, passage, passage),
        (1, None, None),
        (2, "", ""),
        (3, f"é\n{passage}\tend\nof it", "é\nend\nof it"),
        (3, "same id", "same id"),
        (4, prose(49, 0), prose(49, 0)),
        (5, f"{other_passage} {other_passage}", f"{other_passage} {other_passage}"),
        (6, long_text, long_text),
        (7, f"{long_text} more", "more"),
        (8, passage.replace(" ", "\r\n"), ""),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases])
    )
    expected_df = documents(spark, [case[::2] for case in cases])
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == collect_sorted_tuples(
        expected_df, "doc_id", "text"
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
