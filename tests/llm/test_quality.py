"""Tests for document quality rules."""

import pytest

from shoptrail.llm.corpus import Corpus
from shoptrail.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from tests.llm.samples import documents, prose
from tests.samples import collect_sorted_tuples


def test_counts_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        " \t\n\x0b\x0c\r": (0, 0, 0, 0, 0),
        "😀\xa0x #<|>\n\n \n \nb\nb\nb\r\nb": (6, 11, 4, 2, 0),
        f"{eight_words} x {eight_words}": (17, 17, 0, 0, 16),
        f"{eight_words} {eight_words[:-1]}H": (16, 16, 0, 0, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 300_000: (300_000, 300_000, 0, 0, 300_000),
    }
    quality_df = evaluate_quality(documents(spark, list(enumerate(cases))))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [row[1:] for row in collect_sorted_tuples(quality_df, *columns)] == list(
        cases.values()
    )


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [prose(8, n) for n in range(6)]
    cases = {
        prose(20, 0): [],
        prose(19, 0): ["n_words"],
        f"{prose(15, 1)} {prose(70, 2)} {prose(15, 1)}": [],
        f"{prose(15, 1)} {prose(69, 2)} {prose(15, 1)}": ["repeat_word_ratio"],
        prose(40, 0).replace(" ", "# "): ["symbol_ratio"],
        f"the {prose(40, 0).upper()}": ["capital_ratio"],
        prose(40, 0).replace(" ", " 12 "): ["letterless_word_ratio"],
        " ".join(word for word in prose(40, 0).split() if len(word) > 3): [
            "stop_word_ratio"
        ],
        " ".join(f"{word} {word}" for word in prose(20, 0).split()): ["stutter_ratio"],
        "\n".join([prose(90, 0), *["again"] * 4]): ["dup_line_ratio"],
        "\n".join(f"• {line}" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
    }
    docs_df = documents(spark, [(n, text, "web", "en") for n, text in enumerate(cases)])
    actual = collect_sorted_tuples(
        evaluate_quality(docs_df), "doc_id", "failed", "kept"
    )
    assert [row[1:] for row in actual] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_filter_returns_valid_rows_unchanged(spark):
    finnish = " ".join(f"sana{letter}" for letter in "abcdefghijklmnopqrstu")
    valid_rows = [
        (None, prose(30, 0)),
        (1, finnish, None, "fi"),
        (1, finnish, None, "fi"),
    ]
    filtered_df = filter_by_quality(
        documents(spark, [*valid_rows, (2, None), (3, finnish, None, "en")])
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, valid_rows)
    )
    assert filter_by_quality(documents(spark, []).drop("lang")).count() == 0


def test_supports_custom_rules(spark):
    docs_df = documents(spark, [(1, "two words"), (2, "just three words")])
    assert collect_sorted_tuples(
        filter_by_quality(docs_df, [QualityRule("n_words", most=2)]), "doc_id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(docs_df, [QualityRule("beauty", least=1)])


def test_filtered_plan_tokenizes_once_without_shuffle_or_python_udf(
    spark, small_shop, plan_of
):
    plan = plan_of(
        evaluate_quality(Corpus(spark, small_shop).documents()).filter("kept")
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_quality_results_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    quality_df = evaluate_quality(Corpus(spark, data_dir).documents()).join(
        labels_df, "doc_id"
    )
    pairs = collect_sorted_tuples(quality_df.filter("n_words >= 20"), "quality", "kept")
    assert sum(label == predicted for label, predicted in pairs) >= 0.98 * len(pairs)
