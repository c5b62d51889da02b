"""Threshold-based quality rules, compiled into a single expression over a document's text.

The metrics follow Rae et al., "Scaling Language Models" (2021). Evaluation needs no shuffle and
runs no Python on the executors. Each text is split into words and lines only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.llm.text import WORD_PATTERN, let, window_hashes, words

REPEAT_WINDOW_WORDS = 8

# The most common function words in each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et il la le les par pas pour que qui sur un une",
}

# The (numerator, denominator) counts for each ratio. A zero denominator gives a ratio of 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds for a count or ratio.

    If ``languages`` is set, documents with a null or unlisted ``lang`` always pass the rule.
    """

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    languages: Sequence[str] = ()


QUALITY_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("repeat_word_ratio", most=0.3),
    QualityRule("mean_word_length", least=2, most=12),
    QualityRule("symbol_ratio", most=0.25),
    QualityRule("capital_ratio", most=0.4),
    QualityRule("letterless_word_ratio", most=0.3),
    QualityRule("stop_word_ratio", least=0.02, languages=tuple(STOP_WORDS)),
    QualityRule("stutter_ratio", most=0.3),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``RATIOS``, ``failed`` metrics and ``kept`` flag.

    Rows are evaluated independently, so null and duplicate ids pass through. A null text is treated
    as empty. ``lang`` is optional and other columns are ignored. Empty input produces empty output.
    """
    return docs.select(
        "doc_id", inline(array(_evaluate_rules(docs, rules, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    return docs.filter(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    text = coalesce(col("text"), lit(""))
    language = col("lang") if "lang" in docs.columns else lit(None).cast("string")
    count_fns = _build_count_functions(text, stop_words)

    def compute_counts(parsed: Column) -> Column:
        return struct(
            *(
                count_fn(parsed).cast("long").alias(name)
                for name, count_fn in count_fns.items()
            )
        )

    def apply_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in count_fns} | {
            name: coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))
            for name, (numerator, denominator) in RATIOS.items()
        }
        if unknown := {rule.measure for rule in rules} - metrics.keys():
            raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
        violations = (
            when(_violates_rule(r, metrics[r.measure], language), r.measure)
            for r in rules
        )
        failed = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(value.alias(name) for name, value in metrics.items()),
            failed.alias("failed"),
            (size(failed) == 0).alias("kept"),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(struct(words(text).alias("words"), lines.alias("lines")), compute_counts),
        apply_rules,
    )


def _violates_rule(rule: QualityRule, value: Column, language: Column) -> Column:
    out_of_range = ~value.between(rule.least, rule.most)
    return (
        out_of_range & language.isin(*rule.languages)
        if rule.languages
        else out_of_range
    )


def _build_count_functions(
    text: Column, stop_words: Mapping[str, str]
) -> dict[str, Callable[[Column], Column]]:
    """Map each count name to a function over a struct of ``words`` and non-blank ``lines``."""
    all_stop_words = {word for entry in stop_words.values() for word in entry.split()}
    stop_word_variants = sorted(
        all_stop_words | {word.capitalize() for word in all_stop_words}
    )

    def count_matching(
        field: str, predicate: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda parsed: size(F.filter(parsed[field], predicate))

    return {
        "n_words": lambda parsed: size(parsed.words),
        "word_chars": lambda parsed: length(array_join(parsed.words, "")),
        "n_symbols": lambda _: regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": lambda _: regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": count_matching(
            "words", lambda word: ~word.rlike(r"\p{L}")
        ),
        "n_stop_words": count_matching(
            "words", lambda word: word.isin(stop_word_variants)
        ),
        "n_stutters": lambda parsed: _count_consecutive_repeats(parsed.words),
        "n_repeat_words": lambda parsed: _count_words_in_repeated_windows(parsed.words),
        "n_lines": lambda parsed: size(parsed.lines),
        "n_dup_lines": lambda parsed: size(parsed.lines)
        - size(array_distinct(parsed.lines)),
        "n_bullet_lines": count_matching(
            "lines", lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": count_matching(
            "lines", lambda line: line.rlike(r"(?:\.\.\.|…)\s*$")
        ),
    }


def _count_consecutive_repeats(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda word, i: word == get(tokens, i - 1)))


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW_WORDS)
        disjoint_lengths = transform(
            starts, lambda start, i: F.least(get(starts, i + 1) - start, width)
        )
        return aggregate(disjoint_lengths, lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        repeated_count = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), repeated_count
        ).otherwise(0)

    return let(window_hashes(tokens, REPEAT_WINDOW_WORDS), count_repeated_words)
