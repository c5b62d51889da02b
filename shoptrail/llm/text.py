"""Column expressions that cut a text into words and runs of words."""

import string
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)

# ASCII white space, as the inside of a character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once.

    Without this, an expression is computed anew wherever it is named: once for every element
    inside an array function, and again in every filter that is pushed below its projection.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Every match of the pattern, in order; none in a null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: Column) -> Column:
    """What stands between ASCII white space, unchanged."""
    return matches(text, WORD_PATTERN)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def windows(tokens: Column, width: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of each run of ``width`` tokens, in order.

    Fewer tokens than that make one run, filled up with nulls; no tokens make none.
    """

    def runs(known: Column) -> Column:
        firsts = F.slice(known, 1, greatest(size(known) - width + 1, lit(1)))
        return transform(
            firsts,
            lambda first, at: combine(
                first, *(get(known, at + k) for k in range(1, width))
            ),
        )

    return let(tokens, runs)


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash for each of the :func:`windows`."""
    return windows(tokens, width, xxhash64)


def shingles(tokens: Column, width: int) -> Column:
    """The distinct :func:`windows`, as texts."""
    return array_distinct(windows(tokens, width, lambda *run: concat_ws(" ", *run)))


def to_exact_fraction(share: float) -> Fraction:
    """A threshold as the decimal that it was written as, so that ties are decided exactly."""
    if not 0 < share <= 1:
        raise ValueError("a threshold must be above 0 and at most 1")
    return Fraction(share).limit_denominator(1_000_000)


def min_count_for_share(share: Fraction, whole: Column) -> Column:
    """The smallest count that makes up ``share`` of ``whole``."""
    raised = whole.cast("long") * share.numerator + share.denominator - 1
    return call_function("div", raised, lit(share.denominator)).cast("int")
