"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import table

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row text_hash size count hash tag start node key group rank place shingle value item label "
    "score kept words position block target n_words component_id removed spans path"
).split()


def documents(spark: SparkSession, rows: list[tuple], tasks: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions.

    Each row holds ``doc_id``, ``text`` and optionally ``source`` and ``lang``.
    """
    docs_df = table(spark, "doc_id long, text string, source string, lang string", rows)
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    ).repartition(tasks)


def prose(num_words: int, seed: object) -> str:
    """Generate English-like text that shares no passages with text from other seeds."""
    choices = random.Random(str(seed)).choices
    return " ".join(
        (
            choices(["the", "of", "and"])[0]
            if n % 4 == 3
            else "".join(choices("bdeiklmnorstu", k=6))
        )
        for n in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions altered."""
    return " ".join(
        word + "x" * (n in positions) for n, word in enumerate(text.split())
    )


def runs(words: list, width: int) -> list[tuple]:
    """Return all n-grams of ``width`` words, or one partial n-gram for shorter non-empty input."""
    return [
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    ]


def split(text: str | None) -> list[bytes]:
    """Tokenize ``text`` on ASCII whitespace."""
    return (text or "").encode().split()
