"""Substring deduplication: remove passages that already appear in an earlier document.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark finds the first document for
each hash, and the windows in later documents are merged into maximal intervals to remove (see Lee
et al., "Deduplicating Training Data Makes Language Models Better", 2022). Windows are compared by
a 96-bit hash: among 2**45 windows, the probability of a collision is below 1%.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.rolling import (
    BASE,
    SECOND_BASE,
    Entries,
    HashedWords,
    shuffle_entries,
    mix64,
)
from shoptrail.llm.text import WHITESPACE_CHARS, WORD_PATTERN, let, matches
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.workspace import Scratch

WINDOW_WORDS = 50

# The tag is a hash of the text that distinguishes documents sharing an id.
_DOCUMENT_KEY = ["doc_id", "tag"]
_ENTRY_TYPES = {
    "hash": "long",
    "check": "int",
    "doc_id": "long",
    "tag": "int",
    "start": "int",
    "settled": "int",
}


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, passes: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text`` and the ``removed`` intervals.

    A word is removed if it lies in a window of ``width`` words that also occurs in a document with
    a smaller id. Words are compared without normalization, and windows are matched against the
    original input. Intervals have a ``start`` and an exclusive ``end``, as 0-based word offsets.
    Remaining words keep their trailing whitespace. More ``passes`` use less disk but take longer.

    Null, empty and short texts are left unchanged, as are repeats within one document. Rows with
    the same id are all returned and are not deduplicated against each other. Rows with a null id
    are unchanged and cause no removals. Other columns are ignored; empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"), "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        repeated_windows = shuffle_entries(
            texts.where(isnotnull("doc_id")),
            partial(_build_window_entries, width=width),
            _ENTRY_TYPES,
            partial(_find_repeated_windows, width=width),
            scratch,
            passes,
        )
        intervals = broadcast_if_small(_merge_intervals(repeated_windows))
    text, removed = col("text"), col("removed")
    return texts.join(intervals, _DOCUMENT_KEY, "left").select(
        "doc_id",
        when(removed.isNull(), text)
        .otherwise(_remove_intervals(text, removed))
        .alias("text"),
        coalesce(removed, array()).alias("removed"),
    )


def _build_window_entries(chunk: pa.RecordBatch, width: int) -> Entries:
    """Build one entry per window for the lowest-id document in the chunk that contains it.

    The chunk's other windows are known duplicates. They are run-length encoded in ``settled`` and
    their hashes are salted to avoid skew, so a very common passage reaches its task once per chunk.
    """
    words = HashedWords(chunk["text"])
    rows, starts = words.windows(width)
    hashes = words.hashes(rows, starts, width, BASE)
    doc_ids = chunk["doc_id"].to_numpy()[rows]

    codes, unique_hashes = pd.factorize(hashes)
    first_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > first_doc_ids[codes]
    emitted = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)))
    run_lengths = np.diff(emitted, append=len(rows)) * is_duplicate[emitted]

    rows = rows[emitted]
    starts = starts[emitted]
    doc_ids = doc_ids[emitted]
    hashes = hashes[emitted]
    hashes = np.where(run_lengths > 0, mix64(hashes ^ mix64(doc_ids)), hashes)
    check_hashes = words.hashes(rows, starts, width, SECOND_BASE) >> np.uint64(32)
    return hashes, {
        "hash": hashes.view(np.int64),
        "check": check_hashes.astype(np.int32),
        "doc_id": doc_ids,
        "tag": chunk["tag"].to_numpy()[rows],
        "start": starts.astype(np.int32),
        "settled": run_lengths.astype(np.int32),
    }


def _find_repeated_windows(entries: DataFrame, width: int) -> DataFrame:
    first_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "check", "bucket"))
    end = col("start") + greatest("settled", lit(1)) + width - 1
    return (
        entries.withColumn("first", first_doc_id)
        .where((col("settled") > 0) | (col("doc_id") > col("first")))
        .select(*_DOCUMENT_KEY, "start", end.alias("end"))
    )


def _merge_intervals(repeated_windows: DataFrame) -> DataFrame:
    """Merge a document's overlapping or adjacent intervals. Its word count bounds their number."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeated_windows.withColumn("opens", col("start") > max_previous_end)
        .withColumn("interval", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_intervals(text: Column, intervals: Column) -> Column:
    def join_remaining_tokens(tokens: Column) -> Column:
        def join_range(start: Column, end: Column) -> Column:
            span = transform(sequence(start, end - 1), lambda index: tokens[index])
            return when(start < end, array_join(span, ""))

        starts = array_prepend(intervals["end"], 0)
        ends = array_append(intervals["start"], size(tokens))
        return array_join(zip_with(starts, ends, join_range), "")

    return let(
        matches(text, f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), join_remaining_tokens
    )
