"""Tests for rolling hashes and the shuffle of hash entries."""

import random

import numpy as np
import pyarrow as pa

from shoptrail.llm.rolling import BASE, HashedWords, shuffle_entries, mix64
from shoptrail.workspace import Scratch
from tests.llm.samples import runs, split
from tests.samples import table, collect_sorted_tuples


def test_window_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aé \t\x0b\xa0", k=rng.randrange(40))) for _ in range(300)
    ]
    texts += [None, ""]
    windows = [window for text in texts for window in runs(split(text), 3)]

    words = HashedWords(pa.array(texts))
    hashes = words.hashes(*words.windows(3, short_texts=True), 3, BASE).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_shuffle_deduplicates_rows_within_each_input_partition(spark):
    def build_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        doc_ids = batch["doc_id"].to_numpy()
        return mix64(doc_ids), {"doc_id": doc_ids}

    rows = [(1, "again")] * 3000 + [(2, "once")]
    docs_df = table(spark, "doc_id long, text string", rows).repartition(3)
    with Scratch(spark) as scratch:
        shuffled_df = shuffle_entries(
            docs_df, build_entries, {"doc_id": "long"}, lambda x: x, scratch, passes=2
        )
        assert collect_sorted_tuples(shuffled_df, "doc_id") == [(1,), (1,), (1,), (2,)]
