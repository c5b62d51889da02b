"""Rabin-Karp rolling hashes of word windows, and a compact shuffle for per-window entries.

A corpus has about one window per word. One row per window would take several times the corpus size
on disk, so each task packs its entries into one row of arrays per target partition. After the
shuffle they are exploded back into rows, which Spark can sort, count and spill.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from shoptrail.llm.chunking import split_batches
from shoptrail.workspace import Scratch, session_settings, get_shuffle_partitions

# The bases are odd so that their powers are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# Hashing holds about twenty 64-bit values per word, all outside the executor heap.
_CHUNK_BYTES = 1024 * 1024
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * _CHUNK_BYTES}

# A chunk's entries: one 64-bit partition key per entry, plus the payload columns.
Entries = tuple[np.ndarray, Mapping[str, np.ndarray]]


class HashedWords:
    """A batch of texts split on ASCII whitespace, stored as a flat array of 64-bit word hashes."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        token_ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self._hashes = pd.util.hash_array(vocabulary, categorize=False)[
            token_ids[is_word]
        ]
        self.counts = np.bincount(row_indices, minlength=len(texts))

    def windows(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and starting word offset of each window.

        If ``short_texts`` is set, a text with words but fewer than ``width`` counts as one window.
        """
        counts = np.maximum(self.counts - width + 1, short_texts & (self.counts > 0))
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            row_indices,
            np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
        )

    def hashes(
        self, row_indices: np.ndarray, starts: np.ndarray, width: int, base: int
    ) -> np.ndarray:
        """Compute each window's polynomial hash with ``base``, in constant time per window."""
        text_ends = np.cumsum(self.counts)
        flat_starts = (text_ends - self.counts)[row_indices] + starts
        prefix_sums = np.zeros(len(self._hashes) + 1, np.uint64)
        np.cumsum(self._hashes * self._powers(base), out=prefix_sums[1:])
        window_sums = (
            prefix_sums[np.minimum(flat_starts + width, text_ends[row_indices])]
            - prefix_sums[flat_starts]
        )
        return window_sums * self._powers(pow(base, -1, 1 << 64))[flat_starts]

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._hashes), base, np.uint64))


def split_batches_for_hashing(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield chunks small enough to hash, then free Arrow memory so idle workers don't hold it."""
    yield from split_batches(batches, size=_CHUNK_BYTES)
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function where each output bit depends on all input bits."""
    return pd.util.hash_array(values.astype(np.uint64))


def shuffle_entries(
    texts: DataFrame,
    entries_of: Callable[[pa.RecordBatch], Entries],
    column_types: Mapping[str, str],
    filter_entries: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    passes: int,
) -> DataFrame:
    """Co-locate entries by partition key and materialize the output of ``filter_entries``.

    ``filter_entries`` receives the columns in ``column_types`` plus ``bucket``. Grouping by keys
    that include the bucket needs no further shuffle. The key space is split across ``passes`` scans
    of the texts to reduce peak disk usage.

    Rows are deduplicated within each chunk, using all columns except ``text`` as the key.
    """
    buckets = get_shuffle_partitions(texts.sparkSession)
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} array<{dtype}>" for name, dtype in column_types.items()),
        ]
    )

    # Entries depend on chunk boundaries, so sort to make a retried task emit the same entries.
    texts = texts.sortWithinPartitions(texts.drop("text").columns)

    def run_pass(turn: int) -> DataFrame:
        pack = partial(
            _pack_entries,
            entries_of=entries_of,
            buckets=buckets,
            turn=turn,
            passes=passes,
        )
        packed = texts.mapInArrow(pack, schema).repartitionById(buckets, "bucket")
        return scratch.store(
            filter_entries(packed.select("bucket", inline(arrays_zip(*column_types))))
        )

    with session_settings(texts.sparkSession, _SMALL_BATCH_CONF):
        return reduce(DataFrame.unionByName, map(run_pass, range(passes)))


def _pack_entries(
    batches: Iterable[pa.RecordBatch],
    entries_of: Callable[[pa.RecordBatch], Entries],
    buckets: int,
    turn: int,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_for_hashing(batches):
        is_duplicate = chunk.drop_columns("text").to_pandas().duplicated().to_numpy()
        partition_keys, columns = entries_of(chunk.filter(~is_duplicate))
        bucket_ids, pass_ids = np.divmod(
            (partition_keys >> np.uint64(32)) % (buckets * passes), passes
        )
        selected_indices = np.flatnonzero(pass_ids == turn)
        bucket_ids = bucket_ids[selected_indices].astype(np.min_scalar_type(buckets))
        # A stable sort keeps each document's entries adjacent, so its id compresses well.
        selected_indices = selected_indices[np.argsort(bucket_ids, kind="stable")]
        bucket_sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(bucket_sizes)
        offsets = pa.array(
            np.append(0, np.cumsum(bucket_sizes[nonempty_buckets])), pa.int32()
        )
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[selected_indices])
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"bucket": pa.array(nonempty_buckets, pa.int32()), **list_columns}
        )
