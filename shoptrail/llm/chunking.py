"""Limit how much text a Python task processes at once, regardless of Spark's Arrow batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's intermediate arrays use about 30 times as much memory as the chunk itself.
CHUNK_BYTES = 4 * 1024 * 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of ``column``; long texts stay whole."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
        for start, end in pairwise([0, *split_indices, batch.num_rows]):
            yield batch.slice(start, end - start)
