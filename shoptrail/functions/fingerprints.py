"""Row fingerprints for counting duplicates without shuffling wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, isnull, lit, xxhash64

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")


def fingerprint(columns: Sequence[Column | str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as the two ``FINGERPRINT_COLUMNS``.

    Spark's hash skips nulls, so a null mask is hashed too. Using two longs instead of one binary
    value lets aggregations on the fingerprint use Spark's fastest hash map.
    """
    null_mask = array(*map(isnull, columns))
    return [
        xxhash64(lit(name), null_mask, *columns).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
