"""Benchmark decontamination: find short benchmark items inside long documents.

Jaccard similarity is near 0 for such pairs, so the search uses containment: the fraction of an
item's shingles that appear in a document. The required MinHash signature length depends on the
set size, so sets are partitioned by size, and each partition is tuned to its bounds (as in
Zhu et al., "LSH Ensemble", 2016).

An item's signature is its bottom-k shingle hashes. A document's signature is all its hashes up to a
cutoff, so it grows with the document and long texts do not reduce recall. The cutoff is the maximum
signature value across the item partitions that the document's partition is large enough to contain.
Candidate pairs with matching signatures are verified against the actual shingles.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_distinct,
    explode,
    least,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import ROW_KEY, with_row_key
from shoptrail.llm.text import (
    min_count_for_share,
    to_exact_fraction,
    let,
    matches,
    shingles,
    window_hashes,
)
from shoptrail.operators.joins import (
    broadcast_if_small,
    look_up,
    broadcast_materialized_if_small,
)
from shoptrail.workspace import materialize

# Partition p holds the sets with 2**p to 2**(p + 1) - 1 shingles.
_SIZE_PARTITIONS = range(31)

# Require two matching signature values so that one common phrase does not create a candidate.
_MIN_SIGNATURE_MATCHES = 2

# Broadcast the signature values of up to about 200,000 items so that only matches are shuffled.
_SIGNATURES_LIMIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class ContainmentSearch:
    """Containment search parameters.

    A document leaks an item if it contains at least ``threshold`` of its ``width``-word shingles.

    Signatures for small partitions have no false negatives; by default this covers items of up to
    67 words. For larger ones, a leak exactly at the threshold is missed with probability at most
    ``miss_chance``, and a full copy is always found. A ``miss_chance`` of 0 makes the search exact
    at every size.
    """

    width: int = 5
    threshold: float = 0.75
    miss_chance: float = 1e-9

    def signature_length(self, partition: int) -> int:
        """Return the bottom-k signature length for items in the given size partition."""
        max_size = 2 ** (partition + 1) - 1
        exact_length = (
            math.floor((1 - to_exact_fraction(self.threshold)) * max_size)
            + _MIN_SIGNATURE_MATCHES
        )
        if not self.miss_chance:
            return min(exact_length, max_size)
        approx_length = next(
            k
            for k in count(_MIN_SIGNATURE_MATCHES)
            if self._chance_to_miss(k) <= self.miss_chance
        )
        return min(exact_length, approx_length)

    def _chance_to_miss(self, length: int) -> float:
        return sum(
            math.comb(length, n_matches)
            * self.threshold**n_matches
            * (1 - self.threshold) ** (length - n_matches)
            for n_matches in range(_MIN_SIGNATURE_MATCHES)
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    Columns: ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``.

    ``items`` has ``item_id`` and ``text``. Tokens are lowercased sequences of letters and digits,
    so punctuation and whitespace do not affect matching. A text shorter than the shingle width
    becomes a single shingle; such an item only matches a document with exactly those tokens. Null
    and empty texts match nothing.

    Null ids are preserved, and rows with the same id and text are deduplicated. Other columns are
    ignored. The result is empty if either input is empty.
    """
    return _compute_leaks(docs, items, search).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, leaving the columns unchanged."""
    contaminated_keys = broadcast_if_small(
        _compute_leaks(docs, items, search).select(*ROW_KEY).distinct()
    )
    return look_up(with_row_key(docs), contaminated_keys, ROW_KEY, "anti").select(
        "row.*"
    )


def _compute_leaks(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    tokens = matches(lower("text"), r"[\p{L}\p{M}\p{N}]+")
    keyed_items = items.select("item_id", "text").distinct()
    keyed_items = keyed_items.withColumn("item", xxhash64("item_id", "text"))
    keyed_docs = with_row_key(docs).drop("row")

    hashes = window_hashes(tokens, search.width)
    index = materialize(_item_signatures(keyed_items, hashes, search))
    signature_values = broadcast_materialized_if_small(
        index.select("value"), _SIGNATURES_LIMIT_BYTES
    )
    signature_matches = _document_signatures(keyed_docs, hashes, index, search).join(
        signature_values, "value", "semi"
    )
    candidates = (
        look_up(signature_matches, broadcast_materialized_if_small(index), ["value"])
        .groupBy(*ROW_KEY, "item", "agreements")
        .agg(count_distinct("value").alias("agreed"))
        .filter(col("agreed") >= col("agreements"))
        .select(*ROW_KEY, "item")
    )
    overlaps = _count_shared_shingles(
        materialize(candidates), keyed_docs, keyed_items, shingles(tokens, search.width)
    )
    min_shared = min_count_for_share(
        to_exact_fraction(search.threshold), col("n_shingles")
    )
    containment = col("n_shared") / col("n_shingles")
    return overlaps.filter(col("n_shared") >= min_shared).withColumn(
        "containment", containment
    )


def _count_shared_shingles(
    candidates: DataFrame, docs: DataFrame, items: DataFrame, shingle_array: Column
) -> DataFrame:
    """Count how many of the item's ``n_shingles`` each candidate document has, as ``n_shared``.

    Each document is shingled once, even if it contains the entire benchmark.
    """
    shingle_sets = items.join(candidates.select("item").distinct(), "item").withColumn(
        "runs", shingle_array
    )
    n_shingles = F.size("runs").cast("long").alias("n_shingles")
    item_shingles = materialize(
        shingle_sets.select(
            "item", "item_id", n_shingles, explode("runs").alias("shingle")
        )
    )
    candidate_shingles = look_up(
        candidates, broadcast_materialized_if_small(item_shingles), ["item"]
    )

    candidate_doc_keys = broadcast_materialized_if_small(
        candidates.select(*ROW_KEY).distinct()
    )
    doc_shingles = (
        look_up(docs, candidate_doc_keys, ROW_KEY, "semi")
        .select(*ROW_KEY, explode(shingle_array).alias("shingle"))
        .join(
            broadcast_materialized_if_small(item_shingles.select("shingle")),
            "shingle",
            "semi",
        )
        .distinct()
    )
    return (
        look_up(candidate_shingles, doc_shingles, [*ROW_KEY, "shingle"], "semi")
        .groupBy(*ROW_KEY, "item", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .drop("item")
    )


def _size_partition(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _item_signatures(
    items: DataFrame, hashes: Column, search: ContainmentSearch
) -> DataFrame:
    """Return one row per ``value`` in each item's signature.

    Shingles shared by several items are selected last. Otherwise every document that quotes their
    common instruction would be a candidate for all of them. Such a signature is a biased sample of
    its item, so it uses the length that guarantees no false negatives.
    """
    item_hashes = items.select("item", explode(array_distinct(hashes)).alias("value"))
    sorted_hashes = sort_array(collect_list(struct("count", "value")))["value"]
    hash_sets = (
        look_up(item_hashes, item_hashes.groupBy("value").count(), ["value"])
        .groupBy("item")
        .agg(sorted_hashes.alias("hashes"), (F.max("count") == 1).alias("is_fair"))
    )

    lengths = lit(
        [search.signature_length(partition) for partition in _SIZE_PARTITIONS]
    )
    size = F.size("hashes")
    min_shared = min_count_for_share(to_exact_fraction(search.threshold), size)
    exact_length = size - min_shared + _MIN_SIGNATURE_MATCHES
    length = when(col("is_fair"), lengths[_size_partition(size)]).otherwise(
        exact_length
    )
    return hash_sets.select(
        "item",
        _size_partition(size).alias("partition"),
        least(min_shared, lit(_MIN_SIGNATURE_MATCHES)).alias("agreements"),
        explode(F.slice("hashes", 1, length)).alias("value"),
    )


def _document_signatures(
    docs: DataFrame, hashes: Column, index: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return one row per ``value`` in each document's signature."""
    max_hashes = dict(index.groupBy("partition").agg(F.max("value")).collect())

    def get_hash_cutoff(doc_partition: int) -> Column:
        eligible_hashes = (
            max_hash
            for p, max_hash in max_hashes.items()
            if search.threshold * 2**p < 2 ** (doc_partition + 1)
        )
        return lit(max(eligible_hashes, default=None)).cast("long")

    def build_signature(doc_hashes: Column) -> Column:
        cutoff_expr = array(*map(get_hash_cutoff, _SIZE_PARTITIONS))[
            _size_partition(F.size(doc_hashes))
        ]
        return let(
            cutoff_expr,
            lambda cutoff: F.filter(doc_hashes, lambda value: value <= cutoff),
        )

    return docs.select(*ROW_KEY, explode(let(hashes, build_signature)).alias("value"))
