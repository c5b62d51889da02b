"""Near-duplicate detection and clustering with an exact Jaccard similarity join on word shingles.

Shingles are sorted by ascending corpus frequency. Two sets with enough overlap share a shingle in
their prefixes, and share k if both prefixes are extended by k - 1. Each document chooses k based
on its estimated candidate cost (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
Length, position and bitmap filters prune candidates before verification, with no false negatives.

Clustering avoids enumerating all pairs within a cluster. Identical sets are deduplicated first.
Each document is then compared with the most representative document for each of its prefix
shingles, which clusters a group of near duplicates in linear work. The full join only has to
compare documents that are still in different components.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from shoptrail.llm.corpus import ROW_KEY, with_row_key
from shoptrail.llm.rolling import (
    BASE,
    Entries,
    HashedWords,
    shuffle_entries,
    split_batches_for_hashing,
    mix64,
)
from shoptrail.llm.text import min_count_for_share, to_exact_fraction, let
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.workspace import Scratch, stored

_SET_FINGERPRINT_COLUMNS = ["n_shingles", "high", "low"]
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]

# Cost of comparing one shingle during verification, relative to scanning one posting.
_VERIFY_COST = 0.1


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity criteria and performance settings for the Jaccard join.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. The other settings only affect performance: ``most_matches`` caps the prefix
    extension, each task compares ``tile`` by ``tile`` documents for a frequent shingle, and more
    ``passes`` reduce disk usage when counting shingles.
    """

    width: int = 5
    threshold: float = 0.75
    most_matches: int = 4
    tile: int = 1000
    passes: int = 2


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's smallest id.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    forms a single shingle. Null or blank text has no shingles and never matches. Shingles are
    compared by 64-bit hash, so a collision only matters within a single pair of documents.

    Rows with a null id are dropped. Rows with the same id are treated as one document, using the
    text with the smallest hash. Other columns are ignored. Empty input yields empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        canonical_ids, profiles = _prepare_documents(docs, config, scratch)
        components = _find_components(profiles, config, scratch).withColumnRenamed(
            "node", "original"
        )
        clustered = look_up(canonical_ids, components, ["original"], "left")
        component_id = coalesce("root", "original").alias("component_id")
        return stored(clustered.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's canonical id.

    Pairs have canonical ids ``a`` and ``b`` and their ``similarity``. The second DataFrame maps
    each ``doc_id`` to ``original``, the smallest id with the same set. A cluster of n near
    duplicates yields about n**2 / 2 pairs, so prefer :func:`cluster_near_duplicates` if only
    clusters are needed. Nulls, blank text and duplicate ids are handled as in that function.
    """
    with Scratch(docs.sparkSession) as scratch:
        canonical_ids, profiles = _prepare_documents(docs, config, scratch)
        postings = _build_prefix_postings(profiles).withColumn(
            "root", col("one.doc_id")
        )
        pairs = _verify_candidates(
            _find_cross_component_candidates(postings, config.tile, scratch),
            profiles,
            config,
        )
        return stored(pairs), stored(canonical_ids.select("doc_id", "original"))


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken deterministically by row content. All
    rows with a null id are kept. Only rows with duplicate ids need to be grouped.
    """
    clusters = cluster_near_duplicates(docs, config)
    ids_to_drop = clusters.where(col("doc_id") != col("component_id")).select("doc_id")
    rows = with_row_key(docs).drop("text")
    id_counts = rows.where(isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = stored(id_counts.where(col("count") > 1).select("doc_id"))

    unique_rows = rows.join(
        broadcast_if_small(ids_to_drop.union(duplicate_ids)), "doc_id", "anti"
    )
    retained_duplicate_ids = broadcast_if_small(
        duplicate_ids.join(ids_to_drop, "doc_id", "anti")
    )
    duplicate_rows = look_up(rows, retained_duplicate_ids, ["doc_id"], "semi")
    first_row = min_by("row", struct("text_hash", xxhash64(to_json("row"))))
    deduplicated_rows = duplicate_rows.groupBy("doc_id").agg(first_row.alias("row"))
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _prepare_documents(
    docs: DataFrame, config: JaccardJoin, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical id mapping and the profiles of canonical documents that could match."""
    texts = with_row_key(docs).drop("row").where(isnotnull("doc_id"))
    schema = "doc_id long, text_hash long, n_shingles long, high long, low long"
    fingerprints = scratch.store(
        texts.mapInArrow(partial(_compute_set_fingerprints, width=config.width), schema)
    )
    canonical_ids = scratch.store(_with_canonical_ids(fingerprints))
    canonical_docs = canonical_ids.where(col("doc_id") == col("original"))
    duplicate_keys = fingerprints.select(*ROW_KEY).join(
        canonical_docs, list(ROW_KEY), "anti"
    )
    distinct_texts = texts.join(
        broadcast_if_small(duplicate_keys), list(ROW_KEY), "anti"
    )
    shared_shingles = _find_shared_shingles(distinct_texts, config, scratch)
    return canonical_ids, scratch.store(
        _build_profiles(shared_shingles, canonical_docs, config)
    )


def _build_shingle_sets(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, in row order."""
    words = HashedWords(pc.ascii_lower(chunk["text"]))
    row_indices, starts = words.windows(width, short_texts=True)
    hashes = words.hashes(row_indices, starts, width, BASE)
    is_first = ~pd.Index(hashes + row_indices.astype(np.uint64)).duplicated()
    return row_indices[is_first], hashes[is_first]


def _compute_set_fingerprints(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text's shingle set by its size and two order-independent hash sums."""
    for chunk in split_batches_for_hashing(batches):
        row_indices, hashes = _build_shingle_sets(chunk, width)
        columns = {name: chunk[name] for name in ROW_KEY}
        for name, terms in zip(
            _SET_FINGERPRINT_COLUMNS, (np.uint64(1), mix64(hashes), mix64(~hashes))
        ):
            sums = np.zeros(chunk.num_rows, np.uint64)
            np.add.at(sums, row_indices, terms)
            columns[name] = sums.view(np.int64)
        yield pa.record_batch(columns)


def _with_canonical_ids(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by id and add ``original``, the smallest id with the same shingle set."""
    deduplicated = fingerprints.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash"),
        *(min_by(name, "text_hash").alias(name) for name in _SET_FINGERPRINT_COLUMNS),
    )
    min_ids = (
        deduplicated.where(col("n_shingles") > 0)
        .groupBy(_SET_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("first"))
    )
    canonical_id = coalesce("first", "doc_id").alias("original")
    return look_up(deduplicated, min_ids, _SET_FINGERPRINT_COLUMNS, "left").select(
        *ROW_KEY, "n_shingles", canonical_id
    )


def _build_shingle_entries(chunk: pa.RecordBatch, width: int) -> Entries:
    """Build one entry per document and shingle, pre-aggregating ``count`` within the chunk.

    A shingle's first entry holds the chunk's count. The rest have a count of 0 and are partitioned
    by document to avoid skew, so a frequent shingle sends only one entry per chunk to its task.
    """
    row_indices, hashes = _build_shingle_sets(chunk, width)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    codes, _ = pd.factorize(hashes)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    counts = (np.bincount(codes)[codes] * is_first).astype(np.int32)
    partition_keys = np.where(is_first, hashes, mix64(doc_ids))
    return partition_keys, {
        "shingle": hashes.view(np.int64),
        "doc_id": doc_ids,
        "count": counts,
    }


def _find_shared_shingles(
    texts: DataFrame, config: JaccardJoin, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id``, ``shingle`` and ``frequency`` for shingles found in multiple texts."""

    def filter_shared(entries: DataFrame) -> DataFrame:
        frequency = F.sum("count").over(Window.partitionBy("shingle", "bucket"))
        counted = entries.withColumn("frequency", frequency).drop("bucket")
        return counted.where((col("count") == 0) | (col("frequency") > 1))

    column_types = {"shingle": "long", "doc_id": "long", "count": "int"}
    build_entries = partial(_build_shingle_entries, width=config.width)
    counted = shuffle_entries(
        texts, build_entries, column_types, filter_shared, scratch, config.passes
    )
    frequencies = (
        counted.where(col("count") > 1).select("shingle", "frequency").distinct()
    )
    without_frequency = counted.where(col("count") == 0).select("doc_id", "shingle")
    with_frequency = counted.where(col("count") > 0).drop("count")
    return with_frequency.unionByName(
        look_up(without_frequency, frequencies, ["shingle"])
    )


def _build_profiles(
    shared_shingles: DataFrame, canonical_docs: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Build a join profile for each document with enough shared shingles to reach the threshold.

    Shingles are sorted in global frequency order. Those unique to a document would sort first and
    never match, so only their count is retained.
    """
    sorted_shingles = sort_array(collect_set(struct("frequency", "shingle")))
    min_overlap = min_count_for_share(
        to_exact_fraction(config.threshold), col("n_shingles")
    )
    min_prefix_length = size("shared") - min_overlap + 1
    max_matches = least(min_overlap, lit(config.most_matches))
    return (
        shared_shingles.groupBy("doc_id")
        .agg(sorted_shingles.alias("shared"))
        .join(canonical_docs.select("doc_id", "n_shingles"), "doc_id")
        .where(min_prefix_length >= 1)
        .withColumn(
            "matches",
            _optimal_prefix_matches(
                col("shared.frequency"), min_prefix_length, max_matches
            ),
        )
        .select(
            "doc_id",
            "n_shingles",
            "matches",
            col("shared.shingle").alias("shingles"),
            (min_prefix_length + col("matches") - 1).alias("prefix"),
            _mean_inverse_frequency(col("shared.frequency"), col("n_shingles")).alias(
                "rarity"
            ),
            *(
                _bitmap_word(col("shared.shingle"), k).alias(name)
                for k, name in enumerate(_BITMAP_COLUMNS)
            ),
        )
    )


def _optimal_prefix_matches(
    frequencies: Column, min_prefix_length: Column, max_matches: Column
) -> Column:
    """Choose the required number of prefix matches that minimizes a document's estimated cost.

    Each prefix shingle matches one posting per other document that contains it. Requiring k
    matches leaves at most one candidate to verify for every k matched postings.
    """

    def minimize_cost(freqs: Column) -> Column:
        def estimate_cost(matches: Column) -> Column:
            prefix = F.slice(freqs, 1, min_prefix_length + matches - 1)
            n_postings = aggregate(prefix, lit(0.0), lambda acc, freq: acc + freq - 1)
            cost = n_postings * (1 + _VERIFY_COST * size(freqs) / matches)
            return struct(cost.alias("work"), matches.alias("matches"))

        return array_min(transform(sequence(lit(1), max_matches), estimate_cost))[
            "matches"
        ]

    return let(frequencies, minimize_cost)


def _mean_inverse_frequency(frequencies: Column, n_shingles: Column) -> Column:
    """Average 1 / frequency over all shingles. A cluster's most representative text scores lowest."""
    n_unshared = (n_shingles - size(frequencies)).cast("double")
    return (
        aggregate(frequencies, n_unshared, lambda acc, freq: acc + 1 / freq)
        / n_shingles
    )


def _bitmap_word(shingles: Column, word_index: int) -> Column:
    """Compute one 64-bit word of a bitmap in which each shingle flips a bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    assigned_shingles = F.filter(
        shingles,
        lambda value: pmod(shiftright(value, 6), len(_BITMAP_COLUMNS)) == word_index,
    )
    one = lit(1).cast("long")
    return aggregate(
        assigned_shingles,
        lit(0).cast("long"),
        lambda bits, value: bits.bitwiseXOR(
            call_function("shiftleft", one, pmod(value, 64).cast("int"))
        ),
    )


def _build_prefix_postings(profiles: DataFrame) -> DataFrame:
    """Explode prefixes into one posting per ``shingle``, with filter inputs in the ``one`` struct."""
    profile_columns = [
        "rarity",
        "doc_id",
        "n_shingles",
        "n_shared",
        "matches",
        *_BITMAP_COLUMNS,
    ]
    prefix = posexplode(F.slice("shingles", 1, col("prefix"))).alias(
        "position", "shingle"
    )
    postings = profiles.withColumn("n_shared", size("shingles")).select(
        *profile_columns, prefix
    )
    return postings.select("shingle", struct(*profile_columns, "position").alias("one"))


def _find_components(
    profiles: DataFrame, config: JaccardJoin, scratch: Scratch
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component."""
    postings = _build_prefix_postings(profiles)
    representatives = postings.groupBy("shingle").agg(F.min("one").alias("other"))
    initial_candidates = look_up(postings, representatives, ["shingle"]).where(
        "one.doc_id <> other.doc_id"
    )
    initial_components = connected_components(
        _verify_candidates(initial_candidates, profiles, config)
    )

    postings_with_roots = postings.join(
        initial_components, col("one.doc_id") == col("node"), "left"
    ).select("shingle", "one", coalesce("root", "one.doc_id").alias("root"))
    posting_pairs = _find_cross_component_candidates(
        postings_with_roots, config.tile, scratch
    )
    new_edges = scratch.store(
        _verify_candidates(posting_pairs, profiles, config).select("a", "b")
    )
    return (
        initial_components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(initial_components))
    )


def _find_cross_component_candidates(
    postings: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return pairs of postings, ``one`` and ``other``, with the same shingle and different roots.

    For each shingle, the largest component is excluded from the probe side of the self-join. Long
    posting lists are split into tiles to spread the work across tasks.
    """
    shingle_stats = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
            ceil(F.sum("count") / tile_size).alias("columns"),
        )
    )
    candidate_postings = scratch.store(
        look_up(postings, shingle_stats.where(col("rows") > 0), ["shingle"])
    )

    def assign_tile(count_column: str) -> Column:
        return pmod(xxhash64("one.doc_id"), col(count_column))

    def explode_tiles(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    probe_side = candidate_postings.where(col("root") != col("largest")).select(
        "shingle",
        "one",
        "root",
        assign_tile("rows").alias("row"),
        explode_tiles("columns").alias("column"),
    )
    index_side = candidate_postings.select(
        "shingle",
        col("one").alias("other"),
        nullif(col("root"), col("largest")).alias("other_root"),
        assign_tile("columns").alias("column"),
        explode_tiles("rows").alias("row"),
    )
    posting_pairs = probe_side.join(index_side, ["shingle", "row", "column"])
    return posting_pairs.where(isnull("other_root") | (col("root") < col("other_root")))


def _verify_candidates(
    posting_pairs: DataFrame, profiles: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return pairs ``a`` and ``b`` that pass the filters, prefix match count and exact Jaccard check."""
    left = col("one")
    right = col("other")
    threshold = to_exact_fraction(config.threshold)
    total_size = left.n_shingles + right.n_shingles
    min_overlap = min_count_for_share(threshold / (1 + threshold), total_size)
    required_matches = least(left.matches, right.matches)
    remaining = least(left.n_shared - left.position, right.n_shared - right.position)
    hamming_distance = reduce(
        operator.add,
        (bit_count(left[name].bitwiseXOR(right[name])) for name in _BITMAP_COLUMNS),
    )
    candidates = (
        posting_pairs.where(least(left.n_shared, right.n_shared) >= min_overlap)
        .where(remaining + required_matches - 1 >= min_overlap)
        .where(left.n_shared + right.n_shared - hamming_distance >= 2 * min_overlap)
        .groupBy(
            least(left.doc_id, right.doc_id).alias("a"),
            greatest(left.doc_id, right.doc_id).alias("b"),
            total_size.alias("sizes"),
            min_overlap.alias("overlap"),
            required_matches.alias("matches"),
        )
        .count()
        .where(col("count") >= col("matches"))
    )
    for side in "ab":
        shingle_sets = profiles.select(
            col("doc_id").alias(side), col("shingles").alias(f"set_{side}")
        )
        candidates = look_up(candidates, shingle_sets, [side])
    intersection_size = size(array_intersect("set_a", "set_b"))
    similarity = (intersection_size / (col("sizes") - intersection_size)).alias(
        "similarity"
    )
    return candidates.where(intersection_size >= col("overlap")).select(
        "a", "b", similarity
    )
