"""Named queries that take ``(spark, data_dir)`` and run the corpus operators over full tables.

Each returns a flat report derived from its operator's output. Where the result can be expressed in
plain SQL, this package includes an equivalent ``.sql`` file, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
)

from shoptrail.llm.corpus import Corpus
from shoptrail.llm.decontamination import find_leaks
from shoptrail.llm.jaccard import cluster_near_duplicates
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.mixing import (
    plan_draws,
    build_tiered_schedules,
    build_training_order,
)
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.sharding import shard_documents
from shoptrail.llm.substrings import remove_repeated_passages
from shoptrail.llm.text import words


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 75% of the item."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents(), corpus.benchmark())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate cluster."""
    return cluster_near_duplicates(Corpus(spark, data_dir).documents())


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the tiered curriculum samples per document, ordered by first use."""
    docs = Corpus(spark, data_dir).documents()
    draws = plan_draws(docs, build_tiered_schedules(docs), carry=["doc_id", "source"])
    ordered_draws = build_training_order(draws, undrawn=True)
    return ordered_draws.filter(coalesce("epoch", lit(0)) == 0).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "row.source",
        col("position").alias("first_position"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return evaluate_quality(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        _concat_sorted_distinct(col("failed")).alias("failed_rules"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The base columns cover fixed-phrase matches only."""
    return scan_licenses(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _concat_sorted_distinct(col("places.label")).alias("base_labels"),
        _concat_sorted_distinct(col("labels")).alias("labels"),
        "score",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, with shards balanced by row count.

    The size includes 16 bytes of framing. ``grown_shard`` is null because adding a shard
    redistributes the rows.
    """
    payload = coalesce(col("text"), lit("")).cast("binary")
    entries = Corpus(spark, data_dir).documents()
    entries = entries.select(
        "doc_id",
        (length(payload).cast("long") + 16).alias("size"),
        crc32(payload).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    return shard_documents(entries, group=col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words substring deduplication removes per document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(Corpus(spark, data_dir).documents())
    removed_count = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id", words(col("text")).alias("kept"), removed_count.alias("n_removed")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def _concat_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
