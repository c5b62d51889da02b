"""Five-stage pipeline that converts raw documents into training shards.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, data_dir)``. Its output is checkpointed as Parquet in the shared
directory and read back, so losing an executor requires recomputing at most one stage.

Null and empty texts fail the quality rules, long texts are never truncated, and identical rows
count as duplicates. Rows with a null id, language or source are processed normally. Extra
columns are preserved, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from shoptrail.llm.corpus import Corpus
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.jaccard import drop_near_duplicates
from shoptrail.llm.mixing import mix_sources, build_tiered_schedules
from shoptrail.llm.quality import filter_by_quality
from shoptrail.llm.sharding import shard_documents, write_shards
from shoptrail.session import session_builder
from shoptrail.workspace import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return drop_contaminated(docs, Corpus(spark, data_dir).benchmark())


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times, ordered by the tiered curriculum."""
    return mix_sources(docs, build_tiered_schedules(docs))


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each sample a shard and a slot. Slots preserve the input's storage order."""
    # File numbers are padded to five digits, so sort by name length first to keep order past 99,999.
    path = input_file_name()
    sort_keys = [
        length(path),
        path,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return shard_documents(docs, order=sort_keys)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``data_dir`` and return one row per sample, with its shard and slot."""
    docs = Corpus(spark, data_dir).documents()
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    session = session_builder("shoptrail corpus").getOrCreate()
    write_shards(run(session, options.data_dir), options.output)
