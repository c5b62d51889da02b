"""Additive schema evolution of a live lake table, without data rewrites or a checkpoint reset."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BooleanType, StringType

from shoptrail.catalog import query
from shoptrail.operators.added_fields import AddedField
from shoptrail.schema import MESSAGE_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.drills import SCENARIO_CUTOFF
from shoptrail.streaming.ingest import IngestJob
from shoptrail.workspace import new_work_folder

# Fields that newer versions of the shop's tracker send in addition to the standard hit fields.
TRACKER_ADDITIONS = (
    AddedField("device_kind", ("deviceKind",), StringType()),
    AddedField("consent_ads", ("consent", "ads"), BooleanType()),
    AddedField("trial_arms", ("trial.arms",), ArrayType(StringType())),
)


def run_schema_evolution_scenario(
    spark: SparkSession,
    source_topic: FolderTopic,
    work_dir: str,
    added_fields: Sequence[AddedField],
    cutoff: datetime = SCENARIO_CUTOFF,
) -> LakeTable:
    """Ingest messages sent before ``cutoff``, then resume with ``added_fields`` for the rest."""
    topic = FolderTopic(f"{work_dir}/topic", min_tasks=source_topic.min_tasks)
    original_job = IngestJob(
        topic, f"{work_dir}/hits", f"{work_dir}/progress", provenance=True
    )
    evolved_job = replace(original_job, added_fields=added_fields)
    messages = FolderTopic(source_topic.path).read(spark)
    is_before_cutoff = col("msg_time") < cutoff
    for job, message_filter in [
        (original_job, is_before_cutoff),
        (evolved_job, ~is_before_cutoff),
    ]:
        topic.mirror(messages.filter(message_filter))
        job.run(spark)
    return evolved_job.table


@query(sql="hits_with_added_fields")
def widen_lake_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three columns between two ingestion runs, leaving them null in earlier rows."""
    source_topic = Dataset(spark, data_dir).topic()
    work_dir = new_work_folder(spark, "widening")
    hits = run_schema_evolution_scenario(
        spark, source_topic, work_dir, TRACKER_ADDITIONS
    ).read(spark)
    added_columns = [field.name for field in TRACKER_ADDITIONS]
    return hits.select(*MESSAGE_KEY, "full_visitor_id", "hit_time", *added_columns)
