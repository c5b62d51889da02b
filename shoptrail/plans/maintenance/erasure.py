"""Delete the hits of visitors who submitted erasure (right to be forgotten) requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.operators.joins import is_small, look_up
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.placement import ColocatedRows
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import materialize, new_work_folder

_VISITOR_KEY = ["full_visitor_id"]


def erase(
    table: SnapshotTable, requests: DataFrame, audit_table: SnapshotTable
) -> list[str]:
    """Delete the requesting visitors' hits from ``table`` by rewriting the affected partitions.

    ``audit_table`` records ``request_id`` and ``rows_matched`` for each new request, but no visitor
    IDs. It is written first so that a rerun after a failure preserves the original counts.

    Replaced files are deleted immediately if this run wrote them. The library never deletes files
    from another run, so their folders are returned. The audit table's ``finished`` metadata flag
    stays false until the owner has deleted those folders and a later run finds none remaining.
    """
    visitors = materialize(
        requests.filter(present(*_VISITOR_KEY)).select(*_VISITOR_KEY).distinct()
    )
    if is_broadcast := is_small(visitors):
        visitors = broadcast(visitors)
    partition_columns = [table.partition_by] if table.partition_by else []
    match_counts = materialize(
        look_up(table.read(), visitors, _VISITOR_KEY, "left_semi")
        .groupBy(*_VISITOR_KEY, *partition_columns)
        .agg(count("*").alias("rows"))
    )
    _write_audit_records(audit_table, requests, match_counts)

    if partitions := table.partitions_of(match_counts):
        remaining = look_up(table.read(partitions), visitors, _VISITOR_KEY, "left_anti")
        # A broadcast join keeps each file's rows colocated, and each file belongs to one partition.
        table.replace(
            ColocatedRows(remaining) if is_broadcast else remaining, partitions
        )
    table.discard_replaced()
    orphaned_folders = table.unused_folders()
    audit_table.note({"finished": not orphaned_folders})
    return orphaned_folders


def _write_audit_records(
    audit_table: SnapshotTable, requests: DataFrame, match_counts: DataFrame
) -> None:
    if audit_table.exists():
        requests = requests.join(audit_table.read(), "request_id", "left_anti")
    rows_per_visitor = match_counts.groupBy(*_VISITOR_KEY).agg(
        F.sum("rows").alias("rows")
    )
    rows_per_request = look_up(requests, rows_per_visitor, _VISITOR_KEY, "left")
    audit_records = rows_per_request.select(
        "request_id", coalesce("rows", lit(0)).alias("rows_matched")
    )
    audit_table.append(audit_records, {"finished": False})


@query(sql="hits_after_erasure")
def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a copy of the lake table and write an audit trail."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "erasure")
    table = SnapshotTable(spark, f"{work_dir}/hits")
    table.replace(dataset.hits())
    erase(table, dataset.erasure_requests(), SnapshotTable(spark, f"{work_dir}/audit"))
    return table.read()
