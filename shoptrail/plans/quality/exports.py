"""Validate CSV exports before they are published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.text import split_csv_record
from shoptrail.operators.exports import extract_file_headers, join_lines_to_headers
from shoptrail.schema import WIRE_NAMES
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize


def export_faults(lines: DataFrame) -> DataFrame:
    """Count header/schema mismatches and empty, malformed or duplicate lines per file."""
    headers = materialize(extract_file_headers(lines))
    missing = array_except(lit(list(WIRE_NAMES)), "header_names")
    unknown = F.filter("header_names", lambda name: ~name.isin(*WIRE_NAMES))
    header_stats = headers.select(
        "file_id",
        size(missing).alias("missing_names"),
        size(unknown).alias("unknown_names"),
    )

    text = col("line_text")
    field_count_diff = size(split_csv_record(text)) - size("header_names")
    # Group duplicate lines by digest to avoid shuffling the full line text.
    distinct_lines = (
        join_lines_to_headers(lines, headers)
        .groupBy(
            "file_id",
            unhex(sha2(text, 256)).alias("digest"),
            (text != "").alias("is_record"),
            (text == col("header_text")).alias("is_header"),
            field_count_diff.alias("surplus"),
        )
        .agg(count("*").alias("copies"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    is_record = col("is_record")
    line_stats = distinct_lines.groupBy("file_id").agg(
        count_lines_if(is_record).alias("records"),
        count_lines_if(~is_record).alias("empty_lines"),
        count_lines_if(is_record & (col("surplus") < 0)).alias("short_records"),
        count_lines_if(is_record & (col("surplus") > 0)).alias("long_records"),
        count_lines_if(is_record & col("is_header")).alias("header_repeats"),
        (count_lines_if(is_record) - count_if(is_record)).alias("repeated_records"),
    )
    return header_stats.join(line_stats, "file_id", "left").fillna(0)


@query(sql="export_faults")
def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and records of each CSV export against the hit schema."""
    return export_faults(Dataset(spark, data_dir).export_lines())
