"""Read CSV export files with Spark's CSV reader, using per-file headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    monotonically_increasing_id,
    size,
    struct,
)

from shoptrail.operators.exports import Exports, extract_file_headers
from shoptrail.workspace import measure, stored

MAX_CELL_CHARS = 1_000_000


def read_export_files(
    spark: SparkSession,
    path: str,
    charset: str = "UTF-8",
    multi_line: bool = True,
    longest_cell: int = MAX_CELL_CHARS,
) -> Exports:
    """Read the headers and records of the files at ``path``, using file paths as ``file_id``.

    Cells are read by position, so headers may differ between files. A quote inside an unquoted
    cell is treated as a literal. A cell longer than ``longest_cell`` characters, typically caused
    by an unclosed quote, fails the job. ``charset`` must have ASCII-compatible line endings.

    Cells may contain line breaks, so each file is read by a single task. If they contain none,
    disable ``multi_line`` to make large files splittable.
    """
    headers = stored(_read_headers(spark, path, charset))
    num_columns = measure(headers, widest=F.max(size("header_names"))).widest or 1
    cells = spark.read.csv(
        path,
        ", ".join(f"cell_{index} string" for index in range(num_columns)),
        header=True,
        encoding=charset,
        escape='"',
        multiLine=multi_line,
        maxCharsPerColumn=longest_cell,
    )
    records = cells.select(
        col("_metadata.file_path").alias("file_id"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "line_no"
        ),
        array(*cells.columns[:num_columns]).alias("cells"),
    )
    return Exports(headers, records)


def _read_headers(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Read the column names from the first non-empty line of each file."""
    lines = (
        spark.read.text(path)
        .filter((col("_metadata.file_block_start") == 0) & (col("value") != ""))
        .select(
            col("_metadata.file_path").alias("file_id"),
            monotonically_increasing_id().alias("line_no"),
            decode(col("value").cast("binary"), charset).alias("line_text"),
        )
    )
    return extract_file_headers(lines).select("file_id", "header_names")
