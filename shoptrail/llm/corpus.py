"""Readers for a corpus directory: Parquet tables with fixed names, used by the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

# Composite key that works even with null or repeated ids. Rows that share it are exact duplicates.
ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read training documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read raw crawled web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns, ``text``, and a ``row`` struct of all input columns.

    Nesting the caller's columns prevents name collisions with columns that an operator adds.
    """
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("string").alias("text"),
        struct("*").alias("row"),
    )
