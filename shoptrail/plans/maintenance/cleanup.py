"""Clean, recode, deduplicate and filter historical hits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.operators.cleaning import COUNTRY_RECODES, clean, recode_by_rules
from shoptrail.operators.dedup import first_per_key
from shoptrail.operators.row_rules import RowRule, filter_by_rule
from shoptrail.schema import HIT_COLUMNS, HIT_KEY, PLACEHOLDER
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import new_work_folder

RECODED_COLUMNS = ("country", "city", "channel_grouping")


def write_cleaned_hits(
    hits: DataFrame,
    table: SnapshotTable,
    country_recodes: Mapping[str, str | None] = COUNTRY_RECODES,
) -> None:
    """Apply the ingestion cleaning rules to ``hits`` and overwrite ``table`` with the result."""
    table.replace(clean(hits, country_recodes))


def first_versions(
    hits: DataFrame,
    key: Sequence[str] = HIT_KEY,
    order: Sequence[Column | str] = ("loaded_at", *HIT_COLUMNS),
) -> DataFrame:
    """Return the first version of each hit. By default, the hit columns break ties in load time."""
    return first_per_key(hits, key, order)


def build_non_empty_rule(
    missing_values: Sequence[object] = (None, "", PLACEHOLDER)
) -> RowRule:
    """Build a row rule that keeps rows with at least one value not in ``missing_values``."""
    missing_set = frozenset(missing_values)
    return lambda row: not missing_set.issuperset(row.values())


@query(sql="cleaned_hits")
def clean_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw historical hits as a clean table, using the ingestion cleaning rules."""
    table = SnapshotTable(spark, new_work_folder(spark, "clean-hits"))
    write_cleaned_hits(Dataset(spark, data_dir).hits(), table)
    return table.read()


@query(sql="recoded_hits")
def recode_values_from_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled countries, cities and channels using the recode rules table."""
    dataset = Dataset(spark, data_dir)
    return recode_by_rules(dataset.hits(), dataset.recode_rules(), RECODED_COLUMNS)


@query(sql="first_versions")
def dedup_first_by_hit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first stored version of each hit, dropping duplicates and later revisions."""
    return first_versions(Dataset(spark, data_dir).hits())


@query(sql="hits_with_content")
def filter_rows_by_user_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hits with a row-level Python predicate, in this case one that drops empty rows."""
    return filter_by_rule(
        Dataset(spark, data_dir).hits(spread=True), build_non_empty_rule(), HIT_COLUMNS
    )
