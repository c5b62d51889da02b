"""Visit routes through site sections, and frequent sequence mining over those routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnull, lit, size, struct, try_divide

from shoptrail.catalog import query
from shoptrail.functions.hits import has_visit_and_time, is_page_view, present
from shoptrail.functions.times import HOUR, time_bucket
from shoptrail.operators.sequences import with_previous
from shoptrail.operators.subsequences import find_frequent_sequences
from shoptrail.schema import VISIT_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import stored

MIN_VISITS = 10
MIN_SUPPORT_DENOMINATOR = 200


def build_route_steps(hits: DataFrame) -> DataFrame:
    """Sequence each visit's page views by time and section, collapsing consecutive repeats."""
    page_views = hits.filter(
        is_page_view() & has_visit_and_time() & present("page_path_level1")
    ).select(
        struct(*VISIT_KEY).alias("group"),
        col("page_path_level1").alias("item"),
        struct("hit_time", "page_path_level1").alias("position"),
        time_bucket("hit_time", HOUR).alias("block"),
    )
    return (
        with_previous(
            page_views.distinct(), ["group"], col("block"), ["position"], ["item"]
        )
        .filter(~col("previous.item").eqNullSafe(col("item")))
        .select(*page_views.columns, isnull("previous").alias("is_entry"))
    )


def common_sequences(
    hits: DataFrame,
    min_visits: int = MIN_VISITS,
    one_visit_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find frequent subsequences of two or more sections in visit routes, allowing gaps.

    A sequence must occur in at least ``min_visits`` visits and at least ``1 / one_visit_in`` of
    visits. It has no maximum length and may repeat a section. ``support`` is the fraction of visits
    with a route that contain the sequence.
    """
    steps = stored(build_route_steps(hits))
    visit_count = steps.filter("is_entry").count()
    min_support_count = max(min_visits, -(-visit_count // one_visit_in))
    return find_frequent_sequences(steps.drop("is_entry"), min_support_count).select(
        array_join("items", "|").alias("paths"),
        size("items").alias("path_count"),
        col("groups").alias("visits"),
        try_divide("groups", lit(visit_count)).alias("support"),
    )


@query(sql="shared_section_sequences")
def frequent_browse_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of site sections across visits, allowing gaps."""
    return common_sequences(Dataset(spark, data_dir).hits())
