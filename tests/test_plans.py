"""Physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.operators.merging import VERSION_COLUMNS
from shoptrail.plans.maintenance.cleanup import first_versions
from shoptrail.plans.reports import traffic
from shoptrail.schema import STORED_HIT_SCHEMA
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.streaming.dedup import start_hit_dedup
from shoptrail.streaming.ingest import parse_and_clean_hits
from shoptrail.workspace import session_settings
from tests.samples import append_file, hit

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shop(spark, small_shop) -> Dataset:
    return Dataset(spark, small_shop)


def test_ingest_parses_json_once_without_shuffle_or_python_udfs(shop, plan_of):
    plan = plan_of(parse_and_clean_hits(shop.messages()))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_ingest_codegen_stays_below_jit_method_size_limit(shop, capsys):
    parse_and_clean_hits(shop.messages(), keep=VERSION_COLUMNS).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_product_reports_use_predicate_pushdown_and_column_pruning(shop, plan_of):
    plan = plan_of(traffic.top_products_by_viewers(shop.hits()))
    assert "EqualTo(hit_type,PAGE)" in plan
    assert (
        "ReadSchema: struct<full_visitor_id:string,hit_type:string,product_name:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [traffic.top_products_by_views, first_versions])
def test_rank_limits_apply_before_the_shuffle(shop, plan_of, job):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(job(shop.hits()))
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    df = spark.range(0, 300_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    skew_conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_conf):
        min_df = df.groupBy("key").agg(F.min("value").alias("least"))
        count_above_min = count_if(col("value") > col("least"))
        result_df = look_up(df, min_df, ["key"]).groupBy("key").agg(count_above_min)
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_below_size_limit(spark, plan_of, limit, is_broadcast):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = look_up(
            spark.range(1000), broadcast_if_small(spark.range(100), limit), ["id"]
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path):
    append_file(tmp_path / "lake", [hit("flood"), hit("flood"), hit(None)] * 10_000)
    hits = LakeTable(f"{tmp_path}/lake", STORED_HIT_SCHEMA).read_stream(spark)
    sink = LakeTable(f"{tmp_path}/out")
    query = start_hit_dedup(hits, sink.path, f"{tmp_path}/progress")
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert sink.read(spark).count() == 2
