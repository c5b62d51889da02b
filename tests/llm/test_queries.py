"""Tests for the named corpus queries, checked against their reference SQL."""

import zlib

import pytest

from shoptrail.catalog import load_sql
from shoptrail.llm import queries
from tests.comparing import assert_equals_sql, fetch_sql_rows
from tests.samples import collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "sql_name"),
    [
        (queries.benchmark_leaks, "contained_items"),
        (queries.near_duplicates, "jaccard_classes"),
        (queries.curriculum_mix, "source_targets"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.license_labels, "license_phrases"),
        (queries.repeated_passages, "words_after_passage_removal"),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, sql_name):
    data_dir = str(data_root / "sf0.01")
    assert_equals_sql(query(spark, data_dir), load_sql(sql_name), data_dir)


def test_manifest_lists_every_document_with_checksum(spark, small_shop):
    texts = fetch_sql_rows(
        "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id", small_shop
    )
    manifest = collect_sorted_tuples(queries.shard_manifest(spark, small_shop))
    assert [row[:3] for row in manifest] == [
        (n, len(t) + 16, zlib.crc32(t)) for n, t in texts
    ]
    assert {row[4:6] for row in manifest} == {
        (n % 40, n // 40) for n in range(len(texts))
    }
