"""Tests that operators that shuffle in Python return the same results after shuffle file loss."""

import pytest

from shoptrail.catalog import load_sql
from shoptrail.llm import queries
from tests.comparing import assert_equals_sql
from tests.test_recovery import losing_executor_data


@pytest.mark.parametrize(
    ("query", "sql_name"),
    [
        (queries.near_duplicates, "jaccard_classes"),
        (queries.repeated_passages, "words_after_passage_removal"),
    ],
)
def test_query_recovers_from_intermediate_data_loss(spark, small_shop, query, sql_name):
    with losing_executor_data(spark):
        assert_equals_sql(query(spark, small_shop), load_sql(sql_name), small_shop)
