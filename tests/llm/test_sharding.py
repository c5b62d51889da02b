"""Tests for sharding with balanced label propagation."""

import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoptrail.llm.sharding import (
    assign_shards,
    compute_move_quotas,
    shard_documents,
    write_shards,
)
from tests.llm.samples import documents
from tests.samples import table, collect_sorted_tuples

ROUTES = st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(
    lambda route: len(set(route)) == 2
)


@given(st.dictionaries(ROUTES, st.integers(1, 9)), st.tuples(*[st.integers(0, 5)] * 4))
def test_move_quotas_respect_shard_capacity(demand, free_capacity):
    quotas, remaining_capacity = compute_move_quotas(demand, free_capacity)
    expected = list(free_capacity)
    for (source, target), count in quotas.items():
        assert min(demand[source, target], demand.get((target, source), 0)) <= count
        assert count <= demand[source, target]
        expected[source] += count
        expected[target] -= count
    assert remaining_capacity == expected and min(remaining_capacity) >= 0


def test_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(6)
    ids = rng.sample(range(10_000), 402)
    edges = [rng.sample(ids[start::20], 2) for start in range(20) for _ in range(80)]
    nodes_df = table(spark, "node long", [(node,) for node in ids])
    edges_df = table(spark, "a long, b long", [*edges, (ids[0], -1), (None, ids[0])])

    def count_cut_edges(iterations: int) -> int:
        shard_by_node = dict(
            collect_sorted_tuples(
                assign_shards(nodes_df, edges_df, 4, iterations), "node", "shard"
            )
        )
        assert sorted(Counter(shard_by_node.values()).values()) == [100, 100, 101, 101]
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in edges)

    assert count_cut_edges(5) < count_cut_edges(0) / 3


def test_colocates_duplicate_texts_up_to_shard_capacity(spark, tmp_path):
    texts = ["hot"] * 70 + [f"triple {n}" for n in range(20)] * 3
    texts += [None, "", *map(str, range(68))]
    docs_df = documents(
        spark, [(n % 150 or None, text) for n, text in enumerate(texts)]
    )
    sharded_df = shard_documents(docs_df.withColumn("shard", lit("old")), shards=5)
    rows = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id", "text")

    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(5) for slot in range(40)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[2] or 0))
    shards_per_text = Counter(text for _, text in {(row[0], row[3]) for row in rows})
    assert shards_per_text.pop("hot") <= 3
    assert set(shards_per_text.values()) == {1}

    write_shards(sharded_df, f"{tmp_path}/out")
    assert pq.read_table(tmp_path / "out/shard=3")["slot"].to_pylist() == list(
        range(40)
    )


def test_fewer_rows_than_shards(spark):
    sharded_df = shard_documents(documents(spark, [(1, "w " * 500_000)] * 2))
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [(0, 0), (1, 0)]
