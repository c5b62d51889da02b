"""Integration tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run, sharding
from shoptrail.workspace import stored
from tests.llm.samples import documents, replace_words, prose
from tests.samples import collect_dicts, table


def write_benchmark(spark, data_dir, *texts: str) -> None:
    items_df = table(spark, "item_id long, text string", list(enumerate(texts)))
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(60, n), ["a", "b", None][n % 3], "en") for n in range(90)]
    low_quality = [(90, None), (91, "too short")]
    duplicates = [(92, replace_words(clean[0][1], 30)), clean[1]]
    contaminated = [(93, f"{prose(200, 93)} {prose(20, 'item')}")]
    write_benchmark(spark, tmp_path, prose(20, "item"))

    docs_df = input_df = documents(
        spark, clean + low_quality + duplicates + contaminated
    )
    ids_by_stage = {}
    for name, stage in STAGES:
        assert docs_df.columns == input_df.columns
        result_df = stage(spark, docs_df, str(tmp_path))
        ids_by_stage[name] = [row["doc_id"] for row in collect_dicts(result_df)]
        docs_df = stored(result_df)

    assert sorted(ids_by_stage["quality_rules"]) == sorted([*range(90), 1, 92, 93])
    assert sorted(ids_by_stage["near_duplicates"]) == [*range(90), 93]
    assert sorted(ids_by_stage["decontamination"]) == list(range(90))
    assert Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"]) == {
        0: 15,
        1: 30,
        2: 45,
    }
    assert Counter(ids_by_stage["sharding"]) == Counter(ids_by_stage["mixing"])
    sharded_rows = collect_dicts(docs_df.orderBy("slot"))
    for shard in range(40):
        mixed_ids = iter(ids_by_stage["mixing"])
        assert all(
            row["doc_id"] in mixed_ids for row in sharded_rows if row["shard"] == shard
        )


def test_slots_preserve_order_when_part_numbers_exceed_five_digits(spark, tmp_path):
    for part_number, ids in ((99_999, range(100)), (100_000, range(100, 200))):
        part_table = pa.table({"doc_id": list(ids), "text": [prose(5, n) for n in ids]})
        pq.write_table(part_table, tmp_path / f"part-{part_number}.parquet")
    sharded_df = sharding(spark, spark.read.parquet(str(tmp_path)), str(tmp_path))
    assignments = sorted(
        (row["shard"], row["slot"], row["doc_id"]) for row in collect_dicts(sharded_df)
    )
    assert assignments == sorted(assignments, key=lambda row: (row[0], row[2]))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, prose(20, "item"))
    assert run(spark, str(tmp_path)).count() == 0
