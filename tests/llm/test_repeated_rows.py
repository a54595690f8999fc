"""Data skew tests where duplicates of one row, with or without an ID, exceed the per-task limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import frames
from millrace.llm.frames import join_back, row_key
from millrace.llm.mixing import mixed_documents, plan_mix, round_robin_weights
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.sharding import shard_documents
from millrace.session import session_defaults
from tests.comparing import assert_same_rows

ROW_COUNTS = {
    (None, "no id"): 60,
    (None, "lone"): 1,
    (7, "a b"): 40,
    (8, "a b"): 2,
    (9, "c"): 1,
}
CONFLICTING_COLUMNS = ["row", "key", "place", "number", "_nth", "_slice", "_key", "a.b"]


@pytest.fixture
def docs(table, monkeypatch):
    monkeypatch.setattr(frames, "REPEATS_PER_TASK", 4)
    df = table(
        "doc_id bigint, text string", *Counter(ROW_COUNTS).elements()
    ).repartition(3)
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in ("source", *CONFLICTING_COLUMNS)]
    )


def test_duplicates_are_numbered_consecutively_across_tasks(spark, docs):
    join_keys = docs.filter("text != 'c'").select(row_key().alias("key")).distinct()
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = join_back(
            docs,
            join_keys,
            lambda _, index: {"no": index, "task": F.spark_partition_id()},
        )
        rows = numbered.collect()
    assert numbered.columns == [*docs.columns, "no", "task"]
    expected = [
        (*key, index)
        for key, count in ROW_COUNTS.items()
        for index in range(count)
        if key[0] != 9
    ]
    assert Counter((row.doc_id, row.text, row.no) for row in rows) == Counter(expected)
    assert len({row.task for row in rows if row.text == "no id"}) > 1


def test_slots_are_independent_of_per_task_duplicate_limit(docs, monkeypatch):
    low_limit_result = shard_documents(docs, 2)
    monkeypatch.setattr(frames, "REPEATS_PER_TASK", 1_000)
    assert_same_rows(low_limit_result, shard_documents(docs, 2))


def test_near_dedup_keeps_one_row_per_duplicate_group(docs):
    deduplicated = drop_near_duplicates(docs).select("doc_id", "text")
    assert_same_rows(
        deduplicated, [(None, "no id"), (None, "lone"), (7, "a b"), (9, "c")]
    )


def test_mix_includes_every_duplicate(docs):
    mix = plan_mix(docs, round_robin_weights([1]), total_share=2, max_epochs=2)
    mixed_counts = Counter(
        (row.doc_id, row.text) for row in mixed_documents(docs, mix).collect()
    )
    assert mixed_counts == {key: 2 * count for key, count in ROW_COUNTS.items()}
