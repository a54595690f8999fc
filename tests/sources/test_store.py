from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.scratch import new_scratch_path, get_checkpoint_dir
from millrace.sources.store import RollingStore, Store
from millrace.sources.topics import (
    RECORD_SCHEMA,
    atomic_publish,
    scan_partition,
    scan_topics,
)
from tests.building import inject_failure, assign_offsets, make_record
from tests.comparing import assert_same_rows


def test_multi_table_commit_is_atomic(spark, output):
    store, df = Store(spark, output), spark.range(4)
    store.write_tables({"a": df, "b": df})
    with pytest.raises(PySparkException):
        store.write_tables(
            {"a": spark.range(9), "b": inject_failure(df, F.col("id") == 3)}
        )
    assert store.versions() == [0]
    assert store.read("id bigint", "a").count() == 4


def test_concurrent_writes_to_same_version_keep_only_first_commit(spark, output):
    store = Store(spark, output)
    with pytest.raises(Py4JJavaError), store.transaction(0):
        store.write(spark.range(2), 0)
    assert store.read("id bigint").count() == 2


def test_rolling_store_prunes_only_its_own_versions(spark, output):
    Store(spark, output).write_tables({})
    rolling_store = RollingStore(spark, output, keep=2)
    for _ in range(4):
        rolling_store.write_tables({})
    assert rolling_store.versions() == [0, 3, 4]


def test_publish_is_atomic_and_idempotent(spark, table, output):
    messages = [make_record("t", str(n), partition=n % 2, at=9 - n) for n in range(6)]
    records = table(RECORD_SCHEMA, *assign_offsets(messages))
    with pytest.raises(PySparkException):
        atomic_publish(
            inject_failure(records, F.col("msg_body") == "5"), output, batch_no=0
        )
    assert scan_topics(spark, output).isEmpty()
    for batch_no in (0, 0, 1):
        published_df = atomic_publish(records, output, ["record_ts"], batch_no)
        assert_same_rows(published_df.select("msg_body"), records.select("msg_body"))
    partition_df = scan_partition(spark, output, "t", 1).orderBy("offset_no")
    assert [row.msg_body for row in partition_df.collect()] == list("531531")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark)).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
