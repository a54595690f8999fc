"""Test the output of publishing jobs after three batches, a crash and a restart."""

from dataclasses import replace

import pytest
from millrace.plans import index
from millrace.plans.words.streams import SENTENCES
from millrace.session import session_defaults
from millrace.streaming.publishing import OutputLog

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Job name -> (expected record count, column that increases across a key's updates).
PUBLISHERS = {
    "audited_windows": (36, "readings"),
    "dedupe": (54, "record_ts"),
    "event_timing": (72, "record_ts"),
    "final_window_stats": (12, None),
    "heating_bills": (12, "ts_ms"),
    "line_split": (24, None),
    "plausibility_filter": (54, "record_ts"),
    "price_moves": (3, "quotes"),
    "running_word_count": (24, "count_so_far"),
    "window_counts": (18, "readings"),
    "window_updates": (27, "readings"),
    "word_count": (9, "occurrences"),
    "word_follow": (24, "record_ts"),
}


def test_hot_key_is_written_in_order_by_multiple_tasks(spark, inbox):
    hot_key_df = spark.range(1_000).selectExpr(
        "'t' AS topic", "'hot' AS msg_key", "-id AS turn"
    )
    with session_defaults(spark, LARGE_SCALE_CONF):
        OutputLog(replace(inbox.run, partitions=3), ["turn"]).commit(hot_key_df, 0)
    log_df = spark.read.parquet(inbox.run.output)
    assert len(log_df.inputFiles()) > 1
    assert [row.turn for row in log_df.orderBy("offset_no").collect()] == list(
        range(-999, 1)
    )
