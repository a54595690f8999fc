import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from millrace.operators.lateness import CLOCK_SCHEMA, drop_late
from millrace.operators.logs import (
    compact,
    consumed_records,
    offset_ranges,
    pending_records,
    resume_from_offsets,
    split_keyed_lines,
)
from millrace.operators.ordered import ROWS_PER_SLICE
from millrace.session import session_defaults
from millrace.sources.tables import SCHEMAS
from millrace.sources.topics import RECORD_SCHEMA
from tests.building import make_arrow_table, assign_offsets, make_record
from tests.comparing import assert_same_rows

# The JVM does not JIT-compile methods larger than this, however often they run.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def stored_log(spark, output):
    """Return a factory for Parquet-backed logs: offsets 0-9 per partition, five per row group."""

    def write_log(partitions) -> DataFrame:
        rows = [
            (*partition, offset) for partition in partitions for offset in range(10)
        ]
        log_table = make_arrow_table(
            "topic string, partition_no bigint, offset_no bigint", rows
        )
        pq.write_table(log_table, output, row_group_size=5)
        return spark.read.parquet(output)

    return write_log


def test_compaction_keeps_latest_value_per_key(table):
    lines = [
        "p3:10$",
        "p5:7$",
        "p3:11$",
        "p6:25$",
        "p6:12$",
        "p5:14$",
        "p5:17:00",
        "keyless",
    ]
    log_df = table(
        "topic string, partition_no bigint, offset_no bigint, line string",
        *[("t", 0, offset, line) for offset, line in enumerate(lines)],
    )
    compacted_df = compact(split_keyed_lines(log_df, "line"))
    expected = [("p3", "11$"), ("p5", "17:00"), ("p6", "12$")]
    assert_same_rows(compacted_df.select("msg_key", "msg_body"), expected)
    assert_same_rows(compact(compacted_df), compacted_df)


def test_late_records_are_dropped_per_partition_across_offset_slices(table):
    event_times = [1_000, 6_000, 2_000, 4_999, 5_000, 11_000]
    log_df = table(
        "topic string, partition_no bigint, offset_no bigint, ms bigint",
        *[
            ("t", 0, index * ROWS_PER_SLICE // 2, ms)
            for index, ms in enumerate(event_times)
        ],
        ("t", 1, 2**40, 3_000),
    )

    def get_retained_times(**kwargs) -> list[int]:
        return sorted(
            row.ms for row in drop_late(log_df, "ms", 5_000, **kwargs).collect()
        )

    assert get_retained_times() == [1_000, 3_000, 5_000, 6_000, 11_000]
    assert get_retained_times(grace_ms=1_000) == get_retained_times()
    assert get_retained_times(grace_ms=1_001) == sorted([*event_times, 3_000])
    assert get_retained_times(clocks=table(CLOCK_SCHEMA, ("t", 0, 10_000))) == [
        3_000,
        11_000,
    ]


def test_pending_records_match_brute_force_per_consumer(table):
    rng = random.Random(3)
    offsets = [*rng.sample(range(5_000), 300), 2**33, 2**33 + 5]
    records = assign_offsets(
        [make_record("t", None, at=rng.randrange(10**6)) for _ in offsets], offsets
    )
    starts = [*range(0, 2_500, 256), offsets[0], 2**33 + 1, 2**34]
    ledger_df = table(
        SCHEMAS["offset_ledger"], *[(str(start), "t", 0, start) for start in starts]
    )
    expected = []
    for start in starts:
        timestamps = [row["record_ts"] for row in records if row["offset_no"] >= start]
        oldest_ts = min(timestamps, default=None)
        expected.append(
            (str(start), "t", 0, start, 2**33 + 6, len(timestamps), oldest_ts)
        )
    assert_same_rows(
        pending_records(table(RECORD_SCHEMA, *records), ledger_df), expected
    )


@pytest.mark.parametrize("with_ends", [False, True])
def test_offset_filter_for_many_partitions_stays_within_jit_limit(
    stored_log, capsys, with_ends
):
    starts = {
        (topic, partition_no): 1 + partition_no % 7
        for topic, partition_no in product("ab", range(120))
    }
    ends = (
        {partition: start + 2 for partition, start in starts.items()}
        if with_ends
        else None
    )
    unread_df = offset_ranges(stored_log(starts), starts, ends)
    unread_df.collect()
    unread_df.explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(
        0 < int(size) <= MAX_COMPILED_METHOD_BYTES for size in sizes
    ), sizes


def test_offset_filter_for_many_partitions_skips_consumed_row_groups(spark, stored_log):
    starts = {("t", partition_no): 5 + partition_no % 3 for partition_no in range(300)}
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        unread_df = offset_ranges(stored_log(starts), starts)
        assert len(unread_df.collect()) == sum(10 - start for start in starts.values())
    scan = unread_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 5 * len(starts)


@pytest.mark.parametrize("share_stored", [0, 0.5, 0.95, 1])
def test_each_partition_is_split_at_its_committed_offset(
    table, stored_log, share_stored
):
    rng = random.Random(5)
    partitions = list(product("ab", range(60)))
    starts = {
        key: rng.randrange(3, 12) for key in partitions if rng.random() < share_stored
    }
    entries = [("reader", *partition, start) for partition, start in starts.items()]
    ledger_df = table(SCHEMAS["offset_ledger"], *entries, ("other", "a", 0, 9))
    log_df = stored_log(partitions)
    rows = [
        (*key, offset, starts.get(key, 0)) for key in partitions for offset in range(10)
    ]
    expected_unread = [row for row in rows if row[2] >= row[3]]
    expected_consumed = [row[:3] for row in rows if row[2] < row[3]]
    assert_same_rows(resume_from_offsets(log_df, ledger_df, "reader"), expected_unread)
    assert_same_rows(consumed_records(log_df, ledger_df, "reader"), expected_consumed)
