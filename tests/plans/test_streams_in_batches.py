"""Test that streaming results are unchanged when the input is split into multiple micro-batches."""

import pyarrow.parquet as pq
import pytest

from millrace.plans import index
from millrace.plans.sql import load_sql
from millrace.sources.tables import table_path
from millrace.sources.topics import ARRIVAL_ORDER
from millrace.streaming.run import StreamRun
from tests.comparing import assert_matches_sql

NUM_BATCHES = 3


@pytest.mark.parametrize(
    "name",
    [
        "change_capture_stream",
        "final_window_stats_stream",
        "price_bars_stream",
        "price_move_stream",
        "reading_event_time_stream",
        "running_word_count_stream",
        "sensor_silence_stream",
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, samples, inbox, monkeypatch, name
):
    def make_batched_run(_spark, data_dir: str, log: str) -> StreamRun:
        records = pq.read_table(table_path(data_dir, log))
        sorted_records = records.sort_by(
            [(column, "ascending") for column in ARRIVAL_ORDER]
        )
        batch_size = len(records) // NUM_BATCHES + 1
        for start in range(0, len(records), batch_size):
            inbox.add_file(sorted_records.slice(start, batch_size))
        return inbox.run

    monkeypatch.setattr(StreamRun, "over_table", make_batched_run)
    data_dir = str(samples / "sf0.001")
    assert_matches_sql(index.queries()[name](spark, data_dir), load_sql(name), data_dir)
