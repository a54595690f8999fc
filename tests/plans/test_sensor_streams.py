"""Test sensor streams across batches and restarts. Each ``start_*(...).finish()`` is a new run."""

from dataclasses import replace

import pytest

from millrace.plans.sensors.audit import start_audited_windows
from millrace.plans.sensors.heating import heating_bills, start_heating_bills
from millrace.plans.sensors.ingest import start_dedupe
from millrace.plans.sensors.publishing import start_relay
from millrace.plans.sensors.readings import INDOOR, OUTDOOR, SensorSettings
from millrace.plans.sensors.silence import start_silence_alerts
from millrace.plans.sensors.timing import start_event_timing
from millrace.plans.sensors.updates import start_window_updates
from millrace.plans.sensors.windows import (
    start_final_window_stats,
    start_labelled_window_stats,
    start_window_stats,
)
from millrace.sources.store import Store
from millrace.sources.topics import LATE, QUARANTINE, scan_topics
from millrace.streaming.run import StreamRun
from tests.building import wait_until, from_epoch_ms, reading, make_record
from tests.comparing import assert_same_rows

INDOOR_READINGS = [
    (0, -20),
    (1000, 22),
    (4500, 20),
    (6000, 24),
    (9500, 26),
    (14500, 10),
    (15500, 30),
]
INDOOR_READINGS += [(24500, 28), (24900, 60), (60000, 20)]
OUTDOOR_READINGS = [
    (100, -15),
    (4000, 11),
    (9000, 15),
    (14800, 14),
    (19500, 10),
    (23500, 20),
    (70000, 5),
]
PAIR_TIMES = [4500, 9500, 14800, 15500, 24500]


def send_readings_between(inbox, start_ms: int, end_ms: int) -> None:
    readings = [(*entry, INDOOR) for entry in INDOOR_READINGS] + [
        (*entry, OUTDOOR) for entry in OUTDOOR_READINGS
    ]
    inbox.send(
        *[reading(ms, *rest) for ms, *rest in readings if start_ms <= ms < end_ms]
    )


def test_bills_resume_after_restart_and_are_published_exactly_once(spark, inbox):
    send_readings_between(inbox, 0, 20_000)
    assert start_heating_bills(inbox.run).finish().count() == 3
    inbox.lose_last_commit()
    inbox.send(make_record(INDOOR, "[]", "s"), reading(2_000, 59.0))
    send_readings_between(inbox, 20_000, 99_000)
    bills = start_heating_bills(inbox.run).finish()
    expected = zip(PAIR_TIMES, [0.0, 50_000.0, 50_000.0, 61_200.0, 133_200.0])
    assert_same_rows(bills.select("ts_ms", "bill"), list(expected))
    lines = [row.msg_body for row in scan_topics(spark, inbox.run.output).collect()]
    assert (
        f"SENSOR-ID: {'s':>12} -> CONSUMED HEATING POWER:50000.00000, Time: 9500"
        in lines
    )
    rejects = scan_topics(spark, inbox.run.output, [QUARANTINE, LATE])
    expected_rejects = [(QUARANTINE, "[]"), (LATE, '{"value":59.0,"timestamp":2000}')]
    assert_same_rows(rejects.select("topic", "msg_body"), expected_rejects)


def test_signed_bills_credit_negative_temperature_difference(spark, inbox):
    send_readings_between(inbox, 0, 99_000)
    bills = start_heating_bills(inbox.run, signed=True).finish()
    expected = zip(PAIR_TIMES, [0.0, 50_000.0, 28_800.0, 40_000.0, 112_000.0])
    assert_same_rows(bills.select("ts_ms", "bill"), list(expected))


def test_expired_windows_are_evicted_from_join_state(spark, inbox):
    send_readings_between(inbox, 0, 99_000)
    start_heating_bills(inbox.run).finish()
    state_df = Store(spark, f"{inbox.run.state}/carried").read(
        "window_start_ms bigint", "windows"
    )
    assert_same_rows(state_df, [(60_000,), (70_000,)])


def test_streaming_bills_match_batch_when_join_tolerance_spans_windows(spark, inbox):
    settings = SensorSettings(window_ms=2_000, within_ms=5_500)
    for start_ms, end_ms in [(0, 10_000), (10_000, 20_000), (20_000, 99_000)]:
        send_readings_between(inbox, start_ms, end_ms)
    batch_df = heating_bills(scan_topics(spark, inbox.run.source), settings).drop(
        "charge"
    )
    assert_same_rows(start_heating_bills(inbox.run, settings).finish(), batch_df)


@pytest.mark.parametrize(
    ("grace_ms", "first_window"), [(0, (0, 1, -3.0)), (2_000, (0, 2, -1.0))]
)
def test_late_reading_is_counted_only_within_grace_period(
    inbox, grace_ms, first_window
):
    settings = SensorSettings(grace_ms=grace_ms)
    inbox.send(reading(1_000, -3.0), reading(6_000, 5.0))
    start_window_stats(inbox.run, settings).finish()
    inbox.send(reading(2_000, -1.0), reading(7_000, 8.0))
    stats = start_window_stats(inbox.run, settings).finish()
    expected = [first_window, (5_000, 2, 8.0)]
    assert_same_rows(stats.select("window_start_ms", "readings", "highest"), expected)


def test_labelled_windows_are_published_once_when_either_topic_reaches_window_end(
    inbox,
):
    inbox.send(reading(1_000, 1.0), reading(2_000, -4.0, OUTDOOR))
    assert start_labelled_window_stats(inbox.run).finish().isEmpty()
    inbox.send(reading(3_000, 2.0), reading(5_000, 0.0, OUTDOOR))
    published = start_labelled_window_stats(inbox.run).finish().collect()
    assert sorted(row.msg_body for row in published) == [
        "EXTERNAL -> Count:  1, Sum:  -4.00000, Avg: -4.00000,"
        "  Min: -4.00000,  Max: -4.00000, Time: 2000",
        "INTERNAL -> Count:  2, Sum:   3.00000, Avg:  1.50000,"
        "  Min:  1.00000,  Max:  2.00000, Time: 3000",
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_final_windows_are_independent_of_batch_boundaries(inbox, files_per_batch):
    inbox.send(reading(1_000), reading(6_000), reading(2_000), reading(16_000))
    inbox.send(reading(3_000, partition=1), reading(7_000), reading(8_000, partition=1))
    inbox.send(reading(4_000, partition=1), reading(9_000, partition=1))
    final_df = start_final_window_stats(
        replace(inbox.run, batch_limit=files_per_batch)
    ).finish()
    expected = [(0, 2, 3_000), (5_000, 3, 9_000)]
    assert_same_rows(
        final_df.select("window_start_ms", "readings", "last_ms"), expected
    )


def test_final_window_is_immutable_and_open_window_survives_restart(spark, inbox):
    inbox.send(reading(1_000), reading(6_000))
    start_final_window_stats(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(reading(2_000, partition=1), reading(7_000), reading(10_000))
    final_df = start_final_window_stats(inbox.run).finish()
    assert_same_rows(
        final_df.select("window_start_ms", "readings"), [(0, 1), (5_000, 2)]
    )
    quarantined_df = scan_topics(spark, inbox.run.output, [QUARANTINE])
    assert_same_rows(quarantined_df.select("msg_key"), [("s@0",)])


def test_live_stream_publishes_final_windows_despite_idle_and_invalid_data_partitions(
    spark, inbox
):
    inbox.send(
        make_record(INDOOR, "junk", partition=1),
        reading(500, partition=2),
        reading(6_000),
    )
    job = start_final_window_stats(replace(inbox.run, every="200 milliseconds"))
    try:
        wait_until(lambda: job.read().count() == 1)
        inbox.send(reading(11_000))
        wait_until(lambda: job.read().count() == 2)
    finally:
        job.stop()
    assert_same_rows(
        job.finish().select("window_start_ms", "readings"), [(0, 1), (5_000, 1)]
    )


def test_final_windows_are_published_exactly_once_after_finalization_failure(
    inbox, monkeypatch
):
    def fail_on_finalize(store, tables, version):
        if version % 2:
            raise OSError("A planned failure.")
        return Store.write_tables(store, tables, version)

    inbox.send(reading(1_000), reading(6_000))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(
            "millrace.sources.store.RollingStore.write_tables", fail_on_finalize
        )
        start_final_window_stats(inbox.run).finish()
    inbox.send(reading(10_000))
    final_df = start_final_window_stats(inbox.run).finish()
    assert_same_rows(final_df.select("window_start_ms"), [(0,), (5_000,)])


def test_audited_windows_include_lagging_partition_and_record_dropped_readings(
    spark, inbox
):
    inbox.send(reading(1_000, 1.0), reading(10**15), reading(2_000, 9.0))
    start_audited_windows(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(
        reading(3_000, 3.0, partition=1), reading(6_000), reading(4_000, 5.0, OUTDOOR)
    )
    audit = start_audited_windows(inbox.run).finish().drop("sensor")
    expected = [
        (INDOOR, 0, 2, 1, 2.0, 3_000),
        (INDOOR, 5_000, 0, 1, None, None),
        (INDOOR, 10**15, 1, 0, 20.0, 10**15),
        (OUTDOOR, 0, 1, 0, 5.0, 4_000),
    ]
    assert_same_rows(audit, expected)
    late_df = spark.read.parquet(inbox.run.output).filter(f"topic = '{LATE}'")
    assert_same_rows(late_df.select("source.offset_no"), [(2,), (4,)])


def test_all_updates_are_published_until_window_closes(inbox):
    inbox.send(reading(1_000, 1.0), reading(6_000, 2.0), reading(7_000, 4.0))
    start_window_updates(inbox.run).finish()
    inbox.send(reading(2_000, 9.0), reading(8_000, -9.0))
    output = start_window_updates(inbox.run).finish()
    updates = output.select("msg_key", "readings", "mean", "highest")
    expected = [
        ("s@5000", 1, 2.0, 2.0),
        ("s@5000", 2, 3.0, 4.0),
        ("s@5000", 3, -1.0, 4.0),
    ]
    assert_same_rows(updates, [("s@0", 1, 1.0, 1.0), *expected])


def test_partition_time_survives_restart(inbox):
    inbox.send(reading(5_000), reading(1_000))
    start_event_timing(inbox.run).finish()
    inbox.send(
        make_record(INDOOR, "{}", at=9_000),
        make_record(INDOOR, "{}", partition=1, at=9_000),
    )
    event_times = (
        start_event_timing(inbox.run).finish().select("event_ms", "time_source")
    )
    expected = [
        (5_000, "body"),
        (1_000, "body"),
        (5_000, "partition"),
        (9_000, "clock"),
    ]
    assert_same_rows(event_times, expected)


def test_removes_duplicates_across_restarts(spark, inbox):
    inbox.send(reading(1_000), reading(1_000, partition=1), reading(10**9))
    start_dedupe(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(reading(1_000, partition=2), reading(1_000, topic=OUTDOOR))
    deduplicated_df = (
        start_dedupe(inbox.run).finish().select("topic", "msg_key", "msg_body")
    )
    assert deduplicated_df.count() == 3
    second_pass_df = start_dedupe(StreamRun.once(spark, inbox.run.output)).finish()
    assert_same_rows(second_pass_df.select(*deduplicated_df.columns), deduplicated_df)


def test_pending_silence_alert_survives_restart_and_fires_once(inbox):
    inbox.send(reading(1_000), reading(61_000), reading(121_000, sensor="other"))
    assert start_silence_alerts(inbox.run).finish().isEmpty()
    inbox.send(reading(121_000, sensor="other"), reading(121_001, sensor="other"))
    first_alert = ("s", from_epoch_ms(61_000), from_epoch_ms(1_000), 2)
    assert_same_rows(start_silence_alerts(inbox.run).finish(), [first_alert])
    inbox.lose_last_commit()
    inbox.send(reading(200_000))
    second_alert = ("other", from_epoch_ms(121_001), from_epoch_ms(121_000), 3)
    assert_same_rows(
        start_silence_alerts(inbox.run).finish(), [first_alert, second_alert]
    )


def test_silence_alert_fires_half_a_millisecond_past_timeout(inbox):
    inbox.send(
        make_record(INDOOR, None, "s", at=1_000),
        make_record(INDOOR, None, "other", at=61_000.5),
    )
    alert = ("s", from_epoch_ms(1_000), from_epoch_ms(1_000), 1)
    assert_same_rows(start_silence_alerts(inbox.run).finish(), [alert])


def test_relay_delivers_records_exactly_once_after_crash(spark, inbox):
    inbox.send(reading(1), make_record(INDOOR, "17", "s"))
    start_relay(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(reading(2))
    assert_same_rows(
        start_relay(inbox.run).finish().select("msg_key"), [("s-1",), ("s-2",)]
    )
    rejects = scan_topics(spark, inbox.run.output, [QUARANTINE])
    assert_same_rows(rejects.select("msg_key", "msg_body"), [("s", "17")])
