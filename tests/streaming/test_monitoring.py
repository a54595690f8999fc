from millrace.plans.sensors.windows import start_window_counts
from millrace.streaming.monitoring import LateDataMonitor
from tests.building import reading


def test_batch_with_dropped_late_reading_is_reported_once(inbox, caplog):
    monitor = LateDataMonitor()
    inbox.send(reading(100_000))
    start_window_counts(inbox.run).finish(monitor)
    assert monitor.total == 0

    inbox.send(reading(1_000), reading(101_000))
    job = start_window_counts(inbox.run)
    assert [window.readings for window in job.finish(monitor).collect()] == [2]
    monitor(job)
    assert monitor.total == 1
    assert caplog.text.count("dropped 1 or more late rows") == 1
