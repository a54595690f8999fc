from pyspark.sql import functions as F

from millrace.streaming.sinks import table_sink
from millrace.streaming.state import Transition, process_with_state
from tests.building import make_record
from tests.comparing import assert_same_rows


def test_processor_recovers_state_and_timer_after_crash(inbox):
    class SessionCountProcessor:
        """Count records per key and emit the count after 100 ms of inactivity."""

        state_schema, output_schema = "records bigint, last_ms bigint", "records bigint"

        def on_rows(self, state, rows):
            count, last_ms = state or (0, 0)
            return Transition(
                (count + len(rows), max(last_ms, *[row.ms for row in rows]))
            )

        def on_time(self, state, now_ms):
            timed_out = now_ms > self.timer_ms(state)
            return Transition(None, [state[:1]]) if timed_out else Transition(state)

        def timer_ms(self, state):
            return state[1] + 100

    def run_stream():
        events_df = inbox.run.records().select(
            "msg_key", F.unix_millis("record_ts").alias("ms")
        )
        counts_df = process_with_state(
            events_df, ["msg_key"], "ms", SessionCountProcessor()
        )
        return table_sink(counts_df, inbox.run).finish()

    inbox.send(make_record("t", None, "a", at=10), make_record("t", None, "b", at=20))
    assert run_stream().isEmpty()
    inbox.lose_last_commit()
    inbox.send(make_record("t", None, "a", at=90), make_record("t", None, "c", at=500))
    assert_same_rows(run_stream(), [("a", 2), ("b", 1)])
