"""Repeated catch-up runs of a query, for jobs that must know when they have cleared the backlog."""

import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


class CatchUpScheduler:
    """Runs a query over all available data, then calls ``on_caught_up``, at the interval ``every``.

    Spark's processing-time trigger cannot distinguish a backlog from an idle source. Without
    ``every``, the query runs once. The scheduler can be awaited and stopped like a query.
    """

    def __init__(
        self,
        spark: SparkSession,
        start: Callable[[], StreamingQuery],
        on_caught_up: Callable[[], None],
        every: str | None,
    ):
        self._start, self._caught_up = start, on_caught_up
        self._period = (
            spark.sql(f"SELECT INTERVAL '{every}'").first()[0] if every else None
        )
        self._stopping = threading.Event()
        self._switching = threading.Lock()
        self._query = start()
        pool = ThreadPoolExecutor(1)
        self._outcome = pool.submit(inheritable_thread_target(spark)(self._repeat))
        pool.shutdown(wait=False)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether the final run ended within ``timeout`` seconds. Re-raise any failure."""
        if terminated := bool(wait([self._outcome], timeout).done):
            self._outcome.result()
        return terminated

    def stop(self) -> None:
        """Stop the current run and cancel future runs."""
        with self._switching:
            self._stopping.set()
            self._query.stop()
        wait([self._outcome])

    def _repeat(self) -> None:
        while True:
            start_time = time.monotonic()
            self._query.awaitTermination()
            if self._stopping.is_set():
                return
            self._caught_up()
            if self._period is None:
                return
            self._stopping.wait(
                start_time + self._period.total_seconds() - time.monotonic()
            )
            with self._switching:
                if self._stopping.is_set():
                    return
                self._query = self._start()
