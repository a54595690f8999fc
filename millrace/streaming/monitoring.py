"""Monitoring for dropped rows that are not visible in a streaming job's output."""

import logging

from pyspark.sql.streaming import StreamingQuery

from millrace.streaming.run import StreamJob

_log = logging.getLogger(__name__)


class LateDataMonitor:
    """Logs one warning per batch with rows dropped by the watermark, and tracks their ``total``.

    Pass it to :meth:`StreamJob.finish`. Spark counts dropped rows after partial aggregation by key
    and window, so the counts are lower bounds.
    """

    def __init__(self) -> None:
        self.total = 0
        self._last_reported: dict[str, int] = {}

    def __call__(self, job: StreamJob) -> None:
        for query in job.queries:
            if isinstance(query, StreamingQuery):
                self._report(query)

    def _report(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            dropped = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if dropped and progress.batchId > self._last_reported.get(query.id, -1):
                self._last_reported[query.id] = progress.batchId
                self.total += dropped
                message = (
                    "Batch %d dropped %d or more late rows; the watermark is at %s."
                )
                _log.warning(
                    message,
                    progress.batchId,
                    dropped,
                    progress.eventTime.get("watermark"),
                )
