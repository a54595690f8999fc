"""Consumer offset tracking: resuming from the ledger, committing offsets and measuring lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.logs import next_offsets, pending_records, resume_from_offsets
from millrace.operators.maintenance import upsert
from millrace.scratch import new_scratch_path
from millrace.sources.store import Store
from millrace.sources.tables import TEMPERATURE_LOG, read_logs, read_table, read_tables
from millrace.streaming.ledger import LEDGER_KEY

ARCHIVER_CONSUMER = "archiver"


def commit_offsets(
    ledger: DataFrame, records: DataFrame, consumer: str, output: str
) -> DataFrame:
    """Atomically write the ledger with the offsets of ``consumer`` advanced past ``records``.

    The ``effect`` column shows how the commit affected each row.
    """
    merged = upsert(ledger, next_offsets(records, consumer), LEDGER_KEY)
    return Store(ledger.sparkSession, output).replace(merged)


def resume_from_ledger(
    spark: SparkSession, data_dir: str, consumer: str = ARCHIVER_CONSUMER
) -> DataFrame:
    """Return a consumer's unread temperature records, along with its starting offset."""
    records, ledger = read_tables(spark, data_dir, TEMPERATURE_LOG, "offset_ledger")
    return resume_from_offsets(records.drop("msg_body"), ledger, consumer)


def ledger_commit(
    spark: SparkSession,
    data_dir: str,
    consumer: str = ARCHIVER_CONSUMER,
    output: str | None = None,
) -> DataFrame:
    """Commit the end offsets of both logs for a consumer and return the updated ledger."""
    ledger = read_table(spark, data_dir, "offset_ledger")
    records = read_logs(spark, data_dir)
    return commit_offsets(ledger, records, consumer, output or new_scratch_path(spark))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in records per consumer and partition, and when the backlog began."""
    lags = pending_records(
        read_logs(spark, data_dir), read_table(spark, data_dir, "offset_ledger")
    )
    is_past_end = (F.col("next_offset") > F.col("end_offset")).eqNullSafe(True)
    return lags.withColumn("past_end", is_past_end).drop("next_offset")
