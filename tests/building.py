"""Builders for small test inputs. All data is synthetic."""

import datetime
import json
import os
import time
from collections.abc import Callable, Iterable, Mapping
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.plans.sensors.readings import INDOOR
from millrace.schemas import Schema, as_struct
from millrace.sources.topics import RECORD_SCHEMA
from millrace.streaming.run import StreamRun

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def from_epoch_ms(epoch_ms: float) -> datetime.datetime:
    return EPOCH + datetime.timedelta(milliseconds=epoch_ms)


def make_arrow_table(schema: Schema, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    struct = as_struct(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_struct(schema))


def make_record(
    topic: str, body: object, key: str | None = None, partition: int = 0, at: int = 0
) -> dict:
    """Build a record without an offset. A dict ``body`` is serialized as JSON."""
    return {
        "topic": topic,
        "partition_no": partition,
        "record_ts": from_epoch_ms(at),
        "msg_key": key,
        "msg_body": json.dumps(body) if isinstance(body, dict) else body,
    }


def reading(
    ts_ms: int,
    value: float = 20.0,
    topic: str = INDOOR,
    sensor: str = "s",
    partition: int = 0,
) -> dict:
    body = {
        "id": f"{sensor}-{ts_ms}",
        "sensorId": sensor,
        "value": value,
        "timestamp": ts_ms,
    }
    return make_record(topic, body, sensor, partition, at=max(min(ts_ms, 10**12), 0))


def change(
    op: str, row: object, pos: object, file: str = "log.9", **source: object
) -> dict:
    """Build the message body of a change data capture (CDC) event."""
    source_info = {"db": "blog", "table": "odd", "file": file, "pos": pos, **source}
    image_key = "before" if op == "d" else "after"
    return {
        "payload": {
            "op": op,
            image_key: row,
            "source": source_info,
            "ts_ms": None if op == "d" else 5,
        }
    }


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Pass rows through unchanged, failing any task that processes a row matching ``condition``."""
    on_executor = F.spark_partition_id() >= 0
    return df.where(
        F.assert_true(~(condition & on_executor), "A planned failure.").isNull()
    )


def wait_until(predicate: Callable[[], bool], timeout_seconds: float = 120) -> None:
    """Poll until a running job makes ``predicate`` true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not predicate():
        assert time.monotonic() < deadline, "The job did not get there in time."
        time.sleep(0.2)


def assign_offsets(
    records: Iterable[dict], offsets: Iterable[int] | None = None
) -> list[dict]:
    """Return the records with ``offsets`` assigned, counting from 0 by default."""
    return [
        {**row, "offset_no": offset} for row, offset in zip(records, offsets or count())
    ]


class InputLog:
    """A log directory that tests append to, with a run that reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.folder = base_dir / "log"
        self.folder.mkdir()
        self.run = StreamRun(
            spark,
            str(self.folder),
            str(base_dir / "output"),
            str(base_dir / "state"),
            batch_limit=1,
        )
        self._offsets = count()
        self._seconds = count(int(time.time()))

    def send(self, *records: dict) -> None:
        self.add_file(
            make_arrow_table(RECORD_SCHEMA, assign_offsets(records, self._offsets))
        )

    def add_file(self, records: pa.Table) -> None:
        mtime = next(self._seconds)
        temp_path = self.folder / f"_{mtime}"
        pq.write_table(records, temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{mtime}.parquet")

    def lose_last_commit(self) -> None:
        """Simulate a crash between writing the last batch and committing its checkpoint."""
        for commits_dir in Path(self.run.state).rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
