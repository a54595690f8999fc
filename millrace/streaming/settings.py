"""Default Spark configuration for streaming queries. User settings take precedence."""

import atexit
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

from py4j.java_gateway import JVMView
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from millrace.session import session_defaults
from millrace.sources.file_system import FileSystem

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Store keyed state off-heap in RocksDB. Changelog checkpointing uploads only each batch's changes,
# and join state format 3 uses one state store instead of four.
_ROCKSDB_CONF = {
    _STATE_PROVIDER: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted file system, the default checkpoint manager spawns a shell process for every rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Steps cache reused DataFrames, so let adaptive query execution resize cached partitions too.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def query_settings(spark: SparkSession, state_folder: str) -> Iterator[None]:
    """Temporarily apply the session defaults for starting a streaming query."""
    with _QUERY_START_LOCK:
        settings = {} if spark.conf.get(_STATE_PROVIDER, None) else dict(_ROCKSDB_CONF)
        if FileSystem(spark, state_folder).is_mounted:
            settings |= _CHECKPOINT_MANAGER_CONF
        if spark.sparkContext.master.startswith("local"):
            # The default 200 shuffle partitions, each with a state store, slow down local mode.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
            _close_stores_at_exit(spark._jvm)
        with session_defaults(spark, settings | _ADAPTIVE_CACHE_CONF):
            yield


@cache
def _close_stores_at_exit(jvm: JVMView) -> None:
    """Close state stores at exit. Spark leaves them open, and compaction can hang JVM shutdown."""

    @atexit.register
    def close_stores() -> None:
        with suppress(Py4JError, ConnectionError):
            getattr(jvm, f"{_STREAMING_PACKAGE}.state.StateStore").stop()
