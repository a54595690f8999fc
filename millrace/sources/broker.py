"""Broker connection settings and row conversions for Spark's Kafka connector.

The connector package ``spark-sql-kafka-0-10`` must be on the classpath.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMAT = "kafka"

# Maps (topic, partition) to an offset.
Offsets = Mapping[tuple[str, int], int]

_EARLIEST = -2
_PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings, with optional TLS encryption and SASL/PLAIN authentication.

    ``topics`` is the subscription for jobs that read all topics. ``partitions`` maps each topic to
    its partition count, because starting offsets must list every partition. If a count is missing,
    the highest partition with a stored offset is assumed to be the last.
    """

    servers: str
    encrypted: bool = False
    truststore: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    topics: Sequence[str] = ()
    partitions: Mapping[str, int] = field(default_factory=dict)

    def read_options(
        self,
        topics: Sequence[str],
        partition: int | None = None,
        starts: Offsets | None = None,
    ) -> dict[str, str]:
        """Return options to read committed records from ``topics``, or from one partition of each.

        Each partition starts at its offset in ``starts``, defaulting to the earliest offset.
        """
        topics = topics or self.topics
        if partition is not None:
            subscription = {
                "assign": json.dumps({topic: [partition] for topic in topics})
            }
        elif topics:
            subscription = {"subscribe": ",".join(topics)}
        else:
            raise ValueError(
                "This job reads all topics, so the broker settings must name them."
            )
        offsets = json.dumps(self._all_starts(topics, starts)) if starts else "earliest"
        consumer_options = {
            "kafka.isolation.level": "read_committed",
            "startingOffsets": offsets,
        }
        return {**consumer_options, **subscription, **self._connection_options()}

    def write_options(self) -> dict[str, str]:
        """Return options for an idempotent producer that waits for all in-sync replicas."""
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {**producer_options, **self._connection_options()}

    def _all_starts(
        self, topics: Sequence[str], starts: Offsets
    ) -> dict[str, dict[int, int]]:
        num_partitions = {topic: p + 1 for topic, p in sorted(starts)} | dict(
            self.partitions
        )
        return {
            topic: {
                p: starts.get((topic, p), _EARLIEST)
                for p in range(num_partitions.get(topic, 1))
            }
            for topic in topics
        }

    def _connection_options(self) -> dict[str, str]:
        protocol = "SSL" if self.encrypted else "PLAINTEXT"
        settings = {
            "bootstrap.servers": self.servers,
            "security.protocol": f"SASL_{protocol}" if self.username else protocol,
            "ssl.truststore.location": self.truststore,
            "ssl.truststore.password": self.truststore_password,
        }
        if self.username:
            credentials = f"username={_quote(self.username)} password={_quote(self.password or '')}"
            settings["sasl.mechanism"] = "PLAIN"
            settings["sasl.jaas.config"] = f"{_PLAIN_LOGIN} required {credentials};"
        settings.update(self.client_settings)
        return {
            f"kafka.{name}": value
            for name, value in settings.items()
            if value is not None
        }


def from_broker_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_body"),
    )


def to_broker_rows(records: DataFrame, keep_partitions: bool) -> DataFrame:
    """Convert topic records to Kafka connector rows, partitioned by key unless ``keep_partitions``.

    Delivery is at-least-once, so a ``source`` header carries each record's topic, partition and
    offset for consumers to deduplicate on.
    """
    source = F.concat_ws(":", "topic", "partition_no", "offset_no").cast("binary")
    partition = F.col("partition_no") if keep_partitions else F.lit(None)
    return records.select(
        "topic",
        partition.cast("int").alias("partition"),
        F.col("msg_key").alias("key"),
        F.col("msg_body").alias("value"),
        F.array(F.struct(F.lit("source").alias("key"), source.alias("value"))).alias(
            "headers"
        ),
    )


def _quote(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)
