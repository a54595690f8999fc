"""Decode customer records with a fixed schema and publish them partitioned by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.codecs import json_decode
from millrace.operators.routing import (
    TARGET_PARTITION_COLUMN,
    route_by_key,
    to_target_partitions,
    with_target_partition,
)
from millrace.operators.rows import merge_labelled
from millrace.scratch import new_scratch_path
from millrace.sources.tables import TOPIC_LOG, read_topics
from millrace.sources.topics import (
    POSITION_COLUMNS,
    SENDING_ORDER,
    atomic_publish,
    with_source,
)

CUSTOMERS_TOPIC = "customers"
CUSTOMER_SCHEMA = "id int, name string, eik string, address string"
DEFAULT_CUSTOMER = {"id": 0}


def decode_customers(records: DataFrame, policy: str = "null") -> DataFrame:
    """Decode customers. The malformed-body ``policy`` is ``null``, ``default`` or ``fail``."""
    return json_decode(records, CUSTOMER_SCHEMA, policy, DEFAULT_CUSTOMER).select(
        *POSITION_COLUMNS,
        "decoded",
        F.col("id").alias("customer_id"),
        "name",
        "eik",
        "address",
        "raw_body"
    )


def publish_by_key(
    records: DataFrame, log_path: str, partitions: int = 12
) -> DataFrame:
    """Publish records partitioned as consumers expect: numeric keys by value, others by hash.

    Records without a key are quarantined.
    """
    routed = route_by_key(with_source(records), "msg_key", partitions)
    return atomic_publish(to_target_partitions(routed), log_path, SENDING_ORDER)


def customers_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every customer record under both policies that tolerate malformed bodies."""
    records = read_topics(spark, data_dir, TOPIC_LOG, CUSTOMERS_TOPIC)
    decoded = {
        policy: decode_customers(records, policy) for policy in ("null", "default")
    }
    return merge_labelled(decoded, "policy")


def customers_publish_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer record and return its target partition, or null if quarantined."""
    records = read_topics(spark, data_dir, TOPIC_LOG, CUSTOMERS_TOPIC)
    published = with_target_partition(
        publish_by_key(records, output or new_scratch_path(spark))
    )
    return published.select(
        "source.partition_no", "source.offset_no", "msg_key", TARGET_PARTITION_COLUMN
    )
