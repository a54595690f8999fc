"""Partitioners that assign records to the topic partitions where existing consumers expect them.

Each ``route_*`` operator adds ``target_partition``, which is null for rejected records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.hashing import murmur2, string_hash
from millrace.functions.parsing import parse_integer
from millrace.operators.joins import broadcast_if_small, lookup
from millrace.sources.topics import topic_or_quarantine

TARGET_PARTITION_COLUMN = "target_partition"
PARTITIONS_PER_HOT_KEY = 3


def route_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Route by the key's value if it is a 32-bit integer, otherwise by its string hash.

    Null keys are rejected.
    """
    numeric_key = F.coalesce(parse_integer(F.col(key), "int"), string_hash(F.col(key)))
    return _set_target_partition(df, F.pmod(numeric_key, F.lit(partitions)))


def route_by_key_hash(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Route by the low 31 bits of the key's MurmurHash2, like a producer's default partitioner.

    Null keys are rejected.
    """
    return _set_target_partition(
        df, murmur2(F.col(key)).bitwiseAND(0x7FFFFFFF) % partitions
    )


def route_by_suffix(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Route by the integer after the key's last dot, or to 0 if no dot follows its first character.

    Null keys and non-integer suffixes are rejected.
    """
    has_dot = F.substr(F.col(key), F.lit(2)).contains(".")
    suffix = parse_integer(F.substring_index(key, ".", -1), "int")
    return _set_target_partition(
        df, F.when(has_dot, F.pmod(suffix, F.lit(partitions))).when(~has_dot, 0)
    )


def route_by_ordinal(
    df: DataFrame,
    key: str,
    known_df: DataFrame,
    partitions: int,
    unknown: int | None = None,
) -> DataFrame:
    """Route by the highest ``list_pos`` in ``known_df`` whose ``name`` matches the key.

    Unmatched keys go to the partition ``unknown``, or are rejected if it is not given. Null keys
    are rejected.
    """
    ordinals = known_df.groupBy(F.col("name").alias(key)).agg(
        F.max("list_pos").alias("_place")
    )
    joined = lookup(df, broadcast_if_small(ordinals), key)
    target = F.coalesce(F.pmod("_place", F.lit(partitions)), F.lit(unknown))
    return _set_target_partition(joined, F.when(F.col(key).isNotNull(), target)).drop(
        "_place"
    )


def route_hot_keys(
    df: DataFrame,
    key: str,
    sender: str,
    hot_df: DataFrame,
    known_df: DataFrame,
    partitions: int,
    hot_senders: int,
) -> DataFrame:
    """Route each high-volume sender to three dedicated partitions and the others to shared ones.

    Records from senders in the first ``hot_senders`` positions of ``hot_df`` are distributed by the
    hash of ``key``. Senders in ``known_df`` are assigned to the remaining partitions by their first
    position in that list. All other records go to the last partition.
    """
    reserved = PARTITIONS_PER_HOT_KEY * hot_senders
    if partitions <= reserved:
        raise ValueError(
            f"{hot_senders} hot senders need more than {reserved} partitions."
        )
    hot_df = hot_df.filter(F.col("list_pos").between(0, hot_senders - 1))
    ordinals = (
        hot_df.select("name", F.col("list_pos").alias("_hot"))
        .unionByName(known_df.select("name", F.col("list_pos").alias("_known")), True)
        .groupBy(F.col("name").alias(sender))
        .agg(F.min("_hot").alias("_hot"), F.min("_known").alias("_known"))
    )
    dedicated = (
        PARTITIONS_PER_HOT_KEY * F.col("_hot")
        + murmur2(F.col(key)) % PARTITIONS_PER_HOT_KEY
    )
    shared = reserved + F.pmod("_known", F.lit(partitions - reserved))
    target = F.when(F.col("_hot").isNotNull(), dedicated)
    target = target.otherwise(F.coalesce(shared, F.lit(partitions - 1)))
    return _set_target_partition(
        lookup(df, broadcast_if_small(ordinals), sender), target
    ).drop("_hot", "_known")


def repartition_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Route evenly by a hash of the key alone.

    This assigns topic partitions without changing Spark's partitioning, so writing to four
    partitions does not limit a large job to four tasks.
    """
    return _set_target_partition(df, F.pmod(F.xxhash64(key), F.lit(partitions)))


def to_target_partitions(
    routed: DataFrame, reason: Column | str = "no_key"
) -> DataFrame:
    """Assign records to their target partition and quarantine rejected ones with ``reason``."""
    is_accepted = F.col(TARGET_PARTITION_COLUMN).isNotNull()
    return routed.withColumns(
        {
            "topic": topic_or_quarantine(is_accepted, F.col("topic")),
            "partition_no": F.coalesce(TARGET_PARTITION_COLUMN, F.lit(0)).cast(
                "bigint"
            ),
            "refusal": F.when(~is_accepted, reason),
        }
    ).drop(TARGET_PARTITION_COLUMN)


def with_target_partition(published: DataFrame) -> DataFrame:
    """Add ``target_partition``: each published record's partition, or null if it was rejected."""
    return _set_target_partition(
        published, F.when(F.col("refusal").isNull(), F.col("partition_no"))
    )


def _set_target_partition(df: DataFrame, target: Column) -> DataFrame:
    return df.withColumn(TARGET_PARTITION_COLUMN, target.cast("int"))
