"""Queries on the accounts table: lookups, searches, a sorted listing and a JSON export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import to_time_list
from millrace.operators.codecs import json_encode
from millrace.operators.joins import key_lookup
from millrace.operators.ordered import sort_by_enum
from millrace.operators.routing import repartition_by_key, to_target_partitions
from millrace.operators.rows import branch, contains_filter, merge_streams, rekey
from millrace.plans.requests import REQUESTS_TABLE, select_requests
from millrace.scratch import new_scratch_path
from millrace.sources.tables import read_table, read_tables
from millrace.sources.topics import atomic_publish

ACCOUNTS_TOPIC = "accounts"

# Ordered from lowest to highest rank.
USER_ROLES = ("READER", "AUTHOR", "ADMIN")

_PROFILE_COLUMNS = ("account_id", "username", "first_name", "last_name", "user_role")


def find_accounts(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve find requests in bulk, by account id if present and otherwise by exact username."""
    requests = select_requests(
        log, "account", ["find"], "account_id", "account.username"
    )
    has_id = F.col("account_id").isNotNull()
    has_username = F.col("username").isNotNull()
    searches = branch(
        requests, {"id": has_id, "username": has_username}, default="nothing"
    )
    profile = F.struct(*_PROFILE_COLUMNS).alias("profile")
    results = merge_streams(
        key_lookup(
            searches.filter(has_id),
            accounts.select("account_id", profile),
            "account_id",
        ),
        key_lookup(
            searches.filter(~has_id), accounts.select("username", profile), "username"
        ),
    )
    return results.select(
        "request_id", F.col("branch").alias("searched_by"), "found", "profile.*"
    )


def publish_accounts(
    accounts: DataFrame, log_path: str, num_partitions: int = 4
) -> DataFrame:
    """Publish accounts as JSON records keyed by id, excluding passwords."""
    json_fields = {
        "id": F.col("account_id"),
        "firstName": F.col("first_name"),
        "lastName": F.col("last_name"),
        "age": F.col("age"),
        "phone": F.col("phone"),
        "username": F.col("username"),
        "role": F.col("user_role"),
        "active": F.col("active"),
        "created": to_time_list(F.col("created")),
    }
    records = rekey(json_encode(accounts, json_fields), F.col("account_id")).select(
        F.lit(ACCOUNTS_TOPIC).alias("topic"),
        F.current_timestamp().alias("record_ts"),
        "msg_key",
        "msg_body",
    )
    partitioned = repartition_by_key(records, "msg_key", num_partitions)
    return atomic_publish(to_target_partitions(partitioned), log_path)


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each find request with a ``found`` flag and the matching account, if any."""
    return find_accounts(*read_tables(spark, data_dir, REQUESTS_TABLE, "accounts"))


def account_name_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("an", "BR", "ö")
) -> DataFrame:
    """For each term, return the accounts whose last name contains it (case-insensitive)."""
    accounts = read_table(spark, data_dir, "accounts")
    matches = contains_filter(accounts, "last_name", terms, ignore_case=True)
    return matches.select("term", "account_id", "first_name", "last_name", "username")


def accounts_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts numbered by descending role rank, then case-insensitive first name."""
    accounts = read_table(spark, data_dir, "accounts")
    listing = accounts.select("account_id", "user_role", "first_name", "username")
    name_order = [F.lower("first_name").asc_nulls_last(), "account_id"]
    return sort_by_enum(listing, "user_role", USER_ROLES, then=name_order)


def accounts_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all accounts and return the message key and JSON body of each."""
    accounts = read_table(spark, data_dir, "accounts")
    published = publish_accounts(accounts, output or new_scratch_path(spark))
    account_id = F.col("msg_key").cast("bigint").alias("account_id")
    return published.select(account_id, "msg_key", "msg_body")
