"""Bulk writes to the accounts table: registration, import, update and delete.

Each job takes the write request log and the current tables, and commits the updated table to an
output directory along with the accepted and rejected requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.maintenance import (
    delete_by_key,
    guarded_update,
    insert_batch,
    reject_existing,
    removed_rows,
)
from millrace.operators.rows import fill_defaults
from millrace.plans.marketplace.rules import ACCOUNT_RULES, TRADER_RULES
from millrace.plans.requests import (
    REQUESTS_TABLE,
    REQUEST_ORDER,
    WriteResult,
    commit,
    reject_invalid,
    select_requests,
)
from millrace.scratch import new_scratch_path
from millrace.sources.tables import read_tables

DEFAULT_MARKET_ROLE = "SELLER"

_OUTCOME_COLUMNS = (*REQUEST_ORDER, "account_id", "username", "fault", "violations")


def validate_registrations(log: DataFrame) -> DataFrame:
    """Validate unbatched account create requests after applying timestamps and defaults."""
    unbatched = log.filter(F.col("batch_id").isNull())
    requests = select_requests(unbatched, "account", ["create"], "account.*")
    return reject_invalid(_with_account_defaults(requests), ACCOUNT_RULES)


def validate_imports(log: DataFrame) -> DataFrame:
    """Validate batched account create requests after applying timestamps and defaults."""
    batched = log.filter(F.col("batch_id").isNotNull())
    roles = F.sort_array(F.array_distinct(F.array_compact("market_roles")))
    traders = select_requests(
        batched, "account", ["create"], "batch_id", "account.*"
    ).withColumns({"market_roles": roles, "active": F.lit(True)})
    defaults = {"market_roles": F.lit([DEFAULT_MARKET_ROLE]), "age": F.lit(0)}
    return reject_invalid(
        _with_account_defaults(fill_defaults(traders, defaults)), TRADER_RULES
    )


def validate_updates(log: DataFrame) -> DataFrame:
    """Validate account update requests and set ``modified`` to the time each was received."""
    requests = select_requests(log, "account", ["update"], "account_id", "account.*")
    return reject_invalid(requests, ACCOUNT_RULES).withColumn(
        "modified", F.col("received_at")
    )


def get_update_columns(log: DataFrame) -> list[str]:
    """Return the account columns that an update overwrites."""
    return [*log.select("account.*").columns, "modified"]


def register_accounts(log: DataFrame, accounts: DataFrame, output: str) -> WriteResult:
    """Create an account for each valid unbatched request whose username is available.

    New accounts get consecutive ids in request order.
    """
    flagged = reject_existing(
        validate_registrations(log), accounts, "username", REQUEST_ORDER
    )
    change = insert_batch(accounts, flagged, "account_id", REQUEST_ORDER)
    return commit(
        output,
        {"accounts": change.table},
        change.outcomes.select(*_OUTCOME_COLUMNS),
        "created",
    )


def import_account_batches(
    log: DataFrame, accounts: DataFrame, output: str
) -> WriteResult:
    """Import each trader batch only if all its accounts are valid and their usernames available.

    Imported accounts are active and default to the seller role.
    """
    validated = validate_imports(log)
    flagged = reject_existing(
        validated, accounts, "username", REQUEST_ORDER, faulty_claim=True
    )
    change = insert_batch(
        accounts, flagged, "account_id", REQUEST_ORDER, batch="batch_id"
    )
    outcomes = change.outcomes.select(*_OUTCOME_COLUMNS, "batch_id", "market_roles")
    return commit(output, {"accounts": change.table}, outcomes, "created")


def update_accounts(log: DataFrame, accounts: DataFrame, output: str) -> WriteResult:
    """Overwrite each account's fields with its latest valid update. Usernames are immutable."""
    validated = validate_updates(log)
    update_cols = get_update_columns(log)
    change = guarded_update(
        accounts, validated, "account_id", REQUEST_ORDER, update_cols, "username"
    )
    return commit(
        output,
        {"accounts": change.table},
        change.outcomes.select(*_OUTCOME_COLUMNS),
        "updated",
    )


def delete_accounts(
    log: DataFrame, accounts: DataFrame, offers: DataFrame, output: str
) -> WriteResult:
    """Delete accounts and archive them in ``removed``. Sellers with offers cannot be deleted."""
    offers_by_seller = offers.groupBy(F.col("seller_id").alias("account_id"))
    requests = lookup(
        select_requests(log, "account", ["delete"], "account_id"),
        offers_by_seller.agg(F.count("*").alias("offers")),
        "account_id",
    )
    has_offers = F.col("offers").isNotNull()
    change = delete_by_key(
        accounts, requests, "account_id", REQUEST_ORDER, blocked=has_offers
    )
    blocking_offers = F.when(F.col("fault") == "blocked", F.col("offers")).otherwise(0)
    outcomes = change.outcomes.select(
        *REQUEST_ORDER,
        "account_id",
        "fault",
        "removed.username",
        blocking_offers.alias("blocking_offers")
    )
    tables = {"accounts": change.table, "removed": removed_rows(change.outcomes)}
    return commit(output, tables, outcomes, "deleted")


def account_registration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply unbatched account create requests and return each outcome with the new account id."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "accounts")
    outcomes = register_accounts(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select("request_id", "username", "outcome", "account_id")


def account_batch_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import account batches and return one result per request.

    Each result has any row-level error, whether the batch was stored and, if so, the account's
    roles and creation time.
    """
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "accounts")
    outcome = F.col("outcome")
    is_stored = outcome == "created"
    return import_account_batches(
        *tables, output or new_scratch_path(spark)
    ).outcomes.select(
        "request_id",
        "batch_id",
        "username",
        F.when(outcome.isin("invalid", "taken"), outcome).alias("fault"),
        is_stored.alias("stored"),
        F.when(is_stored, F.col("market_roles")).alias("roles"),
        F.when(is_stored, F.col("received_at")).alias("created"),
    )


def account_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply update requests and return all accounts with the number of updates applied to each."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "accounts")
    result = update_accounts(*tables, output or new_scratch_path(spark))
    return result.with_update_counts("accounts", "account_id").select(
        "account_id",
        "username",
        "first_name",
        "last_name",
        "age",
        "phone",
        "user_role",
        "active",
        "created",
        "modified",
        "updates",
    )


def account_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply account delete requests and return the outcome of each."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "accounts", "offers")
    outcomes = delete_accounts(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select(
        "request_id", "account_id", "outcome", "username", "blocking_offers"
    )


def _with_account_defaults(requests: DataFrame) -> DataFrame:
    received_at = F.col("received_at")
    timestamped = requests.withColumns(
        {"created": received_at, "modified": received_at}
    )
    return fill_defaults(timestamped, {"active": F.lit(True)})
