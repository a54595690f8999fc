"""Batch replay of all account and offer requests, equivalent to applying them sequentially.

The replay is set-based. Each request gets a sequence number, ``step``, and every existing or
requested row gets a validity interval from ``born`` (its insert step, or 0 for existing rows) to
``died`` (its delete step). Each request then only checks that the rows it references exist at its
own step.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import key_lookup, lookup
from millrace.operators.maintenance import (
    TableChange,
    guarded_update,
    next_id,
    with_faults,
)
from millrace.operators.ordered import assign_ids, running_sum, with_running_columns
from millrace.plans.marketplace import accounts as account_jobs
from millrace.plans.marketplace import offers as offer_jobs
from millrace.plans.requests import (
    REQUEST_ORDER,
    REQUESTS_TABLE,
    WriteResult,
    commit,
    select_requests,
)
from millrace.scratch import materialize_table, new_scratch_path
from millrace.session import run_concurrently
from millrace.sources.tables import read_tables

OPERATIONS = ("create", "update", "delete")

_MAX_STEP = (1 << 63) - 1
_OUTCOME_COLUMNS = (*REQUEST_ORDER, "fault", "violations", "account_id", "offer_id")


def replay_requests(
    log: DataFrame,
    accounts: DataFrame,
    offers: DataFrame,
    models: DataFrame,
    output: str,
) -> WriteResult:
    """Replay all requests and commit the final ``accounts`` and ``offers`` with every outcome.

    The rules match the standalone jobs, but each request sees all earlier changes: deleting an
    account frees its username and prevents new offers from it, a seller can be deleted once all
    their offers are, and a new row can be updated or deleted. Records in an import batch are
    accepted or rejected individually. As with a database sequence, every valid create request
    consumes an id, even if it is later rejected.
    """
    requests = validate_requests(log, models)
    account_creates = _with_ids(requests["account", "create"], accounts, "account_id")
    offer_creates = _with_ids(requests["offer", "create"], offers, "offer_id")
    offer_deletes = requests["offer", "delete"]
    account_deletes = requests["account", "delete"]

    candidate_offers = _with_validity_intervals(
        _candidate_rows(offers, offer_creates), offer_deletes, "offer_id"
    )
    candidate_accounts = _candidate_rows(accounts, account_creates)
    unblocked_deletes = _filter_unblocked_deletes(
        account_deletes, candidate_accounts, candidate_offers
    )
    account_intervals = _resolve_username_conflicts(
        _with_validity_intervals(candidate_accounts, unblocked_deletes, "account_id")
    )
    sellers = account_intervals.select(
        F.col("account_id").alias("seller_id"), _validity_interval()
    )
    is_seller_valid = (
        F.col("seller_id").isNull() | (F.col("born") == 0) | _exists_at("born")
    )
    offer_intervals = (
        lookup(candidate_offers, sellers, "seller_id")
        .filter(is_seller_valid)
        .drop("life")
    )
    offer_intervals = materialize_table(offer_intervals)

    account_updates = requests["account", "update"]
    offer_updates = requests["offer", "update"]
    update_columns = account_jobs.get_update_columns(log)
    account_change = _apply_updates(
        account_intervals, account_updates, "account_id", update_columns, "username"
    )
    offer_change = _apply_updates(
        offer_intervals,
        offer_updates,
        "offer_id",
        offer_jobs.UPDATE_COLUMNS,
        "seller_id",
    )
    outcomes = {
        ("account", "create"): _resolve_creates(
            account_creates, account_intervals, "account_id", "taken"
        ),
        ("account", "update"): account_change.outcomes,
        ("account", "delete"): _resolve_deletes(
            account_deletes, account_intervals, "account_id"
        ),
        ("offer", "create"): _resolve_creates(
            offer_creates, offer_intervals, "offer_id", "unknown_seller"
        ),
        ("offer", "update"): offer_change.outcomes,
        ("offer", "delete"): _resolve_deletes(
            offer_deletes, offer_intervals, "offer_id"
        ),
    }
    tables = {
        "accounts": account_change.table.filter(F.col("died") == _MAX_STEP).select(
            *accounts.columns
        ),
        "offers": offer_change.table.filter(F.col("died") == _MAX_STEP).select(
            *offers.columns
        ),
    }
    all_outcomes = _union(
        *[_select_outcomes(df, *request_type) for request_type, df in outcomes.items()]
    )
    return commit(output, tables, all_outcomes, F.concat("verb", F.lit("d")))


def validate_requests(
    log: DataFrame, models: DataFrame
) -> dict[tuple[str, str], DataFrame]:
    """Return requests keyed by entity and verb, each validated in isolation and given a ``step``."""
    supported = log.filter(
        F.col("entity").isin("account", "offer") & F.col("verb").isin(*OPERATIONS)
    )
    steps = assign_ids(
        supported.select(*REQUEST_ORDER).distinct(), "step", REQUEST_ORDER
    )
    account_creates = account_jobs.validate_registrations(
        log
    ), account_jobs.validate_imports(log)
    requests_by_type = {
        ("account", "create"): _union(*account_creates),
        ("account", "update"): account_jobs.validate_updates(log),
        ("account", "delete"): select_requests(
            log, "account", ["delete"], "account_id"
        ),
        ("offer", "create"): offer_jobs.validate_new_offers(log, models),
        ("offer", "update"): offer_jobs.validate_offer_edits(log, models),
        ("offer", "delete"): select_requests(log, "offer", ["delete"], "offer_id"),
    }
    sequenced = [
        df.join(steps, list(REQUEST_ORDER)) for df in requests_by_type.values()
    ]
    materialized = run_concurrently(
        log.sparkSession, [partial(materialize_table, df) for df in sequenced]
    )
    return dict(zip(requests_by_type, materialized))


def marketplace_request_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all account and offer requests in order and return the outcome of each."""
    tables = read_tables(
        spark, data_dir, REQUESTS_TABLE, "accounts", "offers", "vehicle_models"
    )
    outcomes = replay_requests(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select(
        "request_id", "entity", "verb", "outcome", "account_id", "offer_id"
    )


def _union(*tables: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _validity_interval() -> Column:
    return F.struct("born", "died").alias("life")


def _exists_at(step_column: str) -> Column:
    return (
        F.col(step_column)
        .between(F.col("life.born"), F.col("life.died"))
        .eqNullSafe(True)
    )


def _with_ids(creates: DataFrame, table: DataFrame, key: str) -> DataFrame:
    is_valid = F.col("fault").isNull()
    valid_with_ids = assign_ids(
        creates.filter(is_valid), key, ["step"], start=next_id(table, key)
    )
    return _union(valid_with_ids, creates.filter(~is_valid))


def _candidate_rows(table: DataFrame, creates: DataFrame) -> DataFrame:
    """Union existing rows with valid create requests, recording the insert step as ``born``."""
    new_rows = creates.filter(F.col("fault").isNull()).withColumnRenamed("step", "born")
    return _union(table.withColumn("born", F.lit(0)), new_rows).select(
        *table.columns, "born"
    )


def _with_validity_intervals(
    candidates: DataFrame, deletes: DataFrame, key: str
) -> DataFrame:
    """Set ``died`` to each row's first delete step after its insert, or ``_MAX_STEP`` if none."""
    matched_deletes = lookup(deletes, candidates.select(key, "born"), key).filter(
        "step > born"
    )
    first_deletes = matched_deletes.groupBy(key).agg(F.min("step").alias("died"))
    end_step = F.coalesce("died", F.lit(_MAX_STEP))
    return materialize_table(
        lookup(candidates, first_deletes, key).withColumn("died", end_step)
    )


def _filter_unblocked_deletes(
    deletes: DataFrame, accounts: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the delete requests whose account, if it still exists, has no offers at that step."""
    seller_starts = accounts.select("account_id", F.col("born").alias("seller_born"))
    seller_offers = lookup(
        offers.withColumnRenamed("seller_id", "account_id"), seller_starts, "account_id"
    )
    delta_columns = F.stack(F.lit(2), "born", F.lit(1), "died", F.lit(-1)).alias(
        "step", "change"
    )
    offer_deltas = seller_offers.filter("born >= seller_born").select(
        "account_id", delta_columns
    )
    delete_events = deletes.select("account_id", "step", F.lit(0).alias("change"))
    events = offer_deltas.filter(F.col("step") != _MAX_STEP).unionByName(delete_events)
    # A seller's existing offers all share step 0, so pre-aggregate them before sorting.
    events = events.groupBy("account_id", "step").agg(F.sum("change").alias("change"))
    offer_counts = with_running_columns(
        events, ["account_id"], ["step"], {"offers": running_sum(F.col("change"))}
    )
    return offer_counts.filter("change = 0 AND offers = 0").select("account_id", "step")


def _resolve_username_conflicts(intervals: DataFrame) -> DataFrame:
    """Return the accounts whose username is available when they are created.

    Each iteration accepts the earliest account per username, then continues with the accounts
    created after that one was deleted.
    """
    accepted, pending = [], intervals
    while True:
        earliest = pending.groupBy("username").agg(
            F.min(F.struct("born", "died")).alias("first")
        )
        joined = materialize_table(lookup(pending, earliest, "username"))
        accepted.append(joined.filter("born = first.born").drop("first"))
        pending = joined.filter("born > first.died").drop("first")
        if pending.isEmpty():
            return _union(*accepted)


def _resolve_creates(
    creates: DataFrame, intervals: DataFrame, key: str, rejection_reason: str
) -> DataFrame:
    joined = key_lookup(creates, intervals.select(key), key)
    outcomes = with_faults(joined, {rejection_reason: ~F.col("found")})
    return outcomes.withColumn(key, F.when(F.col("found"), F.col(key)))


def _apply_updates(
    intervals: DataFrame,
    updates: DataFrame,
    key: str,
    update_columns: Sequence[str],
    immutable_column: str,
) -> TableChange:
    joined = lookup(updates, intervals.select(key, _validity_interval()), key)
    validated = with_faults(joined, {"not_found": ~_exists_at("step")})
    return guarded_update(
        intervals, validated, key, ["step"], update_columns, immutable_column
    )


def _resolve_deletes(deletes: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    joined = lookup(deletes, intervals.select(key, _validity_interval()), key)
    is_blocked = F.col("step") < F.col("life.died")
    return with_faults(
        joined, {"not_found": ~_exists_at("step"), "blocked": is_blocked}
    )


def _select_outcomes(outcomes: DataFrame, entity: str, verb: str) -> DataFrame:
    columns = [name for name in _OUTCOME_COLUMNS if name in outcomes.columns]
    return outcomes.select(
        F.lit(entity).alias("entity"), F.lit(verb).alias("verb"), *columns
    )
