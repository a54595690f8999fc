"""Bulk create, update and delete operations on the offers table, driven by web form requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_dotted_date, parse_enum, parse_integer
from millrace.functions.text import trim_whitespace
from millrace.functions.times import utc_midnight
from millrace.operators.joins import resolve_reference
from millrace.operators.maintenance import (
    delete_by_key,
    guarded_update,
    insert_batch,
    removed_rows,
    with_faults,
)
from millrace.operators.rows import Conversion, parse_columns
from millrace.operators.validation import (
    require_flag,
    require_parsed,
    matches,
    required,
)
from millrace.plans.marketplace.rules import OFFER_RULES
from millrace.plans.requests import (
    REQUESTS_TABLE,
    REQUEST_ORDER,
    WriteResult,
    commit,
    reject_invalid,
    select_requests,
)
from millrace.scratch import new_scratch_path
from millrace.sources.tables import read_table, read_tables

# Allowed values for each enum field of a form.
ENUM_VALUES = {
    "category": ("CAR", "BUS", "TRUCK", "MOTORCYCLE"),
    "engine": ("GASOLINE", "DIESEL", "ELECTRIC", "HYBRID"),
    "transmission": ("AUTOMATIC", "SEMI_AUTOMATIC", "MANUAL"),
}

FORM_CONVERSIONS = {
    **{
        name: Conversion(name, partial(parse_enum, values=ENUM_VALUES[name]))
        for name in ENUM_VALUES
    },
    "model": Conversion(
        "model_id", lambda text: parse_integer(trim_whitespace(text)), True
    ),
    "created_on": Conversion("created_on", parse_dotted_date),
}

_REQUIRED_FIELDS = (*ENUM_VALUES, "model_id", "build_year", "mileage", "price")

FORM_RULES = (
    *map(required, _REQUIRED_FIELDS),
    require_flag("model_id", "model_known", "must be the id of a model"),
    *OFFER_RULES,
)
CREATION_RULES = (*FORM_RULES, require_parsed("created_on"))
EDIT_RULES = (
    *FORM_RULES,
    matches("model", r"\s*[0-9]+\s*", "must be a model id without a sign"),
)

# Offer columns that an update overwrites.
UPDATE_COLUMNS = (*_REQUIRED_FIELDS, "description", "modified")

_OUTCOME_COLUMNS = (*REQUEST_ORDER, "offer_id", "fault", "violations")
_NEW_OFFER_COLUMNS = ("model_id", "seller_id", "price", "created", "modified")


def validate_new_offers(log: DataFrame, models: DataFrame) -> DataFrame:
    """Parse and validate offer create requests, adding the seller id and timestamps."""
    seller_id = F.coalesce("nested_seller_id", "flat_seller_id").alias("seller_id")
    forms = _parsed(
        select_requests(log, "offer", ["create"], seller_id, "offer.*"), models
    )
    created_at = F.coalesce(utc_midnight(F.col("created_on")), "received_at")
    timestamps = {"created": created_at, "modified": created_at}
    return reject_invalid(forms, CREATION_RULES).withColumns(timestamps)


def validate_offer_edits(log: DataFrame, models: DataFrame) -> DataFrame:
    """Parse and validate offer update requests, adding the ``modified`` timestamp."""
    seller_id = F.col("nested_seller_id").alias("seller_id")
    forms = _parsed(
        select_requests(log, "offer", ["update"], "offer_id", seller_id, "offer.*"),
        models,
    )
    return reject_invalid(forms, EDIT_RULES).withColumn(
        "modified", F.col("received_at")
    )


def create_offers(
    log: DataFrame,
    offers: DataFrame,
    models: DataFrame,
    accounts: DataFrame,
    output: str,
) -> WriteResult:
    """Insert an offer for each valid create request, rejecting those with an unknown seller.

    The seller is optional, and a nested seller id takes precedence over a flat one. The creation
    time comes from the form's date, falling back to the time the request was received.
    """
    validated = validate_new_offers(log, models)
    sellers = accounts.select(F.col("account_id").alias("seller_id"))
    resolved = resolve_reference(validated, sellers, "seller_id", "seller_known")
    requests = with_faults(resolved, {"unknown_seller": ~F.col("seller_known")})
    change = insert_batch(offers, requests, "offer_id", REQUEST_ORDER)
    outcomes = change.outcomes.select(*_OUTCOME_COLUMNS, *_NEW_OFFER_COLUMNS)
    return commit(output, {"offers": change.table}, outcomes, "created")


def update_offers(
    log: DataFrame, offers: DataFrame, models: DataFrame, output: str
) -> WriteResult:
    """Apply the latest valid update to each offer. The seller is immutable."""
    validated = validate_offer_edits(log, models)
    change = guarded_update(
        offers, validated, "offer_id", REQUEST_ORDER, UPDATE_COLUMNS, "seller_id"
    )
    return commit(
        output,
        {"offers": change.table},
        change.outcomes.select(*_OUTCOME_COLUMNS),
        "updated",
    )


def delete_offers(log: DataFrame, offers: DataFrame, output: str) -> WriteResult:
    """Delete the requested offers and archive them in the ``removed`` table."""
    requests = select_requests(log, "offer", ["delete"], "offer_id")
    change = delete_by_key(offers, requests, "offer_id", REQUEST_ORDER)
    detail_columns = "removed.model_id", "removed.seller_id", "removed.price"
    outcomes = change.outcomes.select(
        *REQUEST_ORDER, "offer_id", "fault", *detail_columns
    )
    tables = {"offers": change.table, "removed": removed_rows(change.outcomes)}
    return commit(output, tables, outcomes, "deleted")


def offer_form_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer form's text fields into typed values and list the fields that fail."""
    log = read_table(spark, data_dir, REQUESTS_TABLE)
    text_columns = [f"offer.{field}" for field in FORM_CONVERSIONS]
    forms = select_requests(log, "offer", ["create", "update"], *text_columns)
    parsed = parse_columns(forms, FORM_CONVERSIONS)
    return parsed.select(
        "request_id", *ENUM_VALUES, "model_id", "created_on", "failed_fields"
    )


def offer_create(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply create requests and return each outcome, with the new offer's values on success."""
    tables = read_tables(
        spark, data_dir, REQUESTS_TABLE, "offers", "vehicle_models", "accounts"
    )
    outcomes = create_offers(*tables, output or new_scratch_path(spark)).outcomes
    offer_columns = [
        F.when(F.col("outcome") == "created", F.col(name)).alias(name)
        for name in _NEW_OFFER_COLUMNS
    ]
    return outcomes.select("request_id", "outcome", "offer_id", *offer_columns)


def offer_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply update requests and return every offer with its count of accepted updates."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "offers", "vehicle_models")
    result = update_offers(*tables, output or new_scratch_path(spark))
    return result.with_update_counts("offers", "offer_id").drop(
        *ENUM_VALUES, "image_url", "created"
    )


def offer_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delete requests and return each outcome, with the details of the deleted offer."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "offers")
    outcomes = delete_offers(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select(
        "request_id", "offer_id", "outcome", "model_id", "seller_id", "price"
    )


def _parsed(forms: DataFrame, models: DataFrame) -> DataFrame:
    parsed = parse_columns(forms, FORM_CONVERSIONS)
    return resolve_reference(
        parsed, models.select("model_id"), "model_id", "model_known"
    )
