"""Validation rules and violation reports for accounts, brands, models and offers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.rows import merge_labelled
from millrace.operators.validation import (
    Rule,
    at_least,
    length,
    matches,
    not_empty,
    positive,
    required,
    violation_report,
)
from millrace.plans.requests import REQUESTS_TABLE, select_requests
from millrace.sources.tables import get_code_list, read_table, read_tables

RuleSets = Mapping[str, Sequence[Rule]]

_STRONG_PASSWORD = matches(
    "password",
    r"(?=.*[A-Za-z])(?=.*[0-9])(?=.*[!#$%&?+]).{8,}",
    "must have at least 8 characters, with a letter, a digit and one of !#$%&?+",
)

ACCOUNT_RULES = (
    required("username"),
    length("username", 2, 15),
    length("first_name", 2, 15),
    length("last_name", 2, 15),
    required("age"),
    positive("age"),
    matches(
        "phone",
        r"[0-9\s+()]{8,20}",
        "must be 8 to 20 digits, spaces, brackets or plus signs",
    ),
    _STRONG_PASSWORD,
)

STRICT_ACCOUNT_RULES = (
    *map(required, ("first_name", "last_name", "username", "password")),
    length("first_name", 2, 15, trimmed=True),
    length("last_name", 2, 15, trimmed=True),
    matches("username", r"\w{2,15}", "must be 2 to 15 letters, digits or underscores"),
    _STRONG_PASSWORD,
)

TRADER_RULES = (
    required("username"),
    length("username", 3, 50),
    required("password"),
    length("password", 4, 20),
    length("first_name", 2, 20),
    length("last_name", 2, 20),
)

BRAND_RULES = (length("name", 2, 40),)

MODEL_RULES = (
    length("name", 1, 40),
    at_least("start_year", 1900),
    at_least("end_year", 1900),
    length("image_url", 8, 512),
)

OFFER_RULES = (
    at_least("build_year", 1900),
    positive("mileage"),
    positive("price"),
    length("description", 0, 512),
)

SUBMISSION_RULES = {"declared": ACCOUNT_RULES, "manual": STRICT_ACCOUNT_RULES}

STORED_RULES = {
    "brand": BRAND_RULES,
    "model": MODEL_RULES,
    "account": (*TRADER_RULES, not_empty("market_roles")),
    "offer": OFFER_RULES,
}


def account_violations(
    spark: SparkSession, data_dir: str, rule_sets: RuleSets = SUBMISSION_RULES
) -> DataFrame:
    """Report every violation in submitted accounts per rule set, without exposing passwords."""
    log = read_table(spark, data_dir, REQUESTS_TABLE)
    accounts = select_requests(log, "account", ["create", "update"], "account.*")
    reports = {
        name: violation_report(accounts, rules, "request_id")
        for name, rules in rule_sets.items()
    }
    merged = merge_labelled(reports, "rule_set")
    return merged.select("request_id", "rule_set", "field_name", "invalid_value")


def marketplace_violations(
    spark: SparkSession, data_dir: str, rule_sets: RuleSets = STORED_RULES
) -> DataFrame:
    """Report field-level rule violations in the stored brands, models, accounts and offers."""
    code_lists, models, accounts, offers = read_tables(
        spark, data_dir, "code_lists", "vehicle_models", "accounts", "offers"
    )
    tables = {
        "brand": get_code_list(code_lists, "brand").withColumn(
            "row_id", F.col("code_id")
        ),
        "model": models.withColumn("row_id", F.col("model_id")),
        "account": accounts.withColumn("row_id", F.col("account_id")),
        "offer": offers.withColumn("row_id", F.col("offer_id")),
    }
    reports = {
        entity: violation_report(tables[entity], rules, "row_id")
        for entity, rules in rule_sets.items()
    }
    return merge_labelled(reports, "entity").select(
        "entity", "row_id", "field_name", "rule_kind"
    )
