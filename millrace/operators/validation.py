"""Declarative field validation rules, evaluated in a single pass that reports all violations per row.

Bounds are inclusive and lengths are measured in code points. Nulls pass every rule except
``required`` and ``not_empty``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import trim_whitespace

SECRET_FIELDS = ("password",)


class Rule(NamedTuple):
    """A validation rule for one field. It passes if the ``holds`` predicate is true or null."""

    field: str
    kind: str
    message: str
    holds: Callable[[Column], Column]


def required(field: str) -> Rule:
    """Require a non-null value."""
    return Rule(field, "required", "is required", lambda value: value.isNotNull())


def not_empty(field: str) -> Rule:
    """Require an array with at least one element."""
    return Rule(
        field,
        "required",
        "must not be empty",
        lambda items: items.isNotNull() & (F.size(items) > 0),
    )


def length(field: str, min_len: int, max_len: int, trimmed: bool = False) -> Rule:
    """Require a string length within the bounds, trimming whitespace first if ``trimmed``."""
    return Rule(
        field,
        "length",
        f"must have {min_len} to {max_len} characters",
        lambda text: F.length(trim_whitespace(text) if trimmed else text).between(
            min_len, max_len
        ),
    )


def at_least(field: str, minimum: float) -> Rule:
    """Require a non-NaN number greater than or equal to ``minimum``."""
    return Rule(
        field,
        "range",
        f"must be at least {minimum}",
        lambda n: (n >= minimum) & ~F.isnan(n),
    )


def positive(field: str) -> Rule:
    """Require a non-NaN number greater than zero."""
    return Rule(field, "range", "must be above 0", lambda n: (n > 0) & ~F.isnan(n))


def not_after(field: str, limit_column: str) -> Rule:
    """Require a value less than or equal to ``limit_column`` in the same row."""
    return Rule(
        field,
        "range",
        f"must not be after {limit_column}",
        lambda n: n <= F.col(limit_column),
    )


def matches(field: str, pattern: str, message: str) -> Rule:
    """Require the entire string, including line breaks, to match a regular expression."""
    return Rule(
        field, "pattern", message, lambda text: text.rlike(rf"(?s)\A(?:{pattern})\z")
    )


def require_flag(field: str, flag_column: str, message: str) -> Rule:
    """Require a flag set by an upstream step, such as a lookup of the field in another table."""
    return Rule(field, "lookup", message, lambda _: F.col(flag_column))


def require_parsed(field: str) -> Rule:
    """Require that :func:`millrace.operators.rows.parse_columns` did not fail on the field."""
    return Rule(
        field,
        "format",
        "cannot be read",
        lambda _: ~F.array_contains("failed_fields", field),
    )


def validate_rows(
    df: DataFrame, rules: Sequence[Rule], secret_fields: Sequence[str] = SECRET_FIELDS
) -> DataFrame:
    """Add a ``valid`` flag and a ``violations`` array with one struct per failed rule.

    Each violation has ``field_name``, ``rule_kind``, ``invalid_value`` and ``message``. Values of
    ``secret_fields`` are always redacted from violations.
    """
    checks = [F.coalesce(rule.holds(F.col(rule.field)), F.lit(True)) for rule in rules]
    failures = [
        F.when(~passed, _violation_struct(rule, rule.field in secret_fields))
        for rule, passed in zip(rules, checks)
    ]
    is_valid = reduce(and_, checks, F.lit(True))
    violations = F.when(is_valid, F.array()).otherwise(
        F.array_compact(F.array(*failures))
    )
    return df.withColumns({"valid": is_valid, "violations": violations})


def violation_report(
    df: DataFrame, rules: Sequence[Rule], *id_cols: Column | str
) -> DataFrame:
    """Return one row per violation, with ``id_cols`` identifying the invalid row."""
    return (
        validate_rows(df, rules)
        .filter(~F.col("valid"))
        .select(*id_cols, F.inline("violations"))
    )


def _violation_struct(rule: Rule, redact: bool) -> Column:
    value = F.lit(None) if redact else F.col(rule.field)
    return F.struct(
        F.lit(rule.field).alias("field_name"),
        F.lit(rule.kind).alias("rule_kind"),
        value.cast("string").alias("invalid_value"),
        F.lit(rule.message).alias("message"),
    )
