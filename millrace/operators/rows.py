"""Shuffle-free filters and projections for batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import strictly_between
from millrace.functions.text import trim_whitespace


class Conversion(NamedTuple):
    """A rule for parsing a string into the column ``target``; ``parse`` returns null on failure."""

    target: str
    parse: Callable[[Column], Column]
    blank_is_null: bool = False


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a deterministic expression into every filter that uses it, so the value is
    wrapped in an always-true non-deterministic condition. This also blocks predicate pushdown for
    later filters, so apply any filters that should be pushed down to the scan first.
    """
    return df.withColumn(name, F.when(F.spark_partition_id() >= 0, value))


def range_filter(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep the rows whose ``column`` is strictly between ``low`` and ``high``."""
    return df.filter(strictly_between(F.col(column), low, high))


def rekey(records: DataFrame, key: Column) -> DataFrame:
    """Set each record's key, keeping its body."""
    return records.withColumn("msg_key", key.cast("string"))


def map_values(records: DataFrame, body: Column) -> DataFrame:
    """Set each record's body, keeping its key."""
    return records.withColumn("msg_body", body.cast("string"))


def as_records(
    df: DataFrame, topic: Column | str, key: Column, body: Column
) -> DataFrame:
    """Convert rows to records for ``topic`` with a key and a body, keeping their typed columns."""
    return map_values(rekey(df, key), body).withColumn("topic", F.lit(topic))


def format_report(df: DataFrame, template: str, *columns: Column | str) -> DataFrame:
    """Add ``line`` by formatting ``columns`` with a printf-style ``template``."""
    return df.withColumn("line", F.format_string(template, *columns))


def branch(df: DataFrame, branches: Mapping[str, Column], default: str) -> DataFrame:
    """Add ``branch``: the name of the first matching condition, or ``default``."""
    matches = [F.when(condition, name) for name, condition in branches.items()]
    return df.withColumn("branch", F.coalesce(*matches, F.lit(default)))


def merge_streams(*inputs: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, inputs)


def merge_labelled(inputs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the inputs, storing each row's source name in the column ``label``."""
    return merge_streams(
        *[df.select(F.lit(name).alias(label), "*") for name, df in inputs.items()]
    )


def hoist_field(df: DataFrame, column: str, field: str) -> DataFrame:
    """Wrap ``column`` in a struct whose only field is ``field``."""
    return df.withColumn(column, F.struct(F.col(column).alias(field)))


def insert_field(df: DataFrame, column: str, field: str, constant: object) -> DataFrame:
    """Add a constant field to the struct ``column``."""
    return df.withColumn(column, F.col(column).withField(field, F.lit(constant)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls and empty arrays in order, so a default can reference an already filled column."""
    for name, default in defaults.items():
        is_missing = F.col(name).isNull()
        if df.schema[name].dataType.typeName() == "array":
            is_missing |= F.size(name) == 0
        df = df.withColumn(name, F.when(is_missing, default).otherwise(F.col(name)))
    return df


def parse_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Parse string columns and add ``failed_fields``, the sorted names of those that fail to parse.

    Null inputs do not count as failures.
    """
    converted, failures = {}, []
    for name, conversion in sorted(conversions.items()):
        text = F.col(name)
        has_value = (
            trim_whitespace(text) != ""
            if conversion.blank_is_null
            else text.isNotNull()
        )
        converted[conversion.target] = conversion.parse(text)
        failures.append(F.when(has_value & converted[conversion.target].isNull(), name))
    return df.withColumns(
        {**converted, "failed_fields": F.array_compact(F.array(*failures))}
    )


def contains_filter(
    df: DataFrame, column: str, terms: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Return one row per term that is a literal substring of ``column``, adding it as ``term``."""
    normalize = F.lower if ignore_case else lambda text: text
    candidates = df.withColumn("term", F.explode(_distinct_strings_literal(terms)))
    return candidates.filter(
        F.contains(normalize(F.col(column)), normalize(F.col("term")))
    )


def with_shared_tags(df: DataFrame, column: str, tags: Sequence[str]) -> DataFrame:
    """Add ``shared_tags``: the sorted, distinct intersection of ``column`` and ``tags``.

    Also adds ``search_mode``, which is ``any`` if at least one tag matches and ``none`` otherwise.
    """
    row_tags = F.coalesce(F.col(column), _distinct_strings_literal([]))
    tagged = df.withColumn(
        "shared_tags",
        F.sort_array(F.array_intersect(row_tags, _distinct_strings_literal(tags))),
    )
    mode = F.when(F.size("shared_tags") > 0, "any").otherwise("none")
    return tagged.withColumn("search_mode", mode)


def tag_filter(
    df: DataFrame, column: str, tags: Sequence[str], mode: str = "any"
) -> DataFrame:
    """Keep the rows that match ``"any"`` or ``"none"`` of ``tags``, and add ``shared_tags``."""
    if mode not in ("any", "none"):
        raise ValueError(f"mode must be 'any' or 'none', not {mode!r}.")
    tagged = with_shared_tags(df, column, tags)
    return tagged.filter(F.col("search_mode") == mode).drop("search_mode")


def _distinct_strings_literal(values: Sequence[str]) -> Column:
    return F.lit(sorted(set(values))).cast("array<string>")
