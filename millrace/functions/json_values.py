"""Strict JSON expressions.

By default, ``from_json`` accepts single quotes, unquoted ``NaN`` and trailing content after the
closing brace. These expressions validate message bodies against the JSON standard instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

UNPARSED = "_unparsed"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": UNPARSED,
}

# Captures everything up to the next number outside a string (group 1) and the number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(text, schema, _READ_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null.

    The text is parsed as the first element of a two-element array. The second is a sentinel holding
    a hash of the text, so the input cannot forge it to hide trailing content.
    """
    sentinel = _seal(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]"))
    parsed_sentinels = parse_json(wrapped, "array<struct<_seal: string>>")["_seal"]
    starts_with_brace = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return (
        starts_with_brace & (F.slice(parsed_sentinels, 2, 2) == F.array(sentinel))
    ).eqNullSafe(True)


def ends_at_first_brace(text: Column) -> Column:
    """Check whether the first ``}`` ends the text, which cheaply rules out trailing content."""
    return F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)


def to_json_string(value: Column) -> Column:
    """Serialize a struct or map to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_map(text: Column) -> Column:
    """Parse a JSON object into a ``map<string,string>``; any other input yields an empty map.

    Non-string values are returned as compact JSON. For duplicate keys, the last value is kept.
    Numbers keep their original representation: they are quoted and tagged with a sentinel before
    parsing, because the parser would otherwise round them.
    """
    sentinel = F.concat(F.lit("#"), _seal(text), F.lit("#"))
    quote_replacement = F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
    quoted = F.regexp_replace(text, F.lit(_NEXT_NUMBER_PATTERN), quote_replacement)
    unquote_pattern = F.concat(
        F.lit(r"\A"), sentinel, F.lit('(.*)|"'), sentinel, F.lit('([^"]*)"')
    )
    entries = F.map_entries(parse_json(quoted, "map<string,string>"))
    unique_entries = F.transform(
        F.array(F.when(is_json_object(text), entries)), _deduplicate_entries
    )[0]
    restored = F.transform_values(
        F.map_from_entries(unique_entries),
        lambda _, value: F.regexp_replace(value, unquote_pattern, F.lit("$1$2")),
    )
    return F.coalesce(restored, F.create_map().cast("map<string,string>"))


def _seal(text: Column) -> Column:
    """Return a numeric sentinel hashed from ``text``, so the input cannot forge it."""
    return F.xxhash64(text).cast("string")


def _deduplicate_entries(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: (
            ~F.array_contains(F.slice(keys, index + 2, F.size(entries)), entry["key"])
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(entries)
    return F.when(has_duplicates, deduplicated).otherwise(entries)
