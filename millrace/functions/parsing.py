"""Strict string parsers that return null for invalid input instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import trim_whitespace

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``; null on overflow or extra text."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)


def parse_enum(text: Column, values: Sequence[str]) -> Column:
    """Return the trimmed text if it is one of ``values`` (case-sensitive)."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.isin(*values), trimmed)


def parse_dotted_date(text: Column) -> Column:
    """Parse a valid ``dd.MM.yyyy`` date with no surrounding characters."""
    iso_date = F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DOTTED_DATE_PATTERN), iso_date).try_cast("date")
