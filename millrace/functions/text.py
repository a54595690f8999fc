"""Column expressions for plain text and personal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Matches a word, or an empty token for empty text or a separator before the first word.
TOKEN_PATTERN = r"\w++|\A(?=\W++\w|\z)"


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Tokenize the lowercased text by extracting all matches of ``pattern``.

    The default splits on runs of characters other than ``a-z``, ``0-9`` and ``_``. A leading empty
    token is kept and trailing ones are dropped, so empty text yields one empty token and text
    containing only separators yields none.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def capitalise(text: Column) -> Column:
    """Uppercase the first character of ``text`` and lowercase the rest."""
    lowered = F.lower(text)
    return F.concat(F.upper(F.left(lowered, F.lit(1))), F.substr(lowered, F.lit(2)))


def split_full_name(name: Column) -> tuple[Column, Column]:
    """Return the first and last words of a full name.

    A blank name yields an empty first name, and a single word yields a null last name.
    """
    words = F.split(trim_whitespace(name), r"\s+")
    return words[0], F.when(F.size(words) > 1, F.element_at(words, -1))


def full_name(first: Column, last: Column) -> Column:
    """Join the first and last names with a space, skipping nulls; null if both are null."""
    return F.when(first.isNotNull() | last.isNotNull(), F.concat_ws(" ", first, last))
