"""Search books by title or tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.rows import contains_filter, with_shared_tags
from millrace.sources.tables import read_table


def book_title_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("Ba", "eo", "n d", "é")
) -> DataFrame:
    """For each term, return the books whose title contains it (literal, case-sensitive match)."""
    matches = contains_filter(read_table(spark, data_dir, "books"), "title", terms)
    return matches.select("term", "book_id", "title", "price")


def book_tag_search(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = ("beginner", "cooking")
) -> DataFrame:
    """Return all books, labelled by whether they match ``any`` or ``none`` of the tags."""
    books = with_shared_tags(read_table(spark, data_dir, "books"), "tags", tags)
    return books.select("book_id", "search_mode", "title", "shared_tags")
