"""Book and author views: the full catalog, per-author statistics, and co-author groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import full_name
from millrace.operators.graphs import connected_members
from millrace.operators.joins import lookup
from millrace.operators.ordered import sort_rows
from millrace.scratch import materialize_table
from millrace.sources.tables import get_code_list, read_tables

CATALOG_VIEW = "book_catalog"
AUTHOR_STATS_VIEW = "author_stats"

# Compares base letters only, ignoring case and accents.
CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def join_catalog(
    books: DataFrame, book_authors: DataFrame, authors: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return one row per book and author, enriched with ``publisher`` and ``format_name``.

    The inner joins drop books with no matching author, publisher or format.
    """
    publishers = get_code_list(code_lists, "publisher").select("code_id", "name")
    formats = get_code_list(code_lists, "format").select("code_id", "name")
    return (
        books.join(publishers.toDF("publisher_id", "publisher"), "publisher_id")
        .join(formats.toDF("format_id", "format_name"), "format_id")
        .join(book_authors, "book_id")
        .join(authors, "author_id")
    )


def aggregate_author_books(
    authors: DataFrame, book_authors: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the authors who have books, with their book count, price count and price sum.

    Books are aggregated before the join to authors, so even a prolific author joins a single row.
    """
    totals = (
        book_authors.join(books, "book_id")
        .groupBy("author_id")
        .agg(
            F.count("*").alias("books"),
            F.count("price").alias("prices"),
            F.sum("price").alias("price_sum"),
        )
    )
    return authors.join(totals, "author_id")


def author_stats(author_totals: DataFrame, collation: str | None = None) -> DataFrame:
    """Roll up :func:`aggregate_author_books` to a book count and mean price per author name.

    Authors with the same name, compared exactly or by ``collation``, are merged under their
    minimum ``author_id``.
    """

    def grouping_key(column: str) -> Column:
        return (F.collate(column, collation) if collation else F.col(column)).alias(
            column
        )

    return author_totals.groupBy(
        grouping_key("first_name"), grouping_key("last_name")
    ).agg(
        F.min("author_id").alias("author_id"),
        F.count("*").alias("author_count"),
        F.sum("books").alias("book_count"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("prices")).alias(
            "average_price"
        ),
    )


def group_coauthors(authors: DataFrame, book_authors: DataFrame) -> DataFrame:
    """Return each author's connected component in the co-author graph, with author and book counts.

    Each book is attributed to its lowest ``author_id``, so its group counts it exactly once.
    """
    links = book_authors.join(authors, "author_id", "left_semi")
    first_authors = links.groupBy("book_id").agg(F.min("author_id").alias("author_id"))
    members = (
        authors.join(
            connected_members(links, "author_id", "book_id"), "author_id", "left"
        )
        .join(first_authors.groupBy("author_id").count(), "author_id", "left")
        .select(
            "author_id", F.coalesce("component", "author_id").alias("group_id"), "count"
        )
    )
    members = materialize_table(members.fillna({"count": 0}))
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_authors"), F.sum("count").alias("group_books")
    )
    return lookup(members.drop("count"), groups, "group_id")


def book_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``book_catalog`` view, with rows numbered by last name descending."""
    tables = read_tables(
        spark, data_dir, "books", "book_authors", "authors", "code_lists"
    )
    detail_cols = ["format_name", "isbn", "publisher", "published_date", "price"]
    entries = join_catalog(*tables).select(
        "book_id", "author_id", "title", "first_name", "last_name", *detail_cols
    )
    order_by = [
        F.desc("last_name"),
        F.asc_nulls_first("first_name"),
        "book_id",
        "author_id",
    ]
    catalog = sort_rows(entries, order_by).select(
        "book_id", "author_id", "title", _author_full_name(), *detail_cols, "sort_no"
    )
    return _register_view(catalog, CATALOG_VIEW)


def author_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``author_stats`` view: book count and mean price per exact name."""
    stats = author_stats(_read_author_book_stats(spark, data_dir))
    view_df = stats.select(
        "first_name", "last_name", _author_full_name(), "book_count", "average_price"
    )
    return _register_view(view_df, AUTHOR_STATS_VIEW)


def author_stats_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count and mean price per author name, ignoring case and accents."""
    stats = author_stats(
        _read_author_book_stats(spark, data_dir), CASE_ACCENT_INSENSITIVE_COLLATION
    )
    return stats.drop("first_name", "last_name")


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's co-author group."""
    return group_coauthors(*read_tables(spark, data_dir, "authors", "book_authors"))


def _read_author_book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_author_books(
        *read_tables(spark, data_dir, "authors", "book_authors", "books")
    )


def _author_full_name() -> Column:
    return full_name(F.col("first_name"), F.col("last_name")).alias("author")


def _register_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
