"""Apply write requests to the catalog in bulk: upsert books, and delete books and authors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import full_name, split_full_name
from millrace.functions.times import utc_datetime_parts
from millrace.operators.joins import key_lookup, lookup
from millrace.operators.logs import latest_by_key
from millrace.operators.maintenance import (
    TableChange,
    delete_by_key,
    next_id,
    removed_rows,
    upsert,
    with_faults,
)
from millrace.operators.ordered import assign_ids
from millrace.operators.rows import fill_defaults, merge_labelled
from millrace.operators.validation import at_least, length, not_after, required
from millrace.plans.requests import (
    REQUESTS_TABLE,
    REQUEST_ORDER,
    WriteResult,
    commit,
    reject_invalid,
    select_requests,
)
from millrace.scratch import materialize, materialize_table, new_scratch_path
from millrace.sources.tables import read_table, read_tables

BOOK_RULES = (
    required("title"),
    length("title", 2, 50, trimmed=True),
    not_after("pub_year", "request_year"),
    at_least("price", 0),
)

# Template and fields for the default description of a book submitted without one.
DESCRIPTION_FORMAT = (
    "id=%s, title='%s', author='%s', publishingDate=%s, publisher='%s', price=%s"
)
DESCRIPTION_FIELDS = ("book_id", "title", "author", "pub_year", "publisher", "price")


def save_books(log: DataFrame, books: DataFrame, output: str) -> WriteResult:
    """Upsert books, applying the latest valid request for each book.

    New books get consecutive ids in request order. Each accepted request's outcome includes the
    ``description`` it set and an ``is_final`` flag marking the latest request for that book.
    """
    accepted, rejected = _split_save_requests(log, books)
    format_args = [F.col(field).cast("string") for field in DESCRIPTION_FIELDS]
    accepted = fill_defaults(
        accepted, {"description": F.format_string(DESCRIPTION_FORMAT, *format_args)}
    )
    book_cols = ["book_id", *log.select("book.*").columns]
    versions = accepted.select(*REQUEST_ORDER, *book_cols)
    latest = materialize_table(latest_by_key(versions, ["book_id"], REQUEST_ORDER))
    accepted_outcomes = accepted.select(*rejected.columns, "book_id", "description")
    outcomes = key_lookup(
        accepted_outcomes, latest.select("request_id"), "request_id", flag="is_final"
    )
    return commit(
        output,
        {"books": upsert(books, latest.select(*book_cols), ["book_id"]).drop("effect")},
        outcomes.unionByName(rejected, allowMissingColumns=True),
        F.when(F.col("verb") == "create", "created").otherwise("updated"),
    )


def delete_from_catalog(
    log: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    book_authors: DataFrame,
    output: str,
) -> WriteResult:
    """Delete books and authors, with the same outcomes as processing the requests sequentially.

    Book deletes cascade to ``book_authors`` and are never blocked, so they are resolved first. An
    author can only be deleted after their last ``book_authors`` link has been removed.
    """
    book_requests = select_requests(log, "book", ["delete"], "book_id")
    book_change = delete_by_key(books, book_requests, "book_id", REQUEST_ORDER)
    book_deletes = book_change.outcomes.filter(F.col("fault").isNull())
    delete_order = book_deletes.select("book_id", _request_order_key().alias("ended"))
    links = materialize_table(lookup(book_authors, delete_order, "book_id"))
    author_change = _delete_authors(log, authors, links)

    deleted_links = links.filter(F.col("ended").isNotNull())
    links_by_request = deleted_links.groupBy(
        F.col("ended.request_id").alias("request_id")
    )
    outcomes_by_entity = {
        "book": _select_outcomes(book_change, "book_id"),
        "author": _select_outcomes(author_change, "author_id"),
    }
    outcomes = merge_labelled(outcomes_by_entity, "entity").join(
        links_by_request.agg(F.count("*").alias("links_removed")), "request_id", "left"
    )
    tables = {
        "books": book_change.table,
        "authors": author_change.table,
        "book_authors": links.filter(F.col("ended").isNull()).drop("ended"),
        "removed_books": removed_rows(book_change.outcomes),
        "removed_authors": removed_rows(author_change.outcomes),
        "removed_book_authors": deleted_links.drop("ended"),
    }
    return commit(output, tables, outcomes.fillna({"links_removed": 0}), "deleted")


def book_save(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply book create and update requests and return the outcome of each."""
    tables = read_tables(spark, data_dir, REQUESTS_TABLE, "books")
    outcomes = save_books(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select(
        "request_id", "outcome", "book_id", "description", "is_final"
    )


def catalog_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply book and author delete requests and return each outcome with its removed link count."""
    tables = read_tables(
        spark, data_dir, REQUESTS_TABLE, "books", "authors", "book_authors"
    )
    outcomes = delete_from_catalog(*tables, output or new_scratch_path(spark)).outcomes
    return outcomes.select(
        "request_id", "entity", "target_id", "outcome", "links_removed"
    )


def author_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each submitted book's author into first and last name, and build a display name."""
    log = read_table(spark, data_dir, REQUESTS_TABLE)
    first_name, last_name = split_full_name(F.col("author"))
    return select_requests(log, "book", ["create", "update"], "book.author").select(
        "request_id",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        full_name(first_name, last_name).alias("display_name"),
    )


def _request_order_key() -> Column:
    return F.struct(*REQUEST_ORDER)


def _select_outcomes(change: TableChange, key: str) -> DataFrame:
    return change.outcomes.select(
        *REQUEST_ORDER, F.col(key).alias("target_id"), "fault"
    )


def _split_save_requests(
    log: DataFrame, books: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split save requests into ``(accepted, rejected)``, assigning ids to new books."""
    requests = select_requests(
        log, "book", ["create", "update"], "verb", "book_id", "book.*"
    )
    with_year = requests.withColumn(
        "request_year", F.year(utc_datetime_parts(F.col("received_at")).date)
    )
    validated = key_lookup(
        reject_invalid(with_year, BOOK_RULES), books.select("book_id"), "book_id"
    )
    is_update = F.col("verb") == "update"
    is_accepted = F.col("fault").isNull()
    flagged = materialize(
        with_faults(validated, {"not_found": is_update & ~F.col("found")})
    )
    create_requests = flagged.filter(is_accepted & ~is_update)
    inserts = assign_ids(
        create_requests, "book_id", REQUEST_ORDER, start=next_id(books, "book_id")
    )
    rejected = flagged.filter(~is_accepted).select(
        *REQUEST_ORDER, "verb", "fault", "violations"
    )
    return inserts.unionByName(flagged.filter(is_accepted & is_update)), rejected


def _delete_authors(
    log: DataFrame, authors: DataFrame, links: DataFrame
) -> TableChange:
    link_status = links.groupBy("author_id").agg(
        F.bool_or(F.col("ended").isNull()).alias("lasting"),
        F.max("ended").alias("last_ended"),
    )
    requests = lookup(
        select_requests(log, "author", ["delete"], "author_id"),
        link_status,
        "author_id",
    )
    has_links = (
        F.col("lasting") | (_request_order_key() < F.col("last_ended"))
    ).eqNullSafe(True)
    return delete_by_key(
        authors, requests, "author_id", REQUEST_ORDER, blocked=has_links
    )
