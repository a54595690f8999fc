from millrace.plans.catalog.edits import delete_from_catalog, save_books
from millrace.plans.catalog.views import (
    AUTHOR_STATS_VIEW,
    author_stats_view,
    coauthor_groups,
)
from millrace.plans.requests import REQUESTS_TABLE
from millrace.sources.tables import read_tables
from tests import brute_force
from tests.comparing import assert_same_rows


def test_coauthor_groups_match_brute_force(spark, data_dir, sql):
    edges = sql(
        "SELECT author_id, book_id FROM book_authors SEMI JOIN authors USING (author_id)"
    )
    labels = brute_force.connected_components(edges)
    all_authors = sql("SELECT author_id FROM authors")
    author_to_group = {author: labels.get(author, author) for (author,) in all_authors}
    authors_by_group = brute_force.group_by_key(
        (group, author) for author, group in author_to_group.items()
    )
    books_by_group = brute_force.group_by_key(
        (author_to_group[author], book) for author, book in edges
    )
    assert_same_rows(
        coauthor_groups(spark, data_dir),
        [
            (a, group, len(authors_by_group[group]), len(set(books_by_group[group])))
            for a, group in author_to_group.items()
        ],
    )


def test_author_stats_view_replaces_existing_view(spark, data_dir):
    spark.range(1).createOrReplaceTempView(AUTHOR_STATS_VIEW)
    stats_df = author_stats_view(spark, data_dir)
    assert_same_rows(spark.sql(f"SELECT * FROM {AUTHOR_STATS_VIEW}"), stats_df)


def test_save_books_applies_latest_accepted_request_per_book(spark, data_dir, output):
    requests_df, books_df = read_tables(spark, data_dir, REQUESTS_TABLE, "books")
    tables = save_books(requests_df, books_df, output).tables
    latest_df = tables["accepted"].filter("is_final").select("book_id", "description")
    unchanged_df = books_df.join(latest_df, "book_id", "left_anti").select(
        *latest_df.columns
    )
    assert_same_rows(
        tables["books"].select(*latest_df.columns), unchanged_df.union(latest_df)
    )


def test_deletes_do_not_orphan_book_author_rows(spark, data_dir, output):
    table_names = ["books", "authors", "book_authors"]
    requests_df, *input_dfs = read_tables(spark, data_dir, REQUESTS_TABLE, *table_names)
    tables = delete_from_catalog(requests_df, *input_dfs, output).tables
    for name, before_df in zip(table_names, input_dfs):
        assert_same_rows(tables[name].union(tables[f"removed_{name}"]), before_df)
    assert tables["book_authors"].join(tables["removed_books"], "book_id").isEmpty()
    assert tables["book_authors"].join(tables["removed_authors"], "author_id").isEmpty()
