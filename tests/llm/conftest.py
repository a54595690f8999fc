from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from millrace.llm.queries import corpus_sql
from millrace.sources.tables import table_path
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition DataFrame of texts, with IDs from 0."""
    return lambda *texts: table(DOCUMENT_SCHEMA, *enumerate(texts)).repartition(3)


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    """Return a data directory containing 1,000 documents."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def assert_matches_corpus_sql(corpus_dir) -> Callable[..., None]:
    """Return an assertion against a named SQL query over ``corpus_dir`` and extra Arrow tables."""

    def assert_matches(df: DataFrame, query_name: str, **tables: object) -> None:
        connection = connect_duckdb(corpus_dir)
        tables["benchmark"] = pq.read_table(table_path(corpus_dir, "benchmark"))
        for table_name, arrow_table in tables.items():
            connection.register(table_name, arrow_table)
        expected = connection.sql(corpus_sql(query_name)).to_arrow_table()
        assert df.columns == expected.column_names
        assert_same_rows(df, expected)

    return assert_matches
