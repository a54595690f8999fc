import pytest
from py4j.protocol import Py4JJavaError

from millrace.sources.jdbc import embedded_database, jdbc_append_once, jdbc_scan
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        with db.transaction(spark) as execute:
            execute(f"CREATE TABLE items (id {db.identity_type}, n INT CHECK (n > 0))")
        yield db


def test_append_deduplicates_rows_from_task_retries(spark, table, database):
    df = table("origin bigint, n int", (1, 7), (2, 7), (3, 8))
    jdbc_append_once(df.union(df), database, "items", identity="origin")
    stored_df = jdbc_scan(spark, database, "items", split_by="id")
    assert_same_rows(stored_df.select("n"), [(7,), (7,), (8,)])


def test_constraint_violation_rolls_back_entire_append(spark, table, database):
    df = table("origin bigint, n int", (1, 7), (2, -1))
    with pytest.raises(Py4JJavaError):
        jdbc_append_once(df, database, "items", identity="origin")
    assert jdbc_scan(spark, database, "items", split_by="id").isEmpty()
