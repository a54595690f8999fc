"""JDBC access to relational databases. Executors read and write rows in parallel."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local_mode

URL_CONFIG_KEY = "spark.millrace.jdbc.url"

_BATCH_SIZE = 10_000

Execute = Callable[..., int]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, the number of parallel connections, and dialect-specific SQL."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    identity_type: str = "BIGINT GENERATED ALWAYS AS IDENTITY"
    text_type: str = "VARCHAR(32672)"
    empty_copy: str = (
        "CREATE TABLE {copy} AS SELECT {columns} FROM {table} WITH NO DATA"
    )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Execute]:
        """Yield ``execute(sql, *params)``, which returns the number of affected rows.

        All statements run in one transaction, which commits on exit and rolls back on error.
        """
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:

            def execute(sql: str, *params: object) -> int:
                with closing(connection.prepareStatement(sql)) as statement:
                    for position, value in enumerate(params, start=1):
                        statement.setObject(position, value)
                    return statement.executeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database in the driver JVM and drop it when the block exits.

    Executors in other processes cannot reach it, so it is only available in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach."
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Concurrent inserts time out on the identity column unless IDs are preallocated in bulk.
    system.setProperty("derby.language.sequence.preallocator", "1000000000")
    url = f"jdbc:derby:memory:millrace_{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError, PySparkException):
            driver_manager.getConnection(f"{url};drop=true")


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Provide the database at ``spark.millrace.jdbc.url``, falling back to an embedded one."""
    url = spark.conf.get(URL_CONFIG_KEY, None)
    return nullcontext(Database(url)) if url else embedded_database(spark)


@contextmanager
def staged(
    df: DataFrame, database: Database, table: str, identity: Sequence[str]
) -> Iterator[str]:
    """Load ``df`` into a new staging table and yield the SQL that appends its rows to ``table``.

    The integer ``identity`` columns uniquely identify each row and are not appended. A task that
    is retried after committing stages its rows twice, so the statement deduplicates them.
    """
    spark = df.sparkSession
    staging_table = f"staging_{uuid.uuid4().hex}"
    columns = ", ".join(name for name in df.columns if name not in identity)
    with database.transaction(spark) as execute:
        execute(
            database.empty_copy.format(copy=staging_table, columns=columns, table=table)
        )
        for name in identity:
            execute(f"ALTER TABLE {staging_table} ADD {name} BIGINT")
    try:
        jdbc_append(df, database, staging_table)
        dedup_query = f"SELECT DISTINCT * FROM {staging_table}"
        yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM ({dedup_query}) staged"
    finally:
        with database.transaction(spark) as execute:
            execute(f"DROP TABLE {staging_table}")


def jdbc_append(df: DataFrame, database: Database, table: str) -> None:
    """Insert all rows at least once. Columns missing from ``df``, such as an ID, get defaults."""
    writer = df.write.option("batchsize", _BATCH_SIZE)
    writer = writer.option("numPartitions", database.connections)
    writer.jdbc(database.url, table, "append", dict(database.properties))


def jdbc_append_once(
    df: DataFrame, database: Database, table: str, identity: str
) -> None:
    """Atomically insert each row exactly once, excluding the integer ``identity`` column."""
    with (
        staged(df, database, table, [identity]) as insert_sql,
        database.transaction(df.sparkSession) as execute,
    ):
        execute(insert_sql)


def jdbc_scan(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a full table and lowercase its column names.

    If ``split_by`` is given, the read is range-partitioned on that integer column.
    """
    reader = spark.read.format("jdbc").options(
        url=database.url, fetchsize=_BATCH_SIZE, **database.properties
    )
    if split_by:
        bounds = f"(SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}) b"
        lower_bound, upper_bound = reader.load(dbtable=bounds).first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=database.connections,
            )
    df = reader.load(dbtable=table)
    return df.toDF(*[name.lower() for name in df.columns])
