"""Versioned output directories with atomic writes.

Each write goes to a hidden staging directory and is committed by renaming it to ``version=N``.
Spark skips hidden directories, so a plain Parquet reader sees only committed versions. Replaced
data is archived in the hidden ``_history`` directory. Like streaming checkpoints, this requires a
file system with atomic renames.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import Schema, as_struct, empty_dataframe
from millrace.session import run_concurrently
from millrace.sources.file_system import FileSystem

VERSION = "version"


class Store:
    """A directory of numbered versions, each containing one table or several named tables.

    The ``write`` methods append a version. The ``replace`` methods also archive the superseded
    data, so that reading the directory directly returns no duplicates. If a job fails between the
    two steps, :meth:`read` and :meth:`read_partitions` remain correct and the next run cleans up.
    As with Spark's overwrite mode, DataFrames over the replaced data can no longer be read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def folder(self, version: int | str, table: str = "") -> str:
        """Return the path of a version, or of one table within it."""
        return f"{self.root}/{VERSION}={version}/{table}".rstrip("/")

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return self._files.exists(self.folder(version))

    def versions(self, pattern: str = "") -> list[int]:
        """List committed versions in ascending order.

        If ``pattern`` is given, include only versions containing an entry that matches it.
        """
        return sorted({version for version, _ in self._find(pattern)})

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 for an empty store."""
        return max(self.versions(), default=-1) + 1

    @contextmanager
    def transaction(self, version: int) -> Iterator[str]:
        """Yield a staging directory and commit it as ``version`` if the block succeeds.

        The commit fails if a concurrent writer has already committed that version.
        """
        staging = self._files.new_folder(f"{self.root}/_staging")
        try:
            yield staging
            self._files.rename_own(staging, self.folder(version))
        except Exception:
            self._files.remove_own(staging)
            raise

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Commit ``df`` as ``version`` (default: the next version) and return the version."""
        version = self.next_version() if version is None else version
        with self.transaction(version) as staging:
            df.write.mode("append").partitionBy(*partition_by).parquet(staging)
        return version

    def write_tables(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> int:
        """Atomically commit several named tables and return their version."""
        version = self.next_version() if version is None else version
        with self.transaction(version) as staging:
            writes = [
                partial(df.write.parquet, f"{staging}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
        return version

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace the current table with ``df`` and read back the result."""
        version = self.write(df, partition_by=partition_by)
        self._put_away_before(version)
        return self.read(df.schema, version=version).select(*df.columns)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace the current tables with ``tables`` and read back the results."""
        version = self.write_tables(tables)
        self._put_away_before(version)
        return {
            name: self.read(df.schema, name, version) for name, df in tables.items()
        }

    def replace_partitions(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        self.write(df, partition_by=[partition_col])
        partitions = sorted(self._find(f"{partition_col}=*"))
        latest = {name: version for version, name in partitions}
        for version, name in partitions:
            if version < latest[name]:
                self._put_away(version, name)
        return self.read_partitions(df.schema, partition_col)

    def read(
        self, schema: Schema, table: str = "", version: int | None = None
    ) -> DataFrame:
        """Read one version of a table (default: the latest). An empty store returns no rows."""
        version = self.next_version() - 1 if version is None else version
        if version < 0:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder(version, table))

    def read_partitions(self, schema: Schema, partition_col: str) -> DataFrame:
        """Read each partition from the latest version that contains it."""
        latest = {
            name: version for version, name in sorted(self._find(f"{partition_col}=*"))
        }
        paths = [self.folder(version, name) for name, version in latest.items()]
        return self._read_folders(schema, paths).drop(VERSION)

    def read_all(
        self, schema: Schema, table: str = "", versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given versions (default: all), adding a ``version`` column."""
        versions = self.versions() if versions is None else versions
        return self._read_folders(
            schema, [self.folder(version, table) for version in versions]
        )

    def high_mark(self, column: str, table: str = "", since: int = 0) -> int | None:
        """Return the high-water mark of an integer column that increases across versions.

        The value comes from the latest non-empty version at or after ``since``.
        """
        for version in reversed([v for v in self.versions() if v >= since]):
            max_value = (
                self.read(f"{column} bigint", table, version)
                .agg(F.max(column))
                .first()[0]
            )
            if max_value is not None:
                return max_value
        return None

    def _put_away_before(self, version: int) -> None:
        for existing_version in self.versions():
            if existing_version < version:
                self._put_away(existing_version)

    def _put_away(self, version: int, name: str = "") -> None:
        history = Store(self.spark, f"{self.root}/_history")
        self._files.move(self.folder(version, name), history.folder(version, name))

    def _find(self, pattern: str) -> Iterator[tuple[int, str]]:
        """Yield ``(version, name)`` for each matching entry. An empty pattern lists versions."""
        for path in self._files.glob(self.folder("*", pattern)):
            version, _, name = path.rpartition(f"/{VERSION}=")[2].partition("/")
            yield int(version), name

    def _read_folders(self, schema: Schema, paths: Sequence[str]) -> DataFrame:
        versioned_schema = as_struct(schema, f"{VERSION} bigint")
        if not paths:
            return empty_dataframe(self.spark, versioned_schema)
        reader = self.spark.read.schema(versioned_schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*versioned_schema.names)


class RollingStore(Store):
    """A snapshot store that retains only the latest ``keep`` versions written by this instance.

    Pre-existing versions, such as those from an earlier run, are not deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        super().__init__(spark, root)
        self._keep = keep
        self._written: list[int] = []

    def write_tables(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> int:
        self._written.append(super().write_tables(tables, version))
        if len(self._written) > self._keep:
            self._files.remove_own(self.folder(self._written.pop(0)))
        return self._written[-1]
