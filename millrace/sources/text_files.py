"""Read and write directories of UTF-8 text files, one row per line (ending in LF, CRLF or CR)."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.store import Store


def read_line_stream(
    spark: SparkSession, path: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in the directory ``path`` into a ``value`` column.

    Each file is read once, so it must be complete when it appears.
    """
    reader = spark.readStream
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    return reader.text(path)


def write_lines(df: DataFrame, column: str, output_dir: str) -> str:
    """Write ``column`` as text files to a new version of ``output_dir`` and return its path."""
    store = Store(df.sparkSession, output_dir)
    version = store.next_version()
    with store.transaction(version) as staging:
        df.select(column).write.mode("append").text(staging)
    return store.folder(version)
