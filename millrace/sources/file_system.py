"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    @property
    def is_mounted(self) -> bool:
        """Whether the file system uses the ``file`` scheme, e.g. a local disk or network mount."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def new_folder(self, parent: str) -> str:
        """Create a uniquely named directory owned by this instance and return its path."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(path))
        self._own_folders.add(path)
        return path

    def move(self, source: str, target: str) -> None:
        """Atomically rename a directory, failing if ``target`` exists."""
        self._files.mkdirs(self._path(target).getParent())
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        context.rename(self._path(source), self._path(target), no_overwrite)

    def rename_own(self, source: str, target: str) -> None:
        """:meth:`move` a directory created by :meth:`new_folder`, retaining ownership of it."""
        self.move(source, target)
        self._own_folders.remove(source)
        self._own_folders.add(target)

    def remove_own(self, path: str) -> None:
        """Delete a directory created by :meth:`new_folder`. Raise ``KeyError`` for other paths."""
        self._own_folders.remove(path)
        self._files.delete(self._path(path), True)
