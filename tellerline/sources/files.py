"""Utilities for small marker files on any Hadoop-compatible file system (local, HDFS or an object store)."""

from uuid import uuid4

from pyspark.sql import SparkSession

# File stream options that include subdirectories and files older than the default maxFileAge of one week.
READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        root = self._hadoop.Path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._files.exists(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern))
        if not matches:
            return []
        # Concatenate the paths in the JVM; fetching them individually takes several Py4J calls per path.
        array_seq = self._jvm.scala.collection.immutable.ArraySeq
        paths = array_seq.unsafeWrapArray(
            self._hadoop.FileUtil.stat2Paths(matches)
        ).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths.split("\n"))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or below the relative path."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name. Raise `FileExistsError` if it already exists."""
        self._files.mkdirs(self._path(name).getParent())
        if self.contains(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(
                f"{self._path(name).toString()} was written by another job"
            )

    def _path(self, name: str):
        return self._hadoop.Path(self._root, name)
