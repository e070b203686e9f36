"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage, accessed using the session's Hadoop configuration.

    ``path`` is made absolute, since the catalog would resolve a relative one against its own root.
    """

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.spark = spark
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def children(self, pattern: str = "*") -> list[str]:
        """List the sorted names of direct children matching a glob (empty for a missing folder)."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._system.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._system.create(self._path).close()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file from this path."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy_to(self, target: "Folder") -> None:
        """Copy the file at this path to ``target``, which may be on another file system."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._system, self._path, target._system, target._path, False, hadoop_conf)
