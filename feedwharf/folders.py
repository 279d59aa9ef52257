"""Directory operations on any file system that Spark can access."""

from pyspark.sql import SparkSession

# On mounted storage Hadoop writes a hidden checksum file next to every file, which doubles the file count of a table
# with many small partitions. Parquet pages already have their own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def size_bytes(self) -> int:
        """Return the total size of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def has_match(self, pattern: str) -> bool:
        """Check whether any path under this directory matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._as_path(target)):
            raise OSError(f"Could not move {self.uri} to {target}")

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(self._as_path(f"{self._path.toString()}/{pattern}"))
            or []
        )
