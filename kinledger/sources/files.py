"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import posixpath
from bisect import bisect_left
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for file metadata and small text files on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def has_size(self, path: str, expected_size: int | None) -> bool:
        """Check that the path exists and has `expected_size` bytes. None matches any size."""
        return self.exists(path) and expected_size in (None, self.size(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        ]

    def last_number(self, get_path: Callable[[int], str]) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if there are none.

        Uses binary search rather than a directory listing.
        """
        upper = 1
        while self.exists(get_path(upper)):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self.exists(get_path(n)),
            )
            - 1
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file at or under a path, without opening any files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "concat_ws('/', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


class ManagedFolder:
    """A newly created directory with a unique name. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._located = FileSystemClient(spark)._locate(self.path)
        self._system.mkdirs(self._located)

    def remove(self) -> None:
        self._system.delete(self._located, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application exits, as lazy DataFrames may read it until then."""
        self._system.deleteOnExit(self._located)
