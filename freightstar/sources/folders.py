"""Filesystem helpers for any storage that Spark can access."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk. ``location / "name"`` returns a child."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = object.__new__(Location)
        child.spark, child._store = self.spark, self._store
        child._path = self._path.suffix(f"/{name}")
        child.path = child._path.toString()
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._store.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        statuses = self._store.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self, pattern: str | None = None) -> int:
        """Return the size in bytes of this path, or of the paths under it that match a pattern."""
        paths = [self._path]
        if pattern:
            statuses = self._store.globStatus((self / pattern)._path) or []
            paths = [status.getPath() for status in statuses]
        return sum(self._store.getContentSummary(path).getLength() for path in paths)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def mark(self) -> None:
        """Create an empty marker file. Creation is atomic, so it can mark a step as complete."""
        self._store.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Create a small text file."""
        with closing(self._store.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on context exit or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._store.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)


def exact_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a glob-escaped path that matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri.replace(":///", ":/", 1)))
