"""File I/O from within Spark tasks, on any filesystem that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from freightstar.sources.folders import Location

MANIFEST = "manifest"


class Folder:
    """A folder identified by a full URI, such as ``hdfs://host/data`` or ``s3a://bucket/data``."""

    def __init__(self, uri: str) -> None:
        root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", uri).groups()
        self._store, base = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root) + "/")
        self._path = base.rstrip("/") + path

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for sequential or random-access reads."""
        return self._store.open_input_file(f"{self._path}/{name}")

    @contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` only if the block succeeds."""
        with Draft(self) as draft:
            with draft.write() as stream:
                yield stream
            draft.keep_as(name)


class Draft:
    """A uniquely named temporary file, deleted on context exit unless committed by ``keep_as``."""

    def __init__(self, folder: Folder) -> None:
        self._store = folder._store
        self._folder = folder._path
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._exists = False

    def write(self) -> pa.NativeFile:
        """Create the file and return its output stream."""
        stream = self._store.open_output_stream(self._path, compression=None)
        self._exists = True
        return stream

    def read(self) -> pa.NativeFile:
        """Open an input stream at the start of the file."""
        return self._store.open_input_stream(self._path, compression=None)

    def keep_as(self, name: str) -> None:
        """Commit the file by renaming it to ``name``."""
        self._store.move(self._path, f"{self._folder}/{name}")
        self._exists = False

    def discard(self) -> None:
        """Delete the file if it exists. It can then be written again."""
        if self._exists:
            self._store.delete_file(self._path)
            self._exists = False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder for a new dataset and return its URI.

    The ``MANIFEST`` marks a dataset as complete. An incomplete write can be retried, but a
    complete dataset is never overwritten.
    """
    location = Location(spark, folder)
    if (location / MANIFEST).exists():
        raise FileExistsError(f"{location.path} already has a manifest.")
    location.make_folder()
    return location.path
