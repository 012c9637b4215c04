"""Directory and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.name = location.rstrip("/").rpartition("/")[2]
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def child(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self._spark, f"{self.location}/{name}")

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._new_path(self.location))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        path = self._new_path(self.location)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def move(self, name: str, target: "Folder") -> None:
        """Move a file or subdirectory into ``target``, failing if the name already exists there."""
        target.make()
        if target.has(name) or not self._files.rename(
            self._path(name), target._path(name)
        ):
            raise OSError(f"could not move {self.location}/{name} to {target.location}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(f"could not create {self.location}/{name}")

    @contextmanager
    def work_folder(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        name = uuid.uuid4().hex
        yield self.child(name)
        self._files.delete(self._path(name), True)

    @contextmanager
    def marked(self, name: str, text: str) -> Iterator[None]:
        """Create a marker file that is deleted if the block succeeds and kept if it fails."""
        self.add_file(name, text)
        yield
        self._files.delete(self._path(name), False)
