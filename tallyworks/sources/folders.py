"""Small-file and directory operations via the Hadoop FileSystem API, for any storage the session can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyworks.errors import StorageUnavailableError


class HadoopDirectory:
    """A directory on any Hadoop-compatible file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        with self._reaching():
            self._files = self._path("").getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )

    def _path(self, name: str):
        return self._hadoop_path(self.locate(name))

    @contextmanager
    def _reaching(self) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            cause = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else error
            )
            raise StorageUnavailableError(
                f"Cannot reach {self.location}: {cause}"
            ) from error

    def locate(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.location}/{name}" if name else self.location

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        with self._reaching():
            if not self._files.mkdirs(self._path(name)):
                raise StorageUnavailableError(
                    f"Cannot reach {self.location}: the folder cannot be created"
                )

    def exists(self, name: str = "") -> bool:
        with self._reaching():
            return self._files.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """List a directory's entries in name order, excluding marker and temporary files (``_`` or ``.`` prefix)."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._files.getContentSummary(self._path("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            self.remove(temp_name)
            raise FileExistsError(self.locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. Use only on paths created by the current run."""
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise StorageUnavailableError(
                f"Cannot move {self.locate(name)} to {self.locate(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths created by the current run."""
        if not name:
            raise ValueError("The folder itself is never removed")
        self._files.delete(self._path(name), True)
