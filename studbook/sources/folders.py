"""Directory listings and small metadata files on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    @property
    def depth(self) -> int:
        """The number of path components from the file system root to this folder."""
        return self._root.depth()

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._child(name))

    def create_until_exit(self) -> None:
        """If the folder does not exist, create it and mark it for deletion on application exit."""
        if not self.exists():
            self._files.mkdirs(self._root)
            self._files.deleteOnExit(self._root)

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        return sorted(self.each_name(subfolder))

    def each_name(self, subfolder: str = ".") -> Iterator[str]:
        """Yield the entry names in a subfolder from a paginated listing, in arbitrary order."""
        if self.exists(subfolder):
            entries = self._files.listStatusIterator(self._child(subfolder))
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def now_ns(self) -> int:
        """Return the current time in nanoseconds by the clock that sets file modification times."""
        probe_path = self._child(f"_{uuid.uuid4().hex}.tmp")
        self._files.create(probe_path).close()
        try:
            return (
                self._files.getFileStatus(probe_path).getModificationTime() * 1_000_000
            )
        finally:
            self._files.delete(probe_path, False)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.tmp")
        final_path = self._child(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_type(self._root, name)
