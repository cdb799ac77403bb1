"""File system operations that the DataFrame API lacks: marker files, listings and renames."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list for a missing directory."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def first_visible_name(self) -> str | None:
        """Return the name of the first entry that Spark would read as data, or None."""
        entries = self._file_system.globStatus(self._child("[^_.]*"))
        return entries[0].getPath().getName() if entries else None

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def size_of(self, *names: str) -> int:
        """Return the total size in bytes of the named entries, skipping missing ones."""
        children = [self._child(name) for name in names if self.has(name)]
        return sum(
            self._file_system.getContentSummary(child).getLength() for child in children
        )

    def mount_path(self) -> str | None:
        """Return the OS path, or None if the directory is missing or not a ``file:`` URI."""
        uri = self._file_system.makeQualified(self._path).toUri()
        is_mounted = uri.getScheme() == "file" and self._file_system.exists(self._path)
        return uri.getPath() if is_mounted else None

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it doesn't exist."""
        if not self.has(name):
            return None
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._file_system.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another directory on the same file system."""
        if not self._file_system.rename(self._child(name), target._child(name)):
            raise OSError(f"could not move {name} from {self._path} to {target._path}")
