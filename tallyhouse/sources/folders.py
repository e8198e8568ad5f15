"""File operations for warehouse tables on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(self._new_path(path)).toString()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``subdir``, or an empty list if it does not exist."""
        if not self._files.exists(self._at(subdir)):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._files.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 text file with the same guarantees as ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete a file, or recursively delete a directory."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
